"""Corpus operators on small made-up rows: brute force, round trips, and odd rows."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import (
    context_tree,
    decontaminate,
    jaccard_join,
    language,
    neighbour_graph,
    packing,
    text,
    toxicity,
    url_rules,
    warc,
    wavelet,
)
from strata.llm.encoding import WordEncoder, default_tokenizer, encode_column
from strata.session import run_folder

RNG = np.random.default_rng(5)
WORDS = ["".join(RNG.choice(list("abcdefghij"), 5)) for _ in range(400)]


def prose(n: int) -> list[str]:
    return [WORDS[i] for i in RNG.integers(0, len(WORDS), n)]


def table(spark, texts):
    """Documents with an extra column that operators must ignore."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")


ODD = [None, "", " \t\n", "one", "Two words", "ÄÖ ñ 漢字", "!!! 123", "same text here", "same text here"]


def test_encoding_equals_the_tokenizer_on_whole_texts():
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(default_tokenizer())
    texts = [*ODD, "It's ABC, don't... <|endoftext|> <|ENDOFTEXT|> J\u030c x\u3000y", "long" * 3000 + "."]
    for text, ids in zip(texts, encode_column(pa.array(texts), WordEncoder(default_tokenizer()), 7)):
        assert ids.tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 7]


@pytest.mark.parametrize("bits", [2, 20])
def test_encoding_tells_similar_words_apart(monkeypatch, bits):
    from tokenizers import Tokenizer
    monkeypatch.setattr("strata.llm.encoding.SLOT_BITS", bits)  # with four slots, most words have none
    plain, encoder = Tokenizer.from_file(default_tokenizer()), WordEncoder(default_tokenizer())
    # Made-up words that share their first 7, 8, 15 or 16 bytes, or differ only in a NUL at the end.
    texts = [" ".join(stem[:n] + end for end in ("", "a", "b", "\0", "\0\0"))
             for stem in ("abcdefghijklmnopqrst",) for n in (1, 7, 8, 9, 14, 15, 16, 17)]
    for _ in range(2):  # the second time, all words are known
        for text, ids in zip(texts, encode_column(pa.array(texts), encoder, 7)):
            assert ids.tolist() == [*plain.encode(text, add_special_tokens=False).ids, 7]


def test_wavelet_matrix_answers_like_the_plain_sequence(spark):
    ids = RNG.integers(0, 50, 3000).astype(np.uint32)
    matrix = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.build(ids).to_bytes())
    assert (matrix.decode() == ids).all() and (matrix.access(np.arange(3000)) == ids).all()
    for token in (0, 7, 49, 63, 1000):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places) and matrix.rank(token, 999) == (places < 999).sum()
        assert [matrix.select(token, k) for k in range(len(places) + 1)] == [*places, -1]
    docs = table(spark, ODD)
    path = wavelet.write_token_shards(docs, run_folder(spark, "test-tokens"), shard_tokens=4)
    rows = wavelet.read_documents(spark.read.parquet(path)).orderBy("start").collect()
    expected = list(encode_column(pa.array(ODD), WordEncoder(default_tokenizer()), 2))
    assert [r["doc_id"] for r in rows] == list(range(len(ODD)))
    assert [r["ids_crc32"] for r in rows] == [zlib.crc32(e.astype("<u4").tobytes()) for e in expected]
    assert [r["start"] for r in rows] == np.cumsum([0, *map(len, expected)])[:-1].tolist()


def test_packing_places_every_token_once(spark):
    texts = [*ODD, *(" ".join(prose(n)) for n in (900, 40, 300, 1200, 7))]
    rows = packing.pack_documents(table(spark, texts)).collect()
    for i, ids in enumerate(encode_column(pa.array(texts), WordEncoder(default_tokenizer()), 1)):
        pieces = sorted((r["start"], r["ids"]) for r in rows if r["doc_id"] == i)
        assert b"".join(p for _, p in pieces) == ids.astype("<u4").tobytes()
    sizes = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sizes.get(r["sequence_id"], 0)
        sizes[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sizes.values())
    assert packing.pack_documents(table(spark, texts).limit(0)).count() == 0


def test_warc_round_trip_with_revisits(spark):
    pages = spark.createDataFrame([(3, "http://a/é b", "<p>x</p>"), (1, None, "<p>x</p>"), (2, "http://b", None),
                                   (5, "http://c", ""), (4, "http://d", "\r\n\r\nWARC/1.1")], "page_id long, url string, html string")
    rows = {r["page_id"]: r for r in warc.read_warc(spark, warc.write_warc(pages, run_folder(spark, "w"), file_bytes=300)).collect()}
    assert {i: (r["record_type"], r["refers_to"], r["payload_bytes"], r["html"]) for i, r in rows.items()} == {
        1: ("revisit", 3, 8, None), 2: ("revisit", 5, 0, None), 3: ("response", None, 8, "<p>x</p>"),
        4: ("response", None, 12, "\r\n\r\nWARC/1.1"), 5: ("response", None, 0, "")}


@pytest.mark.parametrize("max_keys", [10, 1])
def test_url_rules_with_filters_and_with_a_join(spark, max_keys):
    urls = {None: None, "no scheme": None, "HTTP://A.Net": None, "x://a.NET/?q": "net/", "x://b.example.net/en/1": "example.net/en/",
            "x://notexample.com/de/": None, "x://example.com/de/": "example.com/de/", "x://w.org/fr": None, "x://org/fr/#": "org/fr/"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, rules, max_keys).orderBy("page_id").collect()
    verdicts = {h + p: v for h, p, v in url_rules.RULES}
    assert [(r["rule"], r["verdict"]) for r in got] == [(x, verdicts.get(x, "allow")) for x in urls.values()]


def test_near_duplicates_match_brute_force(spark):
    base = prose(80)
    texts = [*ODD, " ".join(base), " ".join(base)]
    for _ in range(300):  # one large group of near copies with one to six changed words
        copy = list(base)
        for at in RNG.integers(0, 80, RNG.integers(1, 7)):
            copy[at] = WORDS[RNG.integers(0, 400)]
        texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = jaccard_join.near_duplicates(table(spark, texts), 3, 80).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == [(len(s), r) for s, r in zip(sets, root)]


@pytest.mark.parametrize("chunk", [100, 1 << 20])
def test_common_tokens_are_known_however_many_chunks_they_are_spread_over(spark, monkeypatch, chunk):
    monkeypatch.setattr(jaccard_join, "CHUNK_TOKENS", chunk)
    docs = table(spark, [" ".join(["common", *(f"own{i}x{j}" for j in range(40))]) for i in range(2000)])
    levels = jaccard_join._common_tokens(docs, 1)
    block, = text.hashed_words(pa.array(["common", "own7x1", "own8x2", "own9x3", "own10x4", "own11x5"]))
    found = [int(jaccard_join.rarity(levels, text.shingle_set(words, 1))[0]) for _, words in block.rows()]
    assert found[0] in (10, 11) and np.median(found[1:]) == 0


def test_rows_loaded_twice_are_kept_once(spark):
    docs = table(spark, [*ODD, " ".join(prose(50))])
    twice = docs.unionByName(docs).unionByName(docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))
    kept = jaccard_join.drop_near_duplicates(twice)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["0", "1", "2", "3", "4", "5", "6", "7", "9", "None"]


def test_graph_search_finds_most_neighbours_and_skips_unusable_vectors(spark):
    vectors = RNG.normal(size=(600, 16))
    vectors[7] = vectors[50]  # a tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbour_graph.nearest_vectors(data, data.where("vec_id % 50 = 0"), shard_vectors=250).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    right = 0
    for q in range(0, 600, 50):
        near = np.argsort(-np.where(np.arange(600) == q, -2, unit @ unit[q]))[:5]
        right += len({r["vec_id"] for r in found if r["query_id"] == q} & set(near.tolist()))
    assert len(found) == 60 and right >= 54
    assert [r["vec_id"] for r in found if r["query_id"] == 50 and r["rank"] == 1] == [7]


def test_benchmark_copies_are_found_and_other_texts_left_alone(spark):
    item = prose(30)
    edited = item[:8] + ["new"] + item[9:20] + item[22:]
    texts = [*ODD, " ".join(prose(50) + item + prose(50)), " ".join(prose(9) + edited).upper(), " ".join(prose(200))]
    tests = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    rows = decontaminate.benchmark_matches(table(spark, texts), tests).collect()
    found = {r["doc_id"]: (r["item_id"], r["start"], r["length"], r["score"]) for r in rows}
    assert found[len(ODD)] == (1, 50, 30, 1.0)
    assert set(found) == {len(ODD), len(ODD) + 1} and found[len(ODD) + 1][3] > 0.7


def test_toxic_words_and_languages_are_learned(spark):
    """Made-up languages and a made-up insult, so that the right answers are known."""
    letters = {"aa": "abcde", "bb": "fghij"}
    text = {k: lambda v=v: " ".join("".join(RNG.choice(list(v), 4)) for _ in range(40)) for k, v in letters.items()}
    data = [(i, text[k]() + (" grumblat" * 3 if i % 4 == 0 else ""), k) for i in range(200) for k in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame([*data, (900, None, None), (901, "12 !?", "aa")], "doc_id long, text string, lang string")
    labels = docs.where("doc_id < 200").select("doc_id", F.when(F.col("doc_id") % 4 == 0, 1).otherwise(0).alias("toxic"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200)) and max(scores[900], scores[901]) < 0.5
    named = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, language.train_languages(docs)).collect()}
    assert all(named[i] == ("aa", "bb")[i % 2] for i in range(200)) and named[900] == named[901] == "und"


def test_context_tree_probabilities_add_up_and_beat_chance(spark):
    texts = [*ODD, *(" ".join(prose(60)) for _ in range(30))]
    tree = context_tree.train_context_tree(table(spark, texts))
    for context in (b"abcde", b"\xff\xff\xff\xff\xff", b"zzzzz"):
        grams = np.array([int.from_bytes(context, "big") << 8 | b for b in range(256)], np.uint64)
        assert abs((10.0 ** tree.log_probabilities(grams)).sum() - 1) < 1e-4
    rows = context_tree.score_texts(table(spark, texts), table(spark, texts)).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in rows] == [len((t or "").split()) + 1 for t in texts]
    assert all(r["n_known"] == r["n_tokens"] for r in rows)
    assert rows[0]["score"] == rows[1]["score"] == rows[2]["score"] < 0
    assert all(r["score"] > -len(t) for r, t in zip(rows[-30:], texts[-30:]))  # under 3.33 bits a byte


@pytest.mark.parametrize("copies", [1, 9, 60])
def test_edited_benchmark_copies_are_found_however_often_they_repeat(spark, copies):
    item = [f"item{i}" for i in range(40)]
    edited = [f"new{i}" if i % 5 == 4 else word for i, word in enumerate(item)]
    texts = [" ".join(prose(20) + edited + prose(20)) for _ in range(copies)]
    texts += [" ".join(prose(20) + item[:4] + prose(20)) for _ in range(30)]  # a stock phrase alone is no copy
    tests = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    rows = decontaminate.benchmark_matches(table(spark, texts), tests).collect()
    assert sorted((r["doc_id"], r["score"], r["start"]) for r in rows) == [(i, 0.625, 20) for i in range(copies)]


def test_language_stage_drops_noise_and_keeps_clean_texts_without_labels(spark):
    """Made-up words for a language, and made-up random letters for noise."""
    noise = ["".join(RNG.choice(list("qrstuvwxyz "), 300)) for _ in range(5)]
    rows = [(i, " ".join(prose(60)), "aa") for i in range(60)] + [(60, "hi", None), (61, "12 !?", "aa"), (62, None, "aa")]
    docs = spark.createDataFrame([*rows, *((100 + i, t, None) for i, t in enumerate(noise))], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(61))
    unlabelled = docs.where("doc_id < 100").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(61))


def test_graph_search_takes_queries_in_bounded_blocks(spark):
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(RNG.normal(size=(400, 8)))],
                                 "vec_id long, embedding array<double>")
    sizes = neighbour_graph.query_blocks(data, 3, 10).groupBy("shard", "block").count().collect()
    assert len(sizes) == 30 and sum(r["count"] for r in sizes) == 1200 and max(r["count"] for r in sizes) < 80
    whole, blocks = (neighbour_graph.nearest_vectors(data, data, shard_vectors=150, block_queries=n).collect() for n in (400, 40))
    assert len(whole) == 2000 and sorted(whole) == sorted(blocks)


def test_packing_weighs_words_by_all_documents(spark):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), F.col("id") % 100).alias("text"))
    weights = packing._word_weights(docs)
    assert np.allclose(weights[weights > 0], np.log(100)) and (weights > 0).sum() == 100


def test_packing_reads_each_text_once_to_deal_it_out(spark):
    """A partitioning by ranges would first read all texts to find its bounds."""
    plan = packing.by_content(table(spark, ODD))._jdf.queryExecution().executedPlan().toString()
    assert "REBALANCE_PARTITIONS_BY_COL" in plan and "rangepartitioning" not in plan


def test_packing_brings_related_documents_together_from_all_over_the_table(spark):
    """Made-up topics with ten words of their own; documents of one topic lie 40 rows apart."""
    texts = [" ".join([*prose(20), *(f"{WORDS[i % 40]}{j}" for j in RNG.integers(0, 10, 40))]) for i in range(1200)]
    rows = packing.pack_documents(table(spark, texts), shard_tokens=6000, window=1024).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append(r["doc_id"] % 40)
    ids = list(encode_column(pa.array(texts), WordEncoder(default_tokenizer()), 1))
    mixed = np.array_split(RNG.permutation(1200), sum(map(len, ids)) // 6000)  # shards as large, dealt by chance
    by_chance = [[shard[doc] % 40 for doc, _, _ in pieces] for shard in mixed
                 for pieces in packing.pack_shard([ids[i] for i in shard], 1024)]

    def related(topics):
        return np.mean([a == b for row in topics for a, b in zip(row, row[1:])])

    assert {r["doc_id"] for r in rows} == set(range(1200))
    assert related(sequences.values()) > related(by_chance)


def test_context_tree_scores_rare_bytes_like_frequent_ones(spark, monkeypatch):
    """Whatever the size of the table in memory, each text gets the sum of its bytes' log-probabilities."""
    train, texts = table(spark, [" ".join(prose(60)) for _ in range(30)]), table(spark, [*ODD, "unseen wörds", " ".join(prose(99))])
    tree = context_tree.train_context_tree(train)
    grams = [np.concatenate(list(context_tree._text_grams(pa.array([r["text"]], pa.string()))))
             for r in texts.orderBy("doc_id").collect()]
    logs = tree.log_probabilities(np.concatenate(grams))
    expected = [part.sum() for part in np.split(logs, np.cumsum([len(g) for g in grams])[:-1])]
    for size in (0, 200, 500_000):
        monkeypatch.setattr(context_tree.ContextTree.frequent, "__defaults__", (size,))
        assert np.allclose([r["score"] for r in context_tree.score_texts(texts, train).orderBy("doc_id").collect()], expected)
