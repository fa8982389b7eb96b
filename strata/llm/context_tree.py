"""Log-probability of texts under a context-tree weighted byte model.

Each byte is predicted bit by bit, highest first, from the bytes before it
(Willems, Shtarkov and Tjalkens, "The context-tree weighting method", 1995).
Every context of zero to five bytes has a Krichevsky-Trofimov estimate for
each bit; weighting mixes the estimates along the path from the empty context
to the longest one known, by how well each context and its extensions coded
the training texts. A text is its words in lower case, one blank between them,
and an end mark, so layout does not count.

The tree is weighted in parts: the contexts that end in the same SPLIT bytes
form one, and shorter contexts the top. Texts are scored with a table of the
most frequent bytes in contexts; the others are looked up by a join.

A unigram word model of the same training texts gives a score to compare with.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import BLOCK_BYTES, LOWER, SPACE, fold, hashed_words, text_bytes
from strata.session import shared_dir

DEPTH = 5
SPLIT = 3
PART_GRAMS = 1 << 18
FREQUENT = 500_000
MAX_WORDS = 1 << 20
COUNT_CHUNK = 1 << 23
END = 255  # no UTF-8 text has this byte
_U = np.uint64
_MULTIPLIER = _U(0x9E3779B97F4A7C15)
_HELD = _U(1 << 8 * (DEPTH + 1))  # sets keys of the hash table apart from free slots


def _streams(column: pa.Array):
    """(first row, bytes, starts, ends) of some rows at a time: normalised texts, each after DEPTH end marks."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        text, at = LOWER[data[offsets[row]:offsets[last]]], offsets[row:last + 1] - offsets[row]
        gap = SPACE[text]
        before = np.concatenate([[True], gap[:-1]])[:len(gap)]
        before[at[:-1][at[:-1] < len(gap)]] = True
        starts = np.flatnonzero(~gap & before)
        first = np.searchsorted(starts, at[:-1])
        inner = np.delete(starts, np.unique(first[first < np.searchsorted(starts, at[1:])]))
        keep = ~gap
        keep[inner - 1] = True  # the blank before each word but a text's first
        sizes = np.diff(np.concatenate([[0], np.cumsum(keep)])[at])
        text = np.where(gap, np.uint8(32), text)[keep]
        ends = np.cumsum(sizes)
        marks = np.concatenate([np.zeros(DEPTH, np.int64), np.repeat(ends, DEPTH)])
        ends = ends + DEPTH * np.arange(1, len(sizes) + 1)
        yield row, np.insert(text, marks, END), ends - sizes, ends
        row = last


def _grams(stream: np.ndarray) -> np.ndarray:
    """Each byte from position DEPTH on with the DEPTH bytes before it, the byte itself lowest."""
    out = np.zeros(len(stream) - DEPTH, _U)
    for i in range(DEPTH + 1):
        out = (out << _U(8)) | stream[i:len(stream) - DEPTH + i]
    return out


def _is_text(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which stream positions from DEPTH on are a text's bytes or its first end mark."""
    change = np.zeros(n + 1, np.int8)
    np.add.at(change, starts, 1)
    np.add.at(change, ends + 1, -1)
    return np.cumsum(change[:n], dtype=np.int8)[DEPTH:].astype(bool)


def _unique_counts(parts: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    keys, counts = np.unique(np.concatenate(parts), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))], names)


def _count(docs: DataFrame, parts_of, name: str) -> DataFrame:
    """Sum over all texts what ``parts_of`` finds in each column of texts; tasks send distinct values only."""

    def count(batches):
        held, size = [], 0
        for batch in batches:
            for part in parts_of(batch.column(0)):
                held.append(part)
                size += len(part)
                if size > COUNT_CHUNK:
                    yield _unique_counts(held, [name, "n"])
                    held, size = [], 0
        if size:
            yield _unique_counts(held, [name, "n"])

    return docs.select("text").mapInArrow(count, f"{name} long, n long").groupBy(name).agg(F.sum("n").alias("n"))


def _text_grams(column: pa.Array):
    for _, stream, starts, ends in _streams(column):
        yield _grams(stream)[_is_text(len(stream), starts, ends)]


def _text_words(column: pa.Array):
    for block in hashed_words(column):
        yield block.hashes


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln Gamma for x > 0: Stirling's series at x + 6."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - shift


def _kt_block(n0: np.ndarray, n1: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of n0 zeros and n1 ones."""
    return _log_gamma(n0 + 0.5) + _log_gamma(n1 + 0.5) - _log_gamma(n0 + n1 + 1) - math.log(math.pi)


def _bit_nodes(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted nodes of one depth with their zeros and ones: context, then the bits so far after a leading one."""
    keys, zeros, ones = [], [], []
    context, byte = grams & ~_U(255), grams & _U(255)
    for bit in range(8):
        key = context | _U(1 << bit) | (byte >> _U(8 - bit))
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        total = np.add.reduceat(counts, first)
        set_ = np.add.reduceat(counts * ((byte >> _U(7 - bit)) & _U(1)), first)
        keys.append(key[first])
        zeros.append(total - set_)
        ones.append(set_)
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    return keys[order], np.concatenate(zeros)[order], np.concatenate(ones)[order]


@dataclass
class Weighed:
    """Nodes of some consecutive depths, with their parents and the odds of their own estimate against longer contexts."""

    nodes: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    parents: list[np.ndarray | None]
    odds: list[np.ndarray | None]
    weighted: np.ndarray

    @classmethod
    def build(cls, grams: np.ndarray, counts: np.ndarray, depths: range, longer: np.ndarray | None = None) -> "Weighed":
        """From counts of bytes in contexts; ``longer``: how well longer contexts code each node of the last depth, as ln."""
        nodes = []
        for depth in depths:
            short = _shorter(grams, depth + 1)
            order = np.argsort(short, kind="stable")
            nodes.append(_bit_nodes(short[order], counts[order].astype(np.float64)))
        parents = [None] + [np.searchsorted(nodes[i - 1][0], _shorter(nodes[i][0], depths[i])) for i in range(1, len(nodes))]
        odds, weighted = [None] * len(nodes), None
        for i in reversed(range(len(nodes))):
            weighted = _kt_block(*nodes[i][1:])
            if longer is not None:
                odds[i] = np.exp(np.clip(weighted - longer, -60, 60))
                weighted = np.logaddexp(weighted, longer) - math.log(2)
            if i:
                longer = np.bincount(parents[i], weighted, len(nodes[i - 1][0]))
        return cls(nodes, parents, odds, weighted)

    def chances(self, base: np.ndarray, factor: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Each node's chance of a one, as ``base`` + ``factor`` * estimate; then both for the nodes below the last depth."""
        out = []
        for (_, n0, n1), parent, odds in zip(self.nodes, self.parents, self.odds):
            estimate = (n1 + 0.5) / (n0 + n1 + 1)
            if parent is not None:
                base, factor = base[parent], factor[parent]
            out.append((base + factor * estimate).astype(np.float32))
            if odds is not None:
                weight = odds / (1 + odds)
                base, factor = base + factor * weight * estimate, factor * (1 - weight)
        return out, base, factor


def _by_bits(keys: list[np.ndarray], chances: list[np.ndarray], grams: np.ndarray) -> np.ndarray:
    """log10 of each byte's probability, each bit from the longest context that knows the bits before it."""
    out = np.zeros(len(grams))
    for bit in range(8):
        node = (grams & ~_U(255)) | _U(1 << bit) | ((grams & _U(255)) >> _U(8 - bit))
        one = np.full(len(grams), 0.5)
        open_ = np.arange(len(grams))
        for depth in reversed(range(len(keys))):
            key = _shorter(node[open_], depth + 1)
            at = np.minimum(np.searchsorted(keys[depth], key), len(keys[depth]) - 1)
            hit = keys[depth][at] == key
            one[open_[hit]] = chances[depth][at[hit]]
            open_ = open_[~hit]
        out += np.log10(np.where((grams >> _U(7 - bit)) & _U(1), one, 1 - one))
    return out


def _shorter(keys: np.ndarray, depth: int) -> np.ndarray:
    """The nodes' keys without the oldest of their ``depth`` context bytes."""
    return keys & _U((1 << 8 * depth) - 1)


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["gram"].to_numpy().astype(_U), table["n"].to_numpy()


class ContextTree:
    """The weighted model of all bytes in contexts (gram, n); ``top`` holds its nodes above SPLIT."""

    def __init__(self, grams: DataFrame):
        self.grams, self.spark = grams, grams.sparkSession
        self.parts = 1 + grams.count() // PART_GRAMS

        def weigh(table: pa.Table) -> pa.Table:
            part = Weighed.build(*_columns(table), range(SPLIT, DEPTH + 1))
            nodes, at = np.unique(_shorter(part.nodes[0][0], SPLIT), return_inverse=True)
            return pa.table({"node": nodes.astype(np.int64), "longer": np.bincount(at, part.weighted, len(nodes))})

        # Both tables have a few rows for each of at most 2**24 sequences of SPLIT bytes.
        longer = (self._by_part(grams).applyInArrow(weigh, "node long, longer double")
                  .groupBy("node").agg(F.sum("longer").alias("longer")).toPandas().sort_values("node"))
        short = grams.groupBy(F.col("gram").bitwiseAND(F.lit((1 << 8 * SPLIT) - 1)).alias("gram")).agg(
            F.sum("n").alias("n")).toPandas()
        keys, chances, base, factor = [], [], None, None
        if len(short):
            top = Weighed.build(short["gram"].to_numpy().astype(_U), short["n"].to_numpy(), range(SPLIT),
                                longer["longer"].to_numpy())
            keys = [k for k, _, _ in top.nodes]
            chances, base, factor = top.chances(np.zeros(1), np.ones(1))
        self.top = self.spark.sparkContext.broadcast((keys, chances, base, factor))

    def _by_part(self, grams: DataFrame):
        ending = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * SPLIT) - 1))
        return grams.groupBy(F.pmod(F.xxhash64(ending), F.lit(self.parts)).alias("part"))

    def look_up(self, wanted: DataFrame) -> DataFrame:
        """(gram, log): log10 of the probability of each byte in its context in ``wanted`` (gram)."""
        top = self.top

        def judge(table: pa.Table) -> pa.Table:
            (keys, chances, base, factor), (grams, n) = top.value, _columns(table)
            known, asked = n > 0, grams[n == 0]
            if len(asked) and known.any():
                part = Weighed.build(grams[known], n[known], range(SPLIT, DEPTH + 1))
                above = np.searchsorted(keys[-1], _shorter(part.nodes[0][0], SPLIT))
                keys = keys + [k for k, _, _ in part.nodes]
                chances = chances + part.chances(base[above], factor[above])[0]
            # Single precision, so that sums in double precision are exact and equal texts get equal scores.
            logs = _by_bits(keys, chances, asked).astype(np.float32).astype(np.float64)
            return pa.table({"gram": asked.astype(np.int64), "log": logs})

        rows = self.grams.select("gram", "n").unionByName(wanted.select("gram", F.lit(0).cast("long").alias("n")))
        return self._by_part(rows).applyInArrow(judge, "gram long, log double")

    def frequent(self, most: int = FREQUENT) -> "LogTable":
        """The log-probabilities of up to ``most`` of the most frequent bytes in contexts."""
        level = F.floor(F.log2("n") * 8)
        left, least = most, None
        for row in self.grams.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # 8 rows a doubling
            left -= row["count"]
            if left < 0:
                break
            least = row["level"]
        rows = self.look_up(self.grams.where(level >= F.lit(least))).toPandas()
        return LogTable(rows["gram"].to_numpy().astype(_U), rows["log"].to_numpy())

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """log10 of the probability of each byte in its context, for a few of them."""
        wanted = self.spark.createDataFrame([(int(g),) for g in np.unique(grams)], "gram long")
        rows = self.look_up(wanted).toPandas().sort_values("gram")
        return rows["log"].to_numpy()[np.searchsorted(rows["gram"].to_numpy(), grams.astype(np.int64))]


class LogTable:
    """Hash table from bytes in contexts to log-probabilities."""

    def __init__(self, grams: np.ndarray, logs: np.ndarray):
        size = 1 << max(4, int(2.5 * len(grams)).bit_length())
        self.slots, self.logs = np.zeros(size, _U), np.zeros(size)
        keys, at = grams | _HELD, self._slot(grams | _HELD)
        while len(keys):
            free = np.flatnonzero(self.slots[at] == 0)
            _, one = np.unique(at[free], return_index=True)
            placed = free[one]
            self.slots[at[placed]], self.logs[at[placed]] = keys[placed], logs[placed]
            left = np.ones(len(keys), bool)
            left[placed] = False
            keys, logs, at = keys[left], logs[left], (at[left] + 1) % size

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _MULTIPLIER) >> _U(65 - len(self.slots).bit_length())).astype(np.int64)

    def find(self, grams: np.ndarray) -> np.ndarray:
        """The slot of each byte in its context, -1 for those not held."""
        keys = grams | _HELD
        at = self._slot(keys)
        rest = np.flatnonzero(self.slots[at] != keys)
        while len(rest):
            empty = self.slots[at[rest]] == 0
            at[rest[empty]] = -1
            rest = rest[~empty]
            at[rest] = (at[rest] + 1) % len(self.slots)
            rest = rest[self.slots[at[rest]] != keys[rest]]
        return at


def train_context_tree(docs: DataFrame) -> ContextTree:
    """Count every byte of ``docs`` (text) in its contexts and weight the tree."""
    shared_dir(docs.sparkSession)
    return ContextTree(_count(docs, _text_grams, "gram").checkpoint())


ROWS = ("row long, doc_id long, n_tokens long, known long, base double, score double, "
        "rare array<long>, times array<int>, grams array<long>")


def score_texts(docs: DataFrame, train: DataFrame) -> DataFrame:
    """Score ``docs`` (doc_id, text) by models of the texts in ``train`` (text).

    ``score`` is the context tree's log10 probability of the text, and
    ``base_score`` the word model's; ``n_tokens`` counts words and the end,
    ``n_known`` those that training met, ``train_tokens`` those it read. Null
    counts as empty. Rows are scored one by one, whatever their ids; other
    columns are ignored. Without training texts every bit has probability 1/2.
    """
    spark = docs.sparkSession
    tree = train_context_tree(train)
    table = spark.sparkContext.broadcast(tree.frequent())  # at most FREQUENT bytes in contexts
    ends = train.count()
    words = _count(train, _text_words, "word").checkpoint()
    found = words.agg(F.sum("n"), F.count("*")).first()
    total, kinds = (found[0] or 0) + ends, found[1] + (ends > 0)
    floor = math.log10(total + 0.5 * (kinds + 1))
    # At most MAX_WORDS words can make up 1/MAX_WORDS of all tokens each.
    often = words.where(F.col("n") >= max(1, total // MAX_WORDS)).toPandas().sort_values("word")
    frequent = spark.sparkContext.broadcast((often["word"].to_numpy(np.int64), often["n"].to_numpy(np.int64)))

    def score(batches):
        (known, counts), model = frequent.value, table.value
        logs = np.log10(counts + 0.5)
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            scores, missed, sizes = np.zeros(batch.num_rows), [np.zeros(0, _U)], [np.zeros(1, np.int64)]
            for first, stream, starts, ends_ in _streams(batch.column(1)):
                grams, inside = _grams(stream), _is_text(len(stream), starts, ends_)
                at = model.find(grams)
                sums = np.zeros(len(grams) + 1)
                np.cumsum(np.where(inside & (at >= 0), model.logs[at], 0), out=sums[1:])
                low, high = starts - DEPTH, ends_ + 1 - DEPTH
                scores[first:first + len(starts)] = sums[high] - sums[low]
                rest = np.flatnonzero(inside & (at < 0))
                missed.append(grams[rest])
                sizes.append(np.searchsorted(rest, high) - np.searchsorted(rest, low))
            missed = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()),
                                              pa.array(np.concatenate(missed).view(np.int64)))
            rows = []
            for block in hashed_words(batch.column(1)):
                hashes = block.hashes.view(np.int64)
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                value = np.concatenate([[0.0], np.cumsum(np.where(hit, logs[at] if len(known) else 0, 0))])
                hits = np.concatenate([[0], np.cumsum(hit)])
                for i, (a, b) in enumerate(zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist())):
                    rare, times = np.unique(hashes[a:b][~hit[a:b]], return_counts=True)
                    base = value[b] - value[a] + math.log10((ends or 0) + 0.5) - (b - a + 1) * floor
                    rows.append((b - a + 1, int(hits[b] - hits[a]) + (ends > 0), base, rare, times.astype(np.int32)))
            n, known_, base, rare, times = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(number + np.arange(len(rows))), batch.column(0), pa.array(n, pa.int64()),
                 pa.array(known_, pa.int64()), pa.array(base, pa.float64()), pa.array(scores),
                 pa.array(rare, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int32())), missed],
                [c.split()[0] for c in ROWS.split(", ")])
            number += len(rows)

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, ROWS).checkpoint()
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select(
        "row", F.col("w.rare").alias("word"), F.col("w.times").alias("times"))
    n = F.coalesce("n", F.lit(0))
    rest = rare.join(words, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(n + 0.5)).alias("more"), F.sum(F.when(n > 0, F.col("times"))).alias("met"))
    grams = scored.select("row", F.explode("grams").alias("gram"))
    logs = grams.join(tree.look_up(grams.select("gram").distinct()), "gram").groupBy("row").agg(F.sum("log").alias("logs"))
    return scored.drop("rare", "times", "grams").join(rest, "row", "left").join(logs, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("met", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("logs", F.lit(0.0))).alias("score"))


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document by models that never saw the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = fold(F.col("doc_id")) == 1
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
