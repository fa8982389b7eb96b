"""Benchmark passages in training documents: n-gram seeds and local alignment.

Every n-gram of a test item's words is a seed. Documents that hold a seed are
aligned with the item around it (Smith and Waterman, 1981). The score is the
best local alignment's, as a share of the item's length, so copies with
changed, added or missing words are found too. Stock phrases are seeds like
any other, since an edited copy may have kept nothing else; where the words
around one cannot reach the score asked for, the alignment is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import NOT_WORD, hashed_words, ngrams

SEED_WORDS = 4
MIN_WORDS = 8
BLOCK_WORDS = 2_000_000
_BITS = np.uint64(20)
MATCHES = "doc_id long, item_id long, score double, start long, length long"


class SeedIndex:
    """Seeds of some benchmark items, found by hash."""

    def __init__(self, item_ids: list[int], words: list[np.ndarray]):
        self.ids, self.words = item_ids, words
        self.bags = [np.unique(w, return_counts=True) for w in words]
        grams = [ngrams(w, SEED_WORDS) for w in words]
        item = np.repeat(np.arange(len(words)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams] + [np.zeros(0, np.int64)])
        gram = np.concatenate([*grams, np.zeros(0, np.uint64)]).astype(np.uint64)
        order = np.argsort(gram, kind="stable")
        self.gram, self.item, self.place = gram[order], item[order], place[order]
        self.seen = np.zeros(1 << int(_BITS), bool)
        self.seen[self.gram >> (np.uint64(64) - _BITS)] = True

    def common_words(self, number: int, text: np.ndarray) -> int:
        """How many words an item and a text share, repeats included: no alignment of the two scores higher."""
        words, counts = self.bags[number]
        at = np.minimum(np.searchsorted(words, text), len(words) - 1)
        return int(np.minimum(np.bincount(at[words[at] == text], minlength=len(words)), counts).sum())

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """Positions in ``grams`` that are seeds."""
        if not len(self.gram):
            return np.zeros(0, np.int64)
        maybe = np.flatnonzero(self.seen[grams >> (np.uint64(64) - _BITS)])
        at = np.minimum(np.searchsorted(self.gram, grams[maybe]), len(self.gram) - 1)
        return maybe[self.gram[at] == grams[maybe]]


def align(item: np.ndarray, text: np.ndarray, gap: float = 1.0) -> tuple[float, int]:
    """Best local alignment of two word sequences: its score and where it ends in ``text``.

    A match gives 1; a mismatch or a gap costs 1.
    """
    slope = gap * np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1), 0.0, 0
    for word in item:
        step = np.maximum(0.0, row - gap)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(text == word, 1.0, -1.0))
        row = np.maximum.accumulate(step + slope) - slope
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return best, end


def matches_in(words: np.ndarray, hits: np.ndarray, grams: np.ndarray, index: SeedIndex,
               min_score: float) -> dict[int, tuple]:
    """(score, start, length) of the best alignment of each item number that a document's seed hits name.

    Items that score under ``min_score`` may be missing.
    """
    diagonals: dict[int, set[int]] = {}
    for at in hits.tolist():
        low, high = np.searchsorted(index.gram, grams[at], "left"), np.searchsorted(index.gram, grams[at], "right")
        for k in range(int(low), int(high)):
            diagonals.setdefault(int(index.item[k]), set()).add(at - int(index.place[k]))
    out = {}
    for number, shifts in diagonals.items():
        item, done = index.words[number], None
        slack = len(item) // 2 + 2
        for shift in sorted(shifts):
            if done is not None and shift <= done:
                continue
            done = shift + slack
            low = max(0, shift - slack)
            window = words[low:done + len(item) + slack]
            if index.common_words(number, window) / len(item) < min_score:
                continue
            score, end = align(item, window)
            if score / len(item) > out.get(number, (0.0,))[0]:
                _, back = align(item[::-1], window[:end][::-1])
                out[number] = score / len(item), low + end - back, back
    return out


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5,
                      block_words: int = BLOCK_WORDS) -> DataFrame:
    """Documents (doc_id, text) that hold test items (item_id, text), one row for each pair.

    ``score`` is at least ``min_score``; ``start`` and ``length`` give the best
    copy in words, which are runs of letters, digits and non-ASCII characters
    without regard to case. Items under MIN_WORDS words are too short to tell
    a copy from chance and match nothing, like null texts. Rows that share an
    id are matched row by row. Other columns are ignored. Items are held in
    memory ``block_words`` at a time; each block reads the documents anew.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // (5 * block_words)
    out = spark.createDataFrame([], MATCHES)
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        words = [w for b in hashed_words(pa.array([r["text"] for r in rows], pa.string()), NOT_WORD) for _, w in b.rows()]
        kept = [(r["item_id"], w) for r, w in zip(rows, words) if len(w) >= MIN_WORDS]
        if not kept:
            continue
        ids, words = [i for i, _ in kept], [w for _, w in kept]
        index = spark.sparkContext.broadcast(SeedIndex(ids, words))
        out = out.unionByName(docs.mapInArrow(_matcher(index, min_score), MATCHES))
    return out


def _matcher(shared, min_score: float):
    def match(batches):
        index = shared.value
        for batch in batches:
            rows = []
            for block in hashed_words(batch.column(1), NOT_WORD):
                grams = ngrams(block.hashes, SEED_WORDS)
                hits = index.hits(grams)
                owner = np.searchsorted(block.bounds, hits, "right") - 1
                hits, owner = (x[hits + SEED_WORDS <= block.bounds[owner + 1]] for x in (hits, owner))
                for row in np.unique(owner).tolist():
                    low, high = block.bounds[row], block.bounds[row + 1]
                    found = matches_in(block.hashes[low:high], hits[owner == row] - low, grams[low:high], index, min_score)
                    doc_id = batch.column(0)[block.first_row + row].as_py()
                    rows += [(doc_id, index.ids[i], *x) for i, x in found.items() if x[0] >= min_score]
            types = pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "item_id", "score", "start", "length"])
    return match


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return benchmark_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                             spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
