"""Packing of documents into training sequences by lexical retrieval.

Each shard of documents gets an inverted index over token ids with BM25
weights. A window opens with the longest unused document of the shard, asks
the index for that document's best matching unused neighbours, and takes them
greedily until it is full; the document at the edge is cut and its rest opens
the next window. Related texts so share a context, and only a shard's last
tokens can leave a window open. Those go into sequences whose lengths are
powers of two, so no sequence needs padding.

Documents are first sorted by telling words, so that related ones meet in one
shard wherever they lie in the table. A weighted MinHash picks the words: the
more two documents have in common, the likelier they get the same. A shard is
a run of that order, bounded in tokens. Many documents with the same words are
spread over several shards, and a task that is run again makes the same
sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.encoding import WordEncoder, default_tokenizer, encode_column
from strata.llm.text import NOT_WORD, hashed_words, mix

WINDOW = 2048
SHARD_TOKENS = 1 << 19
SLOTS = 1 << 18
RAREST = 20_000
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


class LexicalIndex:
    """BM25 inverted index over the distinct token ids of some documents."""

    def __init__(self, docs: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        n = len(docs)
        lengths = np.array([len(d) for d in docs], np.float64)
        terms, counts = zip(*(np.unique(d, return_counts=True) for d in docs))
        owner = np.repeat(np.arange(n), [len(t) for t in terms])
        term, tf = np.concatenate(terms), np.concatenate(counts).astype(np.float64)
        order = np.argsort(term, kind="stable")
        self.vocabulary, self.first, df = np.unique(term[order], return_index=True, return_counts=True)
        # A term held by half of the documents or more tells nothing apart: its weight is zero, not negative.
        idf = np.maximum(0.0, np.log((n - df + 0.5) / (df + 0.5)))
        norm = k1 * (1 - b + b * lengths / max(lengths.mean(), 1.0))
        self.docs = owner[order]
        self.weights = np.repeat(idf, df) * (tf * (k1 + 1) / (tf + norm[owner]))[order]
        self.df = np.where(idf > 0, df, 0)
        self.terms, self.size = terms, n

    def scores(self, doc: int) -> np.ndarray:
        """The BM25 score of every document for the distinct terms of ``doc``."""
        at = np.searchsorted(self.vocabulary, self.terms[doc])
        sizes = self.df[at]
        ends = np.cumsum(sizes)
        postings = np.repeat(self.first[at] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return np.bincount(self.docs[postings], self.weights[postings], self.size)


def pack_shard(docs: list[np.ndarray], window: int = WINDOW) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of one shard, each a list of (document, start, length).

    Every token lies in exactly one piece. Equal scores go to the document
    that comes first, so repeated documents need no special case.
    """
    if not docs:
        return
    index = LexicalIndex(docs)
    lengths = np.array([len(d) for d in docs])
    used = lengths == 0
    seeds = iter(np.argsort(-lengths, kind="stable").tolist())
    rest, pieces, room = None, [], window

    def take(doc: int, start: int):
        nonlocal room, rest
        size = min(room, int(lengths[doc]) - start)
        pieces.append((doc, start, size))
        room -= size
        rest = (doc, start + size) if start + size < lengths[doc] else None

    while True:
        if rest is not None:
            seed = rest[0]
            take(*rest)
        else:
            seed = next((d for d in seeds if not used[d]), None)
            if seed is None:
                break
            used[seed] = True
            take(seed, 0)
        if room:
            score = np.where(used, -1.0, index.scores(seed))
            ranked = np.argsort(-score, kind="stable") if room > 64 else [int(score.argmax())]
            for doc in ranked:
                if score[doc] < 0 or not room:
                    break
                used[doc] = True
                take(int(doc), 0)
        if not room:
            yield pieces
            pieces, room = [], window
    yield from _powers_of_two(pieces)


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Cut an open window into sequences whose lengths are the powers of two of its size."""
    left = sum(size for _, _, size in pieces)
    queue = list(reversed(pieces))
    while left:
        room = 1 << (left.bit_length() - 1)
        left, out = left - room, []
        while room:
            doc, start, size = queue.pop()
            taken = min(size, room)
            out.append((doc, start, taken))
            room -= taken
            if taken < size:
                queue.append((doc, start + taken, size - taken))
        yield out


def _rows(keys: list, docs: list[np.ndarray], first: int, window: int, with_ids: bool) -> tuple[pa.RecordBatch, int]:
    out = [[] for _ in range(8)]
    for number, pieces in enumerate(pack_shard(docs, window), first):
        offset = 0
        for doc, start, size in pieces:
            raw = docs[doc][start:start + size].astype("<u4").tobytes()
            for column, value in zip(out, (keys[doc], start, size, zlib.crc32(raw), len(docs[doc]), number, offset,
                                           raw if with_ids else None)):
                column.append(value)
            offset += size
        first = number + 1
    types = [pa.int64()] * 7 + [pa.binary()]
    names = [c.split()[0] for c in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names), first


def _word_weights(docs: DataFrame) -> np.ndarray:
    """How telling the words of each slot of hashes are, counted over all documents.

    Words that one document has, or fewer than one in RAREST, or more than a
    tenth of them, weigh nothing: they bring together too few documents or too
    many.
    """

    def count(batches):
        found = np.zeros(SLOTS + 1, np.int64)  # the last slot counts documents
        for batch in batches:
            found[SLOTS] += batch.num_rows
            for block in hashed_words(batch.column(0), NOT_WORD):
                for _, row in block.rows():
                    found[(row % np.uint64(SLOTS)).astype(np.int64)] += 1  # once for a repeated word
        slots = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(found[slots])], ["slot", "n"])

    rows = (docs.select("text").mapInArrow(count, "slot long, n long")
            .groupBy("slot").agg(F.sum("n").alias("n")).toPandas())  # at most SLOTS + 1 rows
    found = np.zeros(SLOTS + 1)
    found[rows["slot"].to_numpy(np.int64)] = rows["n"].to_numpy()
    found, n = found[:SLOTS], found[SLOTS]
    telling = (found > max(1, n / RAREST)) & (found <= n / 10)
    return np.where(telling, np.log(max(n, 1) / np.maximum(found, 1)), 0).astype(np.float32)


def by_content(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) in partitions sorted by two telling words of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(_word_weights(docs))  # SLOTS numbers

    def choose(batches):
        weights = shared.value
        for batch in batches:
            chosen = np.zeros((2, batch.num_rows), np.int64)
            for block in hashed_words(batch.column(1), NOT_WORD):
                weight = weights[(block.hashes % np.uint64(SLOTS)).astype(np.int64)]
                telling = np.flatnonzero(weight)
                if not len(telling):
                    continue
                owner = np.searchsorted(block.bounds, telling, "right") - 1
                order = np.lexsort([block.hashes[telling], owner])
                words, owner, weight = block.hashes[telling[order]], owner[order], weight[telling[order]]
                new = np.r_[True, (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])]
                times = np.diff(np.append(np.flatnonzero(new), len(new)))
                # Squared as in the product of two BM25 vectors, where a repeated word gains less each time.
                words, owner, weight = words[new], owner[new], (weight[new] * times / (times + 1.2)) ** 2
                first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
                for column in chosen:
                    words = mix(words)
                    # The least of exponential draws: each word wins in proportion to its weight.
                    draw = -np.log((words.astype(np.float64) + 1) / 2.0 ** 64) / weight
                    least = draw == np.repeat(np.minimum.reduceat(draw, first), np.diff(np.append(first, len(draw))))
                    column[block.first_row + owner[least]] = words[least].view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, chosen)], ["doc_id", "text", "word", "other"])

    order = "word", "other", F.xxhash64("doc_id", "text")
    return (docs.mapInArrow(choose, "doc_id long, text string, word long, other long")
            .hint("rebalance", "word").sortWithinPartitions(*order).select("doc_id", "text"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1, window: int = WINDOW,
                   shard_tokens: int = SHARD_TOKENS, with_ids: bool = True) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of ``window`` tokens; one row per piece.

    A document is its token ids and ``end_id``; null or empty text is that id
    alone. ``start`` counts the document's ids before the piece, ``offset``
    the sequence's. ``ids`` holds the piece's ids as little-endian unsigned
    32-bit integers, or null without ``with_ids``. A repeated or null doc_id
    is packed row by row like any other; other columns are ignored; an empty
    table gives no rows. A text longer than a shard is a shard of its own.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(tokenizer or default_tokenizer()))

    def pack(batches):
        # The task's partition and a counter name a sequence, so that retries give equal names.
        number = TaskContext.get().partitionId() << 40
        keys, ids, size = [], [], 0
        for batch in batches:
            for key, doc in zip(batch.column(0).to_pylist(), encode_column(batch.column(1), encoder.value, end_id)):
                keys.append(key)
                ids.append(doc)
                size += len(doc)
                if size >= shard_tokens:
                    rows, number = _rows(keys, ids, number, window, with_ids)
                    yield rows
                    keys, ids, size = [], [], 0
        if ids:
            yield _rows(keys, ids, number, window, with_ids)[0]

    return by_content(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into 2048-token sequences, with a checksum per piece instead of its ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(docs, with_ids=False).drop("ids")
