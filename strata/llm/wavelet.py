"""Token ids of a corpus in wavelet matrices: compressed files that answer queries in place.

A wavelet matrix (Claude, Navarro and Ordonez, "The wavelet matrix", 2015)
keeps one bit-plane per bit of the ids, from the highest. Each plane first
lists the ids whose bit is 0, then those with 1, in a stable order. With
counts of the ones before each position (rank), it returns the token at a
position, the number of occurrences of a token before it, and the position of
its k-th occurrence (select) without decoding the rest.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.encoding import WordEncoder, default_tokenizer, encode_column
from strata.session import run_folder

MAGIC = b"WVM1"
SHARD_TOKENS = 1 << 20
SHARD_SCHEMA = "part long, first_token long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, matrix binary"


class WaveletMatrix:
    """Access, rank and select on a sequence of unsigned 32-bit ids.

    File format: ``WVM1``, the number of ids (8 bytes) and of planes (4), then
    for each plane, from the highest bit, its compressed size (8 bytes) and its
    bits, first bit highest, as one Zstandard frame. Numbers are little-endian.
    """

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self.planes = size, planes
        # Ones before each byte; a byte's own bits are counted when asked for.
        self.ranks = [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)]) for p in planes]
        self.zeros = [size - int(r[-1]) for r in self.ranks]

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        ids, planes = np.asarray(ids, np.uint32), []
        for shift in reversed(range(int(ids.max()).bit_length() if len(ids) else 0)):
            ones = (ids >> np.uint32(shift)) & np.uint32(1) == 1
            planes.append(np.packbits(ones))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        frames = [zstandard.compress(p.tobytes(), 1) for p in self.planes]
        return MAGIC + struct.pack("<QI", self.size, len(frames)) + b"".join(
            struct.pack("<Q", len(f)) + f for f in frames)

    @classmethod
    def from_bytes(cls, raw: bytes) -> "WaveletMatrix":
        if raw[:4] != MAGIC:
            raise ValueError("these bytes are no wavelet matrix")
        (size, count), at, planes = struct.unpack_from("<QI", raw, 4), 16, []
        for _ in range(count):
            (n,) = struct.unpack_from("<Q", raw, at)
            planes.append(np.frombuffer(zstandard.decompress(raw[at + 8:at + 8 + n]), np.uint8))
            at += 8 + n
        return cls(size, planes)

    def _ones_before(self, level: int, at: np.ndarray) -> np.ndarray:
        plane, byte = self.planes[level], at >> 3
        part = np.append(plane, np.uint8(0))[byte] >> (8 - (at & 7)).astype(np.uint16)
        return self.ranks[level][byte] + np.bitwise_count(part)

    def access(self, positions) -> np.ndarray:
        """The ids at ``positions``."""
        at = np.asarray(positions, np.int64)
        out = np.zeros(at.shape, np.uint32)
        for level, plane in enumerate(self.planes):
            bit = (plane[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1
            ones = self._ones_before(level, at)
            at = np.where(bit, self.zeros[level] + ones, at - ones)
            out = (out << np.uint32(1)) | bit
        return out

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        low, high = 0, end
        for level in range(len(self.planes)):
            a, b = self._ones_before(level, np.array([low, high])).tolist()
            if token >> (len(self.planes) - 1 - level) & 1:
                low, high = self.zeros[level] + a, self.zeros[level] + b
            else:
                low, high = low - a, high - b
        return low, high

    def rank(self, token: int, end: int) -> int:
        """How often ``token`` occurs before position ``end``."""
        low, high = self._range(token, end)
        return high - low

    def count(self, token: int) -> int:
        return self.rank(token, self.size)

    def select(self, token: int, k: int) -> int:
        """The position of the k-th occurrence of ``token``, counted from 0; -1 if there are fewer."""
        low, high = self._range(token, self.size)
        if not 0 <= k < high - low:
            return -1
        at = low + k
        for level in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - level) & 1
            nth = at - self.zeros[level] if one else at
            # The first position with more than nth such bits up to and including it.
            lo, hi = 0, self.size - 1
            while lo < hi:
                mid = (lo + hi) // 2
                ones = int(self._ones_before(level, np.array([mid + 1]))[0])
                if (ones if one else mid + 1 - ones) > nth:
                    hi = mid
                else:
                    lo = mid + 1
            at = lo
        return at

    def decode(self) -> np.ndarray:
        """All ids in order, plane by plane from the lowest."""
        ids = np.zeros(self.size, np.uint32)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.size).view(bool)
            out = np.empty_like(ids)
            out[~ones] = ids[:self.zeros[level]]
            out[ones] = ids[self.zeros[level]:] | np.uint32(1 << (len(self.planes) - 1 - level))
            ids = out
        return ids


def write_token_shards(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2,
                       shard_tokens: int = SHARD_TOKENS) -> str:
    """Encode ``docs`` (doc_id, text) and write their ids as wavelet matrices in ascending doc_id order.

    The table at ``path`` has a row per shard: its range partition and the
    partition's ids before it, its documents and their sizes, and the matrix.
    A shard closes at the end of the document that fills it. Null text counts
    as empty; ``end_id`` closes every document. Rows that share a doc_id are
    ordered by text; a null doc_id comes first. Other columns are ignored.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(tokenizer or default_tokenizer()))

    def shards(batches):
        part, before = TaskContext.get().partitionId(), 0
        keys, ids, size = [], [], 0

        def close():
            row = {"part": part, "first_token": before, "n_tokens": size, "doc_ids": keys,
                   "doc_tokens": [len(x) for x in ids], "matrix": WaveletMatrix.build(np.concatenate(ids)).to_bytes()}
            schema = pa.schema([("part", pa.int64()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
                                ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                                ("matrix", pa.binary())])
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for key, doc in zip(batch.column(0).to_pylist(), encode_column(batch.column(1), encoder.value, end_id)):
                keys.append(key)
                ids.append(doc)
                size += len(doc)
                if size >= shard_tokens:
                    yield close()
                    before += size
                    keys, ids, size = [], [], 0
        if ids:
            yield close()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "none").parquet(path))
    return path


def shard_starts(shards: DataFrame) -> DataFrame:
    """``shards`` with ``start``: the ids of all shards before each one.

    Only the sums of the range partitions meet in one task.
    """
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return shards.join(before, "part").withColumn("start", F.col("before") + F.col("first_token"))


def read_documents(shards: DataFrame) -> DataFrame:
    """Per document of the written shards: where its ids start in the corpus, their number and their crc32."""

    def read(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                start, keys, sizes, raw = (batch.column(c)[i].as_py() for c in range(4))
                ids = WaveletMatrix.from_bytes(raw).decode().astype("<u4")
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(start + ends - sizes), pa.array(sizes, pa.int64()),
                     pa.array([zlib.crc32(ids[e - n:e].tobytes()) for e, n in zip(ends, sizes)], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return shard_starts(shards).select("start", "doc_ids", "doc_tokens", "matrix").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of every document as wavelet matrices and describe the documents as read back."""
    path = write_token_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "token-shards"))
    return read_documents(spark.read.parquet(path))
