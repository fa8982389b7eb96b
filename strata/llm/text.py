"""Word and n-gram hashing of whole Arrow text columns with numpy.

Words are runs of bytes other than space and the ASCII controls 0x09-0x0D,
with A-Z lower-cased. A word, or a sequence of words, stands for its 64-bit
hash; two different ones share a hash with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 21

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_WORD = SPACE.copy()  # ASCII controls and marks as well
NOT_WORD[[i for i in range(128) if not chr(i).isalnum()]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_U = np.uint64
_random = np.random.default_rng(20240229)
_LETTER = _random.integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]
_BASE = 0x9E3779B97F4A7C15
_GRAM = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | _U(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def fold(doc_id: Column, folds: int = 5) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % F.lit(folds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its row offsets; null counts as empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32, len(column) + 1,
                            column.offset * (8 if wide else 4)).astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Hashed words of some consecutive rows: row i has words bounds[i] to bounds[i + 1]."""

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray

    def rows(self) -> Iterator[tuple[int, np.ndarray]]:
        for i in range(len(self.bounds) - 1):
            yield self.first_row + i, self.hashes[self.bounds[i]:self.bounds[i + 1]]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def _hash_segment(data: np.ndarray, row_starts: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the words of one stretch of bytes."""
    space = gaps[data]
    after_gap = np.empty(len(data), bool)
    after_gap[0] = True
    after_gap[1:] = space[:-1]
    after_gap[row_starts] = True
    starts = np.flatnonzero(after_gap & ~space)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    up, down = _power_tables(len(data))
    sums = np.add.reduceat((_LETTER * ~gaps)[data] * up[:len(data)], starts)
    return starts, mix(sums * down[starts])


def _segment_end(data: np.ndarray, low: int, gaps_at: np.ndarray) -> int:
    """End of a stretch of about BLOCK_BYTES that cuts no word."""
    at = low + BLOCK_BYTES
    while at < len(data):
        gaps = np.flatnonzero(gaps_at[data[at:at + 4096]])
        if len(gaps):
            return at + int(gaps[0])
        at += 4096
    return len(data)


def hashed_words(column: pa.Array, gaps: np.ndarray = SPACE) -> Iterator[Words]:
    """Words of every row, split at the bytes marked in ``gaps``; some rows at a time so that memory stays bounded by the longest text."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        block, at = data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        starts, hashes, low = [], [], 0
        while low < len(block):
            high = _segment_end(block, low, gaps)
            inside = at[(at >= low) & (at < high)] - low
            s, h = _hash_segment(block[low:high], inside, gaps)
            starts.append(s + low)
            hashes.append(h)
            low = high
        starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        yield Words(row, np.concatenate(hashes) if hashes else np.zeros(0, np.uint64),
                    np.searchsorted(starts, at))
        row = end


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n-word sequences of one text; a shorter text that has words is one sequence."""
    size = min(n, len(words))
    if not size:
        return words[:0]
    out = words[:len(words) - size + 1] * _GRAM[0]
    for i in range(1, size):
        out = out + words[i:len(words) - size + 1 + i] * _GRAM[i]
    return mix(out + _U(size))


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Distinct n-word sequences of one text, in ascending order of hash."""
    grams = np.sort(ngrams(words, n))
    return grams[np.r_[True, grams[1:] != grams[:-1]]] if len(grams) else grams
