"""Token ids of texts by a public tokenizer file, encoded once per distinct word.

The tokenizer's pre-tokenisation never joins text across white space, so a
text's ids are those of its words in order. An encoder keeps the ids of the
words it has met and calls the tokenizers library for new ones only. Send it to
the tasks as a broadcast variable: each Python worker then has one, and drops
it with its words when it turns to work that doesn't use it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from strata.llm.text import BLOCK_BYTES, LOWER, SPACE, text_bytes

CACHE_WORDS = 800_000
SLOT_BITS = 20
_LETTERS = np.zeros(256, bool)
_LETTERS[97:123] = True
# ASCII marks without the apostrophe, which starts contractions, and without < and >, which special tokens hold.
_MARKS = np.zeros(256, bool)
_MARKS[list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{|}~")] = True
_PLAIN = re.compile(rb"[a-z]+").fullmatch
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # masks for the first n of eight bytes


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes whole texts with ``add_special_tokens=False``."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.path = path
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self._forget()

    def __reduce__(self):
        return WordEncoder, (self.path,)

    def _forget(self) -> None:
        self.index: dict[bytes, int] = {}
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)
        # One word per slot: its first eight bytes, the next seven with its length, and its number in the index.
        self.heads, self.tails = np.zeros((2, 1 << SLOT_BITS), np.uint64)
        self.numbers = np.zeros(1 << SLOT_BITS, np.int32)

    def _learn(self, words: set[bytes]) -> None:
        """Add words to the cache; a run of a-z passes the earlier steps unchanged and goes straight to the model."""
        plain = [w for w in words if _PLAIN(w)]
        other = [w for w in words if not _PLAIN(w)]
        ids = [[t.id for t in self.model.tokenize(w.decode())] for w in plain]
        ids += [e.ids for e in self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in other],
                                                                add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.index.update(zip(plain + other, range(len(self.index), len(self.index) + len(ids))))
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))])

    def _find(self, text: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The number of each word of ``text``; new words are learned.

        Nearly all words have at most 15 bytes and a slot, where numpy finds
        them all at once. The others are looked up in the index one by one.
        """
        sizes = stops - starts
        padded = np.concatenate([text, np.zeros(16, np.uint8)])
        eight = np.ndarray(len(text) + 9, "<u8", padded, strides=(1,))  # the eight bytes from each position on
        heads = eight[starts] & _FIRST_BYTES[np.minimum(sizes, 8)]
        tails = eight[starts + 8] & _FIRST_BYTES[np.clip(sizes - 8, 0, 7)]
        tails |= np.minimum(sizes, 16).astype(np.uint64) << np.uint64(56)
        slots = heads * np.uint64(0x9E3779B97F4A7C15) + tails * np.uint64(0xBF58476D1CE4E5B9)
        slots = (slots >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        found = self.numbers[slots].astype(np.int64)
        missed = np.flatnonzero((self.heads[slots] != heads) | (self.tails[slots] != tails))
        if len(missed):
            raw = text.tobytes()
            words = [raw[low:high] for low, high in zip(starts[missed].tolist(), stops[missed].tolist())]
            new = {word for word in words if word not in self.index}
            if new:
                self._learn(new)
            found[missed] = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
            free = missed[(self.tails[slots[missed]] == 0) & (sizes[missed] < 16)]
            taken, first = np.unique(slots[free], return_index=True)
            free = free[first]
            self.heads[taken], self.tails[taken], self.numbers[taken] = heads[free], tails[free], found[free]
        return found

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids (uint32) of consecutive UTF-8 texts, and where each text's ids start and end."""
        text = LOWER[data]
        # A mark after an ASCII letter starts a token run of its own, so it can be a word of its own.
        cuts = np.flatnonzero(_LETTERS[text[:-1]] & _MARKS[text[1:]]) + 1
        # Combining marks (lead bytes 0xCC, 0xCD) may compose with a letter of one case only, and special
        # tokens ("<|...|>") are matched in their own case: such texts stay as they are.
        odd = np.flatnonzero((data == 0xCC) | (data == 0xCD) | ((data == 60) & (np.append(data[1:], 0) == 124)))
        for row in np.unique(np.searchsorted(offsets, odd, "right") - 1).tolist():
            low, high = offsets[row], offsets[row + 1]
            text[low:high] = data[low:high]
            cuts = cuts[(cuts <= low) | (cuts >= high)]
        cuts = np.sort(np.concatenate([cuts, offsets[1:-1]]))
        text = np.insert(text, cuts, 32)
        gap = SPACE[text]
        edges = np.flatnonzero(np.diff(gap, prepend=True, append=True))
        starts, stops = edges[::2], edges[1::2]
        bounds = np.searchsorted(starts, offsets + np.searchsorted(cuts, offsets))
        if len(self.index) > CACHE_WORDS:
            self._forget()
        at = self._find(text, starts, stops)
        sizes = self.sizes[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.flat[np.repeat(self.starts[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[bounds]


def encode_column(column: pa.Array, encoder: WordEncoder, end_id: int) -> Iterator[np.ndarray]:
    """Ids of each row's text with ``end_id`` appended, row by row; null text counts as empty."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        ids, bounds = encoder.encode(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield np.append(ids[low:high], np.uint32(end_id))
        row = end
