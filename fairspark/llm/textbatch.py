"""Vectorised access to the words of a batch of texts.

A batch is held as one UTF-8 byte array. Word characters and separators are told apart by
byte tables, so a word is a byte range, and words and word n-grams get 64-bit hashes from
prefix sums without a Python loop. Memory is proportional to the batch, which
`text_slices` bounds by bytes, and to the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one vectorised step holds at most, unless a single text is longer.
SLICE_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: [^\x20\x09-\x0D]+ as a table of word bytes.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False

#: [^\x00-\x2F\x3A-\x60\x7B-\x7F]+ after lower-casing A-Z, as a table of word bytes.
ALPHANUMERIC = np.zeros(256, dtype=bool)
for _low, _high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    ALPHANUMERIC[_low:_high] = True

_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * 2 + 1


@lru_cache(maxsize=64)
def _powers(base: int, bits: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, 2**bits of them."""
    out = np.ones(1, dtype=np.uint64)
    step = base
    for _ in range(bits):
        out = np.concatenate([out, out * np.uint64(step)])
        step = step * step % (1 << 64)
    return out


def byte_values(data: np.ndarray) -> np.ndarray:
    """A random 64-bit value for each byte, to be hashed in ranges."""
    return _VALUES[data]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective finaliser that spreads every input bit over the 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHasher:
    """64-bit hashes of values[start:end] for any ranges; equal content, equal hash."""

    def __init__(self, values: np.ndarray):
        self.bits = max(16, len(values).bit_length())
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _powers(_BASE, self.bits)[: len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = _powers(_BASE_INVERSE, self.bits)
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts])


class TextBatch:
    """Texts as one byte array; text i is data[offsets[i]:offsets[i + 1]]."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        size = int(at[-1] - at[0])
        whole = np.frombuffer(data, dtype=np.uint8) if size else np.zeros(0, dtype=np.uint8)
        self.data = whole[at[0] : at[0] + size]
        self.offsets = at - at[0]

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> TextBatch:
        """A batch from bytes and offsets."""
        batch = cls.__new__(cls)
        batch.data, batch.offsets = data, offsets
        return batch

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def find_words(self, table: np.ndarray) -> None:
        """Sets word byte ranges (word_start, word_end) and first_word of each text."""
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = table[self.data]
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        # a word never runs over the border of two texts
        borders = self.offsets[1:-1]
        borders = borders[(borders > 0) & (borders < len(self.data))]
        begins[borders] = inside[1:-1][borders]
        ends[borders - 1] = inside[1:-1][borders - 1]
        self.word_start = np.flatnonzero(begins)
        self.word_end = np.flatnonzero(ends) + 1
        self.first_word = np.searchsorted(self.word_start, self.offsets)

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        values = _VALUES[_LOWER] if lower else _VALUES
        return RangeHasher(values[self.data])(self.word_start, self.word_end)

    def words_left(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        last = np.repeat(self.first_word[1:], np.diff(self.first_word))
        return last - np.arange(len(self.word_start))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Number of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def text_of_word(self, words: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_word, words, side="right") - 1


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts a record batch into runs of rows of about SLICE_BYTES of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        if high > low:
            yield batch.slice(low, high - low)


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal neighbours, and the length of the whole at the end."""
    if not len(keys):
        return np.zeros(1, dtype=np.int64)
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
