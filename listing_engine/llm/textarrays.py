"""Whole batches of texts as numpy arrays: word positions and rolling hashes.

Tasks that look at every word of a corpus handle one Arrow batch of texts at a
time.  The UTF-8 bytes of the batch form one array, and every step (finding
words, hashing them, hashing windows of them) is a handful of array operations
over it, so the cost per word is tens of nanoseconds.

Hashes are polynomial (Rabin-Karp) over 64-bit wrap-around arithmetic.  The sum
``value[i] * BASE**i`` is accumulated once; the hash of any span is a difference
of two entries times an inverse power, whatever the span's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Bytes of text handled at once; a longer text is still handled whole.
BLOCK_BYTES = (1 << 19) - 1

#: Words are what lies between ASCII white space: [^\x20\x09-\x0D]+
SPACED_WORDS = np.ones(256, bool)
SPACED_WORDS[[0x20, *range(0x09, 0x0E)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least n of each."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base & _MASK, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit hashes (the finaliser of splitmix64)."""
    z = values ^ (values >> np.uint64(30))
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


class RollingHash:
    """Hashes of any spans of one value sequence."""

    def __init__(self, values: np.ndarray):
        self.powers, self.inverses = _powers_to(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of each run of size values, by its start."""
        n = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:n]) * self.inverses[:n]) if n > 0 else np.empty(0, np.uint64)


@dataclass
class TextBlock:
    """Consecutive texts of a batch: their joined bytes and where each one lies."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts; NULL counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield TextBlock(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """The words of a block: byte spans, and the range of words of each text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def left(self) -> np.ndarray:
        """For each word, the number of words from it to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))


def find_words(block: TextBlock, word_bytes: np.ndarray = SPACED_WORDS) -> Words:
    """Maximal runs of word bytes; a word never crosses from one text into the next."""
    inside = word_bytes[block.data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = block.offsets[(block.offsets > 0) & (block.offsets < len(inside))]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, block.offsets))


def word_hashes(block: TextBlock, words: Words, lower: bool = False) -> np.ndarray:
    data = LOWER[block.data] if lower else block.data
    return RollingHash(_BYTE_VALUES[data]).spans(words.starts, words.ends)


def byte_values(data: np.ndarray) -> np.ndarray:
    """The 64-bit value that stands for each byte in rolling hashes."""
    return _BYTE_VALUES[data]
