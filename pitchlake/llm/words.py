"""Word splitting and hashing over whole Arrow columns of text.

The texts of a batch are handled as one array of UTF-8 bytes, so splitting and
hashing cost a few array passes instead of a Python step for each word.
Separators are ASCII bytes, which never occur inside a longer UTF-8 character.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20
STEP = np.uint64(0x9E3779B97F4A7C15 | 5)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the bytes in the given closed ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Everything but the space and the control characters from tab to return.
SPACED = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: ASCII digits, ASCII letters and everything beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that similar inputs look unrelated."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * STEP)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


class Powers:
    """Powers of an odd number and of its inverse, modulo 2^64, as far as needed."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK + 4096)
            self.up, self.down = (np.cumprod(np.where(np.arange(size) > 0, np.uint64(b), np.uint64(1)))
                                  for b in (self.base, self.inverse))
        return self.up, self.down


POWERS = Powers(0x5851F42D4C957F2D)


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of values[start:end] for many ranges, from one running sum."""
    up, down = POWERS.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64) * STEP)


@dataclass
class Words:
    """The words of a column of texts, in order.

    data: all bytes; starts, ends: each word's bytes; bounds: for each text, the
    index of its first word (one more at the end); offsets: each text's bytes.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; fold_case takes A-Z as a-z."""
        values = FOLDED_VALUES if fold_case else BYTE_VALUES
        out = np.empty(len(self), np.uint64)
        i = 0
        while i < len(self):
            j = max(i + 1, int(np.searchsorted(self.ends, self.starts[i] + CHUNK, "right")))
            low = self.starts[i]
            out[i:j] = rolling(values[self.data[low:self.ends[j - 1]]], self.starts[i:j] - low, self.ends[i:j] - low)
            i = j
        return out

    def grams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every n consecutive words of one text, and where each starts."""
        starts = np.flatnonzero(np.arange(len(self)) + n <= np.repeat(self.bounds[1:], self.counts))
        return rolling(hashes, starts, starts + n), starts


def flat(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts (null counts as empty), and where each text starts and ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.cast(pa.large_string()).combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes, cut where a text ends."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    after = np.concatenate([inside[1:], [False]])
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def split_words(texts: pa.Array | pa.ChunkedArray, inside: np.ndarray = SPACED) -> Words:
    """Split each text into runs of the bytes that `inside` marks."""
    data, offsets = flat(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, offsets, none, none, np.zeros(len(offsets), np.int64))
    starts, ends = runs(inside[data], offsets)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of values[bounds[i]:bounds[i + 1]] for each i; empty ranges give zero."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def slices(texts: pa.Array, size: int = 4 * CHUNK):
    """Consecutive slices of a column holding about `size` bytes each, at least one row."""
    _, offsets = flat(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield texts.slice(i, j - i)
        i = j
