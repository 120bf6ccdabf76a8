"""Words and lines of Arrow text columns as numpy arrays, without a Python object for each.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Texts are UTF-8, so this also holds for characters outside ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked through in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Two ways to turn bytes into numbers, for independent hashes.
_LETTERS = {1: np.arange(1, 257, dtype=np.uint64), 2: np.arange(1, 257, dtype=np.uint64) ** 5 + np.uint64(977)}
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, _INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit values over all 64 bits; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Bytes:
    """A slice of rows as one run of bytes. data: the rows' bytes, offsets: where each row begins,
    and at the end where the last one ends. lower: A-Z count as a-z. Nulls count as empty."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        self.raw = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        self.data = _LOWER[self.raw] if lower else self.raw
        self._sums: dict[int, np.ndarray] = {}

    def hashes(self, start: np.ndarray, end: np.ndarray, kind: int = 1) -> np.ndarray:
        """A 64-bit hash of each span of bytes; kinds 1 and 2 are independent."""
        if kind not in self._sums:
            sums = self._sums[kind] = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_LETTERS[kind][self.data] * _power(_BASE, len(self.data)), out=sums[1:])
        sums = self._sums[kind]
        return mix((sums[end] - sums[start]) * _power(_INVERSE, len(sums))[start])


class Words(Bytes):
    """The words of a slice of rows.

    hash: a 64-bit hash of each word; first: for each row the number of its first word, and at the
    end the number of all words; start, end: where each word lies in data.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, hashed: bool = True):
        super().__init__(texts, lower)
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~_SPACE[self.data]
        opens = np.zeros(len(self.data) + 1, bool)  # a row's end also ends its last word
        opens[self.offsets] = True
        self.start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | opens[:-1]))
        self.first = np.searchsorted(self.start, self.offsets)
        if hashed:
            self.end = np.flatnonzero(inside[1:-1] & (~inside[2:] | opens[1:])) + 1
            self.hash = self.hashes(self.start, self.end)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


class Lines(Bytes):
    """The lines of a slice of rows, split at line feeds; an empty row has one empty line.

    start, end: where each line lies in raw; first: as for Words; key_start, key_end: the line
    without white space at its ends.
    """

    def __init__(self, texts: pa.Array):
        super().__init__(texts, lower=True)
        breaks = np.flatnonzero(self.raw == 10)
        rows = np.arange(len(self.offsets) - 1)
        before = np.searchsorted(breaks, self.offsets)
        self.first = before + np.arange(len(self.offsets))
        row = np.repeat(rows, np.diff(before))
        self.start = np.zeros(len(breaks) + len(rows), np.int64)
        self.end = self.start.copy()
        self.start[self.first[:-1]] = self.offsets[:-1]
        self.start[np.arange(len(breaks)) + row + 1] = breaks + 1
        self.end[self.first[1:] - 1] = self.offsets[1:]
        self.end[np.arange(len(breaks)) + row] = breaks
        filled = np.append(np.flatnonzero(~_SPACE[self.raw]), len(self.raw))
        self.key_start = np.minimum(filled[np.searchsorted(filled[:-1], self.start)], self.end)
        last = np.searchsorted(filled[:-1], self.end) - 1
        self.key_end = np.maximum(np.where(last >= 0, filled[last] + 1, 0), self.key_start)

    def key_chars(self) -> np.ndarray:
        """Code points of each key."""
        chars = np.append(0, np.cumsum((self.raw & 0xC0) != 0x80))
        return chars[self.key_end] - chars[self.key_start]


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each n consecutive words, whatever rows they lie in."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    last = len(hashes) - n + 1
    total = hashes[:last].copy()
    for i in range(1, n):
        total = mix(total) + hashes[i : i + last]
    return mix(total)


def spans(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the words from each start to before each end."""
    sums = np.append(np.uint64(0), np.cumsum(hashes * _power(_BASE, len(hashes))))
    return mix((sums[end] - sums[start]) * _power(_INVERSE, len(sums))[start])


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into consecutive rows of about `size` bytes of text; a longer text stands alone."""
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(sizes) // size
    bounds = np.flatnonzero(np.diff(groups, prepend=-1, append=-1))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        yield batch.slice(a, b - a)
