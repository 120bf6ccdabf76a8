"""A full-text index of number sequences that finds where they share windows of one length."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts a symbol's occurrences before any place of a sequence, from packed bits.

    For each bit of the symbols, from the highest, the sequence's bits are kept with a running
    count for every 64 of them, and the sequence is parted into those with a 0 and a 1.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64))
            self.levels.append((bit, packed, before, len(ones) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def place(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the places `at` come to lie when the sequence is parted by their symbol's bits."""
        for bit, packed, before, zeros in self.levels:
            inside = packed[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[at >> 6] + np.bitwise_count(inside)
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at


class FMIndex:
    """Index of sequences, given one after the other with their lengths, for windows of `width`.

    Suffixes are sorted by their first 2 * width symbols or more, which suffices for windows.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, owners: np.ndarray, width: int):
        self.width, self.lengths = width, lengths
        _, coded = np.unique(symbols, return_inverse=True)
        # Every sequence ends with a 0, so that no window reaches into the next.
        self.first = np.cumsum(lengths + 1) - lengths - 1
        text = np.zeros(len(symbols) + len(lengths), np.int64)
        text[np.arange(len(symbols)) + np.repeat(np.arange(len(lengths)), lengths)] = coded + 1
        self.text, n = text, len(text)
        ranks, reach = {1: text}, 1
        while reach < width:
            rank = ranks[reach]
            key = rank * (n + 1) + np.append(rank[reach:], np.zeros(min(reach, n), np.int64))[:n]
            order = np.argsort(key, kind="stable")
            steps = np.append(0, np.diff(key[order]) != 0)
            reach *= 2
            ranks[reach] = np.empty(n, np.int64)
            ranks[reach][order] = np.cumsum(steps) + 1
        order = np.argsort(ranks[reach], kind="stable")
        self.counts = np.searchsorted(text[order], np.arange(text.max(initial=0) + 2))
        self.wavelet = WaveletMatrix(text[order - 1])
        self.zero = self.wavelet.place(np.arange(len(self.counts)), np.zeros(len(self.counts), np.int64))

        def edges(depth: int) -> np.ndarray:
            """Where suffixes start that differ from the one before within `depth` symbols."""
            same, done = np.ones(n - 1, bool), 0
            for step in sorted(ranks, reverse=True):
                if step <= depth - done:
                    rank = np.append(ranks[step], np.zeros(done, np.int64))
                    same &= rank[order[1:] + done] == rank[order[:-1] + done]
                    done += step
            return np.flatnonzero(np.append(True, ~same))

        whole = edges(width)
        self.shorter = np.append(edges(width - 1), n)
        sequence = np.repeat(np.arange(len(lengths)), lengths + 1)
        self.whole, self.lowest = whole, np.minimum.reduceat(owners[sequence[order]], whole)

    def lowest_owners(self) -> np.ndarray:
        """For each place of the text, the smallest owner of a sequence that holds the window
        which starts there, or -1 where a sequence ends too soon.

        All sequences are matched at once from their ends. A match that is as long as a window
        drops its last symbol before it takes in the next one. As each sequence is in the index,
        matches never break off.
        """
        found = np.full(len(self.text), -1, np.int64)
        low, high = np.zeros(len(self.lengths), np.int64), np.full(len(self.lengths), len(self.text))
        for step in range(1, int(self.lengths.max(initial=0)) + 1):
            on = np.flatnonzero(self.lengths >= step)
            at = self.first[on] + self.lengths[on] - step
            symbol = self.text[at]
            low[on], high[on] = (
                self.counts[symbol] + self.wavelet.place(symbol, x[on]) - self.zero[symbol] for x in (low, high)
            )
            if step >= self.width:
                found[at] = self.lowest[np.searchsorted(self.whole, low[on], "right") - 1]
                run = np.searchsorted(self.shorter, low[on], "right")
                low[on], high[on] = self.shorter[run - 1], self.shorter[run]
        return found
