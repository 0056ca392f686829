"""A compressed full-text index over sequences of word numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

# Suffixes are put in order by so many words; patterns may be as long.
DEPTH = 16


class FmIndex:
    """Burrows-Wheeler transform of a text in a wavelet matrix: one bit per level and word.

    text holds numbers from 0. rows[i] is the position of the i-th suffix.
    """

    def __init__(self, text: np.ndarray):
        order = text.astype(np.int64)
        step = 1
        while step < DEPTH:
            after = np.concatenate([order[step:] + 1, np.zeros(min(step, len(order)), np.int64)])[:len(order)]
            order = np.unique(order * (len(text) + int(order.max()) + 2) + after, return_inverse=True)[1]
            step *= 2
        self.rows = np.argsort(order, kind="stable")
        column = text[self.rows - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (column >> bit & 1).astype(bool)
            packed = np.zeros(len(ones) // 64 * 8 + 8, np.uint8)
            packed[:(len(ones) + 7) // 8] = np.packbits(ones, bitorder="little")
            words = packed.view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
            self.levels.append((bit, words, before, len(ones) - int(ones.sum())))
            column = np.concatenate([column[~ones], column[ones]])

    def _rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end in the transformed text."""
        starts = np.zeros_like(ends)
        for bit, words, before, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            moved = []
            for at in (starts, ends):
                block = at >> 6
                low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
                ones = before[block] + np.bitwise_count(words[block] & low)
                moved.append(np.where(one, zeros + ones, at - ones))
            starts, ends = moved
        return ends - starts

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows [low, high) of patterns, after a symbol is put in front of each."""
        start = self.smaller[symbols]
        return start + self._rank(symbols, low), start + self._rank(symbols, high)

    def repeats(self, text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the patterns of length words that end in text at ends, those with several occurrences in the index.

        Returns which of ends they are, and their rows [low, high).
        """
        which = np.arange(len(ends))
        low, high = self.smaller[text[ends]], self.smaller[text[ends] + 1]
        for back in range(1, length):
            several = high - low > 1
            which, low, high = which[several], low[several], high[several]
            low, high = self.extend(text[ends[which] - back], low, high)
        several = high - low > 1
        return which[several], low[several], high[several]
