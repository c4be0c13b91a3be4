"""A compressed full-text index (FM-index) over word sequences, searched for many at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Ranks of symbols in a sequence, from one packed bit row per binary digit of a symbol."""

    def __init__(self, symbols: np.ndarray, digits: int):
        self.rows = []
        for digit in reversed(range(digits)):
            bits = (symbols >> digit) & 1
            packed = np.packbits(np.pad(bits.astype(np.uint8), (0, -len(bits) % 64 + 64)), bitorder="little").view(np.uint64)
            before = np.zeros(len(packed) + 1, np.int64)
            np.cumsum(np.bitwise_count(packed), out=before[1:])
            zeros = len(bits) - int(before[-1])
            self.rows.append((digit, packed, before, zeros))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def place(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where position ``at`` lands in the row below the last digit of each symbol."""
        for digit, packed, before, zeros in self.rows:
            block, rest = at >> 6, (at & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << rest) - np.uint64(1)))
            at = np.where((symbols >> digit) & 1, zeros + ones, at - ones)
        return at


class WordIndex:
    """Finds for every window of ``length`` words (33 to 64) the smallest owner of an equal window.

    ``words`` holds the sequences one after another, ``starts`` where each begins (and the end), and
    ``owners`` whose each is. Suffixes are sorted by their first ``length`` words only, which is all
    that windows of this length need.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int):
        self.length, self.starts, self.owners = length, starts, owners
        lengths = np.diff(starts)
        _, codes = np.unique(words, return_inverse=True)
        # Symbol 0 ends every sequence, so no match runs into the next one.
        self.places = np.arange(len(words)) + np.repeat(np.arange(len(lengths)), lengths)
        self.codes = np.zeros(len(words) + len(lengths), np.int64)
        self.codes[self.places] = codes + 1
        size = len(self.codes)
        rank, step = self.codes, 1
        while step < 32:
            _, rank = np.unique(self._pair(rank, step), return_inverse=True)
            rank, step = rank + 1, 2 * step
        key = self._pair(rank, length - 32)
        order = np.argsort(key, kind="stable")
        shorter = self._pair(rank, length - 33)[order]
        key = key[order]
        self.wavelet = WaveletMatrix(self.codes[order - 1], int(self.codes.max(initial=0)).bit_length())
        symbols = np.arange(int(self.codes.max(initial=0)) + 1)
        counts = np.bincount(self.codes, minlength=len(symbols))
        # First suffix with each symbol, less where the symbol's own run begins in the last row.
        self.shift = np.cumsum(counts) - counts - self.wavelet.place(symbols, np.zeros(len(symbols), np.int64))
        new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        owner = np.append(np.repeat(owners, lengths + 1), 0)[order]
        self.least = np.repeat(np.minimum.reduceat(owner, new), np.diff(np.r_[new, size]))
        new = np.flatnonzero(np.r_[True, shorter[1:] != shorter[:-1]])
        sizes = np.diff(np.r_[new, size])
        self.first, self.last = np.repeat(new, sizes), np.repeat(new + sizes, sizes)

    def _pair(self, rank: np.ndarray, step: int) -> np.ndarray:
        later = np.zeros_like(rank)
        later[:len(rank) - step] = rank[step:]
        return rank * (len(rank) + 2) + later

    def earlier_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Sequence number and offset of each window that a smaller owner has too.

        All sequences are searched backwards at once, a word per step. ``low`` and ``high`` enclose the
        suffixes that begin with the words read so far; from ``length`` words on, the rightmost word is
        let go before the next is read."""
        ends = self.starts[1:] + np.arange(len(self.owners))
        lengths = np.diff(self.starts)
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.codes))
        found = []
        rows = np.flatnonzero(lengths >= self.length)
        for step in range(1, int(lengths.max(initial=0)) + 1):
            rows = rows[lengths[rows] >= step]
            if not len(rows):
                break
            symbols = self.codes[ends[rows] - step]
            begin = self.shift[symbols] + self.wavelet.place(symbols, low[rows])
            end = self.shift[symbols] + self.wavelet.place(symbols, high[rows])
            if step >= self.length:
                hit = (begin < end) & (self.least[begin] < self.owners[rows])
                found.append((rows[hit], lengths[rows[hit]] - step))
            if step >= self.length:
                begin, end = self.first[begin], self.last[begin]
            low[rows], high[rows] = begin, end
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.concatenate([r for r, _ in found]), np.concatenate([o for _, o in found])
