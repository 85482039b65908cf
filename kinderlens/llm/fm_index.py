"""A compressed full-text index of integer sequences, searched backwards.

The Burrows-Wheeler transform of the sequences is kept as a wavelet tree, one row
of bits per level, so the index takes about as many bits as the symbols need. All
searches advance together, symbol by symbol, on whole arrays.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of their first ``depth`` symbols or more, by doubling the sorted length."""
    n, length = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        behind = np.zeros(n, dtype=np.int64)
        behind[: max(n - length, 0)] = rank[length:] + 1
        key = rank * (n + 1) + behind
        order = np.argsort(key, kind="stable")
        length *= 2
        if length >= depth:
            return order
        new = np.concatenate([[False], key[order][1:] != key[order][:-1]])
        rank[order] = np.cumsum(new)


class Bits:
    """A row of bits that counts the ones before a position."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.uint32)]).astype(np.uint32)
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low).astype(np.int64)


class FmIndex:
    """An index of ``symbols`` (0 ends each sequence) for patterns of up to ``depth`` symbols."""

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self.order = suffix_order(symbols, depth + 1)
        self.first = np.searchsorted(np.sort(symbols), np.arange(int(symbols.max()) + 2))
        current = symbols[self.order - 1]
        self.levels = []
        for level in reversed(range(max(1, int(symbols.max()).bit_length()))):
            bits = (current >> level & 1).astype(bool)
            self.levels.append((level, Bits(bits)))
            current = np.concatenate([current[~bits], current[bits]])

    def _earlier(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each symbol occurs before the positions ``low`` and ``high`` of the transform."""
        start = np.zeros(len(symbol), dtype=np.int64)
        for level, bits in self.levels:
            one = (symbol >> level & 1).astype(bool)
            start, low, high = (np.where(one, bits.zeros + ones, at - ones) for at, ones in ((x, bits.ones(x)) for x in (start, low, high)))
        return low - start, high - start

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``patterns``, the range of ``order`` whose suffixes begin with it, or, once only
        one suffix is left to match, that of the part that was compared."""
        low, high = self.first[patterns[:, -1]], self.first[patterns[:, -1] + 1]
        for at in range(patterns.shape[1] - 2, -1, -1):
            going = np.flatnonzero(high - low > 1)
            symbol = patterns[going, at]
            before, through = self._earlier(symbol, low[going], high[going])
            low[going], high[going] = self.first[symbol] + before, self.first[symbol] + through
        return low, high
