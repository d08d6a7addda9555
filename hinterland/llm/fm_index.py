"""An FM-index over a sequence of word numbers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by doubling the compared length."""
    rank = np.unique(sequence, return_inverse=True)[1].astype(np.int64)
    size, length = len(rank), 1
    while True:
        key = rank * (size + 1)
        key[:-length] += rank[length:] + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(size, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if rank[order[-1]] == size - 1:
            return order
        length *= 2


class _Bits:
    """A bit vector with constant-time rank."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(counts) - counts

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Set bits before each position."""
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[at >> 6] + np.bitwise_count(self._words[at >> 6] & below)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self._words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


class _WaveletTree:
    """Ranks of symbols by their bits: one bit vector per level, zeros before ones."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self._levels = []
        for bit in range(bits - 1, -1, -1):
            ones = symbols >> bit & 1 == 1
            self._levels.append((bit, _Bits(ones), int(len(symbols) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        start = np.zeros_like(at)
        for bit, ones, zeros in self._levels:
            high = symbol >> bit & 1 == 1
            a, b = ones.rank(start), ones.rank(at)
            start, at = np.where(high, zeros + a, start - a), np.where(high, zeros + b, at - b)
        return at - start

    def get(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(at)
        for bit, ones, zeros in self._levels:
            high = ones.get(at)
            before = ones.rank(at)
            symbol |= high.astype(np.int64) << bit
            at = np.where(high, zeros + before, at - before)
        return symbol


class FmIndex:
    """Finds phrases in ``sequence``, an array of numbers from 1; 0 is added as its end."""

    def __init__(self, sequence: np.ndarray):
        text = np.append(sequence, 0).astype(np.int64)
        order = suffix_array(text)
        symbols = int(text.max()) + 1
        self._first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self._tree = _WaveletTree(text[order - 1], max(1, (symbols - 1).bit_length()))
        sampled = order % SAMPLE_EVERY == 0
        self._sampled, self._positions = _Bits(sampled), order[sampled]
        self._size = len(text)

    def _back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self._first[symbol] + self._tree.rank(symbol, row)

    def ranges(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of suffixes that start with each phrase (one phrase a row, of numbers in the index)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self._size)
        known = phrases.max(axis=1) < len(self._first) - 1
        for column in phrases.T[::-1]:
            symbol = np.where(known, column, 0)
            low, high = self._back(symbol, low), self._back(symbol, high)
        return low, np.where(known, np.maximum(low, high), low)

    def locate(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence, by stepping back to sampled positions."""
        low, high = self.ranges(phrases)
        counts = high - low
        phrase = np.repeat(np.arange(len(phrases)), counts)
        row = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts) + low[phrase]
        position = np.zeros(len(row), np.int64)
        open_rows, steps = np.arange(len(row)), 0
        while len(open_rows):
            found = self._sampled.get(row[open_rows])
            done = open_rows[found]
            position[done] = self._positions[self._sampled.rank(row[done])] + steps
            open_rows = open_rows[~found]
            row[open_rows] = self._back(self._tree.get(row[open_rows]), row[open_rows])
            steps += 1
        return phrase, position
