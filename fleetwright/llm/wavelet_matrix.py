"""Rank and select queries over a small alphabet (Claude, Navarro and Ordóñez, 2015).

A wavelet matrix stores one bit vector per bit of a symbol. Each level stably partitions the
symbols by the previous bit, zeros first, so tracing a position down the levels gives its rank.
All queries are vectorized: they take arrays and return one result per element.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class _BitVector:
    """A bit vector packed into 64-bit words, with a cumulative popcount before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        counts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(counts) - counts
        self.zeros = len(bits) - int(counts.sum())

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        bit_offset = (positions & 63).astype(np.uint64)
        lower_bits = self._words[word_index] & (
            (np.uint64(1) << bit_offset) - np.uint64(1)
        )
        return self._before[word_index] + np.bitwise_count(lower_bits)


class WaveletMatrix:
    """A rank/select index over a sequence of ``width``-bit symbols."""

    def __init__(self, symbols: np.ndarray, width: int):
        self._levels: list[tuple[int, _BitVector]] = []
        for shift in reversed(range(width)):
            bits = symbols & (1 << shift) != 0
            self._levels.append((shift, _BitVector(bits)))
            if shift:
                symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbols: Iterable[int], positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of any of ``symbols`` before each position."""
        positions_with_zero = np.append(0, positions).astype(np.int64)
        offsets = sum(self._descend(symbol, positions_with_zero) for symbol in symbols)
        return offsets[1:] - offsets[0]

    def select(
        self,
        symbols: Iterable[int],
        skip_counts: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Find the next occurrence of any of ``symbols`` in each range after ``skip_counts`` matches.

        Uses binary search on the symbols' combined rank. Returns the range's stop if there is no
        such occurrence.
        """
        symbols = tuple(symbols)
        target_ranks = self.rank(symbols, starts) + skip_counts
        low, high = starts, stops
        while (low < high).any():
            middle = (low + high + 1) // 2
            is_past = self.rank(symbols, middle) > target_ranks
            low = np.where(is_past, low, middle)
            high = np.where(is_past, middle - 1, high)
        return low

    def _descend(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        for shift, level in self._levels:
            ones = level.ones_before(positions)
            positions = level.zeros + ones if symbol >> shift & 1 else positions - ones
        return positions
