"""Elias-Fano sequences in numpy: rising integers in few bits, with access and successor search.

The low bits of each value are stored as they are; the high bits as a bit vector
in which value ``i`` with high part ``h`` sets bit ``h + i``. A count of ones
before each 64-bit word makes places of ones and zeros quick to find.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class EliasFano:
    size: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @staticmethod
    def build(values: np.ndarray) -> EliasFano:
        """``values``: integers from 0 on, none smaller than the one before it."""
        values = values.astype(np.int64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        bits = max(0, (top // max(n, 1)).bit_length() - 1)
        digits = (values[:, None] >> np.arange(bits)) & 1
        low = np.concatenate([np.packbits(digits.astype(np.uint8).ravel(), bitorder="little"), np.zeros(8, np.uint8)])
        marks = np.zeros(((top >> bits) + n + 2 + 63) // 64 * 64, np.uint8)
        marks[(values >> bits) + np.arange(n)] = 1
        high = np.packbits(marks, bitorder="little").view(np.uint64)
        return EliasFano(n, bits, low, high, np.concatenate([[0], np.cumsum(np.bitwise_count(high))]).astype(np.uint32))

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(i), np.int64)
        bit = i * self.low_bits
        found = np.zeros(len(i), np.uint64)
        for k in range((self.low_bits + 14) // 8):
            found |= self.low[np.minimum((bit >> 3) + k, len(self.low) - 1)].astype(np.uint64) << np.uint64(8 * k)
        return ((found >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)).astype(np.int64)

    def _select(self, k: np.ndarray, ones: bool) -> np.ndarray:
        """Place of the one or zero with ``k`` such bits before it."""
        before = self.ones_before.astype(np.int64)
        if not ones:
            before = np.arange(len(before)) * 64 - before
        word = np.searchsorted(before, k, side="right") - 1
        left, bits, place = k - before[word], self.high[word] if ones else ~self.high[word], word * 64
        for width in (32, 16, 8, 4, 2, 1):
            part = bits & np.uint64((1 << width) - 1)
            count = np.bitwise_count(part).astype(np.int64)
            on = left >= count
            left, place = left - count * on, place + width * on
            bits = np.where(on, bits >> np.uint64(width), part)
        return place

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        return ((self._select(i, True) - i) << self.low_bits) | self._low(i)

    def successor(self, x: np.ndarray) -> np.ndarray:
        """Index of the first value that is at least ``x``; ``size`` if there is none."""
        high = np.minimum(x >> self.low_bits, len(self.high) * 64 - self.size - 1)
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), False) - high + 1, 0)
        stop = self._select(high, False) - high
        wanted = x & ((1 << self.low_bits) - 1)
        while (open_ := np.flatnonzero(start < stop)).size:
            middle = (start[open_] + stop[open_]) // 2
            less = self._low(middle) < wanted[open_]
            start[open_[less]], stop[open_[~less]] = middle[less] + 1, middle[~less]
        return start
