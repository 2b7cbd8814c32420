"""Elias-Fano coded sequences in memory-mapped files.

A rising sequence of n numbers below u takes about 2 + log2(u / n) bits a
number: the low bits are stored as they are, the high bits as gaps in unary.
Numbers are decoded in blocks, and sorted searches read each block once.
"""

from __future__ import annotations

import tempfile

import numpy as np

BLOCK = 1 << 15


def mapped(values: np.ndarray) -> np.ndarray:
    """The array in a temporary file of its own, mapped into memory; the file goes with the array."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        view = np.memmap(file, values.dtype, "w+", shape=values.shape)
        view[:] = values
    return view


class EliasFano:
    """A rising sequence of 64-bit numbers."""

    def __init__(self, values: np.ndarray) -> None:
        values = values.astype(np.uint64)
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        self.low_bits = max(0, (top // max(self.size, 1)).bit_length() - 1)
        self.first = values[::BLOCK].copy()
        high = values >> np.uint64(self.low_bits)
        self.high_first = high[::BLOCK].astype(np.int64)
        lows, highs = [], []
        for start in range(0, self.size, BLOCK):
            part = values[start:start + BLOCK]
            bits = part[:, None] >> np.arange(self.low_bits, dtype=np.uint64)
            lows.append(np.packbits((bits & np.uint64(1)).astype(np.uint8)))
            at = (high[start:start + BLOCK] - high[start]).astype(np.int64) + np.arange(len(part))
            unary = np.zeros(int(at[-1]) + 1, np.uint8)
            unary[at] = 1
            highs.append(np.packbits(unary))
        self.low_starts, self.high_starts = (np.cumsum([0, *map(len, x)]) for x in (lows, highs))
        self.low, self.high = (mapped(np.concatenate(x) if x else np.zeros(0, np.uint8)) for x in (lows, highs))

    def block(self, number: int) -> np.ndarray:
        """The numbers of one block."""
        count = min(BLOCK, self.size - number * BLOCK)
        high = np.flatnonzero(np.unpackbits(self.high[self.high_starts[number]:self.high_starts[number + 1]]))
        values = ((high - np.arange(count) + self.high_first[number]).astype(np.uint64)) << np.uint64(self.low_bits)
        bits = np.unpackbits(self.low[self.low_starts[number]:self.low_starts[number + 1]], count=count * self.low_bits)
        for i, column in enumerate(bits.reshape(count, self.low_bits).T):
            values |= column.astype(np.uint64) << np.uint64(i)
        return values

    def successors(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For rising ``wanted``: the place of the first number that is not smaller, and whether it is equal."""
        place, equal = np.full(len(wanted), self.size), np.zeros(len(wanted), bool)
        if not self.size:
            return place, equal
        owner = np.maximum(np.searchsorted(self.first, wanted.astype(np.uint64), side="right") - 1, 0)
        borders = np.searchsorted(owner, np.arange(len(self.first) + 1))
        for number in np.unique(owner).tolist():
            here = slice(borders[number], borders[number + 1])
            values = self.block(number)
            found = np.searchsorted(values, wanted[here].astype(np.uint64))
            place[here] = found + number * BLOCK
            equal[here] = values[np.minimum(found, len(values) - 1)] == wanted[here]
        return place, equal

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        """The numbers at rising ``places``."""
        out = np.zeros(len(places), np.uint64)
        for number in np.unique(places // BLOCK).tolist():
            low, high = np.searchsorted(places, [number * BLOCK, (number + 1) * BLOCK])
            out[low:high] = self.block(number)[places[low:high] - number * BLOCK]
        return out
