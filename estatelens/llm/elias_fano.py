"""Elias-Fano coding of ascending integers, with direct access to each of them.

Each value is split: its low bits are stored as they are, its high bits as the
position of a one in a bit array. That takes about two bits per value plus the
low bits, and the k-th value is found by selecting the k-th one.
"""

from __future__ import annotations

import numpy as np

#: Every so many ones, the position of a one is kept in memory when a code is opened, so a selection reads a short stretch.
SELECT_STEP = 256


def encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """(number of low bits, low bits, high bits) of ascending non-negative integers."""
    values = np.asarray(values, dtype=np.uint64)
    if not len(values):
        return 0, b"", b""
    width = max(0, int(values[-1] // np.uint64(len(values))).bit_length() - 1)
    shifts = np.arange(width, dtype=np.uint64)
    low = ((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(len(values))
    high = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
    high[ones] = 1
    return width, np.packbits(low.ravel(), bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes()


class EliasFano:
    """Reads the ``count`` values of a code without unpacking it."""

    def __init__(self, count: int, width: int, low: bytes, high: bytes):
        self.count, self.width = count, width
        self.low = np.frombuffer(low, dtype=np.uint8)
        self.high = np.frombuffer(high, dtype=np.uint8)
        per_byte = np.bitwise_count(self.high)
        self.before = np.concatenate([[0], np.cumsum(per_byte, dtype=np.uint32)])  # ones before each byte
        self.steps = np.searchsorted(self.before, np.arange(0, count, SELECT_STEP), side="right") - 1

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, k: int) -> int:
        """The k-th value, from 0."""
        if not 0 <= k < self.count:
            raise IndexError(k)
        step = k // SELECT_STEP
        first = int(self.steps[step])
        last = int(self.steps[step + 1]) + 2 if step + 1 < len(self.steps) else len(self.before)
        byte = first + int(np.searchsorted(self.before[first:last], k, side="right")) - 1
        ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little"))
        one = byte * 8 + int(ones[k - int(self.before[byte])])
        bits = k * self.width
        part = int.from_bytes(self.low[bits // 8 : (bits + self.width + 7) // 8].tobytes(), "little")
        return (one - k) << self.width | (part >> bits % 8) & ((1 << self.width) - 1)

    def all(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        values = (ones - np.arange(self.count)).astype(np.int64) << self.width
        if self.width:
            bits = np.unpackbits(self.low, count=self.count * self.width, bitorder="little").reshape(self.count, self.width)
            values |= bits.astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))
        return values
