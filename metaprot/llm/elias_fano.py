"""Elias-Fano coding of ascending integers, with a select structure."""

from __future__ import annotations

import struct

import numpy as np

#: Every so many values, the position of the value's bit is stored for ``select``.
SAMPLE = 256
HEADER = "<QBQ"


class EliasFano:
    """Ascending non-negative integers in about ``2 + log2(largest / count)`` bits each.

    A value's low bits are stored as they are; its high bits are the place of a set bit in a
    bit vector. The i-th value needs the i-th set bit, which is found from the nearest
    sampled position without decoding the rest.
    """

    def __init__(self, data: bytes):
        self.data = data
        self.n, self.low_bits, high_bytes = struct.unpack_from(HEADER, data)
        low_bytes = (self.n * self.low_bits + 7) // 8
        at = struct.calcsize(HEADER)
        self.low = np.frombuffer(data, np.uint8, low_bytes, at)
        self.high = np.frombuffer(data, np.uint8, high_bytes, at + low_bytes)
        self.samples = np.frombuffer(data, "<u4", (self.n + SAMPLE - 1) // SAMPLE, at + low_bytes + high_bytes)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        if not n:
            return cls(struct.pack(HEADER, 0, 0, 0))
        if (values[1:] < values[:-1]).any():
            raise ValueError("values must ascend")
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1, np.uint8)
        bits[ones] = 1
        high = np.packbits(bits, bitorder="little")
        header = struct.pack(HEADER, n, low_bits, len(high))
        return cls(header + low.tobytes() + high.tobytes() + ones[::SAMPLE].astype("<u4").tobytes())

    def _low(self, first: int, count: int) -> np.ndarray:
        start, end = first * self.low_bits, (first + count) * self.low_bits
        bits = np.unpackbits(self.low[start // 8 : (end + 7) // 8], bitorder="little")[start % 8 :][: end - start]
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return (bits.reshape(count, self.low_bits) * weights).sum(axis=1, dtype=np.uint64)

    def values(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        high = (ones - np.arange(self.n)).astype(np.uint64)
        return ((high << np.uint64(self.low_bits)) | self._low(0, self.n)).astype(np.int64)

    def select(self, i: int) -> int:
        """The i-th value, from at most ``SAMPLE`` set bits after a sampled position."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        block = i // SAMPLE
        start = int(self.samples[block])
        end = int(self.samples[block + 1]) + 1 if block + 1 < len(self.samples) else 8 * len(self.high)
        bits = np.unpackbits(self.high[start // 8 : (end + 7) // 8], bitorder="little")[start % 8 :]
        one = start + int(np.flatnonzero(bits)[i % SAMPLE])
        return ((one - i) << self.low_bits) | int(self._low(i, 1)[0])
