"""A wavelet matrix: a sequence of small integers kept as bit-planes that can be searched in place.

Plane by plane, from the highest bit down, the sequence is split into the
values with a 0 and those with a 1 in that bit, each side keeping its order. The
planes hold just those bits. With running counts of ones beside them, reading a
position, counting a value and finding its n-th occurrence each take one step
per plane, without unpacking the sequence.
"""

from __future__ import annotations

import numpy as np

STEP = 64  # bytes of a plane between two stored counts


class WaveletMatrix:
    """Bit-planes of ``length`` values, highest bit first, as packed bytes."""

    def __init__(self, length: int, planes: list[bytes]):
        self.length = length
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.counts = [self._running_ones(p) for p in self.planes]
        self.zeros = [length - int(c[-1]) for c in self.counts]

    @classmethod
    def build(cls, values: np.ndarray, width: int) -> WaveletMatrix:
        """Planes of ``values``, all below 2 to the power ``width``."""
        level = values.astype(np.uint16 if width <= 16 else np.uint32)
        planes = []
        for bit in range(width - 1, -1, -1):
            ones = (level & level.dtype.type(1 << bit)) != 0
            planes.append(np.packbits(ones).tobytes())
            level = np.concatenate([level.compress(~ones), level.compress(ones)])
        return cls(len(values), planes)

    def values(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane upwards."""
        width = len(self.planes)
        level = np.zeros(self.length, np.uint16 if width <= 16 else np.uint32)
        for bit, plane, zeros in zip(range(width), reversed(self.planes), reversed(self.zeros)):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            above = np.empty_like(level)
            above[np.flatnonzero(~ones)] = level[:zeros]
            above[np.flatnonzero(ones)] = level[zeros:] | level.dtype.type(1 << bit)
            level = above
        return level

    def value_at(self, position: int) -> int:
        """The value at ``position``."""
        if not 0 <= position < self.length:
            raise IndexError(position)
        value = 0
        for plane in range(len(self.planes)):
            before = self._ones_before(plane, position)
            one = self._ones_before(plane, position + 1) - before
            position = self.zeros[plane] + before if one else position - before
            value = value << 1 | one
        return value

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value`` before position ``end`` (default: in the whole sequence)."""
        first, last = self._range_of(value, self.length if end is None else end)
        return last - first

    def find(self, value: int, n: int) -> int:
        """The position of the ``n``-th occurrence of ``value``, counted from 0."""
        first, last = self._range_of(value, self.length)
        if not 0 <= n < last - first:
            raise IndexError(n)
        position = first + n
        for plane in range(len(self.planes) - 1, -1, -1):
            one = value >> (len(self.planes) - 1 - plane) & 1
            position = self._nth(plane, one, position - one * self.zeros[plane])
        return position

    def _range_of(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` stand below the lowest plane."""
        first, last = 0, end
        if value >> len(self.planes):
            return 0, 0
        for plane in range(len(self.planes)):
            a, b = self._ones_before(plane, first), self._ones_before(plane, last)
            one = value >> (len(self.planes) - 1 - plane) & 1
            first, last = (self.zeros[plane] + a, self.zeros[plane] + b) if one else (first - a, last - b)
        return first, last

    @staticmethod
    def _running_ones(plane: np.ndarray) -> np.ndarray:
        """Ones before each ``STEP`` bytes of a plane, and in all of it."""
        ones = np.bitwise_count(np.pad(plane, (0, -len(plane) % STEP))).reshape(-1, STEP).sum(axis=1, dtype=np.int64)
        return np.concatenate([[0], np.cumsum(ones)])

    def _ones_before(self, plane: int, position: int) -> int:
        block, byte = position // (8 * STEP), position // 8
        ones = int(self.counts[plane][block])
        ones += int(np.bitwise_count(self.planes[plane][block * STEP : byte]).sum())
        return ones + (int(self.planes[plane][byte]) >> (8 - position % 8)).bit_count() if position % 8 else ones

    def _nth(self, plane: int, one: int, n: int) -> int:
        """The position in a plane of its ``n``-th one or zero."""
        counts = self.counts[plane]
        found = counts if one else np.arange(len(counts)) * 8 * STEP - counts
        block = int(np.searchsorted(found, n, side="right")) - 1
        bits = np.unpackbits(self.planes[plane][block * STEP : (block + 1) * STEP])
        return block * 8 * STEP + int(np.flatnonzero(bits == one)[n - int(found[block])])
