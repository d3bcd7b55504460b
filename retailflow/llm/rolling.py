"""Rolling hashes of all windows of a sequence, for any window length.

A hash is the sum of the values times powers of an odd number, modulo 2**64;
multiplying by the inverse power makes it independent of the window's place.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for n places, kept for later calls."""
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        for i, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


class RollingHash:
    """Prefix sums of a sequence of 64-bit values, or of each row of a matrix."""

    def __init__(self, values: np.ndarray):
        n = values.shape[-1]
        up, self.down = powers(n + 1)
        self.sums = np.zeros((*values.shape[:-1], n + 1), np.uint64)
        np.cumsum(values * up[:n], axis=-1, out=self.sums[..., 1:])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of that many values."""
        n = self.sums.shape[-1] - length
        return (self.sums[..., length:] - self.sums[..., :n]) * self.down[:n]
