"""A keyed permutation of an arbitrary integer range that needs no lookup table or sort."""

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from postlake.llm.arrays import mix64


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of ``range(size)`` that each task can evaluate independently.

    A Feistel network permutes the smallest power-of-four domain that covers the range. Out-of-range
    results are permuted again until they are in range (cycle-walking; Black and Rogaway, 2002),
    which takes fewer than four steps on average.
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map indices to their permuted positions."""
        return self._walk(indices, self._subkeys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map permuted positions back to their original indices."""
        return self._walk(positions, self._subkeys()[::-1])

    def _subkeys(self) -> np.ndarray:
        return np.frombuffer(hashlib.sha512(self.key.encode()).digest(), "<u8")

    def _walk(self, indices: np.ndarray, subkeys: Iterable[np.uint64]) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Numbers must lie in range({self.size}).")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = 2**half_bits - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for subkey in subkeys:
                left, right = right, left ^ (mix64(right ^ subkey) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
