"""A keyed permutation of `range(size)` that needs no lookup table.

A Feistel network permutes integers of an even bit width. Cycle walking, which reapplies it until
the result is below `size`, keeps it bijective (Black and Rogaway, "Ciphers with Arbitrary Finite
Domains", 2002). It is intended for shuffling data and is not cryptographically secure.
"""

import hashlib
from dataclasses import dataclass

import numpy as np

from candlewick.llm.arrays import splitmix64


@dataclass(frozen=True)
class FeistelPermutation:
    size: int
    key: int

    def slots(self, indices: np.ndarray) -> np.ndarray:
        """Apply the permutation, mapping `indices` to their shuffled positions."""
        return self._walk(indices, self._step_keys())

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation, mapping shuffled `positions` to their original indices."""
        return self._walk(positions, self._step_keys()[::-1])

    def _step_keys(self) -> np.ndarray:
        return np.frombuffer(hashlib.sha512(str(self.key).encode()).digest(), "<u8")

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers below {self.size} are permuted")
        half_bits = np.uint64(((self.size - 1).bit_length() + 1) // 2)
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (splitmix64(right + round_key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
