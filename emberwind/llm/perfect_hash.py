"""A minimal perfect hash function over 128-bit keys, using about five bits per key.

Based on BBHash (Limasset, Rizk, Chikhi and Peterlongo, 2017): keys are hashed into a bit array,
those without a collision set their bit, and the rest are rehashed into a smaller array. A key's
slot is the rank of its bit, that is, the number of set bits before it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from emberwind.llm.arrays import mix64, counts_to_offsets

_BITS_PER_KEY = 2


class PerfectHash:
    """Maps `n` known keys, each a row of two uint64 values, to the slots 0 to `n - 1`."""

    def __init__(self, bits: np.ndarray, level_sizes: Sequence[int]):
        self.bits = bits
        self.level_sizes = list(level_sizes)
        self._set_before = counts_to_offsets(np.bitwise_count(bits)).astype(np.uint32)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for the given keys, which must be distinct."""
        levels: list[np.ndarray] = []
        while len(keys):
            size = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _places(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        packed = b"".join(
            np.packbits(level, bitorder="little").tobytes() for level in levels
        )
        return cls(np.frombuffer(packed, "<u8"), [len(level) for level in levels])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            word, bit = np.divmod(
                level_offset + _places(keys[pending], level, size), 64
            )
            bit_mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = self.bits[word] & bit_mask != 0
            ranks = self._set_before[word] + np.bitwise_count(
                self.bits[word] & (bit_mask - 1)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + level) ^ keys[:, 1]) % size).astype(np.int64)
