"""A minimal perfect hash function that maps n distinct 64-bit keys to 0 through n - 1, using about 3.3 bits per key.

Keys are hashed into a bit array with two bits per key. Keys that do not collide set their bit, and colliding keys
are rehashed into a smaller array at the next level. A key's slot is the rank of its bit (the number of set bits
before it), and a lookup probes 1.6 levels on average. An unknown key maps to either no slot or another key's slot.
"""

from __future__ import annotations

from typing import BinaryIO

import numpy as np

from panelcast.llm.batches import sizes_to_offsets
from panelcast.llm.words import mix64

BITS_PER_KEY = 2


def _bit_index(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (mix64(keys, level + 1) % np.uint64(n_bits)).view(np.int64)


class PerfectHash:
    """A minimal perfect hash, stored as each level's size in bits and the concatenated bit arrays in 64-bit `words`."""

    def __init__(self, level_bits: np.ndarray, words: np.ndarray):
        self.level_bits = level_bits
        self.words = words
        self.set_before = sizes_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash for `keys`, which must be distinct."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("A perfect hash needs distinct keys.")
        levels = []
        while len(keys) or not levels:
            n_bits = 64 * (len(keys) * BITS_PER_KEY // 64 + 1)
            bit_indices = _bit_index(keys, len(levels), n_bits)
            levels.append(np.bincount(bit_indices, minlength=n_bits) == 1)
            keys = keys[~levels[-1][bit_indices]]
        words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls(np.array(list(map(len, levels)), "<i8"), words)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or -1 if it has none."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (level_offset, n_bits) in enumerate(
            zip(sizes_to_offsets(self.level_bits), self.level_bits)
        ):
            word_index, bit_offset = np.divmod(
                level_offset + _bit_index(keys[pending], level, n_bits), 64
            )
            mask = np.uint64(1) << bit_offset.view(np.uint64)
            found = self.words[word_index] & mask != 0
            rank = self.set_before[word_index] + np.bitwise_count(
                self.words[word_index] & (mask - np.uint64(1))
            )
            slots[pending[found]] = rank[found]
            if not len(pending := pending[~found]):
                break
        return slots

    def to_bytes(self) -> bytes:
        """Serialize the level count, the level sizes in bits and the words as little-endian 64-bit integers."""
        return (
            len(self.level_bits).to_bytes(8, "little")
            + self.level_bits.tobytes()
            + self.words.tobytes()
        )

    @classmethod
    def read(cls, file: BinaryIO) -> PerfectHash:
        """Deserialize the output of `to_bytes`, leaving the file positioned immediately after it."""
        level_bits = np.frombuffer(
            file.read(8 * int.from_bytes(file.read(8), "little")), "<i8"
        )
        return cls(
            level_bits, np.frombuffer(file.read(int(level_bits.sum()) // 8), "<u8")
        )
