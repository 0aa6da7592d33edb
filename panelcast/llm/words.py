"""Split batches of texts into words and shingles, represented as arrays of 64-bit hashes.

A word is a run of characters other than ASCII whitespace. Hashes are deterministic across machines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.batches import sizes_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers with SplitMix64. For a given seed this is a bijection on 64-bit values, so it never collides."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((seed + 1) * GOLDEN_GAMMA % 2**64)
    for shift, multiplier in zip((30, 27), MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, in order. Text i spans word indices `bounds[i]:bounds[i + 1]`.

    `starts` and `ends` are offsets into `data`, the UTF-8 bytes of all texts; text i begins at `text_starts[i]`.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool = True) -> WordBatch:
        """Split texts into words, treating null as empty. With `fold_case`, ASCII letters are lowercased."""
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        _, offsets, content = (
            pc.ascii_lower(delimited) if fold_case else delimited
        ).buffers()
        offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
        # Pad the buffer so that the last word can be read eight bytes at a time.
        data = np.pad(
            np.frombuffer(content, np.uint8, offsets[-1]), (0, 8), constant_values=0x20
        )
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        hashes = _hash_ranges(data, starts, ends - starts)
        return cls(
            hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets[:-1]
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles in order, and the shingle count of each text.

        A text with at least one word but fewer than `width` produces a single shingle.
        """
        counts = self.counts
        padded_offsets = sizes_to_offsets(counts + width - 1)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], counts)] = self.hashes
        window_hashes = padded[:-width].copy()
        for step in range(1, width):
            window_hashes *= np.uint64(GOLDEN_GAMMA)
            window_hashes += padded[step : step - width]
        n_shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
        return (
            mix64(window_hashes[concat_ranges(padded_offsets[:-1], n_shingles)]),
            n_shingles,
        )


def _hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges of any length, eight bytes at a time."""
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(chunks[offsets] & _LOW_BYTES[np.minimum(remaining, 8)])
            + remaining.view(np.uint64)
        )

    hashes = hash_chunks(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_ranges] - 1) // 8
    range_idx = np.repeat(long_ranges, num_tail_chunks)
    chunk_offsets = 8 * concat_ranges(1, num_tail_chunks)
    tail_hashes = hash_chunks(
        starts[range_idx] + chunk_offsets, lengths[range_idx] - chunk_offsets
    )
    hashes[long_ranges] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(num_tail_chunks)[:-1]
    )
    return hashes
