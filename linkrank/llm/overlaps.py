"""Pairwise intersection sizes for a batch of sets.

The upper bound follows Sandes, Teodoro and Melo, *Bitmap Filter: Speeding up Exact Set Similarity
Joins with Bitwise Operations* (2017).
"""

from __future__ import annotations

import numpy as np

from linkrank.llm.arrays import mix64, offsets_to_segment_ids

_WORD_BITS = 64
_BITS_PER_ELEMENT = 8
_WORDS_PER_BATCH = 2**15


class SetBatch:
    """Sets of small, non-negative integers, passed as a flat array delimited by ``offsets``."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray) -> None:
        self.sizes = np.diff(offsets)
        self._sets = np.split(elements, offsets[1:-1])
        self._is_present = np.zeros(elements.max(initial=0) + 1, bool)
        self._bitmaps = _parity_bitmaps(elements, offsets)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of each pair."""
        return np.fromiter(map(self._overlap, left.tolist(), right.tolist()), np.int64)

    def overlap_bounds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return an upper bound on each pair's intersection size, tight for similar sets.

        Common elements flip the same bits in both bitmaps, so each differing bit accounts for at
        least one element of the symmetric difference.
        """
        hamming_distances = np.zeros(len(left), np.int64)
        batch_size = max(1, _WORDS_PER_BATCH // self._bitmaps.shape[1])
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            diff_bits = self._bitmaps.take(left[batch], 0) ^ self._bitmaps.take(
                right[batch], 0
            )
            hamming_distances[batch] = np.bitwise_count(diff_bits).sum(axis=1)
        return (self.sizes[left] + self.sizes[right] - hamming_distances) // 2

    def _overlap(self, left_idx: int, right_idx: int) -> int:
        self._is_present[self._sets[left_idx]] = True
        intersection_size = np.count_nonzero(self._is_present[self._sets[right_idx]])
        self._is_present[self._sets[left_idx]] = False
        return intersection_size


def _parity_bitmaps(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of 64-bit words per set by flipping the bit that each element hashes to."""
    n_sets = len(offsets) - 1
    n_words = 1 + _BITS_PER_ELEMENT * len(elements) // (_WORD_BITS * max(n_sets, 1))
    bits = (mix64(elements) % np.uint64(n_words * _WORD_BITS)).view(np.int64)
    bitmaps = np.zeros(n_sets * n_words, np.int64)
    np.bitwise_xor.at(
        bitmaps,
        offsets_to_segment_ids(offsets) * n_words + bits // _WORD_BITS,
        1 << bits % _WORD_BITS,
    )
    return bitmaps.view(np.uint64).reshape(n_sets, n_words)
