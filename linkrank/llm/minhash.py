"""MinHash signatures of word shingles, and predicates for pruning and verifying candidate pairs.

The sequential test follows Satuluri and Parthasarathy, *Bayesian Locality Sensitive Hashing for
Fast Similarity Search* (2012), using the variant that verifies the remaining candidates exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from linkrank.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from linkrank.llm.overlaps import SetBatch

Counts = TypeVar("Counts", np.ndarray, Column)
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Takes the left and right row indices of candidate pairs; returns the indices of passing pairs."""

SKETCH_SCHEMA = "n_shingles BIGINT, signature BINARY, buckets ARRAY<BIGINT>"

_COLLISION_PROBABILITY = 1 / 256
_SIMILARITY_GRID = (np.arange(4000) + 0.5) / 4000


@dataclass(frozen=True)
class MinHash:
    """Similarity definition and MinHash LSH parameters for near-duplicate detection.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words, after ASCII
    lowercasing and splitting on ASCII whitespace. A shorter text yields one shingle, and a text
    with no words yields none.

    Attributes:
        threshold: Minimum Jaccard similarity between the shingle sets of two near-duplicates.
        miss_probability: Probability that banding misses a pair exactly at the threshold. Candidates
            whose posterior probability of being near-duplicates falls below it are also pruned.
        batch_hashes: Number of hashes compared between successive checks of the posterior.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-7
    bands: int = 48
    band_hashes: int = 4
    batch_hashes: int = 32

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )
        if not self.sure_bands:
            raise ValueError("too few bands for this threshold and miss probability")

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    @cached_property
    def sure_bands(self) -> int:
        """Minimum number of bands that near-duplicates share, except with ``miss_probability``."""
        band_match_prob = self.threshold**self.band_hashes
        binomial_pmf = [
            math.comb(self.bands, k)
            * band_match_prob**k
            * (1 - band_match_prob) ** (self.bands - k)
            for k in range(self.bands)
        ]
        return int((np.cumsum(binomial_pmf) <= self.miss_probability).sum())

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Minimum matches needed to keep a pair, keyed by the total hashes compared after each batch."""
        hash_counts = [
            *range(self.batch_hashes, self.hashes, self.batch_hashes),
            self.hashes,
        ]
        return {
            num_hashes: int(
                (self.posterior(num_hashes)[:-1] < self.miss_probability).sum()
            )
            for num_hashes in hash_counts
        }

    def posterior(self, num_hashes: int) -> np.ndarray:
        """Return P(near-duplicate) for 0 to ``num_hashes`` matching hashes, under a uniform prior."""
        match_prob = _SIMILARITY_GRID + (1 - _SIMILARITY_GRID) * _COLLISION_PROBABILITY
        matches = np.arange(num_hashes + 1)[:, None]
        log_likelihood = matches * np.log(match_prob) + (
            num_hashes - matches
        ) * np.log1p(-match_prob)
        weights = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        meets_threshold = _SIMILARITY_GRID >= min(self.threshold, _SIMILARITY_GRID[-1])
        return weights[:, meets_threshold].sum(axis=1) / weights.sum(axis=1)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, signature (one byte per hash) and LSH bucket per band."""
        shingles, offsets = self._hashed_sets(texts)
        sizes = np.diff(offsets)
        values = (shingles >> 32).astype(np.uint32)
        set_starts = offsets[:-1][sizes > 0]
        min_hashes = np.zeros((self.hashes, len(texts)), np.uint64)
        min_hashes[:, sizes > 0] = [
            np.minimum.reduceat(values * multiplier, set_starts)
            for multiplier in mix64(np.arange(1, self.hashes + 1)).astype(np.uint32) | 1
        ]
        buckets = np.arange(self.bands, dtype=np.uint64)[:, None] << 32
        for row in min_hashes.reshape(self.band_hashes, self.bands, -1):
            buckets = mix64(buckets + row)
        row_offsets = np.arange(len(texts) + 1)
        signatures = to_binary_array(
            mix64(min_hashes).astype(np.uint8).T.ravel(), row_offsets * self.hashes
        )
        bucket_lists = to_list_array(
            buckets.view(np.int64).T.ravel(), row_offsets * self.bands
        )
        return pa.StructArray.from_arrays(
            [sizes, signatures.cast(pa.binary()), bucket_lists],
            ["n_shingles", "signature", "buckets"],
        )

    def shingle_hashes(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's shingle set as 64-bit hashes."""
        shingles, offsets = self._hashed_sets(texts)
        return to_list_array(shingles.view(np.int64), offsets)

    def bayesian_test(self, rows: pa.RecordBatch) -> PairPredicate:
        """Build a predicate that compares signatures in batches and prunes unlikely pairs early."""
        signatures = flatten_to_bytes(rows["signature"])[0].reshape(
            len(rows), self.hashes
        )
        batches = np.split(signatures, list(self.least_matches)[:-1], axis=1)
        batches = [np.ascontiguousarray(batch) for batch in batches]
        sizes = rows["n_shingles"].to_numpy()

        def filter_candidates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pair_sizes = sizes[left], sizes[right]
            candidates = np.flatnonzero(
                self.reaches_threshold(np.minimum(*pair_sizes), np.maximum(*pair_sizes))
            )
            matches = np.zeros(len(candidates), np.int64)
            for batch, min_matches in zip(batches, self.least_matches.values()):
                matches += (
                    batch.take(left[candidates], 0) == batch.take(right[candidates], 0)
                ).sum(axis=1)
                candidates = candidates[matches >= min_matches]
                matches = matches[matches >= min_matches]
            return candidates

        return filter_candidates

    def exact_test(self, rows: pa.RecordBatch) -> PairPredicate:
        """Build a predicate that verifies ``bayesian_test`` candidates by exact Jaccard similarity.

        It compares the full shingle sets, so hash collisions cannot cause false positives.
        """
        filter_candidates = self.bayesian_test(rows)
        vocabulary, word_ids, starts, offsets = self._shingles(rows["text"])
        shingle_ids = np.zeros(len(starts), np.int64)
        for position in range(self.shingle_words):
            prefix_keys = pa.array(
                shingle_ids * len(vocabulary) + word_ids[starts + position]
            )
            shingle_ids = (
                prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        sets = SetBatch(*_distinct_per_text(shingle_ids, offsets))

        def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            candidates = filter_candidates(left, right)
            for overlap_fn in (sets.overlap_bounds, sets.overlaps):
                intersection = overlap_fn(left[candidates], right[candidates])
                union = (
                    sets.sizes[left[candidates]]
                    + sets.sizes[right[candidates]]
                    - intersection
                )
                candidates = candidates[self.reaches_threshold(intersection, union)]
            return candidates

        return verify_pairs

    def reaches_threshold(self, numerator: Counts, denominator: Counts) -> Counts:
        """Check ``numerator / denominator >= threshold``, using integers to avoid rounding errors."""
        min_ratio = Fraction(self.threshold).limit_denominator(10**6)
        return numerator * min_ratio.denominator >= denominator * min_ratio.numerator

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        vocabulary, word_ids, starts, offsets = self._shingles(texts)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64
        )[word_ids]
        num_windows = max(0, len(word_ids) - self.shingle_words + 1)
        rolling_hashes = np.zeros(num_windows, np.uint64)
        for position in range(self.shingle_words):
            rolling_hashes = (
                rolling_hashes * np.uint64(0x9E3779B97F4A7C15)
                + word_hashes[position : position + num_windows]
            )
        return _distinct_per_text(mix64(rolling_hashes[starts]), offsets)

    def _shingles(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return the vocabulary, word ids, shingle start positions and per-text offsets into those.

        A text with at least one word but too few for a shingle is padded with empty strings.
        """
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        word_counts = segment_sums(is_word, tokens.offsets.to_numpy())
        encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
        padded_counts = np.where(
            word_counts > 0, np.maximum(word_counts, self.shingle_words), 0
        )
        text_starts = lengths_to_offsets(padded_counts)[:-1]
        word_ids = np.full(padded_counts.sum(), len(encoded.dictionary))
        word_ids[concat_ranges(text_starts, word_counts)] = encoded.indices.to_numpy()[
            is_word
        ]
        shingle_counts = np.maximum(padded_counts - self.shingle_words + 1, 0)
        vocabulary = pa.concat_arrays([encoded.dictionary, pa.array([b""])])
        return (
            vocabulary,
            word_ids,
            concat_ranges(text_starts, shingle_counts),
            lengths_to_offsets(shingle_counts),
        )


def _distinct_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    run_starts = run_offsets(values, offsets_to_segment_ids(offsets))[:-1]
    return values[run_starts], np.searchsorted(run_starts, offsets)
