"""A sparse suffix array that uses minimizers to find every repeated window of bytes.

A window's *anchor* is its minimizer: the position with the lowest hash among its first ``reach``
positions. Equal windows therefore have their anchors at the same offset. Consecutive windows
usually share an anchor and form a *span*. Every window in a span contains the span's *core*, the
bytes starting at the anchor. As a result:

* spans can share a window only if their cores are equal, so the core is the partition key;
* sorting the suffixes at the anchors, and the reversed prefixes before them, gives the match
  length of any two spans in each direction, and thus exactly which windows they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from linkrank.llm.arrays import (
    WORD_BYTES,
    sliding_uint64_words,
    mix64,
    concat_ranges,
    run_offsets,
)
from linkrank.llm.suffix_sort import sort_strings

_WINDOWS_PER_BATCH = 2**16
_POSITION_BITS = 24
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FAN_OUT = 12


class ByteSpans(NamedTuple):
    """The start, anchor and stop positions of spans in a byte array."""

    starts: np.ndarray
    anchors: np.ndarray
    stops: np.ndarray

    def take(self, rows: np.ndarray) -> ByteSpans:
        return ByteSpans(*(positions[rows] for positions in self))


@dataclass(frozen=True)
class AnchorScheme:
    """Groups windows of ``window`` bytes into spans. At most ``reach`` windows share an anchor."""

    window: int
    reach: int
    seed: int = 0

    @classmethod
    def for_window(cls, window: int) -> AnchorScheme:
        """Create a scheme balancing long reach (fewer spans) and long cores (fewer false matches)."""
        if not 0 < window < 2 ** (_POSITION_BITS - 1):
            raise ValueError(f"a window of {window} bytes is out of range")
        return cls(window, max(1, window * 18 // 25))

    def finer(self) -> AnchorScheme:
        """Return the scheme for the sub-spans produced by ``divide``."""
        return AnchorScheme(self.window, -(-self.reach // _FAN_OUT), self.seed + 1)

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[ByteSpans]:
        """Yield bounded-size batches of spans that cover each window of each text exactly once."""
        pending: list[ByteSpans] = []
        for start in range(0, len(data), _WINDOWS_PER_BATCH):
            stop = min(start + _WINDOWS_PER_BATCH, len(data))
            pending.append(self._scan(data, offsets, start, stop))
            if (
                stop == len(data)
                or sum(len(spans.starts) for spans in pending) >= _WINDOWS_PER_BATCH
            ):
                yield ByteSpans(*map(np.concatenate, zip(*pending)))
                pending = []

    def _scan(
        self, data: np.ndarray, offsets: np.ndarray, start: int, stop: int
    ) -> ByteSpans:
        num_positions = stop - start + self.reach - 1
        chunk = data[start : start + num_positions + WORD_BYTES]
        ngrams = sliding_uint64_words(np.pad(chunk, (0, self.reach)))[:num_positions]
        if self._core_bytes < WORD_BYTES:
            ngrams = ngrams & np.uint64(256**self._core_bytes - 1)
        minimizers = ngrams * _GOLDEN_RATIO
        minimizers &= ~np.uint64(2**_POSITION_BITS - 1)
        minimizers |= np.arange(num_positions, dtype=np.uint64)
        covered = 1
        while step := min(covered, self.reach - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        text_boundaries = offsets[(offsets > start) & (offsets < stop)]
        splits = np.union1d(start + run_offsets(minimizers), text_boundaries)
        starts = splits[:-1]
        text_stops = offsets[np.searchsorted(offsets, splits[:-1], "right")]
        anchors = start + (minimizers[starts - start] % 2**_POSITION_BITS).astype(
            np.int64
        )
        stops = np.minimum(splits[1:] - 1 + self.window, text_stops)
        return ByteSpans(starts, anchors, stops).take(
            starts + self.window <= text_stops
        )

    def cores(self, data: np.ndarray, spans: ByteSpans) -> np.ndarray:
        """Return a 64-bit hash of each span's core."""
        hashes = np.full(len(spans.anchors), self.seed, np.uint64)
        if len(hashes):
            cores = sliding_window_view(data, self._core_bytes)[spans.anchors]
            for word in (
                np.pad(cores, ((0, 0), (0, -self._core_bytes % WORD_BYTES)))
                .view("<u8")
                .T
            ):
                hashes = mix64(hashes + word)
        return hashes.view(np.int64)

    def divide(self, spans: ByteSpans) -> ByteSpans:
        """Split spans into sub-spans with fewer windows each, and therefore longer cores."""
        reach = self.finer().reach
        min_lead, max_lead = self._leads(spans)
        counts = max_lead // reach - min_lead // reach + 1
        parents = spans.take(np.repeat(np.arange(len(counts)), counts))
        anchors = parents.anchors - reach * concat_ranges(min_lead // reach, counts)
        starts = np.maximum(parents.starts, anchors - reach + 1)
        return ByteSpans(
            starts, anchors, np.minimum(parents.stops, anchors + self.window)
        )

    def shared(
        self, data: np.ndarray, spans: ByteSpans
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop of the bytes covered by windows each span shares with another.

        All windows of a span overlap, so this is a single range. It is empty if none are shared.
        """
        padded = np.pad(data, self.window)
        anchors = spans.anchors + self.window
        suffixes = sliding_window_view(padded, self.window)[anchors]
        prefixes = sliding_window_view(padded, self.reach)[anchors - self.reach, ::-1]
        order, suffix_lcp = sort_strings(suffixes)
        prefix_order, prefix_lcp = sort_strings(prefixes[order])
        prefix_ranks = np.argsort(prefix_order)
        min_lead, max_lead = self._leads(spans.take(order))
        first_lead = np.full(len(order), self.window)
        last_lead = np.zeros(len(order), np.int64)
        for lead in range(self.reach):
            matches_prev = suffix_lcp >= self.window - lead
            has_match = matches_prev | np.append(matches_prev[1:], False)
            rows = np.flatnonzero(has_match & (min_lead <= lead) & (lead <= max_lead))
            suffix_groups = np.cumsum(~matches_prev)[rows]
            prefix_groups = np.cumsum(prefix_lcp < lead)[prefix_ranks[rows]]
            rows = rows[
                _duplicate_mask(suffix_groups * (len(order) + 1) + prefix_groups)
            ]
            first_lead[rows] = np.minimum(first_lead[rows], lead)
            last_lead[rows] = lead
        ranks = np.argsort(order)
        anchors = spans.anchors
        return anchors - last_lead[ranks], anchors - first_lead[ranks] + self.window

    @property
    def _core_bytes(self) -> int:
        return self.window - self.reach + 1

    def _leads(self, spans: ByteSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return the lead (distance from start to anchor) of each span's last and first window."""
        starts, anchors, stops = spans
        return anchors - (stops - self.window), anchors - starts


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values, kind="stable")
    equal_pairs = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[equal_pairs]] = is_duplicate[order[equal_pairs + 1]] = True
    return is_duplicate
