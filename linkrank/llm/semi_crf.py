"""A semi-Markov conditional random field, following Sarawagi and Cohen (2004).

The model labels whole segments, so features can depend on an entire segment. Tokens outside any
entity score 0. An entity's score is the sum of its feature weights for its label, plus a
transition weight if it directly follows another entity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np

FEATURE_SLOTS = 2**18
OUTSIDE = -1

_LEARNING_RATE = 0.2


class Segments(NamedTuple):
    """Candidate entities as token ranges. ``features`` has one row of feature IDs per template."""

    starts: np.ndarray
    stops: np.ndarray
    features: np.ndarray


class LabelledBatch(NamedTuple):
    """Training segments, each with its sequence index and its gold label or ``OUTSIDE``."""

    segments: Segments
    sequences: np.ndarray
    kinds: np.ndarray


class _ViterbiPath(NamedTuple):
    """A partial path: its total score, its last entity (start, stop, label) and a backpointer."""

    total: float = 0.0
    last: tuple[int, int, int] | None = None
    before: _ViterbiPath | None = None


@dataclass(frozen=True)
class SemiMarkovCrf:
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, batches: Sequence[LabelledBatch], num_labels: int, epochs: int
    ) -> SemiMarkovCrf:
        """Maximise the conditional likelihood with AdaGrad."""
        model = cls(
            np.zeros((FEATURE_SLOTS, num_labels), np.float32),
            np.zeros((num_labels, num_labels)),
        )
        weight_sq_sum, transition_sq_sum = (
            np.full_like(params, 0.1) for params in (model.weights, model.transitions)
        )
        for batch in [batch for batch in batches if len(batch.kinds)] * epochs:
            score_grad, transition_grad = model.gradient(batch)
            is_active = np.bincount(batch.segments.features.ravel()) > 0
            active_ids, inverse = (
                np.flatnonzero(is_active),
                (is_active.cumsum() - 1)[batch.segments.features],
            )
            weight_grad = np.column_stack(
                [
                    np.bincount(inverse.ravel(), np.tile(column, len(inverse)))
                    for column in score_grad.T
                ]
            )
            weight_sq_sum[active_ids] += weight_grad**2
            model.weights[active_ids] -= (
                _LEARNING_RATE * weight_grad / np.sqrt(weight_sq_sum[active_ids])
            )
            transition_sq_sum += transition_grad**2
            model.transitions[:] -= (
                _LEARNING_RATE * transition_grad / transition_sq_sum**0.5
            )
        return model

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the sum of the feature weights for each segment and label."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)

    def bonus(self) -> np.ndarray:
        """Return an upper bound per label on an entity's incoming plus outgoing transition score."""
        return self.transitions.max(axis=0).clip(0) + self.transitions.max(axis=1).clip(
            0
        )

    def gradient(self, batch: LabelledBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return expected minus observed counts, per segment and label, and per transition."""
        (starts, stops, _), sequences, labels = batch
        scores = self.scores(batch.segments.features)
        max_len = stops.max()
        alpha_end, alpha_start = _forward_pass(
            sequences, starts, stops, scores, self.transitions, max_len
        )
        backward = _forward_pass(
            sequences,
            max_len - stops,
            max_len - starts,
            scores,
            self.transitions.T,
            max_len,
        )
        beta_start, beta_end = (log_sums[:, ::-1] for log_sums in backward)
        log_z = alpha_start[:, max_len, OUTSIDE]
        score_grad = np.exp(
            alpha_start[sequences, starts, :OUTSIDE]
            + scores
            + beta_end[sequences, stops, :OUTSIDE]
            - log_z[sequences, None]
        )
        pair_scores = (
            alpha_end[:, :, :OUTSIDE, None]
            + self.transitions
            + beta_start[:, :, None, :OUTSIDE]
        )
        transition_grad = np.exp(pair_scores - log_z[:, None, None, None]).sum(
            axis=(0, 1)
        )

        gold = np.flatnonzero(labels != OUTSIDE)
        score_grad[gold, labels[gold]] -= 1
        is_adjacent = (sequences[gold, None] == sequences[gold]) & (
            stops[gold, None] == starts[gold]
        )
        np.subtract.at(
            transition_grad,
            tuple(labels[gold[idx]] for idx in np.nonzero(is_adjacent)),
            1,
        )
        return score_grad, transition_grad

    def decode(self, candidates: Iterable[Segments]) -> list[tuple[int, int, int]]:
        """Return the (start, stop, label) of each entity on the Viterbi path, in order.

        Each batch of candidates must start no earlier than the preceding batches. The decoder then
        only needs the best path ending before the current position, and the best active path per
        (stop, label). There are few active paths because entities are short.
        """
        transitions = self.transitions.tolist()
        by_total = attrgetter("total")
        best_closed, active = _ViterbiPath(), {}
        for start, group in groupby(self._hopeful(candidates), itemgetter(0)):
            closed = [active.pop(state) for state in list(active) if state[0] < start]
            best_closed = max([best_closed, *closed], key=by_total)
            adjacent = [
                (label, path) for (stop, label), path in active.items() if stop == start
            ]
            for _, stop, label, score in group:
                options = [
                    (path.total + transitions[prev_label][label], path)
                    for prev_label, path in adjacent
                ]
                prev_score, prev_path = max(
                    [(best_closed.total, best_closed), *options], key=itemgetter(0)
                )
                if (stop, label) not in active or prev_score + score > active[
                    stop, label
                ].total:
                    active[stop, label] = _ViterbiPath(
                        prev_score + score, (start, stop, label), prev_path
                    )
        entities, path = [], max([best_closed, *active.values()], key=by_total)
        while path.last:
            entities.append(path.last)
            path = path.before
        return entities[::-1]

    def _hopeful(
        self, candidates: Iterable[Segments]
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (start, stop, label, score), pruning those that no transitions can lift above 0."""
        max_transition_score = self.bonus()
        for segments in candidates:
            order = np.argsort(segments.starts, kind="stable")
            starts = segments.starts[order]
            stops = segments.stops[order]
            scores = self.scores(segments.features)[order]
            rows, labels = np.nonzero(scores + max_transition_score > 0)
            columns = (starts[rows], stops[rows], labels, scores[rows, labels])
            yield from zip(*(column.tolist() for column in columns))


def _forward_pass(
    sequences: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
    max_len: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward log-sums at each token boundary, by last label and by next label."""
    transitions = np.pad(transitions, (0, 1))
    alpha_end = np.full((sequences.max() + 1, max_len + 1, len(transitions)), -np.inf)
    alpha_start = np.zeros_like(alpha_end)
    for boundary in range(1, max_len + 1):
        rows = np.flatnonzero(stops == boundary)
        path_scores = (
            alpha_start[sequences[rows], starts[rows], :OUTSIDE] + scores[rows]
        )
        np.logaddexp.at(alpha_end[:, boundary, :OUTSIDE], sequences[rows], path_scores)
        alpha_end[:, boundary, OUTSIDE] = alpha_start[:, boundary - 1, OUTSIDE]
        shift = alpha_end[:, boundary].max(axis=1, keepdims=True)
        alpha_start[:, boundary] = shift + np.log(
            np.exp(alpha_end[:, boundary] - shift) @ np.exp(transitions)
        )
    return alpha_end, alpha_start
