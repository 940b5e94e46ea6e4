"""Positive-unlabelled (PU) learning of a binary classifier.

The risk is the non-negative estimator of Kiryo, Niu, du Plessis and Sugiyama (2017). The class
prior comes from the best-bin estimator of Garg, Wu, Smola, Balakrishnan and Lipton (2021).
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.05
# Strong enough to keep a wide-margin decision boundary even if the prior is a few points off.
_WEIGHT_DECAY = 0.02
_MIN_SCALE = 0.02
_PRIOR_RANGE = (0.01, 0.99)
_BIN_RISK = 0.1
_NUM_FOLDS = 4


@dataclass(frozen=True)
class PuClassifier:
    """A logistic model trained on positive and unlabelled examples.

    Attributes:
        prior: The fraction of positives among the unlabelled examples, as assumed in training.
    """

    weights: np.ndarray
    intercept: float
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return a score from 0 to 1 for each row, where higher means more likely positive."""
        return _sigmoid((features * self.weights).sum(axis=1) + self.intercept)

    @classmethod
    def fit(
        cls, positives: np.ndarray, unlabelled: np.ndarray, prior: float | None = None
    ) -> PuClassifier:
        """Minimize the non-negative risk, estimating ``prior`` unless it is given.

        If either sample is empty there is no negative evidence, so the model scores every row 0.99.
        """
        if not len(positives) or not len(unlabelled):
            max_prior = _PRIOR_RANGE[1]
            return cls(
                np.zeros(positives.shape[1]),
                np.log(max_prior / (1 - max_prior)),
                max_prior,
            )
        mean = positives.mean(axis=0)
        scale = np.maximum(unlabelled.std(axis=0), _MIN_SCALE)
        x_positive, x_unlabelled = (
            np.column_stack([(rows - mean) / scale, np.ones(len(rows))])
            for rows in (positives, unlabelled)
        )
        if prior is None:
            prior = estimate_prior(x_positive, x_unlabelled)
        params = _minimize_with_adam(
            lambda w: risk_gradient(w, x_positive, x_unlabelled, prior),
            x_positive.shape[1],
        )
        weights = params[:-1] / scale
        return cls(weights, float(params[-1] - mean @ weights), prior)


def risk_gradient(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk under the sigmoid loss.

    The negative-class risk is the loss on the unlabelled examples minus the contribution of the
    positives among them. It only drops below zero through overfitting, in which case its gradient
    is negated and returned instead, so that the step raises it again.
    """
    positive_scores = _sigmoid(positives @ weights)
    unlabelled_scores = _sigmoid(unlabelled @ weights)
    positive_grad = positive_scores * (1 - positive_scores) @ positives / len(positives)
    unlabelled_grad = (
        unlabelled_scores * (1 - unlabelled_scores) @ unlabelled / len(unlabelled)
    )
    negative_risk_grad = unlabelled_grad - prior * positive_grad
    if unlabelled_scores.mean() < prior * positive_scores.mean():
        return -negative_risk_grad
    return negative_risk_grad - prior * positive_grad


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives in ``unlabelled``.

    A model is fitted to distinguish the two samples. Only positives score above a high enough
    threshold, so the ratio of the unlabelled to the positive fraction above it equals the prior.
    The threshold with the lowest upper confidence bound on that ratio is used.
    """
    positive_margins, unlabelled_margins = map(
        np.sort, _out_of_fold_margins(positives, unlabelled)
    )
    positive_tail = 1 - np.searchsorted(positive_margins, positive_margins) / len(
        positive_margins
    )
    ratios = (
        1
        - np.searchsorted(unlabelled_margins, positive_margins)
        / len(unlabelled_margins)
    ) / positive_tail
    error_bound = sum(
        np.sqrt(np.log(4 / _BIN_RISK) / (2 * len(sample)))
        for sample in (positive_margins, unlabelled_margins)
    )
    return float(
        np.clip(ratios[np.argmin(ratios + error_bound / positive_tail)], *_PRIOR_RANGE)
    )


def _out_of_fold_margins(
    positives: np.ndarray, unlabelled: np.ndarray
) -> list[np.ndarray]:
    """Return each sample's out-of-fold margins from a positive-vs-unlabelled classifier."""

    def compute_gradient(
        x_positive: np.ndarray, x_unlabelled: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        positive_term = (
            _sigmoid(-(x_positive @ weights)) @ x_positive / max(len(x_positive), 1)
        )
        return (
            _sigmoid(x_unlabelled @ weights) @ x_unlabelled / max(len(x_unlabelled), 1)
            - positive_term
        )

    samples = (positives, unlabelled)
    # Hash by content so duplicates share a fold, as do a positive and its own unlabelled row.
    folds = [
        np.array([zlib.crc32(row.tobytes()) % _NUM_FOLDS for row in rows])
        for rows in samples
    ]
    margins = [np.zeros(len(rows)) for rows in samples]
    for fold in range(_NUM_FOLDS):
        train_samples = [
            rows[fold_ids != fold] for rows, fold_ids in zip(samples, folds)
        ]
        weights = _minimize_with_adam(
            partial(compute_gradient, *train_samples), positives.shape[1]
        )
        for rows, fold_ids, margin in zip(samples, folds, margins):
            margin[fold_ids == fold] = rows[fold_ids == fold] @ weights
    return margins


def _minimize_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], num_weights: int
) -> np.ndarray:
    """Run Adam from zero with linear learning rate decay. The last weight is the intercept."""
    weights, momentum, variance = np.zeros((3, num_weights))
    for step in range(1, _TRAINING_STEPS + 1):
        grad = gradient_fn(weights) + _WEIGHT_DECAY * np.append(weights[:-1], 0)
        momentum = 0.9 * momentum + 0.1 * grad
        variance = 0.999 * variance + 0.001 * grad**2
        direction = (
            momentum / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))
