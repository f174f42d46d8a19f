"""A generalised additive model with pairwise interactions (GA2M) for binary classification.

Follows Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (KDD 2013). Cyclic gradient boosting
fits a shallow tree to one feature at a time, so each feature's trees sum to a single lookup table over its bins.
The feature pairs that best explain the residuals are then fitted as two-dimensional tables.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boost features, then the top ``pairs``, for ``cycles`` rounds each; ``ridge`` (L2) shrinks small leaves."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6
    cycles: int = 60
    leaves: int = 3
    learning_rate: float = 0.05
    ridge: float = 2.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per feature and bin boundaries given by ``edges``."""

    features: Sequence[int]
    edges: Sequence[np.ndarray]
    table: np.ndarray

    def cells(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bin_indices = [
            np.searchsorted(edges, feature_matrix[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose class 1 log-odds are the intercept plus one table entry per term."""

    intercept: float
    terms: Sequence[Term]

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row of the feature matrix."""
        log_odds = np.full(len(feature_matrix), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(feature_matrix)]
        return _logistic(log_odds)

    def to_json(self) -> str:
        """Serialize the model to a JSON string that ``from_json`` can load."""
        terms = [vars(term) for term in self.terms]
        return json.dumps(
            {"intercept": self.intercept, "terms": terms}, default=np.ndarray.tolist
        )

    @classmethod
    def from_json(cls, text: str) -> AdditiveModel:
        """Deserialize a model from the output of ``to_json``."""
        payload = json.loads(text)
        terms = [
            Term(t["features"], list(map(np.array, t["edges"])), np.array(t["table"]))
            for t in payload["terms"]
        ]
        return cls(payload["intercept"], terms)


def fit(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    settings: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model to 0/1 labels. If either class is absent, it predicts the smoothed prior (0.5 for empty input)."""
    positive_count = int(labels.sum())
    intercept = float(np.log((positive_count + 1) / (len(labels) - positive_count + 1)))
    if positive_count in (0, len(labels)):
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(labels), intercept)
    feature_indices = range(feature_matrix.shape[1])

    main_effects = _init_terms(
        feature_matrix, [(feature,) for feature in feature_indices], settings.bins
    )
    _boost(main_effects, _fit_interval_tree, labels, log_odds, settings)

    grad_hess = _gradients_and_hessians(labels, log_odds)
    candidates = _init_terms(
        feature_matrix, list(combinations(feature_indices, 2)), settings.pair_bins
    )
    candidates.sort(
        key=lambda candidate: -_quadrant_gains(
            _histogram(*candidate, grad_hess), settings.ridge
        ).max()
    )
    interactions = candidates[: settings.pairs]
    _boost(interactions, _fit_quadrant_tree, labels, log_odds, settings)
    return AdditiveModel(intercept, [term for term, _ in main_effects + interactions])


def _init_terms(
    feature_matrix: np.ndarray, feature_groups: list[tuple[int, ...]], max_bins: int
) -> list[tuple[Term, np.ndarray]]:
    """Create a zero-filled term for each feature group, paired with each row's cell index."""
    edges = [_quantile_edges(feature, max_bins) for feature in feature_matrix.T]
    bin_indices = [
        np.searchsorted(feature_edges, feature)
        for feature_edges, feature in zip(edges, feature_matrix.T)
    ]
    terms = [
        Term(
            group,
            [edges[f] for f in group],
            np.zeros([len(edges[f]) + 1 for f in group]),
        )
        for group in feature_groups
    ]
    return [
        (
            t,
            np.ravel_multi_index(
                [bin_indices[f] for f in t.features], t.table.shape
            ).astype(np.int32),
        )
        for t in terms
    ]


def _quantile_edges(feature: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute approximately equal-frequency bin edges, each midway between two adjacent observed values."""
    unique_values = np.unique(feature)
    lower_indices = np.unique(
        np.searchsorted(
            unique_values,
            np.quantile(feature, np.arange(1, max_bins) / max_bins, method="lower"),
        )
    )
    lower_indices = lower_indices[lower_indices + 1 < len(unique_values)]
    return (unique_values[lower_indices] + unique_values[lower_indices + 1]) / 2


def _boost(
    binned_terms: list[tuple[Term, np.ndarray]],
    fit_tree: Callable,
    labels: np.ndarray,
    log_odds: np.ndarray,
    settings: BoostingConfig,
) -> None:
    """Add one tree, scaled by the learning rate, to each term per cycle, updating ``log_odds`` in place."""
    for _ in range(settings.cycles):
        for term, cell_indices in binned_terms:
            step = settings.learning_rate * fit_tree(
                _histogram(
                    term, cell_indices, _gradients_and_hessians(labels, log_odds)
                ),
                settings,
            )
            term.table[...] += step
            log_odds += step.ravel()[cell_indices]


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of each row's log loss."""
    probabilities = _logistic(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _histogram(
    term: Term, cell_indices: np.ndarray, grad_hess: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(cell_indices, weights, term.table.size).reshape(
                term.table.shape
            )
            for weights in grad_hess
        ]
    )


def _fit_interval_tree(histogram: np.ndarray, settings: BoostingConfig) -> np.ndarray:
    """Greedily split one feature's bins into intervals by gain and assign each interval its Newton step."""
    prefix_sums = np.pad(histogram.cumsum(axis=1), [(0, 0), (1, 0)])
    splits = [0, histogram.shape[1]]
    for _ in range(settings.leaves - 1):
        gains = np.zeros(histogram.shape[1])
        for start, end in pairwise(splits):
            left = prefix_sums[:, start:end] - prefix_sums[:, [start]]
            parent = prefix_sums[:, [end]] - prefix_sums[:, [start]]
            child_gains = _gain(left, settings.ridge) + _gain(
                parent - left, settings.ridge
            )
            gains[start:end] = child_gains - _gain(parent, settings.ridge)
        splits = sorted({*splits, int(gains.argmax())})
    gradient, hessian = np.diff(prefix_sums[:, splits])
    return np.repeat(gradient / (hessian + settings.ridge), np.diff(splits))


def _fit_quadrant_tree(histogram: np.ndarray, settings: BoostingConfig) -> np.ndarray:
    """Split two features once each at the highest-gain point and assign each quadrant its Newton step."""
    gains = _quadrant_gains(histogram, settings.ridge)
    split_row, split_column = np.unravel_index(gains.argmax(), gains.shape)
    step = np.zeros(gains.shape)
    for rows in (slice(split_row + 1), slice(split_row + 1, None)):
        for columns in (slice(split_column + 1), slice(split_column + 1, None)):
            gradient, hessian = histogram[:, rows, columns].sum(axis=(1, 2))
            step[rows, columns] = gradient / (hessian + settings.ridge)
    return step


def _quadrant_gains(histogram: np.ndarray, ridge: float) -> np.ndarray:
    """Compute the total gain of the four quadrants for every pair of split points, using cumulative sums."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return sum(
        _gain(quadrant, ridge)
        for quadrant in (
            top_left,
            top - top_left,
            left - top_left,
            total - top - left + top_left,
        )
    )


def _gain(grad_hess_sums: np.ndarray, ridge: float) -> np.ndarray:
    return grad_hess_sums[0] ** 2 / (grad_hess_sums[1] + ridge)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
