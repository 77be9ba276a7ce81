"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are a sum of table lookups: one table per feature and one per selected feature pair. The tables are
trained by cyclic boosting, which fits a shallow tree to the current residuals for each term in turn.
See Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013).
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Features = Mapping[str, np.ndarray]

# The L2 penalty is added to each leaf's Hessian and leaf values are clipped, so a few rows cannot distort a table.
_L2_PENALTY = 0.01
_MAX_LEAF_VALUE = 4.0


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for binning and boosting."""

    feature_bins: int = 256
    feature_rounds: int = 40
    pairs: int = 8
    pair_bins: int = 16
    pair_rounds: int = 20
    learning_rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds contributions, indexed by the bins of one feature or a feature pair."""

    features: tuple[str, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, features: tuple[str, ...], edges: Mapping[str, np.ndarray]
    ) -> "Term":
        term_edges = tuple(edges[name] for name in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, features: Features) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, features[name])
            for name, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def log_odds(self, features: Features) -> np.ndarray:
        return self.table.ravel()[self.cells(features)]


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def contributions(self, features: Features) -> np.ndarray:
        """Return the log-odds contributions as an array of shape (n_terms, n_rows)."""
        return np.array([term.log_odds(features) for term in self.terms])

    def probability(self, contributions: np.ndarray) -> np.ndarray:
        return _sigmoid(sum(contributions, self.intercept))


def fit_additive_model(
    features: Features, labels: np.ndarray, params: BoostingParams | None = None
) -> AdditiveModel:
    """Fit main effects, then the interactions that best explain the residuals. With no rows, the model predicts 0.5."""
    params = params or BoostingParams()
    positives = labels.sum()
    intercept = float(np.log((positives + 1) / (len(labels) - positives + 1)))
    log_odds = np.full(len(labels), intercept)

    def boost(
        terms: Sequence[Term], fit_tree: Callable[[np.ndarray], np.ndarray], rounds: int
    ) -> None:
        cells_by_term = [term.cells(features) for term in terms]
        for _ in range(rounds):
            for term, cells in zip(terms, cells_by_term, strict=True):
                step = params.learning_rate * fit_tree(
                    _build_histogram(
                        term, cells, _compute_loss_derivatives(labels, log_odds)
                    )
                )
                term.table[...] += step
                log_odds[...] += step.ravel()[cells]

    feature_edges = {
        name: _compute_bin_edges(values, params.feature_bins)
        for name, values in features.items()
    }
    main_effects = [Term.blank((name,), feature_edges) for name in features]
    boost(main_effects, _fit_interval_tree, params.feature_rounds)

    pair_edges = {
        name: _compute_bin_edges(values, params.pair_bins)
        for name, values in features.items()
    }
    derivatives = _compute_loss_derivatives(labels, log_odds)
    interactions = sorted(
        (Term.blank(pair, pair_edges) for pair in combinations(features, 2)),
        key=lambda term: -_compute_quadrant_gains(
            _build_histogram(term, term.cells(features), derivatives)
        ).max(),
    )[: params.pairs]
    boost(interactions, _fit_quadrant_tree, params.pair_rounds)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values: most at quantiles, some in the widest gaps quantiles miss."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: max_bins // 8]
    ranks = np.linspace(0, len(values), max_bins - len(gap_indices), endpoint=False)[1:]
    quantile_indices = np.minimum(
        np.searchsorted(np.cumsum(counts), ranks), len(midpoints) - 1
    )
    return midpoints[np.union1d(gap_indices, quantile_indices)]


def _compute_loss_derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's residual (negative gradient) and Hessian under the logistic loss."""
    probability = _sigmoid(log_odds)
    return labels - probability, probability * (1 - probability)


def _build_histogram(
    term: Term, cells: np.ndarray, derivatives: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum the residuals and Hessians for each cell of a term's table."""
    return np.array(
        [
            np.bincount(cells, values, term.table.size).reshape(term.table.shape)
            for values in derivatives
        ]
    )


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _compute_leaf_values(histogram: np.ndarray) -> np.ndarray:
    newton_step = histogram[0].sum() / (histogram[1].sum() + _L2_PENALTY)
    return np.full(
        histogram.shape[1:], np.clip(newton_step, -_MAX_LEAF_VALUE, _MAX_LEAF_VALUE)
    )


def _fit_interval_tree(histogram: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    if depth == 0 or histogram.shape[1] == 1:
        return _compute_leaf_values(histogram)
    cumulative = histogram.cumsum(axis=1)
    split_index = 1 + np.argmax(
        _gain(cumulative[:, :-1]) + _gain(cumulative[:, -1:] - cumulative[:, :-1])
    )
    return np.concatenate(
        [
            _fit_interval_tree(child, depth - 1)
            for child in np.split(histogram, [split_index], axis=1)
        ]
    )


def _compute_quadrant_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain from splitting both features immediately after each cell."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return (
        _gain(top_left)
        + _gain(top - top_left)
        + _gain(left - top_left)
        + _gain(total - top - left + top_left)
    )


def _fit_quadrant_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits each of two features once, and return the leaf value for each cell."""
    gains = _compute_quadrant_gains(histogram)
    row, column = np.unravel_index(np.argmax(gains), gains.shape)
    halves = np.split(histogram, [row + 1], axis=1)
    return np.block(
        [
            [
                _compute_leaf_values(quadrant)
                for quadrant in np.split(half, [column + 1], axis=2)
            ]
            for half in halves
        ]
    )
