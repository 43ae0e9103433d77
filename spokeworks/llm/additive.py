"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

The log-odds are a sum of lookup tables, one per binned feature and one per selected feature pair (Lou et al.,
"Accurate intelligible models with pairwise interactions", 2013). Boosting cycles through the tables and adds a
shallow tree fitted only on that table's bins, so each table can be interpreted as the effect of its features.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 64
PAIR_BINS = 16
TREE_DEPTH = 2
LEARNING_RATE = 0.1
LEAF_L2_PENALTY = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature. ``edges`` holds the interior bin edges of each axis."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        bin_indices = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)

    def totals(self, cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(cells, weights, self.table.size).reshape(self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        return sum(
            (term.table.flat[term.cells(values)] for term in self.terms),
            np.full(len(values), self.intercept),
        )


def fit(
    values: np.ndarray, labels: np.ndarray, cycles: int, pairs: int
) -> AdditiveModel:
    """Fit the main effects, then the ``pairs`` pairwise interactions that best explain the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)
    main_effects = _init_terms(values, 1, BINS)
    _boost(main_effects, values, labels, log_odds, cycles)
    probs = sigmoid(log_odds)

    def compute_gain(term: Term) -> float:
        cells = term.cells(values)
        residuals = term.totals(cells, labels - probs)
        return (
            _fit_tree(residuals, term.totals(cells, probs * (1 - probs)), TREE_DEPTH)
            * residuals
        ).sum()

    interactions = sorted(
        _init_terms(values, 2, PAIR_BINS), key=compute_gain, reverse=True
    )[:pairs]
    _boost(interactions, values, labels, log_odds, cycles // 2)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _init_terms(values: np.ndarray, order: int, num_bins: int) -> list[Term]:
    edges = [_compute_bin_edges(column, num_bins) for column in values.T]
    return [
        Term(
            features,
            tuple(edges[f] for f in features),
            np.zeros([len(edges[f]) + 1 for f in features]),
        )
        for features in combinations(range(len(edges)), order)
    ]


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges: half at quantiles, half evenly spaced to resolve the sparse tails of low-quality data."""
    if not len(column):
        return column
    fractions = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    return np.union1d(
        np.quantile(column, fractions), column.min() + fractions * np.ptp(column)
    )


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
) -> None:
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(cycles):
        for term, cells in zip(terms, cells_by_term):
            probs = sigmoid(log_odds)
            residuals = term.totals(cells, labels - probs)
            hessians = term.totals(cells, probs * (1 - probs))
            update = LEARNING_RATE * _fit_tree(residuals, hessians, TREE_DEPTH)
            term.table[...] += update
            log_odds += update.ravel()[cells]


def _fit_tree(residuals: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Greedily fit a tree to per-cell residual and Hessian sums, and return the Newton step of each cell's leaf."""
    resid_sum = residuals.sum()
    hess_sum = hessians.sum()
    best_gain = resid_sum**2 / (hess_sum + LEAF_L2_PENALTY)
    best_split = None
    for axis in range(residuals.ndim if depth else 0):
        other_axes = tuple(dim for dim in range(residuals.ndim) if dim != axis)
        left_resid = residuals.sum(other_axes).cumsum()[:-1]
        left_hess = hessians.sum(other_axes).cumsum()[:-1]
        gains = left_resid**2 / (left_hess + LEAF_L2_PENALTY) + (
            resid_sum - left_resid
        ) ** 2 / (hess_sum - left_hess + LEAF_L2_PENALTY)
        if gains.max(initial=0) > best_gain:
            # Splits across empty bins have equal gain, so pick the middle one to maximise the margin.
            best_gain = gains.max()
            best_split = (
                axis,
                np.quantile(np.flatnonzero(gains == gains.max()), 0.5, method="lower"),
            )
    if best_split is None:
        return np.full(residuals.shape, resid_sum / (hess_sum + LEAF_L2_PENALTY))
    axis, split_bin = best_split
    children = zip(
        np.split(residuals, [split_bin + 1], axis),
        np.split(hessians, [split_bin + 1], axis),
    )
    return np.concatenate([_fit_tree(*child, depth - 1) for child in children], axis)
