"""Sparse logistic regression with counterfactual logit pairing (Garg et al., 2019), fitted on a bounded sample."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MAX_SWEEPS = 2_000
# Stop when a full sweep's estimated loss reduction per example is at most this value.
_TOLERANCE = 1e-6


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(self.columns, self.values * vector[self.rows], n_columns)

    def by_column(self, n_columns: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values of each column's entries."""
        order = np.argsort(self.columns, kind="stable")
        indices_by_column = np.split(
            order, np.searchsorted(self.columns[order], np.arange(1, n_columns))
        )
        return [
            (self.rows[indices], self.values[indices].astype(np.float64))
            for indices in indices_by_column
        ]


class Penalties(NamedTuple):
    """Regularisation strengths.

    `lasso` scales each weight (L1) and `ridge` half its square (L2). `pairing` scales the mean squared logit difference
    of the counterfactual pairs and is applied per example.
    """

    lasso: float
    ridge: float
    pairing: float


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit(
    examples: SparseRows,
    labels: np.ndarray,
    pair_diffs: SparseRows,
    pair_weights: np.ndarray,
    n_columns: int,
    penalties: Penalties,
) -> np.ndarray:
    """Fit weights that minimise the log loss of `examples` plus the penalties. Column 0 is the unpenalised intercept.

    Each row of `pair_diffs` is the feature difference between a sentence and its counterfactual, and `pair_weights`
    gives the fraction of all pairs it represents. Weights other than the intercept are non-negative, so adding harmless
    words cannot offset harmful ones. Uses coordinate descent with clipped Newton steps, most negative gradient first.
    """
    weights = np.zeros(n_columns)
    logits = np.zeros(examples.n_rows)
    logit_diffs = np.zeros(pair_diffs.n_rows)
    pair_penalties = 2 * penalties.pairing * examples.n_rows * pair_weights
    columns = list(
        zip(examples.by_column(n_columns), pair_diffs.by_column(n_columns), strict=True)
    )
    for _ in range(_MAX_SWEEPS):
        gradients = examples.transposed_times(sigmoid(logits) - labels, n_columns)
        gradients += pair_diffs.transposed_times(
            pair_penalties * logit_diffs, n_columns
        )
        active_set = np.flatnonzero((weights > 0) | (gradients < -penalties.lasso))
        loss_reduction = 0.0
        for column in (
            0,
            *active_set[np.argsort(gradients[active_set], kind="stable")],
        ):
            (rows, values), (pair_rows, diffs) = columns[column]
            probs = sigmoid(logits[rows])
            weighted_diffs = pair_penalties[pair_rows] * diffs
            gradient = (
                values @ (probs - labels[rows])
                + weighted_diffs @ logit_diffs[pair_rows]
            )
            gradient += (
                penalties.lasso + penalties.ridge * weights[column] if column else 0
            )
            curvature = (
                values**2 @ (probs * (1 - probs))
                + weighted_diffs @ diffs
                + penalties.ridge
            )
            max_step = 1 / values.max(initial=1)
            step = max(
                min(-gradient / curvature, max_step),
                -max_step,
                -weights[column] if column else -np.inf,
            )
            weights[column] += step
            logits[rows] += step * values
            logit_diffs[pair_rows] += step * diffs
            loss_reduction -= step * gradient / 2
        if loss_reduction <= _TOLERANCE * examples.n_rows:
            return weights
    raise ArithmeticError(f"The classifier did not converge in {_MAX_SWEEPS} sweeps.")
