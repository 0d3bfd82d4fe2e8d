"""Sparse logistic regression trained with FTRL-Proximal (McMahan et al., 2013)."""

from dataclasses import dataclass

import numpy as np

from fairskies.llm.arrays import row_sums, run_bounds


def sigmoid(margins: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format: feature indices, their values, and row offsets (``bounds``)."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def counting(
        cls, row_indices: np.ndarray, features: np.ndarray, n_rows: int
    ) -> "SparseRows":
        """Build a count matrix from (row, feature) pairs. Feature indices must be below ``2 ** 32``."""
        keys = np.sort(row_indices << 32 | features)
        runs = run_bounds(keys)
        unique_keys = keys[runs[:-1]]
        return cls(
            unique_keys & 0xFFFFFFFF,
            np.diff(runs),
            np.searchsorted(unique_keys, np.arange(n_rows + 1) << 32),
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute the log-odds of each row. The last entry of ``weights`` is the intercept."""
        return (
            row_sums(weights[self.features] * self.values, self.bounds, np.float64)
            + weights[-1]
        )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal hyperparameters and update rule.

    The optimizer state is an array with one column per feature and a final column for the intercept. Its two rows are
    the paper's ``z`` (adjusted sum of gradients) and ``n`` (sum of squared gradients).

    Attributes:
        alpha: With ``beta``, sets the per-coordinate learning rate, ``alpha / (beta + sqrt(n))``.
        l1: L1 regularization strength. A weight is exactly zero while ``abs(z) <= l1``.
        l2: L2 regularization strength, which shrinks the nonzero weights.
        non_negative: Whether to constrain feature weights to be non-negative.
    """

    alpha: float
    beta: float = 1.0
    l1: float = 0.0
    l2: float = 0.0
    non_negative: bool = False

    @staticmethod
    def start(n_features: int) -> np.ndarray:
        """Return the initial optimizer state."""
        return np.zeros((2, n_features + 1))

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the state. The last is the intercept, which has no L1 penalty or sign constraint."""
        thresholded_z = np.minimum(z + self.l1, 0)
        if not self.non_negative:
            thresholded_z += np.maximum(z - self.l1, 0)
        thresholded_z[-1] = z[-1]
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, state: np.ndarray, rows: SparseRows, labels: np.ndarray) -> None:
        """Update the state in place, one example at a time."""
        all_z, all_n = state
        features = np.insert(rows.features.astype(np.int64), rows.bounds[1:], -1)
        values = np.insert(rows.values.astype(np.float64), rows.bounds[1:], 1.0)
        bounds = rows.bounds + np.arange(len(rows.bounds))
        for start, end, label in zip(bounds, bounds[1:], labels):
            active, x = features[start:end], values[start:end]
            z, n = all_z[active], all_n[active]
            weights = self.weights(z, n)
            gradient = (sigmoid((weights * x).sum()) - label) * x
            new_n = n + gradient * gradient
            all_z[active] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
            )
            all_n[active] = new_n
