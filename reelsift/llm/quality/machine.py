"""A factorization machine (Rendle 2010) for batches of sparse rows.

The log odds are a linear term plus pairwise interactions: the product of two feature values and the inner product
of their latent factors. The interactions sum to half of ``(sum of x v)^2 - sum of (x v)^2``, computed in one pass.
"""

from dataclasses import dataclass

import numpy as np

from reelsift.functions.arrays import offsets_to_row_indices
from reelsift.llm.quality.features import NUM_STATISTICS

SparseRow = tuple[np.ndarray, np.ndarray]

# Standardized statistics are soft-clipped with tanh at this many standard deviations and scaled to [-1, 1].
_STATISTIC_RANGE = 3.0


@dataclass(frozen=True)
class FactorizationMachine:
    """A second-order factorization machine for binary classification.

    ``table`` has one row per feature: its linear weight followed by its latent factors.
    ``means`` and ``deviations`` standardize the text statistics.
    """

    bias: float
    table: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    def probabilities(self, rows: list[SparseRow]) -> np.ndarray:
        indices, values, offsets = self.inputs(rows)
        return _forward(self.bias, self.table[indices] * values, offsets)[0]

    def inputs(
        self, rows: list[SparseRow]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Concatenate sparse rows into feature indices, a column vector of scaled values, and row offsets."""
        indices, values = (np.concatenate(arrays) for arrays in zip(*rows))
        offsets = np.cumsum([0, *(len(row[0]) for row in rows[:-1])])
        stat_positions = offsets[:, None] + np.arange(NUM_STATISTICS)
        values[stat_positions] = np.tanh(
            (values[stat_positions] - self.means) / (self.deviations * _STATISTIC_RANGE)
        )
        return indices, values[:, None], offsets

    def trained(
        self,
        rows: list[SparseRow],
        labels: np.ndarray,
        batches: np.ndarray,
        learning_rate: float,
        l2_penalty: float,
    ) -> "FactorizationMachine":
        """Return a new model after one AdaGrad step on the log loss for each batch of row indices."""
        bias, params = self.bias, self.table.copy()
        bias_grad_sq_sum = 1.0
        grad_sq_sum = np.ones_like(params)
        for batch in batches:
            indices, values, offsets = self.inputs([rows[i] for i in batch])
            terms = params[indices] * values
            probabilities, sums = _forward(bias, terms, offsets)
            errors = probabilities - labels[batch]
            row_indices = offsets_to_row_indices(np.append(offsets, len(indices)))
            # A weight's derivative is the feature value; a factor's is that value times the sum over the other features.
            entry_grads = sums[row_indices] - terms
            entry_grads[:, 0] = 1
            entry_grads *= values * errors[row_indices, None].astype(np.float32)

            active_indices, inverse = np.unique(indices, return_inverse=True)
            gradient = np.column_stack(
                [np.bincount(inverse, column) for column in entry_grads.T]
            )
            gradient += l2_penalty * params[active_indices]
            grad_sq_sum[active_indices] += gradient**2
            params[active_indices] -= (
                learning_rate * gradient / np.sqrt(grad_sq_sum[active_indices])
            )
            bias_grad_sq_sum += errors.sum() ** 2
            bias -= learning_rate * errors.sum() / bias_grad_sq_sum**0.5
        return FactorizationMachine(float(bias), params, self.means, self.deviations)


def _forward(
    bias: float, terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return probabilities and per-row sums of ``terms``, which holds each feature value times its parameters."""
    sums = np.add.reduceat(terms, offsets)
    factors = terms[:, 1:]
    sum_of_squares = np.add.reduceat(np.einsum("ij,ij->i", factors, factors), offsets)
    log_odds = (
        bias
        + sums[:, 0].astype(np.float64)
        + ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares) / 2
    )
    return (1 + np.tanh(log_odds / 2)) / 2, sums
