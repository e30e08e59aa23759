"""Linear support vector machines for sparse datasets small enough to train on in a single task."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from bevmart.llm.arrays import sizes_to_offsets, sum_per_group

MAX_EPOCHS = 50
TOLERANCE = 0.01


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in CSR format. Row i is `bounds[i]:bounds[i + 1]` of `columns` and `values`."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def where(self, mask: np.ndarray) -> "SparseRows":
        """Return the rows selected by a boolean mask."""
        sizes = np.diff(self.bounds)
        entry_mask = np.repeat(mask, sizes)
        return SparseRows(
            self.columns[entry_mask],
            self.values[entry_mask],
            sizes_to_offsets(sizes[mask]),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return sum_per_group(weights.take(self.columns) * self.values, self.bounds)


def train_svm(
    features: SparseRows, labels: np.ndarray, num_features: int, cost: float
) -> np.ndarray:
    """Fit weights that minimise the class-balanced squared hinge loss, given labels of +1 or -1.

    Implements Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
    Training is deterministic for the same rows in the same order.
    """
    weights = np.zeros(num_features)
    duals = np.zeros(len(features))
    class_sizes = np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0))
    ridge = class_sizes / (cost * len(features))
    examples = [
        (features.columns[a:b], features.values[a:b])
        for a, b in pairwise(features.bounds)
    ]
    hessian_diag = sum_per_group(features.values**2, features.bounds) + ridge
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(features)):
            columns, values = examples[row]
            gradient = (
                labels[row] * (weights.take(columns) @ values)
                - 1
                + ridge[row] * duals[row]
            )
            step = max(-gradient / hessian_diag[row], -duals[row])
            if step:
                duals[row] += step
                weights[columns] += step * labels[row] * values
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < TOLERANCE:
            break
    return weights.astype(np.float32)
