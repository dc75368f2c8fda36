"""Sparse matrix multiplication and the optimiser shared by the linear classifiers."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class SparseMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transposed(self) -> "SparseMatrix":
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        if dense.ndim == 2:
            return np.stack([self @ column for column in dense.T.copy()], axis=1)
        return np.bincount(self.rows, self.values * dense[self.columns], self.shape[0])


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    x0: np.ndarray,
    num_steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    params = x0.copy()
    first_moment = np.zeros_like(x0)
    second_moment = np.zeros_like(x0)
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(params)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params -= learning_rate * (1 - (step - 1) / num_steps) * direction
    return params
