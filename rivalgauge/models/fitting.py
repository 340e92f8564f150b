"""Iterative fitting routines that raise an error if they do not converge."""

from collections.abc import Callable

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

MAX_ITERATIONS = 10_000
TOLERANCE = 1e-14


def fit_to_convergence(estimator: Estimator, training_df: DataFrame) -> Model:
    """Fit a model and raise if it reaches the iteration limit, where Spark ML stops silently."""
    model = estimator.setMaxIter(MAX_ITERATIONS).fit(training_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the model has not converged in {MAX_ITERATIONS} iterations"
        )
    return model


def solve_symmetric(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system `matvec(x) = target` by conjugate gradients.

    `diagonal` is the Jacobi preconditioner. The matrix is never materialized, so each
    matrix-vector product can be a single aggregation over a table.
    """
    solution, residual = np.zeros_like(target), target
    direction = residual / diagonal
    rho = residual @ (residual / diagonal)
    for _ in range(MAX_ITERATIONS):
        if np.linalg.norm(residual) <= TOLERANCE * np.linalg.norm(target):
            return solution
        product = matvec(direction)
        step = rho / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        rho, previous_rho = residual @ (residual / diagonal), rho
        direction = residual / diagonal + rho / previous_rho * direction
    raise RuntimeError(f"the model has not converged in {MAX_ITERATIONS} iterations")
