"""Maximum likelihood estimation for models with a few positive parameters. Spark aggregates the log-likelihood."""

import warnings
from collections.abc import Mapping
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

MAX_ITERATIONS = 60
# Step size, on the log scale, for the finite-difference gradient and Hessian.
FINITE_DIFFERENCE_STEP = 1e-3
# Convergence tolerance: stop when the next step's predicted log-likelihood gain per row is below this.
MIN_GAIN = 1e-6
# A weak log-normal prior centred on the initial values keeps unidentified parameters finite.
PRIOR_VARIANCE = 25.0


class ConvergenceWarning(RuntimeWarning):
    """A fit reached its iteration limit. The returned parameters are the best found so far, not the optimum."""


def log_gamma(x: Column) -> Column:
    """Compute the log-gamma function for x > 0 to eight digits, using Stirling's series at x + 5."""
    z = x + 5
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    return (
        (z - 0.5) * log(z)
        - z
        + 0.9189385332046727
        + series
        - log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4))
    )


def maximise_likelihood(
    df: DataFrame,
    log_likelihood: Column,
    initial_params: Mapping[str, float],
    max_iterations: int = MAX_ITERATIONS,
) -> dict[str, float]:
    """Return the parameters that maximise the likelihood of ``df``, weighting each row by its ``weight`` column.

    ``log_likelihood`` references the parameters as columns. Uses Newton's method on the log-parameters, evaluating all
    the points needed for a step in a single pass over ``df``, which must be materialised and non-empty.
    Emits a :class:`ConvergenceWarning` if the fit does not converge within ``max_iterations``.
    """
    prior_mean = np.log(list(initial_params.values()))
    axes = np.eye(len(initial_params)) * FINITE_DIFFERENCE_STEP
    pairs = list(combinations(range(len(initial_params)), 2))
    offsets = np.vstack(
        [
            np.zeros(len(initial_params)),
            axes,
            -axes,
            *(axes[i] + axes[j] for i, j in pairs),
        ]
    )

    best_point = prior_mean
    best_value = -np.inf
    step = np.zeros(len(initial_params))
    for _ in range(max_iterations):
        points = best_point + step + offsets
        totals, total_weight = _evaluate_log_likelihood(
            df, log_likelihood, list(initial_params), np.exp(points)
        )
        values = (
            totals - ((points - prior_mean) ** 2).sum(axis=1) / (2 * PRIOR_VARIANCE)
        ) / total_weight
        if not values[0] > best_value:
            step /= 4
            if np.abs(step).max() < FINITE_DIFFERENCE_STEP:
                break
            continue
        best_point, best_value = points[0], values[0]
        step, predicted_gain = _newton_step(values, pairs, len(initial_params))
        if predicted_gain < MIN_GAIN:
            break
    else:
        message = f"The fit of {', '.join(initial_params)} had not converged after {max_iterations} passes"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)
    return dict(zip(initial_params, np.exp(best_point).tolist(), strict=True))


def _evaluate_log_likelihood(
    df: DataFrame, log_likelihood: Column, param_names: list[str], points: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the total log-likelihood at each point, and the total weight."""
    points_sql = ", ".join(
        f"({i}, {', '.join(f'{x!r}D' for x in point)})"
        for i, point in enumerate(points.tolist())
    )
    sums = (
        df.selectExpr(
            "*", f"inline(array({points_sql})) AS (point, {', '.join(param_names)})"
        )
        .groupBy("point")
        .agg(
            F.sum(log_likelihood * col("weight")).alias("total"),
            F.sum("weight").alias("weight"),
        )
        .collect()
    )
    return np.array([row.total for row in sorted(sums)], dtype=float), sums[0].weight


def _newton_step(
    values: np.ndarray, pairs: list[tuple[int, int]], num_params: int
) -> tuple[np.ndarray, float]:
    """Return the Newton step computed from finite differences, and its predicted gain."""
    (centre,), forward, backward, corners = np.split(
        values, [1, 1 + num_params, 1 + 2 * num_params]
    )
    gradient = (forward - backward) / (2 * FINITE_DIFFERENCE_STEP)
    second_diffs = np.diag(forward + backward - 2 * centre)
    for (i, j), corner in zip(pairs, corners, strict=True):
        second_diffs[i, j] = second_diffs[j, i] = (
            corner - forward[i] - forward[j] + centre
        )

    # Using the Hessian's absolute eigenvalues gives an ascent direction even where the objective is not concave.
    eigenvalues, eigenvectors = np.linalg.eigh(second_diffs / FINITE_DIFFERENCE_STEP**2)
    step = eigenvectors @ np.clip(
        eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), 1e-9), -1, 1
    )
    return step, float(gradient @ step) / 2
