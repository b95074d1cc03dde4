"""Penalised maximum likelihood estimation on a DataFrame, for models with a few positive parameters."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.numbers import double_array
from tillsight.functions.sql_text import aliased_columns
from tillsight.operators.matrices import collect_matrix, sum_over_rows
from tillsight.runtime import checkpoint
from tillsight.sources.tables import inline_table

# Takes the parameters and one array per column; returns the per-row log-likelihood followed by its partial derivatives.
LogLikelihood = Callable[..., Sequence[np.ndarray]]
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-17
_SHIFT = 10


@dataclass(frozen=True)
class FitResult:
    """Fitted parameters, final objective value, input row count and convergence status."""

    parameters: dict[str, float]
    objective: float
    rows: int
    converged: bool


def log_gamma(x: np.ndarray | float) -> np.ndarray:
    """Compute the log-gamma function for positive values using Stirling's series."""
    y = x + _SHIFT
    series = (
        np.polyval(
            [-691 / 360360, 1 / 1188, -1 / 1680, 1 / 1260, -1 / 360, 1 / 12], y**-2.0
        )
        / y
    )
    rising_factorial = np.prod([x + i for i in range(_SHIFT)], axis=0)
    return (
        (y - 0.5) * np.log(y)
        - y
        + np.log(2 * np.pi) / 2
        + series
        - np.log(rising_factorial)
    )


def digamma(x: np.ndarray | float) -> np.ndarray:
    """Compute the derivative of `log_gamma`."""
    y = x + _SHIFT
    series = np.polyval(
        [-691 / 32760, 1 / 132, -1 / 240, 1 / 252, -1 / 120, 1 / 12, 0], y**-2.0
    )
    return np.log(y) - 0.5 / y - series - sum(1 / (x + i) for i in range(_SHIFT))


def fit_maximum_likelihood(
    df: DataFrame,
    log_likelihood: LogLikelihood,
    parameter_scales: Mapping[str, float],
    penalty: float,
) -> FitResult | None:
    """Minimise `-mean(log-likelihood) + penalty * sum((parameter / scale)^2)`, or return None if `df` is empty.

    Each exact evaluation runs a Spark job over the distinct rows, so a coarse histogram is used to warm-start
    the optimiser and approximate the Hessian. A few Newton steps on the exact objective then refine the fit.
    """
    weighted_rows = checkpoint(
        df.groupBy(*df.columns).agg(*aliased_columns(weight="double(count(*))"))
    )
    row_array = double_array(["weight", *df.columns]).alias("packed")
    bins = aliased_columns(
        **{
            f"{column}_cell": f"least(floor(6 * log1p({column})), 99)"
            for column in df.columns
        }
    )
    centroids = aliased_columns(
        weight="sum(weight)",
        **{c: f"sum(weight * {c}) / sum(weight)" for c in df.columns},
    )
    histogram = collect_matrix(
        weighted_rows.groupBy(*bins).agg(*centroids).select(row_array), "packed"
    )
    if not len(histogram):
        return None
    row_count = histogram[:, 0].sum()
    scales = np.array(list(parameter_scales.values()))
    packed_rows = weighted_rows.select(row_array)

    def make_objective(aggregate: Callable[[Callable], np.ndarray]) -> Objective:
        def evaluate(log_parameters: np.ndarray) -> tuple[float, np.ndarray]:
            normalised = np.exp(log_parameters)
            parameters = normalised * scales
            mean = (
                aggregate(
                    lambda batch: np.array(log_likelihood(parameters, *batch.T[1:]))
                    @ batch[:, 0]
                )
                / row_count
            )
            return (
                penalty * normalised @ normalised - mean[0],
                2 * penalty * normalised**2 - mean[1:] * parameters,
            )

        return evaluate

    approx_objective = make_objective(lambda batch_fn: batch_fn(histogram))
    candidates = [
        _minimize_newton(
            approx_objective, approx_objective, np.full(len(scales), start)
        )
        for start in (-2.0, 0.0)
    ]
    warm_start, _, _ = min(candidates, key=lambda candidate: candidate[1])
    optimum, loss, converged = _minimize_newton(
        make_objective(lambda batch_fn: sum_over_rows(packed_rows, batch_fn)),
        approx_objective,
        warm_start,
    )
    return FitResult(
        dict(zip(parameter_scales, (np.exp(optimum) * scales).tolist())),
        float(loss),
        round(row_count),
        converged,
    )


def _minimize_newton(
    objective: Objective, hessian_objective: Objective, point: np.ndarray
) -> tuple[np.ndarray, float, bool]:
    loss, gradient = objective(point)
    step_size = 1.0
    for _ in range(_MAX_ITERATIONS):
        deltas = 1e-4 * np.eye(len(point))
        hessian = np.array(
            [
                hessian_objective(point + delta)[1]
                - hessian_objective(point - delta)[1]
                for delta in deltas
            ]
        )
        eigenvalues, eigenvectors = np.linalg.eigh((hessian + hessian.T) / 4e-4)
        step = -eigenvectors @ (
            eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), 1e-10)
        )
        if -gradient @ step < _CONVERGENCE_TOLERANCE or np.abs(gradient).max() < 1e-10:
            return point, loss, True
        trial_point = point + step_size * step / max(1.0, np.abs(step).max() / 2)
        trial_loss, trial_gradient = objective(trial_point)
        if trial_loss <= loss + 1e-12 * abs(loss):
            point, loss, gradient, step_size = (
                trial_point,
                trial_loss,
                trial_gradient,
                1.0,
            )
        else:
            step_size /= 2
    return point, loss, False


def build_fit_report(spark: SparkSession, **fits: FitResult | None) -> DataFrame:
    """Return one row per model and parameter, with the objective value and convergence status."""
    rows = [
        (model, parameter, value, fit.rows, fit.objective, fit.converged)
        for model, fit in fits.items()
        if fit is not None
        for parameter, value in fit.parameters.items()
    ]
    schema = "model string, parameter string, value double, customers bigint, objective double, converged boolean"
    return inline_table(spark, rows, schema)
