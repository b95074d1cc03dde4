"""BG/NBD model of customer purchase frequency and dropout (Fader, Hardie and Lee, 2005).

Input purchase histories have `frequency`, `recency` (weeks from first to last purchase) and `age` (in weeks).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.customers.likelihood import (
    FitResult,
    digamma,
    fit_maximum_likelihood,
    log_gamma,
)
from tillsight.functions.numbers import double_array
from tillsight.functions.sql_text import literal, aliased_columns, weighted_sum
from tillsight.operators.matrices import make_batch_udf

_HISTORY_COLUMNS = ("frequency", "recency", "age")


def _log_likelihood(
    parameters: np.ndarray, x: np.ndarray, recency: np.ndarray, age: np.ndarray
) -> list:
    r, alpha, a, b = parameters
    shifted_b = b + np.maximum(x - 1, 0)
    log_active = -(r + x) * np.log(alpha + age)
    log_dropout = np.where(
        x > 0, np.log(a / shifted_b) - (r + x) * np.log(alpha + recency), -np.inf
    )
    log_mixture = np.logaddexp(log_active, log_dropout)
    p_dropout = np.exp(log_dropout - log_mixture)
    gamma_term = log_gamma(r + x) - log_gamma(r) + r * np.log(alpha)
    beta_term = (
        log_gamma(a + b) - log_gamma(b) + (log_gamma(b + x) - log_gamma(a + b + x))
    )
    shared_gradient = digamma(a + b) - digamma(a + b + x)
    return [
        gamma_term + beta_term + log_mixture,
        digamma(r + x)
        - digamma(r)
        - (1 - p_dropout) * np.log1p(age / alpha)
        - p_dropout * np.log1p(recency / alpha),
        r / alpha
        - (r + x) * ((1 - p_dropout) / (alpha + age) + p_dropout / (alpha + recency)),
        shared_gradient + p_dropout / a,
        shared_gradient + digamma(b + x) - digamma(b) - p_dropout / shifted_b,
    ]


def fit_purchase_model(
    histories: DataFrame, penalty: float = 0.001
) -> FitResult | None:
    """Fit r, alpha, a and b. In the penalty term, alpha is normalised by the maximum age."""
    max_age = histories.agg(F.max("age")).first()[0]
    parameter_scales = {"r": 1.0, "alpha": max_age or 1.0, "a": 1.0, "b": 1.0}
    return fit_maximum_likelihood(
        histories.select(*_HISTORY_COLUMNS), _log_likelihood, parameter_scales, penalty
    )


def _compute_expected_purchases(
    parameters: Sequence[float], weeks: np.ndarray, histories: np.ndarray
) -> np.ndarray:
    """Evaluate the published expectation using Euler's transformation, with the division by `a - 1` cancelled.

    In this form the hypergeometric series shrinks as frequency grows, which avoids overflow.
    """
    r, alpha, a, b = parameters
    x, recency, age = (np.repeat(column, len(weeks)) for column in histories.T)
    horizon = np.tile(weeks, len(histories))
    z = horizon / (alpha + age + horizon)
    upper = a + b - 1 - r
    lower = a + b - 1 + x

    series = upper / lower * z
    unconverged = np.arange(len(z))
    term = series.copy()
    k = 1
    while len(unconverged):
        term = (
            term
            * (upper + k)
            * (a + k - 1)
            / ((lower[unconverged] + k) * (k + 1))
            * z[unconverged]
        )
        series[unconverged] += term
        above_tolerance = np.abs(term) > 1e-17 * np.abs(series[unconverged])
        unconverged = unconverged[above_tolerance]
        term = term[above_tolerance]
        k = k + 1

    log_decay = np.log1p(-z)
    expected_if_active = (
        -(np.expm1((a - 1) * log_decay) / (a - 1) if a != 1 else log_decay)
        - np.exp((a - 1) * log_decay) * series
    )
    log_odds_dropout = np.log(a / (b + np.maximum(x - 1, 0))) + (r + x) * np.log(
        (alpha + age) / (alpha + recency)
    )
    p_active = np.where(x > 0, np.exp(-np.logaddexp(0, log_odds_dropout)), 1.0)
    return (lower * expected_if_active * p_active).reshape(len(histories), len(weeks))


def expected_purchases(fit: FitResult, weeks: Sequence[float]) -> Column:
    """Return an array column of each customer's cumulative expected purchases for each forecast horizon in `weeks`."""
    parameters = list(fit.parameters.values())
    horizons = np.array(weeks, dtype=float)
    forecast_udf = make_batch_udf(
        lambda histories: _compute_expected_purchases(parameters, horizons, histories),
        "array<double>",
    )
    return forecast_udf(double_array(_HISTORY_COLUMNS))


def build_calibration_table(
    histories: DataFrame, fit: FitResult | None, max_frequency: int = 7
) -> DataFrame:
    """Return `observed` and `expected` customer counts by `purchases`; the last bin is `max_frequency` or more."""
    r, alpha, a, b = fit.parameters.values() if fit else (1.0, 1.0, 1.0, 1.0)

    def log_beta(u: float, w: float) -> float:
        return math.lgamma(u) + math.lgamma(w) - math.lgamma(u + w)

    def no_dropout_count_sql(x: int) -> str:
        coefficient = math.exp(math.lgamma(r + x) - math.lgamma(r) - math.lgamma(x + 1))
        probability_sql = f"({literal(alpha)} / ({literal(alpha)} + age))"
        return f"coalesce(sum({literal(coefficient)} * pow({probability_sql}, {literal(r)}) * pow(1 - {probability_sql}, {x})), 0)"

    def expected_count_sql(x: int) -> str:
        p_active = math.exp(log_beta(a, b + x) - log_beta(a, b))
        p_dropout = (
            math.exp(log_beta(a + 1, b + (x - 1)) - log_beta(a, b)) if x else 0.0
        )
        tail_count_sql = " - ".join(["customers", *(f"poisson_{k}" for k in range(x))])
        return weighted_sum(
            [f"poisson_{x}", f"({tail_count_sql})"], [p_active, p_dropout]
        )

    totals = histories.agg(
        *aliased_columns(customers="count(*)"),
        *aliased_columns(
            **{
                f"observed_{x}": f"count_if(least(frequency, {max_frequency}) = {x})"
                for x in range(max_frequency + 1)
            }
        ),
        *aliased_columns(
            **{f"poisson_{x}": no_dropout_count_sql(x) for x in range(max_frequency)}
        ),
    )
    expected_exprs = [expected_count_sql(x) for x in range(max_frequency)]
    expected_exprs.append(" - ".join(["customers", *expected_exprs]))
    rows_sql = ", ".join(
        f"{x}, observed_{x}, {expr}" for x, expr in enumerate(expected_exprs)
    )
    return totals.selectExpr(
        f"stack({max_frequency + 1}, {rows_sql}) AS (purchases, observed, expected)"
    )
