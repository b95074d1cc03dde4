"""Gamma-Gamma model of customer spend per order (Fader, Hardie and Lee, 2005)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tillsight.customers.likelihood import (
    FitResult,
    digamma,
    fit_maximum_likelihood,
    log_gamma,
)
from tillsight.functions.sql_text import literal


def _log_likelihood(
    parameters: np.ndarray, x: np.ndarray, monetary: np.ndarray
) -> list:
    p, q, v = parameters
    spend = x * monetary
    log_spend_share = -np.log1p(v / spend)
    log_prior_share = -np.log1p(spend / v)
    log_normaliser = log_gamma(p * x + q) - log_gamma(p * x) - log_gamma(q)
    shared_gradient = digamma(p * x + q)
    return [
        log_normaliser
        + p * x * log_spend_share
        + q * log_prior_share
        - np.log(monetary),
        x * (shared_gradient - digamma(p * x) + log_spend_share),
        shared_gradient - digamma(q) + log_prior_share,
        q / v - (p * x + q) / (spend + v),
    ]


def fit_spend_model(histories: DataFrame, penalty: float = 0.01) -> FitResult | None:
    """Fit p, q and v on customers with positive frequency and spend. Mean spend is finite only if q exceeds 1."""
    buyers = histories.filter("frequency > 0 AND monetary > 0").select(
        "frequency", "monetary"
    )
    return fit_maximum_likelihood(
        buyers, _log_likelihood, dict.fromkeys("pqv", 1.0), penalty
    )


def expected_order_value(fit: FitResult) -> str:
    """Return SQL for expected spend per order: the customer's mean, shrunk towards the population mean.

    Customers with no purchases get the population mean, or null if that mean is not finite.
    """
    p, q, v = map(literal, fit.parameters.values())
    posterior_mean_sql = (
        f"try_divide({p} * ({v} + frequency * monetary), {p} * frequency + {q} - 1)"
    )
    return f"IF(frequency > 0 OR {q} > 1, {posterior_mean_sql}, NULL)"
