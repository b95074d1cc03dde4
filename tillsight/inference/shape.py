"""Tests of a distribution's shape: Shapiro-Wilk (Royston, 1995) and skewness (D'Agostino, 1970)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillsight.functions.distributions import (
    normal_tail,
    normal_two_sided,
    zero_tiny_p_value,
    with_normal_quantile,
)
from tillsight.functions.sql_text import with_sql_columns, aliased_columns, polynomial
from tillsight.operators.reshape import melt

# Royston's polynomial coefficients, constant term first: corrections to the two outermost weights in 1 / sqrt(n),
# and the normalising transformation of W in n (for n <= 11) or ln(n) (for n >= 12).
_OUTER_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056)
_INNER_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_N_GAMMA_COEFFS = (-2.273, 0.459)
_SMALL_N_MEAN_COEFFS = (0.544, -0.39978, 0.025054, -0.0006714)
_SMALL_N_LOG_STD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_N_LOG_STD_COEFFS = (-0.4803, -0.082676, 0.0030302)

# Aggregates over rows with a normal `score` and the `centred` value.
SHAPIRO_SUMS = {
    "_squares": "sum(centred * centred)",
    "_score_squares": "sum(score * score)",
    "_products": "sum(score * centred)",
    "_outer_score": "max(score)",
    "_inner_score": "max(IF(rank = n - 1 AND n > 5, score, 0D))",
    "_outer_range": "sum((int(rank = n) - int(rank = 1)) * centred)",
    "_inner_range": "sum((int(rank = n - 1) - int(rank = 2)) * centred)",
}


def with_normal_scores(ranks_df: DataFrame) -> DataFrame:
    """Add `score`, the expected normal order statistic for each 1-based `rank` in a sample of size `n`."""
    return with_normal_quantile(ranks_df, "(rank - 0.375D) / (n + 0.25D)", "score")


def with_shapiro_wilk(sums_df: DataFrame) -> DataFrame:
    """Compute `w` and `p_normal` from `n` and `SHAPIRO_SUMS`. Both are null if n < 3 or the sample is constant."""
    inv_sqrt_n = "(1 / sqrt(n))"
    outer_weight = f"try_divide(_outer_score, sqrt(_score_squares)) + {polynomial(inv_sqrt_n, _OUTER_WEIGHT_COEFFS)}"
    inner_weight = f"try_divide(_inner_score, sqrt(_score_squares)) + {polynomial(inv_sqrt_n, _INNER_WEIGHT_COEFFS)}"
    weights_df = with_sql_columns(
        sums_df,
        _outer=f"IF(n = 3, sqrt(0.5D), {outer_weight})",
        _inner=f"IF(n > 5, {inner_weight}, 0D)",
    )
    middle_weight = """IF(n = 3, 0D, sqrt(try_divide(
        1 - 2 * _outer * _outer - 2 * _inner * _inner,
        _score_squares - 2 * _outer_score * _outer_score - 2 * _inner_score * _inner_score)))"""
    middle_products = (
        "(_products - _outer_score * _outer_range - _inner_score * _inner_range)"
    )
    weighted_sum = f"{middle_weight} * {middle_products} + _outer * _outer_range + _inner * _inner_range"
    w = f"least(try_divide(pow({weighted_sum}, 2), _squares), 1D)"
    w_stat_df = with_sql_columns(
        weights_df, w=f"IF(n >= 3 AND _squares > 0, {w}, NULL)"
    )

    capped_n = "double(least(n, 11))"
    gamma_term = f"({polynomial(capped_n, _SMALL_N_GAMMA_COEFFS)} - ln(1 - w))"
    small_n_z = f"(-ln({gamma_term}) - {polynomial(capped_n, _SMALL_N_MEAN_COEFFS)}) / exp({polynomial(capped_n, _SMALL_N_LOG_STD_COEFFS)})"
    large_n_z = f"(ln(1 - w) - {polynomial('ln(n)', _LARGE_N_MEAN_COEFFS)}) / exp({polynomial('ln(n)', _LARGE_N_LOG_STD_COEFFS)})"
    p_normal = f"""CASE
        WHEN w IS NULL THEN NULL
        WHEN w = 1 THEN 1D
        WHEN n = 3 THEN greatest(6 / pi() * asin(sqrt(w)) - 2, 0D)
        WHEN n <= 11 AND {gamma_term} <= 0 THEN 0D
        ELSE {normal_tail("_z")} END"""
    z_score_df = with_sql_columns(
        w_stat_df, _z=f"IF(n <= 11, {small_n_z}, {large_n_z})"
    )
    return with_sql_columns(z_score_df, p_normal=p_normal).drop(
        *SHAPIRO_SUMS, "_outer", "_inner", "_z"
    )


def skewness_tests(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's biased `skewness` and the test's `z` and `p_value`, which require at least eight values."""
    skewness_df = (
        melt(df, columns, "double")
        .groupBy("column_name")
        .agg(
            *aliased_columns(
                row_count="count(value)",
                skewness="IF(min(value) < max(value), skewness(value), NULL)",
            )
        )
    )
    kurtosis = "3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))"
    sample_size_df = with_sql_columns(
        skewness_df, n="IF(row_count >= 8, double(row_count), NULL)"
    )
    standardized_df = with_sql_columns(
        sample_size_df,
        standardized="skewness * sqrt((n + 1) * (n + 3) / (6 * (n - 2)))",
        excess=f"sqrt(2 * ({kurtosis} - 1)) - 2",
    )
    z = "try_divide(asinh(standardized * sqrt(excess / 2)), sqrt(log1p(excess) / 2))"
    results_df = with_sql_columns(
        with_sql_columns(standardized_df, z=z),
        p_value=zero_tiny_p_value(normal_two_sided("z")),
    )
    return results_df.select("column_name", "row_count", "skewness", "z", "p_value")
