"""Pearson correlations between columns, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tillsight.functions.numbers import double_array
from tillsight.operators.matrices import sum_over_rows
from tillsight.operators.profiling import Moments, column_moments, near_constant_columns
from tillsight.operators.reshape import numeric_columns
from tillsight.sources.tables import inline_table

# Treat values as constant when the ratio of centred to uncentred sum of squares is this small (rounding error).
_CONSTANT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Correlations:
    """Column moments and pairwise matrices; `pearson` is NaN if a column is constant or has fewer than two values."""

    moments: dict[str, Moments]
    pair_counts: np.ndarray
    pearson: np.ndarray


def correlations(df: DataFrame, columns: Sequence[str]) -> Correlations:
    """Compute the correlation matrix in two scans: one for the means, one for matrix products of centred values."""
    moments = column_moments(df, columns)
    means = np.array(
        [moments[column].mean if column in moments else 0.0 for column in columns]
    )

    def compute_co_moments(batch: np.ndarray) -> np.ndarray:
        present = (~np.isnan(batch)).astype(np.float64)
        centred = np.nan_to_num(batch - means)
        return np.stack(
            [
                present.T @ present,
                centred.T @ present,
                (centred**2).T @ present,
                centred.T @ centred,
            ]
        )

    totals = (
        sum_over_rows(df.select(double_array(columns)), compute_co_moments)
        if moments
        else None
    )
    shape = (4, len(columns), len(columns))
    counts, sums, sum_sq, cross_products = (
        np.zeros(shape) if totals is None else totals.reshape(shape)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        centred_sum_sq = sum_sq - sums**2 / counts
        centred_sum_sq[
            ~(centred_sum_sq > _CONSTANT_TOLERANCE * sum_sq) | (counts < 2)
        ] = np.nan
        pearson = np.clip(
            (cross_products - sums * sums.T / counts)
            / np.sqrt(centred_sum_sq * centred_sum_sq.T),
            -1,
            1,
        )
    np.fill_diagonal(pearson, pearson.diagonal().round())
    return Correlations(moments, counts.astype(np.int64), pearson)


def correlation_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered pair of columns, with its `pair_count` and `correlation`."""
    result = correlations(df, columns)
    rows = [
        (
            columns[i],
            columns[j],
            int(result.pair_counts[i, j]),
            None if np.isnan(value) else float(value),
        )
        for (i, j), value in np.ndenumerate(result.pearson)
    ]
    schema = "column_a string, column_b string, pair_count bigint, correlation double"
    return inline_table(df.sparkSession, rows, schema)


def redundancy_report(
    df: DataFrame, max_correlation: float = 0.9, rare_threshold: float = 0.01
) -> DataFrame:
    """Flag redundant columns: those highly correlated with a preceding column, or binary and near-constant."""
    numeric_cols = numeric_columns(df)
    abs_corr = np.abs(correlations(df, numeric_cols).pearson)
    max_abs_corr = {
        column: max(
            (float(value) for value in abs_corr[i, :i] if not np.isnan(value)),
            default=None,
        )
        for i, column in enumerate(numeric_cols)
    }
    near_constant = near_constant_columns(df, rare_threshold)
    rows = [
        (
            column,
            max_abs_corr.get(column),
            (max_abs_corr.get(column) or 0) > max_correlation,
            column in near_constant,
        )
        for column in df.columns
    ]
    schema = "column_name string, max_correlation double, is_correlated boolean, is_near_constant boolean"
    return inline_table(df.sparkSession, rows, schema)
