"""Per-column outlier detection and removal."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.sql_text import literal, quoted
from tillsight.operators.profiling import aggregate_per_column
from tillsight.operators.quantiles import exact_quantiles


class Bounds(NamedTuple):
    """Lower and upper quantiles, with Tukey fences 1.5 * (q3 - q1) beyond them; all None for an empty column."""

    q1: float | None
    q3: float | None
    low: float | None
    high: float | None


def outlier_bounds(
    df: DataFrame, columns: Sequence[str], levels: tuple[float, float] = (0.25, 0.75)
) -> dict[str, Bounds]:
    """Compute each column's outlier bounds from its exact quantiles at the two `levels`."""
    bounds_by_column = dict.fromkeys(columns, Bounds(None, None, None, None))
    for column, (q1, q3) in exact_quantiles(df, columns, levels).items():
        if q1 is not None:
            bounds_by_column[column] = Bounds(
                q1, q3, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            )
    return bounds_by_column


def _crosses_bound_sql(column: str, operator: str, bound: float | None) -> str:
    return f"coalesce({quoted(column)} {operator} {literal(bound)}, FALSE)"


def _is_outlier_sql(column: str, bounds: Bounds) -> str:
    return f"({_crosses_bound_sql(column, '<', bounds.low)} OR {_crosses_bound_sql(column, '>', bounds.high)})"


def outlier_counts(df: DataFrame, bounds_by_column: Mapping[str, Bounds]) -> DataFrame:
    """Return one row per column with its bounds and the counts of values strictly `below` and `above` them."""
    aggs_by_column = {
        column: {
            **{
                name: f"double({literal(value)})"
                for name, value in bounds._asdict().items()
            },
            "below": f"count_if({_crosses_bound_sql(column, '<', bounds.low)})",
            "above": f"count_if({_crosses_bound_sql(column, '>', bounds.high)})",
        }
        for column, bounds in bounds_by_column.items()
    }
    return aggregate_per_column(df, aggs_by_column).selectExpr(
        "*", "below + above > 0 AS has_outliers"
    )


def outlier_keys(
    df: DataFrame, key: str, bounds_by_column: Mapping[str, Bounds]
) -> DataFrame:
    """Return the `key` and `column_name` of each value strictly outside its column's bounds."""
    outlier_cols_sql = ", ".join(
        f"IF({_is_outlier_sql(column, bounds)}, {literal(column)}, NULL)"
        for column, bounds in bounds_by_column.items()
    )
    return df.select(
        key, F.expr(f"explode(array_compact(array({outlier_cols_sql}))) AS column_name")
    )


def drop_outliers(df: DataFrame, bounds_by_column: Mapping[str, Bounds]) -> DataFrame:
    """Drop rows with any value strictly outside its column's bounds. Nulls are never outliers.

    Bounds are rounded to nine decimals so that floating-point error does not exclude values exactly on a bound.
    """
    rounded = {
        column: Bounds(*(value and round(value, 9) for value in bounds))
        for column, bounds in bounds_by_column.items()
    }
    return df.filter(
        f"NOT ({' OR '.join(_is_outlier_sql(column, bounds) for column, bounds in rounded.items())})"
    )
