"""Helpers for unpivoting columns into rows, so that one aggregation covers many columns in a single scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from tillsight.functions.sql_text import literal, quoted


def melt(
    df: DataFrame,
    columns: Sequence[str],
    value_type: str,
    keep: Sequence[str] = (),
    labels: Sequence[str | int] | None = None,
) -> DataFrame:
    """Unpivot `columns` to long format: the `keep` columns, `column_name` (the name or its label) and `value`."""
    if not columns:
        null_columns = [
            "string(NULL) AS column_name",
            f"CAST(NULL AS {value_type}) AS value",
        ]
        return df.filter("FALSE").selectExpr(*map(quoted, keep), *null_columns)
    stack_args = ", ".join(
        f"{literal(label)}, CAST({quoted(column)} AS {value_type})"
        for label, column in zip(labels or columns, columns)
    )
    return df.selectExpr(
        *map(quoted, keep),
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)",
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the string columns in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in exclude
    ]


def columns_containing(df: DataFrame, substring: str) -> list[str]:
    """Return the column names that contain `substring`, in schema order."""
    return [column for column in df.columns if substring in column]
