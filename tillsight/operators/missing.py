"""Missing value analysis and imputation. Only nulls count as missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.sql_text import (
    with_sql_columns,
    literal,
    aliased_columns,
    quoted,
)
from tillsight.operators.correlation import correlation_table
from tillsight.operators.joins import join_lookup
from tillsight.operators.quantiles import grouped_quantiles
from tillsight.operators.reshape import melt
from tillsight.runtime import checkpoint


def _null_indicators(columns: Sequence[str]) -> list[str]:
    return [f"int({quoted(column)} IS NULL) AS {quoted(column)}" for column in columns]


def missingness_vs_target(df: DataFrame, target: str) -> DataFrame:
    """For each column with nulls, report the null count and the `target` count and mean for null and non-null rows."""
    indicators_df = df.selectExpr(
        *_null_indicators(df.columns), f"{quoted(target)} AS _target"
    )
    target_if_missing = "IF(value = 1, _target, NULL)"
    target_if_present = "IF(value = 0, _target, NULL)"
    aggs = aliased_columns(
        missing_count="sum(value)",
        missing_percent="100 * sum(value) / count(*)",
        targets_missing=f"count({target_if_missing})",
        targets_present=f"count({target_if_present})",
        mean_missing=f"avg({target_if_missing})",
        mean_present=f"avg({target_if_present})",
    )
    long_df = melt(indicators_df, df.columns, "int", keep=["_target"])
    return long_df.groupBy("column_name").agg(*aggs).filter("missing_count > 0")


def missing_totals(df: DataFrame) -> DataFrame:
    """Return a single row with the counts of total rows, missing cells and incomplete rows."""
    null_count_sql = " + ".join(
        f"int({quoted(column)} IS NULL)" for column in df.columns
    )
    return df.selectExpr(f"{null_count_sql} AS gaps").agg(
        *aliased_columns(
            row_count="count(*)",
            missing_cells="coalesce(sum(gaps), 0)",
            incomplete_rows="count_if(gaps > 0)",
        )
    )


def gap_patterns(df: DataFrame) -> DataFrame:
    """Return the row count and share of each observed missingness pattern (comma-separated null column names)."""
    null_cols_sql = ", ".join(
        f"IF({quoted(column)} IS NULL, {literal(column)}, NULL)"
        for column in df.columns
    )
    null_count_sql = " + ".join(
        f"int({quoted(column)} IS NULL)" for column in df.columns
    )
    return df.groupBy(
        *aliased_columns(
            pattern=f"concat_ws(',', {null_cols_sql})", missing_columns=null_count_sql
        )
    ).agg(
        *aliased_columns(
            row_count="count(*)", share=f"try_divide(count(*), {df.count()})"
        )
    )


def gap_correlations(df: DataFrame) -> DataFrame:
    """Compute correlations between the null indicators of all partially null columns."""
    row_count, *non_null_counts = df.selectExpr(
        "count(*)", *(f"count({quoted(c)})" for c in df.columns)
    ).first()
    partially_null_cols = [
        column
        for column, count in zip(df.columns, non_null_counts)
        if 0 < count < row_count
    ]
    return correlation_table(
        df.selectExpr(*_null_indicators(df.columns)), partially_null_cols
    )


def impute_by_group(
    df: DataFrame, column: str, keys: Sequence[str], strategy: str = "median"
) -> DataFrame:
    """Impute nulls with the `mean` or exact `median` of their group. Rows with a null key are not imputed."""
    non_null_key_df = df.dropna(subset=list(keys))
    if strategy == "median":
        fill_values_df = grouped_quantiles(
            non_null_key_df, keys, column, {"_typical": 0.5}
        )
    elif strategy == "mean":
        fill_values_df = non_null_key_df.groupBy(*keys).agg(
            F.avg(column).alias("_typical")
        )
    else:
        raise ValueError(f"Unknown statistic {strategy!r}.")
    joined_df = join_lookup(df, checkpoint(fill_values_df), keys, "left")
    imputed_df = with_sql_columns(
        joined_df, **{column: f"coalesce({quoted(column)}, _typical)"}
    )
    return imputed_df.select(*map(quoted, df.columns))
