"""Exploratory data analysis for flat tables: profile each column by role and relate it to a target."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.sql_text import literal_list, aliased_columns, quoted
from tillsight.operators import profiling
from tillsight.operators.correlation import correlation_table
from tillsight.operators.reshape import numeric_columns
from tillsight.runtime import checkpoint, run_concurrently
from tillsight.sources.tables import inline_table


def explore(
    df: DataFrame,
    key: str,
    target: str,
    role_overrides: Mapping[str, str] | None = None,
    max_correlation: float = 0.70,
    edge_rows: int = 5,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return a summary row for each column except `key`, plus detailed reports by name. `target` must be numeric.

    Numeric columns report their median and correlation with the target. Categorical columns report the levels with
    the lowest and highest target mean (compared at six decimals, ties broken by code point) and the gap between them.
    """
    spark, data_df = df.sparkSession, df.drop(key)
    roles_df = profiling.infer_column_roles(data_df, by_hand=role_overrides).drop(
        "is_text"
    )
    role_by_column = dict(roles_df.collect())
    numeric_cols = [
        column
        for column in numeric_columns(data_df)
        if role_by_column[column] == "numeric"
    ]
    categorical_cols = [
        column for column in data_df.columns if role_by_column[column] == "categorical"
    ]
    counts_df, numeric_stats_df, histograms_df, corr_df, levels_df = run_concurrently(
        spark,
        lambda: checkpoint(profiling.profile(data_df, levels={})),
        lambda: profiling.describe_numeric(df, numeric_cols),
        lambda: profiling.histograms(df, numeric_cols),
        lambda: correlation_table(df, list(dict.fromkeys([*numeric_cols, target]))),
        lambda: profiling.describe_categorical(df, categorical_cols, target),
    )

    corr_df = corr_df.filter(F.col("column_a").isin(numeric_cols))
    target_corr_df = corr_df.filter(F.col("column_b") == target).selectExpr(
        "column_a AS column_name", "correlation AS target_correlation"
    )
    target_range_aggs = aliased_columns(
        lowest_level="min(struct(round(target_mean, 6), level)).level",
        highest_level="min(struct(-round(target_mean, 6), level)).level",
        target_gap="max(target_mean) - min(target_mean)",
    )
    summary_df = (
        roles_df.join(
            counts_df.select("column_name", "null_count", "distinct_count"),
            "column_name",
        )
        .join(
            numeric_stats_df.selectExpr("column_name", "q50 AS median"),
            "column_name",
            "left",
        )
        .join(target_corr_df, "column_name", "left")
        .join(
            levels_df.filter("target_mean IS NOT NULL")
            .groupBy("column_name")
            .agg(*target_range_aggs),
            "column_name",
            "left",
        )
    )

    corr_df = corr_df.filter(F.col("column_b").isin(numeric_cols))
    col_order = f"array({literal_list(df.columns)})"
    lower_triangle_df = corr_df.filter(
        f"array_position({col_order}, column_b) < array_position({col_order}, column_a)"
    )
    max_corr_df = lower_triangle_df.groupBy(F.col("column_a").alias("column_name")).agg(
        *aliased_columns(
            earlier_column="max_by(column_b, abs(correlation))",
            max_correlation="max(abs(correlation))",
        )
    )
    sort_key = F.col(quoted(key))
    return summary_df, {
        "shape": counts_df.agg(
            *aliased_columns(
                row_count="max(row_count)", column_count=str(len(df.columns))
            )
        ),
        "types": inline_table(spark, df.dtypes, "column_name string, type string"),
        "head": df.orderBy(sort_key).limit(edge_rows),
        "tail": df.orderBy(sort_key.desc()).limit(edge_rows).orderBy(sort_key),
        "levels": levels_df.select(
            "column_name", "level", "row_count", "percent", "target_mean"
        ),
        "numbers": numeric_stats_df,
        "histograms": histograms_df,
        "correlations": corr_df,
        "correlated_columns": max_corr_df.filter(
            F.col("max_correlation") > max_correlation
        ),
    }
