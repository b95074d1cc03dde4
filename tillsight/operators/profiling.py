"""Data profiling: column roles, categorical levels, moments and distributions. Each scan covers all columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tillsight.functions.sql_text import (
    with_sql_columns,
    literal_list,
    literal,
    aliased_columns,
    quoted,
)
from tillsight.operators.ordering import top_per_group
from tillsight.operators.quantiles import exact_quantiles, grouped_quantiles
from tillsight.operators.reshape import melt, numeric_columns
from tillsight.runtime import checkpoint, run_concurrently
from tillsight.sources.tables import inline_table

PROFILE_LEVELS = {
    "q0": 0.0,
    "q05": 0.05,
    "q50": 0.5,
    "q95": 0.95,
    "q99": 0.99,
    "q100": 1.0,
}
SUMMARY_LEVELS = {
    f"q{percent:02d}": percent / 100 for percent in (5, *range(10, 100, 10), 95, 99)
}
ROLES = ("categorical", "numeric", "high_cardinality")


class Moments(NamedTuple):
    """Summary statistics of a column's non-null values; `deviation` is the population standard deviation."""

    count: int
    mean: float
    deviation: float
    minimum: float
    maximum: float


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute moments for each column with non-null values. Results for constant columns have no rounding error."""
    is_constant_sql = "min(value) = max(value)"
    aggs = aliased_columns(
        count="count(value)",
        mean=f"IF({is_constant_sql}, min(value), avg(value))",
        deviation=f"IF({is_constant_sql}, 0D, stddev_pop(value))",
        minimum="min(value)",
        maximum="max(value)",
    )
    rows = melt(df, columns, "double").groupBy("column_name").agg(*aggs).collect()
    return {column: Moments(*stats) for column, *stats in rows if stats[0]}


def level_counts(
    df: DataFrame, columns: Sequence[str], value_type: str = "string"
) -> DataFrame:
    """Return the `row_count` for each `column_name` and non-null `value`."""
    long_df = melt(df, columns, value_type).filter("value IS NOT NULL")
    return long_df.groupBy("column_name", "value").agg(F.count("*").alias("row_count"))


def first_distinct_values(
    df: DataFrame, columns: Sequence[str], limit: int
) -> dict[str, list[str]]:
    """Return each column's first `limit` distinct non-null values as strings, in code point order."""
    values_by_column = {column: [] for column in columns}
    for row in top_per_group(
        level_counts(df, columns), ["column_name"], ["value"], limit
    ).collect():
        values_by_column[row.column_name].append(row.value)
    return {column: sorted(values) for column, values in values_by_column.items()}


def _low_cardinality_candidates(df: DataFrame, limit: int) -> list[str]:
    """Return columns that may have at most `limit` distinct values, using approximate counts to avoid a shuffle."""
    estimates = df.selectExpr(
        *(f"approx_count_distinct({quoted(c)}, 0.15)" for c in df.columns)
    ).first()
    return [
        column
        for column, estimate in zip(df.columns, estimates)
        if estimate <= 10 * limit
    ]


def near_constant_columns(df: DataFrame, rare_threshold: float = 0.01) -> list[str]:
    """Return columns with exactly two values, where the rarer one's share of all rows is below `rare_threshold`."""
    near_constant_sql = f"count(*) = 2 AND try_divide(min(row_count), {df.count()}) < {literal(rare_threshold)}"
    flags_df = (
        level_counts(df, _low_cardinality_candidates(df, 2))
        .groupBy("column_name")
        .agg(*aliased_columns(lopsided=near_constant_sql))
    )
    return [row.column_name for row in flags_df.filter("lopsided").collect()]


def _classify_type(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return "text"
    return (
        "time"
        if isinstance(data_type, DateType | TimestampType | TimestampNTZType)
        else "number"
    )


def aggregate_per_column(
    df: DataFrame, aggs_by_column: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Evaluate each column's named aggregates in one aggregation, and return one row per column."""
    structs_sql = ", ".join(
        f"struct({literal(column)} AS column_name, {', '.join(f'{sql} AS {name}' for name, sql in aggs.items())})"
        for column, aggs in aggs_by_column.items()
    )
    return df.selectExpr(f"array({structs_sql}) AS columns").selectExpr(
        "inline(columns)"
    )


def profile(df: DataFrame, levels: Mapping[str, float] = PROFILE_LEVELS) -> DataFrame:
    """Return each column's type category, null count, exact distinct count and, if numeric, exact quantiles."""
    quantiles = exact_quantiles(df, numeric_columns(df), list(levels.values()))
    aggs_by_column = {}
    for field in df.schema:
        values = quantiles.get(field.name, [None] * len(levels))
        aggs_by_column[field.name] = {
            "kind": literal(_classify_type(field.dataType)),
            "row_count": "count(*)",
            "null_count": f"count(*) - count({quoted(field.name)})",
            "distinct_count": f"count(DISTINCT {quoted(field.name)})",
            **{
                name: f"double({literal(value)})" for name, value in zip(levels, values)
            },
        }
    return aggregate_per_column(df, aggs_by_column)


def approximate_profile(
    df: DataFrame,
    measures: Sequence[str],
    levels: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate distinct counts for all columns and quantiles for `measures` in a single scan, using sketches.

    Distinct counts have a standard error of about 0.4%; quantiles have a relative rank error of at most `rank_error`.
    """
    aggs_by_column = {}
    for column in df.columns:
        quoted_col = quoted(column)
        sketch = f"hll_sketch_agg(IF({quoted_col} IS NULL, NULL, xxhash64({quoted_col})), 16)"
        quantiles = f"percentile_approx(double({quoted_col}), array({literal_list(levels.values())}), {round(1 / rank_error)})"
        aggs_by_column[column] = {
            "value_count": f"count({quoted_col})",
            "distinct_estimate": f"hll_sketch_estimate({sketch})",
            **{
                name: f"{quantiles}[{i}]" if column in measures else "double(NULL)"
                for i, name in enumerate(levels)
            },
        }
    return aggregate_per_column(df, aggs_by_column)


def infer_column_roles(
    df: DataFrame,
    min_numeric_values: int = 10,
    max_text_levels: int = 20,
    by_hand: Mapping[str, str] | None = None,
) -> DataFrame:
    """Classify columns as categorical, numeric or high-cardinality by data type and distinct count.

    Distinct counts are exact for columns near the thresholds. `by_hand` maps column names to role overrides.
    """
    by_hand = by_hand or {}
    if unknown := sorted({*by_hand} - {*df.columns} | {*by_hand.values()} - {*ROLES}):
        raise ValueError(f"Unknown columns or roles: {unknown}")
    count_cap = max(min_numeric_values, max_text_levels + 1)
    distinct_counts = dict.fromkeys(df.columns, count_cap)
    for column, values in first_distinct_values(
        df, _low_cardinality_candidates(df, count_cap), count_cap
    ).items():
        distinct_counts[column] = len(values)

    def infer_role(column: str, is_text: bool) -> str:
        if is_text:
            return (
                "high_cardinality"
                if distinct_counts[column] > max_text_levels
                else "categorical"
            )
        return (
            "categorical" if distinct_counts[column] < min_numeric_values else "numeric"
        )

    text_flags = {
        field.name: _classify_type(field.dataType) == "text" for field in df.schema
    }
    rows = [
        (column, is_text, by_hand.get(column) or infer_role(column, is_text))
        for column, is_text in text_flags.items()
    ]
    return inline_table(
        df.sparkSession, rows, "column_name string, is_text boolean, role string"
    )


def describe_numeric(
    df: DataFrame, columns: Sequence[str], levels: Mapping[str, float] = SUMMARY_LEVELS
) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, minimum, maximum and exact quantiles."""
    moments, quantiles = run_concurrently(
        df.sparkSession,
        lambda: column_moments(df, columns),
        lambda: exact_quantiles(df, columns, list(levels.values())),
    )
    rows = []
    for column in columns:
        count, mean, population_std, minimum, maximum = moments.get(
            column, (0, None, None, None, None)
        )
        sample_std = (
            population_std * (count / (count - 1)) ** 0.5 if count > 1 else None
        )
        rows.append(
            (column, count, mean, sample_std, minimum, *quantiles[column], maximum)
        )
    stats_schema = ", ".join(
        f"{name} double" for name in ("mean", "std", "minimum", *levels, "maximum")
    )
    return inline_table(
        df.sparkSession, rows, f"column_name string, value_count bigint, {stats_schema}"
    )


def describe_categorical(
    df: DataFrame, columns: Sequence[str], target: str, rare_threshold: float = 0.01
) -> DataFrame:
    """Return the row count, percentage of all rows and `target` mean for each non-null level."""
    counts_df = checkpoint(
        melt(df, columns, "string", keep=[target])
        .groupBy("column_name", F.col("value").alias("level"))
        .agg(
            *aliased_columns(row_count="count(*)", target_mean=f"avg({quoted(target)})")
        )
    )
    totals_df = counts_df.groupBy("column_name").agg(
        *aliased_columns(all_rows="sum(row_count)", level_count="count(level)")
    )
    # The totals have one row per column, so they are safe to broadcast.
    return (
        counts_df.filter("level IS NOT NULL")
        .join(F.broadcast(totals_df), "column_name")
        .selectExpr(
            "column_name",
            "level",
            "row_count",
            "100 * row_count / all_rows AS percent",
            "level_count",
            "target_mean",
            f"row_count / all_rows < {literal(rare_threshold)} AS is_rare",
        )
    )


def describe_groups(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the `row_count`, total, mean, minimum and maximum for each group and `measure`."""
    return (
        melt(df, measures, "double", keep=keys)
        .groupBy(*keys, F.col("column_name").alias("measure"))
        .agg(
            *aliased_columns(
                row_count="count(*)",
                total="sum(value)",
                mean="avg(value)",
                minimum="min(value)",
                maximum="max(value)",
            )
        )
    )


def group_medians(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the exact `median` for each group and `measure` with non-null values."""
    long_df = melt(df, measures, "double", keep=keys).withColumnRenamed(
        "column_name", "measure"
    )
    return grouped_quantiles(long_df, [*keys, "measure"], "value", {"median": 0.5})


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Count values in `bins` equal-width bins between each column's minimum and maximum, including empty bins."""
    # There is one value range per column, so the table is always small enough to broadcast.
    ranges = []
    for column, moments in column_moments(df, columns).items():
        padding = 0.5 if moments.minimum == moments.maximum else 0.0
        ranges.append(
            (
                column,
                moments.minimum - padding,
                moments.maximum - moments.minimum + 2 * padding,
            )
        )
    ranges = inline_table(
        df.sparkSession, ranges, "column_name string, start double, width double"
    )
    bin_index_sql = f"floor(rint({bins:d} * (value - start) / width * 1e9) / 1e9)"
    counts_df = (
        melt(df, columns, "double")
        .filter("value IS NOT NULL")
        .join(F.broadcast(ranges), "column_name")
        .groupBy(
            "column_name", F.expr(f"int(least({bin_index_sql} + 1, {bins:d})) AS bin")
        )
        .count()
    )
    return (
        with_sql_columns(ranges, bin=f"explode(sequence(1, {bins:d}))")
        .join(counts_df, ["column_name", "bin"], "left")
        .selectExpr(
            "column_name",
            "bin",
            f"start + width * (bin - 1) / {bins:d} AS low",
            f"start + width * bin / {bins:d} AS high",
            "coalesce(count, 0) AS row_count",
        )
    )


def crosstabs(
    df: DataFrame, pairs: Sequence[tuple[str, str]], max_width: int = 10_000
) -> DataFrame:
    """Build long-format contingency tables for `(row_column, col_column)` pairs, with shares and zero-count cells.

    Each table uses only rows where both values are non-null. `row_column` may have any cardinality, but `col_column`
    is limited to `max_width` distinct values, because every row value gets a cell for each of them.
    """
    stack_args = ", ".join(
        f"{literal(a)}, {literal(b)}, string({quoted(a)}), string({quoted(b)})"
        for a, b in pairs
    )
    pair_keys = ["row_column", "col_column"]
    counts_df = checkpoint(
        df.selectExpr(
            f"stack({len(pairs)}, {stack_args}) AS (row_column, col_column, row_value, col_value)"
        )
        .dropna()
        .groupBy(*pair_keys, "row_value", "col_value")
        .count()
    )
    col_totals_df = counts_df.groupBy(*pair_keys, "col_value").agg(
        F.sum("count").alias("count")
    )
    if (
        not col_totals_df.groupBy(*pair_keys)
        .count()
        .filter(f"count > {max_width:d}")
        .isEmpty()
    ):
        raise ValueError(
            f"A col column has more than {max_width} levels; make it the row column or raise max_width."
        )
    headers_df = col_totals_df.groupBy(*pair_keys).agg(
        *aliased_columns(col_values="collect_list(col_value)", total="sum(count)")
    )
    rows_df = counts_df.groupBy(*pair_keys, "row_value").agg(
        *aliased_columns(
            cells="map_from_entries(collect_list(struct(col_value, count)))",
            row_total="sum(count)",
        )
    )
    cells_df = with_sql_columns(
        rows_df.join(F.broadcast(headers_df), pair_keys),
        col_value="explode(col_values)",
    )
    return with_sql_columns(
        cells_df, row_count="coalesce(cells[col_value], 0)"
    ).selectExpr(
        *pair_keys,
        "row_value",
        "col_value",
        "row_count",
        "row_count / total AS total_share",
        "row_count / row_total AS row_share",
    )
