"""Exact, linearly interpolated quantiles that scale to large datasets.

Spark's `percentile` collects every distinct value of a group in one task, and `percentile_approx` is neither
exact nor interpolated.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.sql_text import (
    with_sql_columns,
    case_when,
    literal,
    aliased_columns,
    quoted,
)
from tillsight.operators.ordering import running_totals
from tillsight.operators.reshape import melt
from tillsight.sources.tables import inline_table

QUARTILES = (0.25, 0.5, 0.75)
QUINTILES = (0.2, 0.4, 0.6, 0.8)
TIERS = ("D", "C", "B", "A")

# 256 buckets per power of two between 2^-40 and 2^64; in practice a column populates a few thousand at most.
_LOG_BUCKET = """bigint(sign(value)) * IF(
    abs(value) = double('inf'), 32767, least(greatest(floor(log2(abs(value)) * 256), -10240), 16384) + 10241)"""
_SUB_BUCKET = "floor((value - low) / (high - low) * 1024)"


class _Bucket(NamedTuple):
    low: float
    high: float
    size: int


class _Histogram:
    """Disjoint buckets of one column in ascending order, each with its observed minimum and maximum."""

    def __init__(self, buckets: Sequence[_Bucket]):
        self.buckets = sorted(buckets)
        self.starts = [0, *accumulate(bucket.size for bucket in self.buckets)]

    def position(self, probability: float) -> Fraction:
        return Fraction(probability).limit_denominator(10**9) * (self.starts[-1] - 1)

    def lookup(self, rank: int) -> float | _Bucket:
        """Return the value at `rank` if it is known exactly, otherwise the bucket that contains it."""
        index = bisect_right(self.starts, rank) - 1
        bucket = self.buckets[index]
        offset = rank - self.starts[index]
        if offset == 0 or bucket.low == bucket.high:
            return bucket.low
        return bucket.high if offset == bucket.size - 1 else bucket

    def neighbours(self, probability: float) -> list[float | _Bucket]:
        position = self.position(probability)
        return [self.lookup(math.floor(position)), self.lookup(math.ceil(position))]

    def unresolved(self, probabilities: Sequence[float]) -> set[_Bucket]:
        return {
            bound
            for p in probabilities
            for bound in self.neighbours(p)
            if isinstance(bound, _Bucket)
        }

    def quantile(self, probability: float) -> float:
        lower, upper = self.neighbours(probability)
        return (
            lower
            if lower == upper
            else lower + (upper - lower) * float(self.position(probability) % 1)
        )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return each column's quantiles, interpolated at sorted position `p * (n - 1)`, or None if it has no values.

    The first scan builds a logarithmic histogram of every column. Each later scan splits only the buckets with an
    unresolved target rank into about 1,000 sub-buckets, so two to five scans suffice and only bucket counts are
    shuffled.
    """
    long_df = melt(df, columns, "double", labels=range(len(columns))).withColumnRenamed(
        "column_name", "column"
    )
    values_df = long_df.filter("value IS NOT NULL AND NOT isnan(value)")
    buckets_by_column = _count_buckets(values_df, f"column * 65536L + {_LOG_BUCKET}")
    histograms = {
        column: _Histogram(buckets) for column, buckets in buckets_by_column.items()
    }
    while pending := [
        (column, b)
        for column, hist in histograms.items()
        for b in hist.unresolved(probabilities)
    ]:
        # There are at most two ranges per column and quantile.
        rows = [
            (range_id, column, bucket.low, bucket.high)
            for range_id, (column, bucket) in enumerate(pending)
        ]
        ranges_df = inline_table(
            df.sparkSession, rows, "range bigint, column int, low double, high double"
        )
        in_range_df = values_df.join(F.broadcast(ranges_df), "column").filter(
            "value BETWEEN low AND high"
        )
        sub_buckets = _count_buckets(in_range_df, f"range * 2048 + {_SUB_BUCKET}")
        if sum(b.size for buckets in sub_buckets.values() for b in buckets) != sum(
            b.size for _, b in pending
        ):
            raise RuntimeError(
                "The values changed between two scans; checkpoint the frame first."
            )
        for column, buckets in sub_buckets.items():
            unsplit_buckets = set(histograms[column].buckets) - histograms[
                column
            ].unresolved(probabilities)
            histograms[column] = _Histogram([*unsplit_buckets, *buckets])
    return {
        name: [
            histograms[column].quantile(p) if column in histograms else None
            for p in probabilities
        ]
        for column, name in enumerate(columns)
    }


def _count_buckets(values_df: DataFrame, bucket_sql: str) -> dict[int, list[_Bucket]]:
    aggregations = aliased_columns(
        column="max(column)", low="min(value)", high="max(value)", size="count(*)"
    )
    counts_df = (
        values_df.groupBy(*aliased_columns(bucket=bucket_sql))
        .agg(*aggregations)
        .drop("bucket")
    )
    buckets_by_column = defaultdict(list)
    for column, low, high, size in zip(*counts_df.toArrow().to_pydict().values()):
        buckets_by_column[column].append(_Bucket(low, high, size))
    return buckets_by_column


def rank_distinct_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return one row per group and distinct non-null `value`.

    `ties` counts the rows with that value, `below` those with a smaller value, and `n` the group's non-null rows.
    """
    values_df = df.selectExpr(
        *map(quoted, keys), f"double({quoted(column)}) AS value"
    ).filter("value IS NOT NULL")
    counts_df = values_df.groupBy(*keys, "value").agg(F.count("*").alias("ties"))
    return running_totals(counts_df, keys, ["value"], ["ties"]).selectExpr(
        *map(quoted, keys),
        "value",
        "ties",
        "ties_running - ties AS below",
        "ties_total AS n",
    )


def value_at_rank(rank_sql: str) -> str:
    """Build a SQL aggregate over `rank_distinct_values` output for the value at the zero-based rank `rank_sql`."""
    return f"max(IF(below <= {rank_sql}, value, NULL))"


def quantile_from_ranks(probability: float) -> str:
    """Build a SQL aggregate over `rank_distinct_values` output for the group's exact quantile."""
    fraction = Fraction(probability).limit_denominator(10**4)
    scaled = f"({fraction.numerator} * (n - 1))"
    denom = fraction.denominator
    lower = value_at_rank(f"{scaled} DIV {denom}")
    upper = value_at_rank(f"({scaled} + {denom - 1}) DIV {denom}")
    return f"({lower} + ({upper} - {lower}) * (max({scaled} % {denom}) / {denom}))"


def grouped_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles per group, one named column per probability, for any number and size of groups."""
    quantiles = {name: quantile_from_ranks(p) for name, p in probabilities.items()}
    return (
        rank_distinct_values(df, keys, column)
        .groupBy(*keys)
        .agg(*aliased_columns(**quantiles))
    )


def bin_by_edges(
    value_sql: str, edges: Sequence[float | None], labels: Sequence[str | int]
) -> str:
    """Build SQL that maps `value_sql` to a bin label using right-inclusive `edges`, so equal values share a bin."""
    conditions = [f"{value_sql} <= {literal(edge)}" for edge in edges] + [
        f"{value_sql} IS NOT NULL"
    ]
    return case_when(zip(conditions, labels, strict=True))


def with_tiers(
    df: DataFrame,
    column: str,
    output_column: str = "segment",
    labels: Sequence[str] = TIERS,
) -> DataFrame:
    """Add equal-frequency tiers of `column`, labelled from lowest to highest. Scans `df` several times."""
    probabilities = [i / len(labels) for i in range(1, len(labels))]
    edges = exact_quantiles(df, [column], probabilities)[column]
    return with_sql_columns(
        df, **{output_column: bin_by_edges(quoted(column), edges, labels)}
    )
