"""Ranks, top-k and running totals that avoid sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.numbers import constant_array
from tillsight.functions.sql_text import with_sql_columns, aliased_columns, quoted
from tillsight.runtime import checkpoint

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index within the partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    limit: int | None,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top `limit` rows per group, ranked from 1. Use `limit=None` (all rows) only for small groups.

    Spark applies the limit within each input partition before the shuffle, which reduces skew from large groups.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return (
        ranked_df
        if limit is None
        else ranked_df.filter(f"{quoted(rank_col)} <= {limit:d}")
    )


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row according to `order_by`."""
    return top_per_group(df, keys, order_by, 1, "_first").drop("_first")


def row_numbers(
    df: DataFrame, order_by: Order, output_col: str = "row_no"
) -> tuple[DataFrame, int]:
    """Return `df` with global row numbers starting at 1, and its row count. `order_by` must have no ties.

    Rows are range-partitioned, numbered within each partition, then offset by the sizes of the preceding
    partitions. The checkpoint keeps the sampled range boundaries stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        with_sql_columns(
            sorted_df,
            _range="spark_partition_id()",
            _place=f"monotonically_increasing_id() & {_POSITION_MASK}",
        )
    )
    partition_sizes = dict(indexed_df.groupBy("_range").count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0)
            for i in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    row_number = constant_array(offsets, "bigint")[F.col("_range")] + F.expr(
        "_place + 1"
    )
    return (
        indexed_df.withColumn(output_col, row_number).drop("_range", "_place"),
        offsets[-1],
    )


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, measures: Sequence[str]
) -> DataFrame:
    """Add `<measure>_running` (cumulative sum including the current row) and `<measure>_total` for each group.

    `order_by` must have no ties within a group. Large groups are split across range partitions; each partition
    is summed independently, then offset by the group's totals from the preceding partitions.
    """
    group_key = F.struct(*keys) if keys else F.lit(0)
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    tagged_df = checkpoint(
        partitioned_df.withColumns(
            {"_group": group_key, "_slice": F.spark_partition_id()}
        )
    )

    prior_window = "PARTITION BY _group ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    sum_exprs = {measure: f"sum({quoted(measure)})" for measure in measures}
    offsets_df = (
        tagged_df.groupBy("_group", "_slice")
        .agg(*aliased_columns(**sum_exprs))
        .select(
            "_group",
            "_slice",
            *aliased_columns(
                **{
                    f"_{m}_shift": f"coalesce({sql} OVER ({prior_window}), 0)"
                    for m, sql in sum_exprs.items()
                }
            ),
            *aliased_columns(
                **{
                    f"{m}_total": f"{sql} OVER (PARTITION BY _group)"
                    for m, sql in sum_exprs.items()
                }
            ),
        )
    )
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Without the hint, Spark may broadcast `tagged_df`, which would put each group back in a single task.
    return (
        tagged_df.join(offsets_df.hint("shuffle_hash"), ["_group", "_slice"])
        .withColumns(
            {
                f"{m}_running": F.sum(m).over(running_window) + F.col(f"_{m}_shift")
                for m in measures
            }
        )
        .drop("_group", "_slice", *(f"_{m}_shift" for m in measures))
    )
