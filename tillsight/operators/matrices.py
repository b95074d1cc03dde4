"""Distributed matrix sums: NumPy processes each Arrow batch, and Spark aggregates across partitions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FAN_IN = 32


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric Arrow column to a vector, or a column of equal-length arrays to a matrix (one per row)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_nested(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a NumPy vector or matrix to an Arrow array; the inverse of `to_numpy`."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def collect_matrix(df: DataFrame, column: str) -> np.ndarray:
    """Collect an array column to the driver as a matrix. The caller must limit the size of `df`."""
    values = df.select(column).toArrow().column(0)
    return to_numpy(values) if len(values) else np.empty((0, 0))


def make_batch_udf(
    func: Callable[..., np.ndarray], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a NumPy function that maps a batch of rows to one value or array per row."""

    def apply(*columns: pa.Array) -> pa.Array:
        return to_arrow(func(*map(to_numpy, columns)))

    return F.arrow_udf(apply, return_type)


def sum_over_rows(
    df: DataFrame, aggregate_batch: Callable[..., np.ndarray]
) -> np.ndarray | None:
    """Sum the fixed-length vector `aggregate_batch(*columns)` over all batches; return None if `df` is empty.

    Uses tree aggregation, so no process receives more than a few dozen partial sums. `df` should be a plain
    scan, checkpointed or cached, because its partitions are counted before it is read.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _total(
            aggregate_batch(*map(to_numpy, batch.columns))
            for batch in batches
            if batch.num_rows
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _total(
            to_numpy(batch.column(0)).sum(axis=0) for batch in batches if batch.num_rows
        )

    renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    partials_df = renamed_df.mapInArrow(aggregate_partition, "total array<double>")
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > _FAN_IN:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        partials_df = partials_df.repartition(num_partitions).mapInArrow(
            merge_partials, "total array<double>"
        )
    totals = collect_matrix(partials_df, "total")
    return totals.sum(axis=0) if len(totals) else None


def _total(vectors: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = sum(vectors)
    if isinstance(total, np.ndarray):
        yield pa.record_batch(
            {"total": to_arrow(total.astype(np.float64).reshape(1, -1))}
        )
