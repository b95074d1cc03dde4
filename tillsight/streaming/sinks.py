"""Streaming sinks with exactly-once semantics across restarts.

Each sink stores its table in `<folder>/table` and its offsets and state in `<folder>/checkpoint`. By default it
processes all available files and returns. With a `trigger_interval`, such as "1 minute", it runs until stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillsight.operators.joins import join_lookup
from tillsight.operators.ordering import first_per_group
from tillsight.runtime import checkpoint
from tillsight.sources.keyed_table import KeyedTable


def upsert_aggregates(
    agg_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Upsert the groups updated by each micro-batch, and return the table.

    Each batch contains the full current aggregates for those groups, so replaying it after a failure is idempotent.
    """
    table = KeyedTable(agg_df.sparkSession, f"{folder}/table", agg_df.schema, keys)
    _run_query(
        _for_each_batch(agg_df, table.upsert).outputMode("update"),
        folder,
        trigger_interval,
    )
    return table.read()


def upsert_latest(
    stream_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    folder: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Upsert the latest row per key from each micro-batch using `merge_batch`, and return the table."""
    table = KeyedTable(
        stream_df.sparkSession, f"{folder}/table", stream_df.schema, keys
    )
    _run_query(
        _for_each_batch(
            stream_df, lambda batch_df: merge_batch(table, batch_df, order_by)
        ),
        folder,
        trigger_interval,
    )
    return table.read()


def merge_batch(
    table: KeyedTable, batch_df: DataFrame, order_by: Sequence[str]
) -> None:
    """Insert new keys, and update existing keys when the batch has a row with greater `order_by` values.

    Stale and duplicate rows are ignored, so batches can arrive out of order or be replayed. For a small
    batch, the table is scanned without being shuffled.
    """
    keys = list(table.keys)
    version = F.struct(*order_by)
    latest_df = checkpoint(
        first_per_group(batch_df, keys, [F.desc(column) for column in order_by])
    )
    existing_df = join_lookup(table.read(), latest_df.select(*keys), keys, "left_semi")
    joined_df = latest_df.join(
        existing_df.select(*keys, version.alias("_stored")), keys, "left"
    )
    table.upsert(
        joined_df.filter(F.isnull("_stored") | (version > F.col("_stored"))).select(
            *batch_df.columns
        )
    )


def append_rows(
    stream_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> DataFrame:
    """Append every row exactly once using the commit log of Spark's file sink, and return the table."""
    _run_query(
        stream_df.writeStream.format("parquet").option("path", f"{folder}/table"),
        folder,
        trigger_interval,
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
        f"{folder}/table"
    )


def _for_each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    return stream_df.writeStream.foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )


def _run_query(
    writer: DataStreamWriter, folder: str, trigger_interval: str | None
) -> None:
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).start().awaitTermination()
