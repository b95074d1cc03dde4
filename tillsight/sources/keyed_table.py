"""A Parquet table that supports upserts and exposes one current row per key."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.operators.ordering import first_per_group
from tillsight.operators.reshape import union_all
from tillsight.sources.files import list_names, read_text, write_text
from tillsight.sources.tables import inline_table

_MANIFEST_FILE = "_contents.json"


class _Manifest(NamedTuple):
    """Metadata for a table version: each bucket's base folder and the uncompacted delta folders, oldest first."""

    version: int
    bucket_count: int
    buckets: dict[str, str]
    changes: list[str]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table, hash-bucketed by key. Assumes non-null keys and a single writer.

    An upsert writes only the changed rows to a new delta folder, then commits it with an empty marker file.
    Files are never overwritten, so an interrupted write leaves the previous version readable. Once there are more
    than `max_changes` deltas, they are compacted by rewriting only the affected buckets. `bucket_count` is fixed
    when the table is first written.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str]
    max_changes: int = 8
    bucket_count: int = 256

    def read(self) -> DataFrame:
        """Return the latest committed snapshot of the table."""
        manifest = self._contents()
        return self._merged(manifest.buckets.values(), manifest.changes)

    def upsert(self, updates_df: DataFrame) -> None:
        """Idempotently insert or replace rows by key. Keys must be unique in `updates_df`."""
        manifest, folder = self._next_version()
        updates_df.write.parquet(self._data(folder))
        self._commit(folder, manifest._replace(changes=[*manifest.changes, folder]))
        if len(manifest.changes) >= self.max_changes:
            self._compact()

    def superseded_folders(self) -> list[str]:
        """List folders the current version no longer references. A retention policy can expire them once readers finish."""
        manifest = self._contents()
        active_buckets = set(manifest.buckets.values())
        unused_folders = []
        for folder in list_names(self.spark, f"{self.path}/data"):
            if (
                int(folder.partition("-")[0]) < manifest.version
                and folder not in manifest.changes
            ):
                buckets = {
                    f"{folder}/{name}"
                    for name in list_names(self.spark, self._data(folder))
                    if "=" in name
                }
                unused_folders += (
                    sorted(buckets - active_buckets)
                    if buckets & active_buckets
                    else [folder]
                )
        return list(map(self._data, unused_folders))

    def _compact(self) -> None:
        manifest, folder = self._next_version()
        bucket_col = (
            F.pmod(F.xxhash64(*self.keys), F.lit(manifest.bucket_count))
            .cast("string")
            .alias("_bucket")
        )
        affected_buckets = [
            name
            for (name,) in self._scan(manifest.changes)
            .select(bucket_col)
            .distinct()
            .collect()
        ]
        merged_df = self._merged(
            filter(None, map(manifest.buckets.get, affected_buckets)), manifest.changes
        )
        merged_df.select("*", bucket_col).hint(
            "rebalance", "_bucket"
        ).write.partitionBy("_bucket").parquet(self._data(folder))
        rewritten_buckets = {
            name: f"{folder}/_bucket={name}" for name in affected_buckets
        }
        self._commit(
            folder,
            manifest._replace(buckets=manifest.buckets | rewritten_buckets, changes=[]),
        )

    def _merged(
        self, bucket_folders: Iterable[str], delta_folders: Sequence[str]
    ) -> DataFrame:
        base_df = self._scan(bucket_folders)
        if not delta_folders:
            return base_df
        delta_df = union_all(
            self._scan([folder]).withColumn("_age", F.lit(-i))
            for i, folder in enumerate(delta_folders)
        )
        latest_df = first_per_group(delta_df, self.keys, ["_age"]).drop("_age")
        return latest_df.unionByName(
            base_df.join(delta_df, list(self.keys), "left_anti")
        )

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        if paths := list(map(self._data, folders)):
            return self.spark.read.schema(self.schema).parquet(*paths)
        return inline_table(self.spark, [], self.schema)

    def _data(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _contents(self) -> _Manifest:
        if commits := list_names(self.spark, f"{self.path}/commits"):
            return _Manifest(
                **json.loads(
                    read_text(self.spark, self._data(f"{commits[-1]}/{_MANIFEST_FILE}"))
                )
            )
        return _Manifest(0, self.bucket_count, {}, [])

    def _next_version(self) -> tuple[_Manifest, str]:
        manifest = self._contents()
        return (
            manifest._replace(version=manifest.version + 1),
            f"{manifest.version + 1:010d}-{uuid.uuid4().hex[:8]}",
        )

    def _commit(self, folder: str, manifest: _Manifest) -> None:
        write_text(
            self.spark,
            self._data(f"{folder}/{_MANIFEST_FILE}"),
            json.dumps(manifest._asdict()),
        )
        write_text(self.spark, f"{self.path}/commits/{folder}")
