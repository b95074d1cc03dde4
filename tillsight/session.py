"""SparkSession builder with defaults tuned for the jobs. The jobs also run in any user-provided session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state is never evicted, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Model tuning cycles through a few hundred generated classes; the default codegen cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site makes every Column operator several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillsight", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; `settings` extend and override `SETTINGS`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
