"""Utilities for listing directories and reading and writing small metadata files via the Hadoop FileSystem API."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SPARK_FILE_PREFIXES = ("part-", ".part-", ".spark-", "_", "._")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI so that non-Hadoop readers resolve it to the same location."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def create_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising `FileExistsError` if `folder` contains anything but Spark output."""
    if unexpected_names := [
        name
        for name in list_names(df.sparkSession, folder)
        if not name.startswith(_SPARK_FILE_PREFIXES)
    ]:
        raise FileExistsError(
            f"{folder} holds {unexpected_names[0]}, which is not part of an earlier output."
        )
    # Coalesce small inline tables, since a single file is easier to read than one per core.
    return (df.coalesce(1) if df.isLocal() else df).write.mode("overwrite")


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write `text` to a new file, failing if `path` already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
