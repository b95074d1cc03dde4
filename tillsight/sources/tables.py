"""Batch and streaming readers for input tables, and helpers for building small in-memory tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tillsight.sources.csv_files import read_csv
from tillsight.sources.schemas import SCHEMAS, FREE_TEXT_TABLES


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, a file or a folder, with the table's declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `<data_dir>/<table>.parquet` with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so that the path can be either a folder or a single file.
    return reader.parquet(f"{data_dir}/{{{table}}}.parquet")


def import_csv(
    spark: SparkSession, csv_path: str, data_dir: str, table: str, separator: str = ","
) -> None:
    """Append CSV files to the table. Headers must match its columns, and arrays must be JSON, e.g. `[1, 2, 3]`."""
    schema = StructType.fromDDL(SCHEMAS[table])
    array_types = {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, ArrayType)
    }
    csv_schema = StructType(
        [
            (
                StructField(field.name, StringType())
                if field.name in array_types
                else field
            )
            for field in schema
        ]
    )
    raw_df = read_csv(
        spark, csv_path, csv_schema, separator, multiline=table in FREE_TEXT_TABLES
    )
    parsed_df = raw_df.withColumns(
        {
            name: F.from_json(name, dtype, {"mode": "FAILFAST"})
            for name, dtype in array_types.items()
        }
    )
    parsed_df.write.mode("append").parquet(f"{data_dir}/{table}.parquet")


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of fitted parameters or settings. Uses Arrow so that reads need no Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def infer_sql_type(values: Iterable) -> str:
    """Infer the narrowest SQL type (boolean, int, double or string) from the non-null values, defaulting to double."""
    value_types = {type(value) for value in values if value is not None}
    return (
        "boolean"
        if value_types == {bool}
        else (
            "int"
            if value_types == {int}
            else "string" if str in value_types else "double"
        )
    )
