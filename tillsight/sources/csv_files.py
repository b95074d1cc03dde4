"""CSV reader and writer that round-trip data losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.sources.files import create_overwrite_writer

# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(frame: DataFrame, path: str, separator: str = ",") -> None:
    """Overwrite `path` with CSV files with headers. Nulls become unquoted empty fields and empty strings `""`."""
    create_overwrite_writer(frame, path).options(**_CSV_OPTIONS, sep=separator).csv(
        path
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    separator: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with headers, failing on malformed records. The schema is inferred if not provided.

    Set `multiline` only when fields may contain line breaks, because such files are not splittable.
    """
    # Spark reads every field equal to nullValue as null, including `""` by default. With a sentinel that appears
    # in no file, only unquoted empty fields become null.
    reader = spark.read.options(
        **_CSV_OPTIONS, sep=separator, multiLine=multiline, nullValue=uuid.uuid4().hex
    )
    reader = reader.options(mode="FAILFAST", enforceSchema=False)
    if multiline:
        # An explicit line separator preserves carriage returns inside quoted fields.
        reader = reader.option("lineSep", "\n")
    return reader.csv(path, schema=schema, inferSchema=schema is None)
