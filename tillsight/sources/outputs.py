"""Writers for the files and reports that a job produces in addition to its main result."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillsight.runtime import new_temp_folder, run_concurrently
from tillsight.sources.csv_files import write_csv
from tillsight.sources.files import create_overwrite_writer


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if provided, otherwise a new temporary folder in shared storage."""
    return out_dir or new_temp_folder(spark, "output")


def write_table(frame: DataFrame, path: str) -> None:
    """Write a Parquet table, overwriting the output of any previous run."""
    create_overwrite_writer(frame, path).parquet(path)


def write_outputs(
    spark: SparkSession,
    out_dir: str | None,
    csv: Mapping[str, DataFrame] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> str:
    """Write each DataFrame as CSV or Parquet to a subfolder named after its key, and return the parent folder."""
    csv, tables, folder = csv or {}, tables or {}, resolve_output_folder(spark, out_dir)
    if invalid_names := [
        name for name in (*csv, *tables) if not re.fullmatch(r"\w[\w -]*", name)
    ]:
        raise ValueError(f"{invalid_names[0]!r} cannot name an output folder.")
    write_tasks = [
        partial(write_csv, df, f"{folder}/{name}") for name, df in csv.items()
    ]
    write_tasks += [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    run_concurrently(spark, *write_tasks)
    return folder
