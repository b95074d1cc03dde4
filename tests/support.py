"""Helpers for comparing Spark results with independently computed ones."""

import math
from collections.abc import Callable, Iterable, Mapping
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.sources.schemas import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'"
                )
        return pa.table(connection.sql(sql).arrow())


def get_reference_sql(job: Callable) -> str | None:
    """Return the SQL constant named after `job` in its sibling `_sql` module, or None if there is none."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def write_rows(
    data_dir: Path, table_name: str, rows: Iterable[Mapping], file_stem: str = "rows"
) -> str:
    """Write a Parquet file to a table's directory and return `data_dir`. Missing columns are written as null."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"{file_stem}.parquet"
    )
    return str(data_dir)


def read_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir, f"{table_name}.parquet"))


def parse_iso_dates(date_strings: pd.Series) -> pd.Series:
    return pd.to_datetime(
        date_strings.where(date_strings.str.len() == 10),
        format="%Y-%m-%d",
        errors="coerce",
    )


def read_report(report_dir: Path) -> pd.DataFrame:
    """Read all CSV part files in a directory into one pandas DataFrame."""
    parts = [pd.read_csv(file) for file in sorted(report_dir.glob("*.csv"))]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual_table = actual.toArrow()
    assert _get_column_types(actual_table) == _get_column_types(expected)
    assert len(actual_table) == len(expected)
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (actual_table, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_same_value, row, expected_row)), f"{row} != {expected_row}"


def reference_roc_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        np.mean(np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2
    )


def _get_column_types(table: pa.Table) -> list[tuple]:
    types = (
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    )
    return list(zip(table.schema.names, types))


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return (
        [value is None for value in row],
        exact_values,
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def _same_value(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
