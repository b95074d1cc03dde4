"""Corpus table access, and helpers that prevent name collisions between input columns and an operator's own."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_LANGUAGES = 1024
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, a file or a directory. The tables and their required columns are:

    - `documents`: doc_id, text, lang, source, n_chars
    - `labels`: doc_id, quality and toxic, each 0 or 1
    - `pages`: page_id, url, html
    - `embeddings`: vec_id, embedding
    """
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def nest_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all columns of `df` in a `row` struct and add `temp_cols` alongside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unnest_row(df: DataFrame, new_cols: Mapping[str, Column]) -> DataFrame:
    """Restore the columns nested by `nest_row` and append `new_cols`, which replace any columns of the same name."""
    row_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() not in new_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in row_cols),
        *(column.alias(name) for name, column in new_cols.items()),
    )


def word_count(text_col: str) -> Column:
    """Count the words in a column, delimited by ASCII whitespace; 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def has_words(text_col: str) -> Column:
    """Return whether a column contains anything other than ASCII whitespace; false for null."""
    return F.coalesce(F.col(text_col).rlike(WORD_PATTERN), F.lit(False))


def count_by_language(documents: DataFrame) -> dict[str, int]:
    """Count documents per non-null `lang`, in code point order. Raises if there are over `MAX_LANGUAGES` languages."""
    counts = (
        documents.filter("lang IS NOT NULL")
        .groupBy("lang")
        .count()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"`lang` has more than {MAX_LANGUAGES} values, so it cannot be a language code."
        )
    return dict(sorted(counts))


def language_index(languages: list[str]) -> Column:
    """Return the 0-based index of a row's `lang` in `languages`, or -1 if not found."""
    language_array = F.lit(languages).cast("array<string>")
    return (
        F.coalesce(F.array_position(language_array, F.col("lang")), F.lit(0)) - 1
    ).cast("int")
