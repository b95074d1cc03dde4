"""Deterministic sampling, holdout splits and cross-validation folds.

Randomness comes from a hash of the seed and the row's key, never from `rand`, so the same seed selects the
same rows regardless of partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.sql_text import (
    with_sql_columns,
    literal,
    aliased_columns,
    quoted,
)
from tillsight.operators.joins import join_lookup
from tillsight.operators.ordering import row_numbers
from tillsight.runtime import checkpoint


def _sampling_hash_sql(keys: Sequence[str], seed: int, salt: str) -> str:
    """Build SQL for a seeded 64-bit hash of the key columns; different salts give independent hashes."""
    return f"xxhash64({literal(salt)}, {literal(seed)}, {', '.join(map(quoted, keys))})"


def _random_order(keys: Sequence[str], seed: int, salt: str) -> list[Column | str]:
    return [F.expr(_sampling_hash_sql(keys, seed, salt)), *keys]


def chance(
    keys: Sequence[str], fraction: float, seed: int, salt: str = "holdout"
) -> Column:
    """Return a boolean column that selects each key with probability `fraction`."""
    return F.expr(
        f"shiftrightunsigned({_sampling_hash_sql(keys, seed, salt)}, 11) < {literal(fraction * 2.0**53)}"
    )


def sample_rows(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample exactly `sample_size` rows without replacement, or return all rows if there are fewer.

    Intended for small samples. `keys` must uniquely identify a row.
    """
    return df.orderBy(*_random_order(keys, seed, "sample")).limit(sample_size)


def with_exact_holdout(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Add an `is_test` flag that is true for exactly `fraction` of the rows, rounded up."""
    numbered_df, row_count = row_numbers(
        df, _random_order(keys, seed, "holdout"), "_row"
    )
    test_size = math.ceil(Fraction(fraction).limit_denominator(10**9) * row_count)
    return with_sql_columns(numbered_df, is_test=f"_row <= {test_size}").drop("_row")


def with_random_folds(
    df: DataFrame,
    keys: Sequence[str],
    folds: int,
    seed: int,
    stratify_by: str | None = None,
) -> DataFrame:
    """Add a 1-based `fold` column, assigned round-robin in random order.

    Fold sizes differ by at most one, both overall and within each stratum.
    """
    strata_columns = [stratify_by] if stratify_by else []
    numbered_df, _ = row_numbers(
        df, [*strata_columns, *_random_order(keys, seed, "folds")], "_row"
    )
    return with_sql_columns(numbered_df, fold=f"int((_row - 1) % {folds:d} + 1)").drop(
        "_row"
    )


def with_ordered_folds(
    df: DataFrame, keys: Sequence[str], folds: int, stratify_by: str
) -> DataFrame:
    """Add a 1-based `fold` column by splitting each stratum, ordered by key, evenly into contiguous ranges."""
    numbered_df, _ = row_numbers(df, [stratify_by, *keys], "_row")
    strata_df = numbered_df.groupBy(stratify_by).agg(
        *aliased_columns(_start="min(_row)", _size="count(*)")
    )
    joined_df = join_lookup(numbered_df, checkpoint(strata_df), [stratify_by])
    return with_sql_columns(
        joined_df, fold=f"int({folds:d} * (_row - _start) DIV _size + 1)"
    ).drop("_row", "_start", "_size")


def bootstrap(
    df: DataFrame, key: str, column: str, num_samples: int, sample_size: int, seed: int
) -> DataFrame:
    """Draw repeated samples with replacement, returning one row per draw with `sample_mean` and `grand_mean`."""
    population_df, row_count = row_numbers(
        df.select(key, column).dropna(), [key], "_row"
    )
    draws_df = df.sparkSession.range(num_samples * sample_size).selectExpr(
        f"int(id DIV {sample_size:d} + 1) AS sample_no",
        f"int(id % {sample_size:d} + 1) AS draw_no",
        f"pmod({_sampling_hash_sql(['id'], seed, 'bootstrap')}, {max(row_count, 1)}L) + 1 AS _row",
    )
    sampled_df = checkpoint(population_df.join(draws_df, "_row"))
    means_df = sampled_df.groupBy("sample_no").agg(F.avg(column).alias("sample_mean"))
    grand_mean = (
        F.lit(sampled_df.agg(F.avg(column)).first()[0])
        .cast("double")
        .alias("grand_mean")
    )
    return sampled_df.join(means_df, "sample_no").select(
        "sample_no", "draw_no", key, column, "sample_mean", grand_mean
    )
