"""Equi-joins that handle skewed join keys by broadcasting or salting."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from tillsight.functions.numbers import constant_array
from tillsight.functions.sql_text import aliased_columns, quoted
from tillsight.runtime import checkpoint, compute_task_count

BROADCAST_BYTES = 32 << 20
ROWS_PER_LANE = 1_000_000
MIN_MATCHES_PER_TASK = 200_000
MAX_MATCHES_PER_TASK = 10_000_000

# Measure skew per hash bucket to keep the collected statistics small regardless of key cardinality.
_KEY_BUCKETS = 16_384
_COSTLY_STEP = re.compile(
    r"^[ :+-]*(Join|Aggregate|Deduplicate|Window|\w+InArrow) ", re.MULTILINE
)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is at most `BROADCAST_BYTES`. Use for joins without key skew."""
    return (
        F.broadcast(lookup_df)
        if _estimate_size_in_bytes(lookup_df) <= BROADCAST_BYTES
        else lookup_df
    )


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    get_salt_counts: Callable[[], Column] | None = None,
) -> DataFrame:
    """Join a possibly skewed `fact_df` to a `lookup_df` with few rows per key (inner, left, semi or anti).

    The lookup is scanned first to estimate its size, so checkpoint it if it is expensive to compute. Up to
    `BROADCAST_BYTES` it is broadcast, which avoids shuffling `fact_df`. Otherwise hot keys are salted and their
    lookup rows are replicated for each salt value. If `fact_df` needs more than a scan, it is checkpointed before
    its keys are counted. To skip both steps, pass a `get_salt_counts` callable that returns the result of
    `compute_salt_counts` for a fact table with the same keys.
    """
    if _estimate_size_in_bytes(lookup_df) <= BROADCAST_BYTES:
        return fact_df.join(F.broadcast(lookup_df), list(keys), how)

    if not get_salt_counts and _COSTLY_STEP.search(
        fact_df._jdf.queryExecution().analyzed().toString()
    ):
        fact_df = checkpoint(fact_df)
    salt_count = (
        get_salt_counts() if get_salt_counts else compute_salt_counts(fact_df, keys)
    )
    # Derive the salt from the row and its partition ID: unlike a random salt, it is stable across task retries.
    hashable_cols = [
        quoted(name)
        for name, dtype in fact_df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    fact_df = fact_df.withColumn(
        "_lane",
        F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), salt_count).cast(
            "int"
        ),
    )
    return fact_df.join(
        lookup_df.withColumn("_lane", _explode_range(salt_count)), [*keys, "_lane"], how
    ).drop("_lane")


def compute_salt_counts(fact_df: DataFrame, keys: Sequence[str]) -> Column:
    """Count rows per key bucket and return an expression for the number of salt values each key needs."""
    sizes = dict(fact_df.groupBy(_bucket(keys)).count().collect())
    rows_per_salt = max(ROWS_PER_LANE, 2 * sum(sizes.values()) / _KEY_BUCKETS)
    return _lookup_bucket_count(
        keys,
        {bucket: math.ceil(size / rows_per_salt) for bucket, size in sizes.items()},
    )


def join_many(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join on inputs with distinct rows, such as an inverted index.

    Input size is a poor predictor of output size, so matches are counted first to choose the number of tasks.
    Skewed keys are salted on both sides, which splits their matches into a grid of blocks spread across tasks.
    """
    keys_df = left.select(*keys, *aliased_columns(is_left="TRUE")).union(
        right.select(*keys, *aliased_columns(is_left="FALSE"))
    )
    key_counts_df = keys_df.groupBy(*keys).agg(
        *aliased_columns(lefts="count_if(is_left)", rights="count_if(NOT is_left)")
    )
    bucket_stats = (
        key_counts_df.filter("lefts > 0 AND rights > 0")
        .groupBy(_bucket(keys))
        .agg(
            *aliased_columns(
                matches="sum(double(lefts) * rights)", shape="max(lefts) / max(rights)"
            )
        )
        .collect()
    )
    total_matches = sum(row.matches for row in bucket_stats)
    num_tasks = compute_task_count(
        left.sparkSession, total_matches, MIN_MATCHES_PER_TASK, MAX_MATCHES_PER_TASK
    )
    left_salt_counts, right_salt_counts = {}, {}
    for bucket, matches, size_ratio in bucket_stats:
        num_blocks = math.ceil(
            matches / total_matches * min(4 * num_tasks, _KEY_BUCKETS / 2)
        )
        left_salt_counts[bucket] = min(
            max(round(math.sqrt(num_blocks * size_ratio)), 1), num_blocks
        )
        right_salt_counts[bucket] = math.ceil(num_blocks / left_salt_counts[bucket])

    num_left_salts = _lookup_bucket_count(keys, left_salt_counts)
    num_right_salts = _lookup_bucket_count(keys, right_salt_counts)
    salted_keys = [*keys, "_row", "_column"]
    left = left.select(
        "*",
        F.pmod(F.xxhash64("*"), num_left_salts).cast("int").alias("_row"),
        _explode_range(num_right_salts).alias("_column"),
    )
    right = right.select(
        "*",
        _explode_range(num_left_salts).alias("_row"),
        F.pmod(F.xxhash64("*"), num_right_salts).cast("int").alias("_column"),
    )
    joined_df = left.repartition(num_tasks, *salted_keys).join(
        right.repartition(num_tasks, *salted_keys).hint("merge"), salted_keys
    )
    return joined_df.drop("_row", "_column")


def _bucket(keys: Sequence[str]) -> Column:
    return F.expr(f"pmod(hash({', '.join(map(quoted, keys))}), {_KEY_BUCKETS})")


def _lookup_bucket_count(keys: Sequence[str], counts: Mapping[int, int]) -> Column:
    """Look up the count for the hash bucket of each row's key, defaulting to 1."""
    if all(count == 1 for count in counts.values()):
        return F.lit(1)
    return constant_array(
        [counts.get(bucket, 1) for bucket in range(_KEY_BUCKETS)], "int"
    )[_bucket(keys)]


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _estimate_size_in_bytes(df: DataFrame) -> int:
    size_exprs = [
        "8L",
        *(
            f"coalesce({_byte_size_sql(quoted(field.name), field.dataType)}, 8)"
            for field in df.schema
        ),
    ]
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the size in bytes of a value within a row."""
    if isinstance(data_type, StringType | BinaryType):
        return f"(16L + octet_length({expr}))"
    if isinstance(data_type, StructType):
        field_sizes = [
            _byte_size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        ]
        return f"({' + '.join(['16L', *field_sizes])})"
    if isinstance(data_type, ArrayType):
        element_size = _byte_size_sql("_element", data_type.elementType)
        if "_element" not in element_size:
            return f"(24L + size({expr}) * {element_size})"
        return f"aggregate({expr}, 24L, (_total, _element) -> _total + coalesce({element_size}, 8))"
    return (
        "8L"
        if isinstance(data_type, AtomicType)
        else f"(4L * octet_length(string({expr})))"
    )
