"""Cluster runtime helpers: shared storage, checkpoints, task sizing and concurrent actions."""

from __future__ import annotations

import math
import os
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_ACTIONS = 8
MAX_ROWS_PER_TASK = 500_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Item = TypeVar("Item")
Result = TypeVar("Result")

_lock = threading.Lock()
_cache_users: Counter[int] = Counter()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Without that setting it lies in the warehouse. On a cluster, a warehouse on the local disk is refused, because
    each machine would write to its own.
    """
    sc = spark.sparkContext
    with _lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        shared_dir = (
            configured_dir
            or current_dir
            or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_tillsight"
        )
        if (
            not configured_dir
            and urlparse(shared_dir).scheme == "file"
            and not sc.master.startswith("local")
        ):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        if f"{os.path.normpath(urlparse(shared_dir).path)}/" not in f"{current_dir}/":
            sc.setCheckpointDir(shared_dir)
        return shared_dir.rstrip("/")


def new_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(frame: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Checkpoint `frame` to the shared directory, so that it is cheap to reuse and survives executor loss.

    With `free_shuffles`, Spark deletes the upstream shuffle files immediately instead of at a later garbage collection.
    """
    get_shared_folder(frame.sparkSession)
    if free_shuffles:
        conf = frame.sparkSession.conf
        # A DataFrame captures this setting when it is created.
        with _lock:
            previous_value = conf.get(_SHUFFLE_CLEANUP)
            conf.set(_SHUFFLE_CLEANUP, True)
            frame = frame.select("*")
            conf.set(_SHUFFLE_CLEANUP, previous_value)
    return frame.checkpoint()


def checkpoint_to_parquet(frame: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet, which is much more compact for large numbers of narrow rows."""
    path = new_temp_folder(frame.sparkSession, "table")
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for the duration of an iterative fit; lost blocks are recomputed.

    Spark caches one copy per plan, so it is reference-counted and unpersisted only when the last concurrent fit ends.
    """
    plan_hash = frame.semanticHash()
    with _lock:
        _cache_users[plan_hash] += 1
        if _cache_users[plan_hash] == 1:
            frame.persist()
    try:
        yield frame
    finally:
        with _lock:
            _cache_users[plan_hash] -= 1
            if not _cache_users[plan_hash]:
                del _cache_users[plan_hash]
                frame.unpersist()


def compute_task_count(
    spark: SparkSession, num_rows: int, min_rows: int, max_rows: int = MAX_ROWS_PER_TASK
) -> int:
    """Return a task count: one per `min_rows` up to the default parallelism, or more to stay within `max_rows` each.

    The minimum is two, so that tests on small tables merge partial results as a production run does.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / min_rows)
    )
    return max(2, parallelism, math.ceil(num_rows / max_rows))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item concurrently and return the results in input order."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently."""
    return map_concurrently(spark, lambda action: action(), actions)
