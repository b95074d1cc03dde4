"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.joins import join_lookup
from tillsight.runtime import checkpoint, compute_task_count

MIN_EDGES_PER_TASK = 200_000
MAX_EDGES_PER_TASK = 1_000_000


def local_connected_components(
    n_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex of an in-memory graph with the smallest vertex id in its component. Ids are 0-based."""
    roots = np.arange(n_vertices)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component, given edges from a `node` to a smaller `root`.

    The smallest node of each component has no output row. Each iteration contracts the edges within every partition
    to stars, then applies pointer jumping, so a chain converges in a logarithmic number of iterations. Edges are
    partitioned by their larger endpoint to avoid skew from very large components. An initial contraction over
    balanced partitions leaves each node at most one outgoing edge per task, regardless of its degree.
    """
    edges = checkpoint(input_edges.select("node", "root").filter("node <> root"))
    tasks = compute_task_count(
        input_edges.sparkSession, edges.count(), MIN_EDGES_PER_TASK, MAX_EDGES_PER_TASK
    )
    edges = _contract_partitions(edges, tasks, "node", "root")
    while True:
        star_edges = checkpoint(_contract_partitions(edges, tasks, "node"))
        edges_by_vertex = star_edges.union(
            star_edges.selectExpr("root", "NULL")
        ).groupBy(F.col("node").alias("vertex"))
        is_unconverged = F.expr(
            "min(root) < max(root) OR count(root) BETWEEN 1 AND count(*) - 1"
        )
        root_updates = checkpoint(
            edges_by_vertex.agg(
                F.min("root").alias("next"), is_unconverged.alias("unsettled")
            ).filter("unsettled")
        )
        if not root_updates.count():
            return star_edges.distinct()
        joined_df = join_lookup(
            star_edges,
            root_updates.selectExpr("vertex AS root", "next"),
            ["root"],
            "left",
        )
        edges = joined_df.selectExpr("node", "coalesce(next, root) AS root")


def _contract_partitions(
    edges: DataFrame, tasks: int, *partition_cols: str
) -> DataFrame:
    return edges.repartition(tasks, *partition_cols).mapInArrow(
        _contract, "node long, root long"
    )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]:
        nodes, local_ids = np.unique(np.hstack(endpoints).ravel(), return_inverse=True)
        roots = nodes[local_connected_components(len(nodes), *local_ids.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
