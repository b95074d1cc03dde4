"""Exact maximum inner product search (MIPS) using branch and bound on ball trees (Ram and Gray, 2012)."""

from __future__ import annotations

import heapq
import math
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.vectors import (
    TopK,
    get_count_and_dimension,
    merge_top_k,
    explode_top_k,
    search_tiles,
    get_valid_vectors,
)
from tillsight.runtime import checkpoint, compute_task_count

LEAF_VECTORS = 128
# Maximum number of elements (vectors * dimension) per shard and per query block.
SHARD_NUMBERS = 4 << 20
BLOCK_NUMBERS = 1 << 20

_SMALLEST_SHARD = 4096
_GROWTH = 8


class BallTreeNode(NamedTuple):
    """A node covering vectors within `radius` of `centre`, with maximum norm `longest`.

    Internal nodes store their two children in `halves`; leaves store vector indices in `rows`.
    """

    centre: np.ndarray
    radius: float
    longest: float
    halves: tuple[BallTreeNode, ...]
    rows: np.ndarray | None


def build_tree(
    points: np.ndarray, rows: np.ndarray, leaf_size: int = LEAF_VECTORS
) -> BallTreeNode:
    """Build a ball tree over `points[rows]` by recursive median splits along the axis between two distant points."""
    node_points = points[rows]
    centre = node_points.mean(axis=0)
    distances = np.linalg.norm(node_points - centre, axis=1)
    max_norm = np.linalg.norm(node_points, axis=1).max()
    if len(rows) <= leaf_size:
        return BallTreeNode(centre, distances.max(), max_norm, (), rows)
    pivot_a = node_points[distances.argmax()]
    pivot_b = node_points[np.linalg.norm(node_points - pivot_a, axis=1).argmax()]
    splits = np.array_split(rows[np.argsort(node_points @ (pivot_a - pivot_b))], 2)
    return BallTreeNode(
        centre,
        distances.max(),
        max_norm,
        tuple(build_tree(points, child_rows, leaf_size) for child_rows in splits),
        None,
    )


def search_tree(
    tree: BallTreeNode, best: TopK, ids: np.ndarray, vectors: np.ndarray
) -> int:
    """Update `best` with candidates from every unpruned leaf and return the number of inner products computed.

    For a query q, a node's scores are bounded above by dot(q, centre) + |q| * radius. Queries traverse the tree as
    a batch, highest bound first. A node is pruned for any query whose current k-th score exceeds its bound.
    """
    heap, tie_breaker, n_products = [], count(), 0

    def push_node(node: BallTreeNode, rows: np.ndarray) -> None:
        norms = best.norms[rows]
        upper_bounds = np.minimum(
            best.points[rows] @ node.centre + norms * node.radius, norms * node.longest
        )
        upper_bounds += best.slack(rows, node.longest)
        heapq.heappush(
            heap, (-upper_bounds.max(), next(tie_breaker), node, rows, upper_bounds)
        )

    push_node(tree, np.arange(len(best.points)))
    while heap:
        *_, node, rows, upper_bounds = heapq.heappop(heap)
        if not len(rows := rows[upper_bounds >= best.floors[rows]]):
            continue
        for child in node.halves:
            push_node(child, rows)
        if not node.halves:
            best.offer(rows, ids[node.rows], vectors[node.rows])
            n_products += len(rows) * len(node.rows)
    return n_products


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return up to `k` highest inner products per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. Integer vectors are scored exactly in 64 bits, others in
    double precision. Vectors are hash-partitioned by id into balanced shards, and blocks of queries search each
    shard's ball tree. Shards are searched in rounds that grow eightfold. Each round uses the k-th scores across
    all previous shards as thresholds, so later shards prune more and return very few candidates.

    Ties are broken by the smaller `vec_id`, and self-matches by id are excluded. Rows with a null id, a null vector,
    or a null or non-finite component are dropped. Duplicate ids keep their greatest vector, and shorter vectors
    are zero-padded. Other columns are ignored. The result is empty if either input is empty.
    """
    return explode_top_k(
        search_exact_top_k(get_valid_vectors(queries), get_valid_vectors(vectors), k)
    )


def search_exact_top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Run the `exact_top_k` search on validated vectors and return a top-k list per query."""
    if k < 1:
        raise ValueError("k must be at least 1.")
    (n_queries, query_dim), (n_vectors, vector_dim) = get_count_and_dimension(
        queries
    ), get_count_and_dimension(vectors)
    dimension = max(query_dim, vector_dim)
    n_shards = compute_task_count(
        vectors.sparkSession,
        n_vectors,
        _SMALLEST_SHARD,
        math.ceil(SHARD_NUMBERS / dimension),
    )
    n_blocks = max(math.ceil(n_queries * dimension / BLOCK_NUMBERS), 1)
    vectors = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)))
    queries_with_threshold = queries.withColumn("floor", F.lit(None).cast("double"))
    top_k_df = None
    start = 0
    while start < n_shards:
        stop = min(max(start * _GROWTH, 1), n_shards)
        tiled_queries = queries_with_threshold.selectExpr(
            "*", f"explode(sequence({start}L, {stop - 1})) AS shard"
        ).selectExpr(
            "vec_id",
            "embedding",
            "floor",
            f"shard * {n_blocks} + pmod(xxhash64(vec_id), {n_blocks}) AS tile",
        )
        members = vectors.filter(f"shard >= {start} AND shard < {stop}").selectExpr(
            "vec_id",
            "embedding",
            f"explode(sequence(shard * {n_blocks}, (shard + 1) * {n_blocks} - 1)) AS tile",
        )
        candidates_df = search_tiles(
            tiled_queries,
            members,
            _search_shard,
            k,
            dimension,
            tasks=2 * (stop - start) * n_blocks,
        )
        top_k_df = checkpoint(
            merge_top_k(
                candidates_df if top_k_df is None else candidates_df.union(top_k_df), k
            )
        )
        start = stop
        thresholds_df = top_k_df.selectExpr(
            "query_id AS vec_id", f"-double(get(hits, {k - 1:d}).cost) AS floor"
        )
        queries_with_threshold = queries.join(
            thresholds_df.hint("merge"), "vec_id", "left"
        )
    return top_k_df


def _search_shard(
    best: TopK, _: pa.Table, members: pa.Table, vectors: np.ndarray
) -> None:
    tree = build_tree(vectors.astype(np.float64, copy=False), np.arange(len(vectors)))
    search_tree(tree, best, members["vec_id"].to_numpy(), vectors)
