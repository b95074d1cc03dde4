"""Shared utilities for exact and approximate inner-product search: vector validation, tiling and top-k lists.

A top-k list is an array column `hits` of structs with `cost` (the negated score) and `vec_id`. Sorting it in
ascending order puts the highest score first and breaks ties by the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import (
    offsets_to_segment_ids,
    to_list_array,
    find_run_offsets,
)
from tillsight.runtime import checkpoint

_MAX_CELLS_PER_BATCH = 1 << 19


def get_valid_vectors(df: DataFrame, allow_zero: bool = True) -> DataFrame:
    """Return a checkpoint of `vec_id` and `embedding`, dropping rows with any null, NaN or infinite value.

    Rows are deduplicated by id, keeping the greatest vector.
    """
    valid_df = df.selectExpr("bigint(vec_id)", "embedding").filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('inf'))"
    )
    if not allow_zero:
        valid_df = valid_df.filter("exists(embedding, x -> x <> 0)")
    return checkpoint(
        valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    )


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension (at least 1)."""
    return tuple(
        vectors.selectExpr("count(*)", "greatest(max(size(embedding)), 1)").first()
    )


def as_matrix(
    column: pa.Array | pa.ChunkedArray, dimension: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert a column of vectors to a matrix with one row per vector, zero-padding shorter ones."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    matrix = np.zeros((len(list_array), dimension), dtype=dtype)
    matrix[np.arange(dimension) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


class TopK:
    """Running top-k candidates for a batch of queries. `floors` holds each query's current k-th best score."""

    def __init__(
        self, ids: np.ndarray, queries: np.ndarray, k: int, min_scores: np.ndarray
    ):
        self.points = queries.astype(np.float64)
        self.floors = min_scores.astype(np.float64)
        self.norms = np.linalg.norm(self.points, axis=1)
        self._ids = ids
        self._queries = queries
        self._k = k
        self._found = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, queries.dtype))
        ]
        self._unsorted = 0

    def slack(self, rows: np.ndarray, norm: float) -> np.ndarray:
        """Return a rounding error bound for the inner product of the queries at `rows` with a vector of this norm."""
        return self.norms[rows] * norm * self.points.shape[1] * 2.0**-48

    def offer(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Update the top-k of the queries at `rows` with a batch of distinct candidates, excluding self-matches.

        Candidates are prefiltered with a matrix product. Its rounding depends on a vector's position in the matrix,
        so the remaining candidates are rescored individually to make equal vectors tie exactly.
        """
        float_vectors = vectors.astype(np.float64, copy=False)
        max_norm = np.linalg.norm(float_vectors, axis=1).max()
        batch_size = max(_MAX_CELLS_PER_BATCH // len(ids), 1)
        for batch_rows in np.split(rows, range(batch_size, len(rows), batch_size)):
            approx_scores = self.points[batch_rows] @ float_vectors.T
            tolerance = self.slack(batch_rows, max_norm)
            candidate_mask = (
                approx_scores >= (self.floors[batch_rows] - tolerance)[:, None]
            )
            if np.count_nonzero(candidate_mask) > (self._k + 1) * len(batch_rows):
                candidate_mask &= (
                    approx_scores
                    >= (
                        np.partition(approx_scores, -self._k - 1, axis=1)[
                            :, -self._k - 1
                        ]
                        - tolerance
                    )[:, None]
                )
            row, column = np.divmod(np.flatnonzero(candidate_mask), len(ids))
            is_not_self = self._ids[batch_rows[row]] != ids[column]
            self._add(batch_rows[row[is_not_self]], column[is_not_self], ids, vectors)

    def lists(self) -> pa.Table:
        """Return `query_id` and `hits` for each query with at least one hit."""
        rows, ids, scores = self._settle()
        offsets = find_run_offsets(rows)
        hits = pa.StructArray.from_arrays([-scores, ids], ["cost", "vec_id"])
        return pa.table(
            {
                "query_id": self._ids[rows[offsets[:-1]]],
                "hits": to_list_array(hits, offsets),
            }
        )

    def _add(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        batch_size = max(_MAX_CELLS_PER_BATCH // vectors.shape[1], 1)
        for start in range(0, len(rows), batch_size):
            row = rows[start : start + batch_size]
            column = columns[start : start + batch_size]
            self._found.append(
                (row, ids[column], (self._queries[row] * vectors[column]).sum(axis=1))
            )
        self._unsorted += len(rows)
        if 2 * self._unsorted >= len(self._found[0][0]) + len(self._ids):
            self._settle()

    def _settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, ids, scores = map(np.concatenate, zip(*self._found))
        order = np.lexsort([ids, -scores, rows])
        order = order[find_run_offsets(rows[order], ids[order])[:-1]]
        offsets = find_run_offsets(rows[order])
        ranks = np.arange(len(order)) - offsets[offsets_to_segment_ids(offsets)] + 1
        top_indices = order[ranks <= self._k]
        kth_indices = order[ranks == self._k]
        self.floors[rows[kth_indices]] = np.maximum(
            self.floors[rows[kth_indices]], scores[kth_indices]
        )
        self._found, self._unsorted = [
            (rows[top_indices], ids[top_indices], scores[top_indices])
        ], 0
        return self._found[0]


# Updates a TopK given a tile's queries, its candidates and the matrix of candidate vectors.
TileSearch = Callable[[TopK, pa.Table, pa.Table, np.ndarray], None]


def search_tiles(
    tiled_queries: DataFrame,
    tiled_candidates: DataFrame,
    search_fn: TileSearch,
    k: int,
    dimension: int,
    tasks: int,
) -> DataFrame:
    """Cogroup queries and candidates by `tile`, run `search_fn` on each tile and return top-k lists.

    Queries carry their minimum score in `floor`. Scores are 64-bit integers if both sides are integer vectors,
    and doubles otherwise.
    """
    is_integer = all(
        "int" in dict(side.dtypes)["embedding"]
        for side in (tiled_queries, tiled_candidates)
    )
    dtype = np.int64 if is_integer else np.float64

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        min_scores = queries["floor"].fill_null(-np.inf).to_numpy()
        top_k = TopK(
            queries["vec_id"].to_numpy(),
            as_matrix(queries["embedding"], dimension, dtype),
            k,
            min_scores,
        )
        if len(queries) and len(candidates):
            search_fn(
                top_k,
                queries,
                candidates,
                as_matrix(candidates["embedding"], dimension, dtype),
            )
        return top_k.lists()

    sides = tiled_queries, tiled_candidates
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    tiled_queries, tiled_candidates = (
        side.toDF(*side.columns).repartition(tasks, "tile").groupBy("tile")
        for side in sides
    )
    hit_type = f"struct<cost {'long' if is_integer else 'double'}, vec_id long>"
    return tiled_queries.cogroup(tiled_candidates).applyInArrow(
        search_tile, f"query_id long, hits array<{hit_type}>"
    )


def merge_top_k(top_k_lists: DataFrame, k: int) -> DataFrame:
    """Merge partial top-k lists into one per query, deduplicating candidates."""
    merged = top_k_lists.groupBy("query_id").agg(
        F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits")
    )
    dedup_expr = "filter(hits, (hit, place) -> place = 0 OR hit.vec_id <> hits[place - 1].vec_id)"
    return merged.selectExpr("query_id", f"slice({dedup_expr}, 1, {k:d}) AS hits")


def explode_top_k(top_k_lists: DataFrame) -> DataFrame:
    """Explode top-k lists into rows of `query_id`, `rank` (one-based), `vec_id` and `score`."""
    hits = top_k_lists.select("query_id", F.posexplode("hits"))
    return hits.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "-col.cost AS score"
    )
