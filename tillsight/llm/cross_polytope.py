"""Approximate maximum inner product search using multiprobe cross-polytope LSH.

Based on Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.ball_tree import search_exact_top_k
from tillsight.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    to_list_array,
    concat_ranges,
    find_run_offsets,
    splitmix64,
    split_batch,
)
from tillsight.llm.vectors import (
    TopK,
    as_matrix,
    get_count_and_dimension,
    merge_top_k,
    explode_top_k,
    search_tiles,
    get_valid_vectors,
)
from tillsight.operators.joins import join_lookup
from tillsight.operators.matrices import to_arrow
from tillsight.operators.sampling import sample_rows
from tillsight.runtime import checkpoint, compute_task_count

BUCKET_VECTORS = 128
# Size limit for one tile, in vector components (vectors * dimension).
TILE_NUMBERS = 4 << 20

_NARROWEST = 16
_ROTATION_STEPS = 3
_SMALLEST_CELL = 8192
_NUMBERS_AT_ONCE = 1 << 20
_PROBE_GROWTH = 1.25


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(n log n); n must be a power of two."""
    size, stride = len(columns), 1
    while stride < size:
        pairs = columns.reshape(size // (2 * stride), 2, -1)
        columns = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
        stride = 2 * stride
    return columns.reshape(size, -1) / math.sqrt(size)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Angular LSH with `tables` independent hash tables of 2 ** `bits` buckets each. Bucket ids are globally unique.

    Each digit of a bucket id is the signed axis nearest to a pseudo-random rotation of the vector. Digits are
    concatenated until they fill `bits`, so the last digit may use only a subset of the axes.
    """

    dimension: int
    bits: int
    tables: int
    seed: int

    @property
    def width(self) -> int:
        return _padded_dimension(self.dimension)

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket id in every hash table."""
        directions = self._directions(points)
        bucket_ids = np.tile(np.arange(self.tables), (len(points), 1))
        for table in range(self.tables):
            for projections in self._signed_axes(directions, table):
                bucket_ids[:, table] = bucket_ids[:, table] * projections.shape[
                    1
                ] + projections.argmax(axis=1)
        return bucket_ids

    def probes(self, points: np.ndarray, count: int) -> np.ndarray:
        """Return the `count` lowest-cost buckets per point and table, best first, with shape (points, tables, count).

        An axis costs the squared gap between its projection and the largest one. A bucket costs the sum over its digits.
        """
        directions = self._directions(points)
        table_probes = []
        for table in range(self.tables):
            bucket_ids = np.full((len(points), 1), table)
            costs = np.zeros((len(points), 1))
            for projections in self._signed_axes(directions, table):
                axes = np.argsort(-projections, axis=1, kind="stable")
                axis_costs = np.square(
                    projections.max(axis=1, keepdims=True)
                    - np.take_along_axis(projections, axes, 1)
                )
                # Prune candidates: the i-th best prefix with the j-th best axis is no better than i * j - 1 others.
                axis_counts = np.minimum(
                    count // np.arange(1, costs.shape[1] + 1), axes.shape[1]
                )
                prefix_idx = offsets_to_segment_ids(sizes_to_offsets(axis_counts))
                axis_idx = concat_ranges(np.zeros_like(axis_counts), axis_counts)
                bucket_ids = (
                    bucket_ids[:, prefix_idx] * axes.shape[1] + axes[:, axis_idx]
                )
                costs = costs[:, prefix_idx] + axis_costs[:, axis_idx]
                top_idx = np.argsort(costs, axis=1, kind="stable")[:, :count]
                bucket_ids = np.take_along_axis(bucket_ids, top_idx, 1)
                costs = np.take_along_axis(costs, top_idx, 1)
            table_probes.append(bucket_ids)
        return np.stack(table_probes, axis=1)

    def _directions(self, points: np.ndarray) -> np.ndarray:
        scaled = points / np.abs(points).max(axis=1, keepdims=True)
        directions = np.zeros((self.width, len(points)), dtype=np.float32)
        directions[: points.shape[1]] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        return directions

    def _signed_axes(self, directions: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the projections of the rotated points onto the signed axes, one array per digit."""
        for digit, remaining_bits in enumerate(
            range(self.bits, 0, -self.width.bit_length())
        ):
            rng = np.random.default_rng([self.seed, table, digit])
            rotated = directions
            for signs in rng.choice(
                np.float32([-1, 1]), (_ROTATION_STEPS, self.width, 1)
            ):
                rotated = hadamard_transform(rotated * signs)
            projections = rotated[: 1 << (remaining_bits - 1)].T
            yield np.hstack([projections, -projections])


@dataclass(frozen=True)
class LshIndex:
    """LSH index over `vectors`. `entries` has one row per vector and hash table, assigned to a size-bounded `tile`.

    Buckets are hash-partitioned into `cells`. A cell that is oversized due to skew is salted into several `lanes`,
    each of which is one tile.
    """

    hashing: CrossPolytopeHash
    cells: int
    vectors: DataFrame
    entries: DataFrame
    lanes: DataFrame

    def tune(
        self, queries: DataFrame, k: int, recall: float, trials: int
    ) -> tuple[int, float]:
        """Return the number of probes per table needed to reach `recall`, and the recall achieved.

        Recall is measured against exact search on a sample of `trials` valid queries.
        """
        sampled_queries = checkpoint(
            sample_rows(queries, ["vec_id"], trials, self.hashing.seed)
        )
        ground_truth = explode_top_k(
            search_exact_top_k(sampled_queries, self.vectors, k)
        ).join(sampled_queries.toDF("query_id", "query"), "query_id")
        pairs = (
            self.vectors.join(F.broadcast(ground_truth), "vec_id")
            .toArrow()
            .sort_by("query_id")
        )
        if not len(pairs):
            return 1, 1.0
        offsets = find_run_offsets(pairs["query_id"].to_numpy())
        points = as_matrix(pairs["query"].take(offsets[:-1]), self.hashing.dimension)
        neighbor_buckets, n_probes = (
            self.hashing.buckets(as_matrix(pairs["embedding"], self.hashing.dimension)),
            1,
        )
        while True:
            chunk_size = max(_NUMBERS_AT_ONCE // (n_probes * self.hashing.tables), 1)
            chunks = np.split(points, range(chunk_size, len(points), chunk_size))
            probed_buckets = (
                buckets
                for chunk in chunks
                for buckets in self.hashing.probes(chunk, n_probes)
            )
            n_hits = sum(
                np.isin(neighbor_buckets[start:stop], query_buckets).any(axis=1).sum()
                for (start, stop), query_buckets in zip(
                    pairwise(offsets), probed_buckets
                )
            )
            if n_hits >= recall * len(pairs):
                return n_probes, n_hits / len(pairs)
            n_probes = math.ceil(n_probes * _PROBE_GROWTH)

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return a top-k list for each valid query, probing `n_probes` buckets per table and scoring exactly."""
        hasher, cells = self.hashing, self.cells

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _iter_chunks(
                batches, hasher.tables * n_probes * hasher.dimension
            ):
                buckets = hasher.probes(
                    as_matrix(chunk["embedding"], hasher.dimension), n_probes
                )
                row_idx = np.repeat(np.arange(len(chunk)), buckets[0].size)
                buckets = buckets.ravel()
                order = np.lexsort(
                    [cell_ids := _hash_buckets_to_cells(buckets, cells), row_idx]
                )
                offsets = find_run_offsets(row_idx[order], cell_ids[order])
                cell_queries = chunk.take(row_idx[order[offsets[:-1]]]).append_column(
                    "cell", cell_ids[order[offsets[:-1]]]
                )
                yield cell_queries.append_column(
                    "buckets", to_list_array(buckets[order], offsets)
                )

        routed_queries = queries.mapInArrow(
            route_queries,
            f"{queries.schema.toNullable().toDDL()}, cell long, buckets array<long>",
        )
        tiled_queries = join_lookup(routed_queries, self.lanes, ["cell"]).selectExpr(
            "vec_id",
            "embedding",
            "buckets",
            "double(NULL) AS floor",
            f"explode(sequence(cell, cell + (lanes - 1) * {cells}, {cells})) AS tile",
        )
        n_tiles = self.lanes.agg(F.sum("lanes")).first()[0] or 1
        return merge_top_k(
            search_tiles(
                tiled_queries,
                self.entries,
                _search_buckets,
                k,
                hasher.dimension,
                2 * n_tiles,
            ),
            k,
        )


def build_index(
    vectors: DataFrame, dimension: int, tables: int = 10, seed: int = 0
) -> LshIndex:
    """Build an LSH index over valid, non-zero vectors. The number of buckets scales with the number of vectors."""
    n_vectors = vectors.count()
    bits = max(
        round(math.log2(1 + n_vectors / BUCKET_VECTORS)),
        _padded_dimension(dimension).bit_length(),
    )
    hasher = CrossPolytopeHash(dimension, bits, tables, seed)
    vectors_per_tile = math.ceil(TILE_NUMBERS / dimension)
    cells = compute_task_count(
        vectors.sparkSession,
        n_vectors * tables,
        _SMALLEST_CELL,
        math.ceil(vectors_per_tile / 2),
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, 4 * hasher.width):
            buckets = hasher.buckets(as_matrix(chunk["embedding"], dimension))
            hashed_chunk = chunk.append_column("bucket", to_arrow(buckets))
            yield hashed_chunk.append_column(
                "cell", to_arrow(_hash_buckets_to_cells(buckets, cells))
            )

    schema = (
        f"{vectors.schema.toNullable().toDDL()}, bucket array<long>, cell array<long>"
    )
    hashed_vectors = checkpoint(vectors.mapInArrow(assign_buckets, schema))
    entries = hashed_vectors.selectExpr(
        "vec_id", "embedding", "inline(arrays_zip(bucket, cell))"
    )
    lane_counts = checkpoint(
        entries.groupBy("cell").agg(
            F.expr(f"ceil(count(*) / {vectors_per_tile}) AS lanes")
        )
    )
    tiled_entries = join_lookup(entries, lane_counts, ["cell"]).selectExpr(
        "vec_id",
        "embedding",
        "bucket",
        f"cell + pmod(xxhash64(vec_id), lanes) * {cells} AS tile",
    )
    return LshIndex(hasher, cells, vectors, tiled_entries, lane_counts)


def approximate_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    recall: float = 0.96,
    tables: int = 10,
    trials: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Return each query's top `k` LSH candidates by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. Vectors are indexed by direction. The probe count is increased
    until a sample of `trials` queries reaches `recall` against exact search over all vectors. Queries are shuffled
    only to the tiles that contain their buckets, and scores are exact. A query with fewer than `k` candidates falls
    back to exact search, so it gets fewer than `k` results only if there are too few vectors.

    Ties are broken by the smaller `vec_id`, and a query never matches its own id. Rows with a null id, a null or
    zero vector, or a null or non-finite component are dropped. Ids are deduplicated by keeping the greatest vector,
    and shorter vectors are zero-padded. Other columns are ignored. The result is empty if either input is empty.
    """
    if not 0 < recall <= 1:
        raise ValueError("The recall must be above 0 and at most 1.")
    queries, vectors = (
        get_valid_vectors(df, allow_zero=False) for df in (queries, vectors)
    )
    index = build_index(
        vectors,
        max(get_count_and_dimension(queries)[1], get_count_and_dimension(vectors)[1]),
        tables,
        seed,
    )
    n_probes, _ = index.tune(queries, k, recall, trials)
    complete_results = checkpoint(
        index.search(queries, k, n_probes).filter(F.size("hits") == k)
    )
    fallback_queries = checkpoint(
        queries.join(
            complete_results.selectExpr("query_id AS vec_id").hint("merge"),
            "vec_id",
            "anti",
        )
    )
    return explode_top_k(
        complete_results.union(search_exact_top_k(fallback_queries, vectors, k))
        if fallback_queries.count()
        else complete_results
    )


def _padded_dimension(dimension: int) -> int:
    return max(1 << (dimension - 1).bit_length(), _NARROWEST)


def _hash_buckets_to_cells(buckets: np.ndarray, cells: int) -> np.ndarray:
    return (splitmix64(buckets.astype(np.uint64)) % cells).astype(np.int64)


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], values_per_row: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from split_batch(
            batch, np.full(len(batch), values_per_row), _NUMBERS_AT_ONCE
        )


def _search_buckets(
    best: TopK, queries: pa.Table, members: pa.Table, vectors: np.ndarray
) -> None:
    bucket_lists = queries["buckets"].combine_chunks()
    probed_buckets = bucket_lists.flatten().to_numpy()
    query_idx = offsets_to_segment_ids(
        sizes_to_offsets(bucket_lists.value_lengths().to_numpy())
    )
    probe_order = np.argsort(probed_buckets)
    probed_buckets = probed_buckets[probe_order]
    query_idx = query_idx[probe_order]
    member_buckets = members["bucket"].to_numpy()
    vec_ids = members["vec_id"].to_numpy()
    member_order = np.argsort(member_buckets)
    for start, stop in pairwise(find_run_offsets(member_buckets[member_order])):
        member_rows = member_order[start:stop]
        if len(
            query_rows := query_idx[
                slice(
                    *np.searchsorted(
                        probed_buckets, member_buckets[member_rows[0]] + np.arange(2)
                    )
                )
            ]
        ):
            best.offer(query_rows, vec_ids[member_rows], vectors[member_rows])
