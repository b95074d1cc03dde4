"""Pearson correlations computed within tiles, to avoid shuffling one row per co-rating."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillsight.functions.sql_text import with_sql_columns
from tillsight.operators.blocks import (
    PackedBlocks,
    meet_blocks,
    pack_blocks,
    pieces_per_block,
    concat_ranges,
)
from tillsight.operators.matrices import to_numpy
from tillsight.runtime import compute_task_count, run_concurrently

# Sufficient statistics for the correlation of paired ratings x and y.
SUMS = {
    "n": "double(count(*))",
    "x": "sum(x)",
    "y": "sum(y)",
    "xx": "sum(x * x)",
    "yy": "sum(y * y)",
    "xy": "sum(x * y)",
}
RATINGS_PER_TILE = 2_000_000
TITLES_PER_TILE = 512

# A ratio of centred to uncentred sum of squares this small is rounding error, so the ratings count as constant.
_CONSTANT = 1e-13
_SMALLEST_BLOCK = 10_000
_ASKERS_PER_CHUNK = 64
_CELLS_PER_CHUNK = 100_000


def correlate_tastes(queries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the `shared` item count and `correlation` of each query `taste` with every matching `other`.

    Both inputs have one row per rating profile (`taste`), with its ratings in `cells`. Each query specifies the
    minimum number of co-rated items (`needed`) and the minimum correlation scaled by 1e9 (`least`). A profile matches
    itself only if `has_twins` is set. Queries with the same `anchor` are batched together. Matches are filtered
    within the task that processes each block pair.
    """

    def plan_blocks(rows: DataFrame, min_rows: int) -> tuple[int, int]:
        num_ratings = rows.selectExpr("coalesce(sum(size(cells)), 0)").first()[0]
        num_blocks = compute_task_count(
            rows.sparkSession, num_ratings, min_rows, RATINGS_PER_TILE
        )
        return num_blocks, pieces_per_block(num_ratings, num_blocks)

    def pack_queries() -> PackedBlocks:
        num_blocks, num_splits = plan_blocks(queries, _SMALLEST_BLOCK)
        partitioned = queries.repartitionByRange(
            num_blocks * num_splits, "anchor", "taste"
        )
        return pack_blocks(
            partitioned, lambda table: table.sort_by("anchor"), num_splits
        )

    def pack_postings() -> PackedBlocks:
        num_blocks, num_splits = plan_blocks(profiles, RATINGS_PER_TILE)
        partitioned = profiles.select("taste", "cells").repartition(
            num_blocks * num_splits, "taste"
        )
        sort_keys = [("item", "ascending"), ("taste", "ascending")]
        return pack_blocks(
            partitioned.selectExpr("taste", "inline(cells)"),
            lambda table: table.sort_by(sort_keys),
            num_splits,
        )

    sides = run_concurrently(queries.sparkSession, pack_queries, pack_postings)
    return meet_blocks(
        *sides, _correlate, "taste long, other long, shared long, correlation double"
    )


def compute_top_correlations_per_tile(
    sums: DataFrame,
    query_ratings: DataFrame,
    cells: DataFrame,
    num_items: int,
    num_users: int,
    limit: int,
) -> DataFrame:
    """Return the top `limit` `other` items for each `item` within each square tile of the item-item matrix.

    `query_ratings` and `cells` hold the ratings of the `num_users` heavy users, who rated very many items. `sums`
    holds the per-pair `SUMS` for all other users. The heavy users' contribution is computed with a few matrix
    products, and each tile emits only its top pairs.
    """
    width = max(
        min(
            TITLES_PER_TILE,
            math.ceil(num_items / 2),
            RATINGS_PER_TILE // (2 * num_users),
        ),
        1,
    )
    last_block = num_items // width

    def correlate_tile(
        key: tuple[pa.Scalar, ...], partial_sums: pa.Table, ratings: pa.Table
    ) -> pa.Table:
        user_ids, user_indices = np.unique(
            to_numpy(ratings["user_id"]), return_inverse=True
        )
        (x, y), (has_x, has_y) = values, present = np.zeros(
            (2, 2, len(user_ids), width)
        )
        coords = (
            to_numpy(ratings["side"]),
            user_indices,
            to_numpy(ratings["title"]) % width,
        )
        values[coords], present[coords] = to_numpy(ratings["rating"]), 1
        factors = [
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        ]
        totals = np.stack([left.T @ right for left, right in factors])
        totals[
            :,
            to_numpy(partial_sums["item"]) % width,
            to_numpy(partial_sums["other"]) % width,
        ] += [partial_sums[name] for name in SUMS]
        correlations = _pearson_from_sums(*totals)
        item_offset, other_offset = (block.as_py() * width for block in key)
        if item_offset == other_offset:
            np.fill_diagonal(correlations, np.nan)
        top_k = np.argsort(-np.rint(correlations * 1e9), axis=1, kind="stable")[
            :, :limit
        ]
        rows, ranks = np.nonzero(~np.isnan(np.take_along_axis(correlations, top_k, 1)))
        columns = top_k[rows, ranks]
        result = (
            item_offset + rows,
            other_offset + columns,
            correlations[rows, columns],
            totals[0, rows, columns],
        )
        return pa.table(
            [*result[:3], result[3].astype(np.int64)],
            ["item", "other", "correlation", "shared"],
        )

    item_block = f"item DIV {width}"
    all_blocks = f"explode(sequence(0L, {last_block}L))"
    rating_columns = ["user_id", "item AS title", "rating"]
    x_ratings = query_ratings.selectExpr(
        *rating_columns, "0 AS side", f"{item_block} AS row", f"{all_blocks} AS column"
    )
    y_ratings = cells.selectExpr(
        *rating_columns, "1 AS side", f"{all_blocks} AS row", f"{item_block} AS column"
    )
    num_tasks = compute_task_count(
        cells.sparkSession, (last_block + 1) ** 2, min_rows=1, max_rows=64
    )
    sides = with_sql_columns(
        sums, row=item_block, column=f"other DIV {width}"
    ), x_ratings.union(y_ratings)
    grouped_sums, grouped_ratings = (
        side.repartition(num_tasks, "row", "column").groupBy("row", "column")
        for side in sides
    )
    return grouped_sums.cogroup(grouped_ratings).applyInArrow(
        correlate_tile, "item long, other long, correlation double, shared long"
    )


def _pearson_from_sums(*sums: np.ndarray) -> np.ndarray:
    """Compute Pearson correlations from `SUMS`, returning NaN where either side has zero variance."""
    n, x, y, xx, yy, xy = sums
    scaled_var_x = n * xx - x * x
    scaled_var_y = n * yy - y * y
    has_variance = (scaled_var_x > _CONSTANT * n * xx) & (
        scaled_var_y > _CONSTANT * n * yy
    )
    return (n * xy - x * y) / np.sqrt(
        np.where(has_variance, scaled_var_x * scaled_var_y, np.nan)
    )


def _correlate(
    askers: pa.Table, postings: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Correlate each batch of queries with the profiles that rated enough of its items.

    The matrix products cover only the items rated in that batch.
    """
    items = to_numpy(postings["item"])
    ratings = to_numpy(postings["rating"])
    profile_ids, profile_indices = np.unique(
        to_numpy(postings["taste"]), return_inverse=True
    )
    for batch in askers.to_batches(_ASKERS_PER_CHUNK):
        query_ids, min_shared, min_correlation, allow_self_match = (
            to_numpy(batch[name]) for name in ("taste", "needed", "least", "has_twins")
        )
        query_items, query_ratings = map(to_numpy, batch["cells"].flatten().flatten())
        unique_items, columns = np.unique(query_items, return_inverse=True)
        query_rows = np.repeat(
            np.arange(len(batch)), to_numpy(pc.list_value_length(batch["cells"]))
        )
        x, has_x = _build_dense_matrices(
            query_rows, columns, query_ratings, (len(batch), len(unique_items))
        )

        starts = items.searchsorted(unique_items)
        sizes = items.searchsorted(unique_items, "right") - starts
        posting_rows = concat_ranges(starts, sizes)
        matched = profile_indices[posting_rows]
        is_candidate = (
            np.bincount(matched, minlength=len(profile_ids)) >= min_shared.min()
        )
        selected = np.flatnonzero(is_candidate[matched])
        selected = selected[np.argsort(matched[selected], kind="stable")]
        candidates = profile_ids[is_candidate]
        rows = (is_candidate.cumsum() - 1)[matched[selected]]
        columns = np.repeat(np.arange(len(unique_items)), sizes)[selected]
        values = ratings[posting_rows[selected]]

        chunk_size = max(
            _CELLS_PER_CHUNK // max(len(unique_items), _ASKERS_PER_CHUNK),
            _ASKERS_PER_CHUNK,
        )
        for start in range(0, len(candidates), chunk_size):
            chunk_ids = candidates[start : start + chunk_size]
            chunk = slice(*rows.searchsorted([start, start + chunk_size]))
            y, has_y = _build_dense_matrices(
                rows[chunk] - start,
                columns[chunk],
                values[chunk],
                (len(chunk_ids), len(unique_items)),
            )
            shared_counts = has_x @ has_y.T
            pairs = np.flatnonzero(shared_counts >= min_shared[:, None])
            if not len(pairs):
                continue
            factors = [(x, has_y), (has_x, y), (x * x, has_y), (has_x, y * y), (x, y)]
            shared_counts = shared_counts.take(pairs)
            correlations = _pearson_from_sums(
                shared_counts,
                *((left @ right.T).take(pairs) for left, right in factors),
            )
            query_indices = pairs // len(chunk_ids)
            similar = np.flatnonzero(
                np.rint(correlations * 1e9) >= min_correlation[query_indices]
            )
            query_indices, other_ids = (
                query_indices[similar],
                chunk_ids[pairs[similar] % len(chunk_ids)],
            )
            is_valid = (query_ids[query_indices] != other_ids) | allow_self_match[
                query_indices
            ]
            yield tuple(
                column[is_valid]
                for column in (
                    query_ids[query_indices],
                    other_ids,
                    shared_counts[similar],
                    correlations[similar],
                )
            )


def _build_dense_matrices(
    rows: np.ndarray, columns: np.ndarray, ratings: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return a dense rating matrix and an indicator matrix that is 1 wherever a rating exists."""
    matrices = np.zeros((2, *shape))
    matrices[0, rows, columns], matrices[1, rows, columns] = ratings, 1
    return matrices
