"""Neighbour vote aggregation within tiles, to avoid shuffling one row per vote."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.functions.sql_text import aliased_columns
from tillsight.operators.blocks import (
    top_k_indices,
    meet_blocks,
    pack_blocks,
    pieces_per_block,
    batch_slices,
    run_boundaries,
    concat_ranges,
)
from tillsight.operators.joins import join_lookup, join_many
from tillsight.operators.matrices import to_numpy
from tillsight.operators.reshape import union_all
from tillsight.runtime import checkpoint, compute_task_count, run_concurrently

# Target maximum row count per tile, applied separately to links and ratings.
VOTES_PER_TILE = 4_000_000
# Below this number of links, tiling is not worth the overhead.
FEWEST_TILED_LINKS = 100_000

_SMALLEST_BLOCK = 20_000
_VOTES_PER_CHUNK = 100_000


def aggregate_votes(
    links: DataFrame, ratings: DataFrame, floor: float, limit: int | None = None
) -> DataFrame:
    """Aggregate the correlation-weighted rating `total` and the `votes` per `taste` and `movie_id`.

    `links` pairs a rating profile (`taste`) with each `other` and their `correlation`, and `ratings` has each
    `other`'s `total` and `votes` per movie; both are read several times. `with_twins` flags aggregates that include a
    self-link. Unflagged ones may be dropped if their mean is below `floor` or outside their profile's top `limit`.

    Links are partitioned by profile and ratings by movie, so each aggregate is fully computed within one tile.
    Skewed profiles or movies that would exceed the tile size fall back to a join, with the same result.
    """
    spark = links.sparkSession
    num_links = links.count()
    if num_links < FEWEST_TILED_LINKS:
        return _aggregate_by_join(links, ratings)
    (links, skewed_links), (unskewed_ratings, skewed_ratings) = run_concurrently(
        spark,
        lambda: _split_skewed_keys(links, "taste"),
        lambda: _split_skewed_keys(ratings, "movie_id"),
    )
    num_ratings = ratings.count()
    num_link_blocks = compute_task_count(
        spark, num_links, _SMALLEST_BLOCK, VOTES_PER_TILE
    )
    num_rating_blocks = compute_task_count(
        spark, num_ratings, VOTES_PER_TILE, VOTES_PER_TILE
    )
    # Do not split rating blocks when `limit` is set: each split would emit its own top `limit` aggregates.
    link_splits = pieces_per_block(num_links, num_link_blocks)
    rating_splits = (
        pieces_per_block(num_ratings, num_rating_blocks) if limit is None else 1
    )
    partitioned_links = links.select("taste", "other", "correlation").repartition(
        num_link_blocks * link_splits, "taste"
    )
    sort_keys = [("taste", "ascending"), ("other", "ascending")]
    sides = run_concurrently(
        spark,
        lambda: pack_blocks(
            partitioned_links, lambda table: table.sort_by(sort_keys), link_splits
        ),
        lambda: pack_blocks(
            unskewed_ratings.repartition(num_rating_blocks * rating_splits, "movie_id"),
            _encode_movie_ids,
            rating_splits,
        ),
    )
    schema = "taste long, movie_id long, total double, votes long, with_twins boolean"
    results = [
        meet_blocks(
            *sides,
            lambda left, right: _aggregate_tile(left, right, floor, limit),
            schema,
        )
    ]
    if skewed_links is not None:
        results.append(_aggregate_by_join(skewed_links, ratings))
    if skewed_ratings is not None:
        results.append(_aggregate_by_join(links, skewed_ratings))
    return union_all(results)


def _split_skewed_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows whose key fits in one tile, and the rows with skewed keys (None if there are none)."""
    skewed_keys = checkpoint(
        rows.groupBy(key).count().filter(f"count > {VOTES_PER_TILE}").select(key)
    )
    if skewed_keys.isEmpty():
        return rows, None
    return join_lookup(rows, skewed_keys, [key], "left_anti"), join_lookup(
        rows, skewed_keys, [key], "left_semi"
    )


def _aggregate_by_join(links: DataFrame, ratings: DataFrame) -> DataFrame:
    aggregations = aliased_columns(
        total="sum(correlation * total)",
        votes="sum(votes)",
        with_twins="bool_or(taste = other)",
    )
    return (
        join_many(links, ratings, ["other"])
        .groupBy("taste", "movie_id")
        .agg(*aggregations)
    )


def _encode_movie_ids(offers: pa.Table) -> pa.Table:
    offers = offers.sort_by("other")
    encoded_ids = offers["movie_id"].combine_chunks().dictionary_encode()
    return offers.drop_columns("movie_id").append_column("movie_id", encoded_ids)


def _aggregate_tile(
    links: pa.Table, ratings: pa.Table, floor: float, limit: int | None
) -> Iterator[tuple]:
    """Aggregate a tile in batches of profiles, so that only a fraction of its votes is materialized at a time."""
    profile_ids, other_ids, correlations = (
        to_numpy(links[name]) for name in ("taste", "other", "correlation")
    )
    rater_ids, totals, votes = (
        to_numpy(ratings[name]) for name in ("other", "total", "votes")
    )
    movie_codes = ratings["movie_id"].combine_chunks()
    movie_ids = to_numpy(movie_codes.dictionary)
    movie_codes = to_numpy(movie_codes.indices)
    link_offsets = run_boundaries(profile_ids)
    rating_offsets = run_boundaries(rater_ids)
    rater_ids = rater_ids[rating_offsets[:-1]]
    rating_counts = np.diff(rating_offsets)
    rater_indices = np.minimum(rater_ids.searchsorted(other_ids), len(rater_ids) - 1)
    sizes = np.where(
        rater_ids[rater_indices] == other_ids, rating_counts[rater_indices], 0
    )
    rows_per_profile = np.add.reduceat(sizes, link_offsets[:-1])
    for batch in batch_slices(rows_per_profile, _VOTES_PER_CHUNK):
        batch_rows = np.arange(link_offsets[batch.start], link_offsets[batch.stop])
        link_rows = batch_rows.repeat(sizes[batch_rows])
        rating_rows = concat_ranges(
            rating_offsets[rater_indices[batch_rows]], sizes[batch_rows]
        )
        keys = (
            np.arange(batch.start, batch.stop).repeat(rows_per_profile[batch])
            * len(movie_ids)
            + movie_codes[rating_rows]
        )
        encoded = pa.array(keys).dictionary_encode()
        keys = to_numpy(encoded.dictionary)
        group_ids = to_numpy(encoded.indices).astype(np.intp)
        total = np.bincount(group_ids, correlations[link_rows] * totals[rating_rows])
        count = np.bincount(group_ids, votes[rating_rows])
        has_self_link = np.zeros(len(keys), dtype=bool)
        has_self_link[
            group_ids[
                (profile_ids[batch_rows] == other_ids[batch_rows]).repeat(
                    sizes[batch_rows]
                )
            ]
        ] = True
        selected = np.flatnonzero(~has_self_link & (total >= count * floor))
        if limit is not None:
            profile_indices, movie_indices = np.divmod(keys[selected], len(movie_ids))
            selected = selected[
                top_k_indices(
                    profile_indices,
                    -total[selected] / count[selected],
                    movie_ids[movie_indices],
                    limit,
                )
            ]
        selected = np.concatenate([selected, np.flatnonzero(has_self_link)])
        profile_indices, movie_indices = np.divmod(keys[selected], len(movie_ids))
        yield profile_ids[link_offsets[profile_indices]], movie_ids[
            movie_indices
        ], total[selected], count[selected], has_self_link[selected]
