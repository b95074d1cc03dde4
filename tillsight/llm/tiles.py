"""Connect matching members of each group without materializing all pairs or sending a large group to one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import (
    CHUNK_BYTES,
    sizes_to_offsets,
    offsets_to_segment_ids,
    split_batch,
)
from tillsight.llm.components import local_connected_components
from tillsight.operators.joins import join_lookup
from tillsight.runtime import checkpoint

# Builds a predicate over an array of payloads. The predicate takes two index arrays and returns a boolean matrix.
PairPredicateFactory = Callable[
    [pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

BLOCK_BYTES = 2 << 20
BLOCK_MEMBERS = 512


def find_spanning_edges(
    members: DataFrame, predicate_factory: PairPredicateFactory
) -> DataFrame:
    """Return edges from `node` to a smaller `root` with the same connectivity as all matching pairs in a `group`.

    `members` has columns `group`, `node`, `centrality` and `payload`, and is scanned several times. A group that fits
    in one block is compared in a single step. A larger group is first compared with its most central member (the
    pivot), which resolves a cluster of near-duplicates in linear time. Members that match the pivot are already
    connected, so only the rest are compared with the whole group, in tiles of two blocks. Each step emits at most
    one edge per member.
    """
    members = members.withColumn(
        "weight",
        F.greatest(F.octet_length("payload"), F.lit(BLOCK_BYTES // BLOCK_MEMBERS)),
    )
    group_stats = members.groupBy("group").agg(
        F.expr(f"ceil(sum(weight) / {BLOCK_BYTES}) AS blocks"),
        F.expr("max(struct(centrality, node)).node AS pivot"),
    )
    large_groups = checkpoint(group_stats.filter("blocks > 1"))
    if not large_groups.count():
        return _compare_tiles(
            members.selectExpr("*", "0 AS tile", "TRUE AS is_left", "TRUE AS is_right"),
            predicate_factory,
        )

    with_stats = join_lookup(members, large_groups, ["group"], "left")
    pivot_tiles = with_stats.selectExpr(
        "*",
        "explode(if(node = pivot, sequence(0L, blocks - 1), array(pmod(xxhash64(node), blocks)))) AS tile",
        "coalesce(node = pivot, TRUE) AS is_left",
        "TRUE AS is_right",
    )
    initial_edges = checkpoint(_compare_tiles(pivot_tiles, predicate_factory))
    pivot_edges = join_lookup(
        initial_edges, large_groups.select("group"), ["group"], "semi"
    )
    matched_nodes = pivot_edges.selectExpr(
        "group", "explode(array(node, root)) AS node", "TRUE AS settled"
    ).distinct()
    large_group_members = with_stats.filter("blocks IS NOT NULL").join(
        matched_nodes.hint("merge"), ["group", "node"], "left"
    )
    return initial_edges.union(
        _compare_tiles(
            _build_remaining_tiles(
                checkpoint(large_group_members.fillna(False, "settled"))
            ),
            predicate_factory,
        )
    )


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Order blocks of unmatched members first, then pair each of them with itself and every later block."""
    block_counts = members.groupBy("group").agg(
        F.expr(f"ceil(sum(if(settled, 0, weight)) / {BLOCK_BYTES}) AS open"),
        F.expr(f"ceil(sum(if(settled, weight, 0)) / {BLOCK_BYTES}) AS closed"),
    )
    blocks = join_lookup(
        members, checkpoint(block_counts.filter("open > 0")), ["group"]
    ).selectExpr(
        "*",
        "if(settled, open + pmod(xxhash64(node), closed), pmod(xxhash64(node), open)) AS block",
        "explode(sequence(0L, if(settled, open, open + closed) - 1)) AS other",
    )
    return blocks.selectExpr(
        "*",
        "least(block, other) * (open + closed) + greatest(block, other) AS tile",
        "block <= other AS is_left",
        "block >= other AS is_right",
    )


def _compare_tiles(
    tiled_members: DataFrame, predicate_factory: PairPredicateFactory
) -> DataFrame:
    """Compare the left and right members of each tile and return a spanning forest of the matches."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, batch["weight"].to_numpy(), CHUNK_BYTES):
                yield _build_spanning_forest(chunk, predicate_factory)

    # Comparison is expensive relative to data size, so fix the partition count to stop AQE coalescing by size.
    num_partitions = int(
        tiled_members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    member_structs = tiled_members.select(
        "group",
        "tile",
        "weight",
        F.struct("node", "is_left", "is_right", "payload").alias("member"),
    )
    grouped = member_structs.repartition(num_partitions, "group", "tile").groupBy(
        "group", "tile"
    )
    tiles = grouped.agg(
        F.sum("weight").alias("weight"), F.collect_list("member").alias("members")
    )
    return tiles.mapInArrow(find_edges, "group long, node long, root long")


def _build_spanning_forest(
    tiles: pa.RecordBatch, predicate_factory: PairPredicateFactory
) -> pa.RecordBatch:
    offsets = sizes_to_offsets(tiles["members"].value_lengths().to_numpy())
    nodes, is_left, is_right, payloads = tiles["members"].flatten().flatten()
    nodes = nodes.to_numpy()
    predicate = predicate_factory(payloads)
    left_indices, right_indices = (
        np.flatnonzero(side.to_numpy(zero_copy_only=False))
        for side in (is_left, is_right)
    )
    sources, targets = [], []
    for left, right in zip(
        pairwise(np.searchsorted(left_indices, offsets)),
        pairwise(np.searchsorted(right_indices, offsets)),
    ):
        left = left_indices[slice(*left)]
        right = right_indices[slice(*right)]
        rows, columns = predicate(left, right).nonzero()
        sources.append(left[rows])
        targets.append(right[columns])

    node_order = np.argsort(nodes)
    vertex_ids = np.argsort(node_order)
    components = local_connected_components(
        len(nodes),
        vertex_ids[np.concatenate(sources)],
        vertex_ids[np.concatenate(targets)],
    )
    roots = nodes[node_order][components[vertex_ids]]
    edges = pa.record_batch(
        {
            "group": tiles["group"].take(offsets_to_segment_ids(offsets)),
            "node": nodes,
            "root": roots,
        }
    )
    return edges.filter(nodes != roots)
