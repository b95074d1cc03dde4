"""Block-wise cross join of two tables, for searches with too many row pairs to shuffle."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.runtime import checkpoint

# Blocks are large to limit replication, but a task deserializes only one piece of each block at a time.
ROWS_PER_PIECE = 500_000

_ROWS_PER_BATCH = 100_000


class PackedBlocks(NamedTuple):
    """A table split into `count` blocks. Each of `rows` holds a serialized `piece` and its zero-based block `number`."""

    rows: DataFrame
    count: int


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to compressed Arrow IPC bytes, which Spark can shuffle without sorting or converting its rows."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack(block: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by `serialize_table`."""
    return pa.ipc.open_stream(
        block.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def pieces_per_block(rows: int, num_blocks: int) -> int:
    """Return the number of pieces each block needs when `rows` rows are split into `num_blocks` blocks."""
    return max(math.ceil(rows / num_blocks / ROWS_PER_PIECE), 1)


def pack_blocks(
    df: DataFrame, prepare: Callable[[pa.Table], pa.Table], num_pieces: int = 1
) -> PackedBlocks:
    """Apply `prepare` to each partition and serialize the result as one of a block's `num_pieces` pieces.

    The caller must bound the partition size.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty := [batch for batch in batches if batch.num_rows]:
            yield pa.record_batch(
                {"piece": [serialize_table(prepare(pa.Table.from_batches(non_empty)))]}
            )
        non_empty.clear()
        pa.default_memory_pool().release_unused()

    block_number_expr = f"int(spark_partition_id() DIV {num_pieces:d}) AS number"
    packed_df = df.mapInArrow(pack_partition, "piece binary").selectExpr(
        block_number_expr, "piece"
    )
    packed_df = checkpoint(packed_df, free_shuffles=True)
    return PackedBlocks(
        packed_df, packed_df.selectExpr("coalesce(max(number), 0) + 1").first()[0]
    )


def meet_blocks(
    left: PackedBlocks,
    right: PackedBlocks,
    process_pair: Callable[[pa.Table, pa.Table], Iterable[Iterable]],
    schema: str,
) -> DataFrame:
    """Cross join the `left` and `right` pieces and apply `process_pair`, which yields output as lists of columns.

    Each tile (a pair of blocks) runs as a separate task and streams its output rows.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = defaultdict(lambda: ([], []))
        for tile, side, piece in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            tiles[tile.as_py()][side.as_py()].append(piece)
        for pair in (pair for sides in tiles.values() for pair in product(*sides)):
            pa.default_memory_pool().release_unused()
            for columns in process_pair(*map(unpack, pair)):
                yield from pa.table(list(columns), arrow_schema.names).cast(
                    arrow_schema
                ).to_batches(_ROWS_PER_BATCH)

    grid_width = right.count
    num_tiles = left.count * right.count
    row_range = f"number * {grid_width}, (number + 1) * {grid_width} - 1"
    column_range = f"number, {num_tiles - 1}, {grid_width}"
    sides = (
        blocks.rows.selectExpr(
            f"explode(sequence({tile_range})) AS tile", f"{side} AS side", "piece"
        )
        for side, (blocks, tile_range) in enumerate(
            [(left, row_range), (right, column_range)]
        )
    )
    return (
        DataFrame.union(*sides)
        .repartitionById(num_tiles, "tile")
        .mapInArrow(process_tiles, schema)
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `sizes[i]` consecutive indices starting at each `starts[i]`."""
    return np.arange(sizes.sum()) + np.repeat(starts - sizes.cumsum() + sizes, sizes)


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the exclusive end of the last run."""
    return np.flatnonzero(
        np.r_[True, values[1:] != values[:-1], True][: len(values) + 1]
    )


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each with a total size of at most `limit` plus its first item's size."""
    return (
        slice(start, stop)
        for start, stop in pairwise(run_boundaries(sizes.cumsum() // limit))
    )


def top_k_indices(
    rows: np.ndarray, keys: np.ndarray, tie_breakers: np.ndarray, limit: int
) -> np.ndarray:
    """Return the indices of each row's `limit` smallest `keys`, ordered by row and rank.

    Keys are compared at nine decimal places, with ties resolved by ascending `tie_breakers`.
    """
    order = np.lexsort([tie_breakers, np.rint(keys * 1e9), rows])
    boundaries = run_boundaries(rows[order])
    return order[concat_ranges(boundaries[:-1], np.minimum(np.diff(boundaries), limit))]
