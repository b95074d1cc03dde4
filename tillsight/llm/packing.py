"""Packing documents into training sequences under limits on tokens, documents and attention cost."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    iter_text_chunks,
)
from tillsight.llm.tables import unnest_row, nest_row
from tillsight.llm.tokenizer import broadcast_encoder
from tillsight.runtime import checkpoint

# Weights for unused tokens, document slots and attention cost. Tokens dominate because only they become padding.
RESIDUAL_WEIGHTS = (1.0, 1e-4, 1e-4)
CHUNKS_PER_SHARD = 16_384


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for one sequence. Attention cost is the sum of its squared chunk lengths.

    `documents` and `attention` default to the maximum that `tokens` allows.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None

    def __post_init__(self):
        if any(
            limit is not None and limit < 1
            for limit in (self.tokens, self.documents, self.attention)
        ):
            raise ValueError("Every capacity must be at least 1.")

    @property
    def limits(self) -> np.ndarray:
        return np.array(
            [
                self.tokens,
                self.documents or self.tokens,
                self.attention or self.tokens**2,
            ]
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


def chunk_documents(
    documents: DataFrame, max_length: int, eos_id: int, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split into chunks of `max_length` tokens; the last may be shorter.

    Returns `doc_id`, `piece` (0-based chunk index), `start`, `length` and `ids` (little-endian uint32 values).
    A null or empty text yields one chunk containing only `eos_id`. Every row is chunked, regardless of `doc_id`.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            ids, offsets = get_encoder().encode(batch["text"])
            sizes = np.diff(offsets) + 1
            counts = -(-sizes // max_length)
            doc_idx = offsets_to_segment_ids(sizes_to_offsets(counts))
            chunk_idx = concat_ranges(np.zeros_like(counts), counts)
            lengths = np.minimum(sizes[doc_idx] - chunk_idx * max_length, max_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * max_length,
                    "length": lengths,
                    "ids": to_binary_array(
                        np.insert(ids, offsets[1:], eos_id), sizes_to_offsets(lengths)
                    ),
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity, weights: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's bin and its token offset within that bin. `lengths` must be in descending order.

    A chunk is assigned to the bin that fits it under all three limits and is left with the smallest weighted norm
    of its relative residuals. That bin remains the best for further chunks of the same length until it is full, so
    all chunks of one length are assigned in one step.
    """
    limits = capacity.limits
    residuals = np.tile(limits, (len(lengths), 1))
    num_bins = 0
    bins = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    for start, stop in pairwise(find_run_offsets(lengths)):
        length, count = lengths[start], stop - start
        demand = np.array([length, 1, length**2])
        candidates = np.flatnonzero(residuals[:num_bins, 0] >= length)
        candidates = candidates[(residuals[candidates] >= demand).all(axis=1)]
        norms = (np.square((residuals[candidates] - demand) / limits) * weights).sum(
            axis=1
        )
        ranked_bins = np.concatenate(
            [candidates[np.argsort(norms, kind="stable")], num_bins + np.arange(count)]
        )[:count]
        assigned = np.diff(
            np.minimum(
                sizes_to_offsets((residuals[ranked_bins] // demand).min(axis=1)), count
            )
        )
        bins[start:stop] = np.repeat(ranked_bins, assigned)
        offsets[start:stop] = (
            limits[0]
            - residuals[bins[start:stop], 0]
            + length * concat_ranges(np.zeros_like(assigned), assigned)
        )
        residuals[ranked_bins] -= assigned[:, None] * demand
        num_bins = max(num_bins, bins[start:stop].max() + 1)
    return bins, offsets


def pack_sequences(
    chunks: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    weights: Sequence[float] = RESIDUAL_WEIGHTS,
    shard_pieces: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Add `sequence_id` and a contiguous token `offset` to rows with a `length`, using vector best-fit decreasing.

    Chunks that fill a sequence are not shuffled. The rest are hash-partitioned into shards of about `shard_pieces`
    chunks, regardless of their ids or lengths, and each shard is packed independently. Little efficiency is lost,
    because a shard is a representative sample of all lengths. Duplicate rows are each packed, and chunks of equal
    length are packed in input order. Other columns are preserved, and empty input yields an empty result.
    A `length` that is null or does not fit raises an error.
    """

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("place", "ascending")])
        lengths = shard["length"].fill_null(0).to_numpy()
        if lengths[-1] < 1 or lengths[0] > capacity.longest_piece:
            raise ValueError(f"Pieces must have 1 to {capacity.longest_piece} tokens.")
        bins, offsets = best_fit(lengths, capacity, weights)
        # Bins are opened in order, and each uses the row id of its first chunk as its sequence id.
        sequence_ids = shard["place"].to_numpy()[offsets == 0]
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids[bins], "offset": offsets}
        )

    # Checkpoint to keep the row ids (`place`) stable, so that a retried task assigns each row to the same shard.
    indexed = checkpoint(
        nest_row(
            chunks,
            length=F.col("length").cast("long"),
            place=F.monotonically_increasing_id(),
        )
    )
    is_full = F.col("length").eqNullSafe(capacity.tokens) & F.lit(
        capacity.longest_piece == capacity.tokens
    )
    full_chunks = indexed.filter(is_full).selectExpr(
        "row", "place AS sequence_id", "0L AS offset"
    )
    partial_chunks = indexed.filter(~is_full)
    num_shards = max(math.ceil(partial_chunks.count() / shard_pieces), 1)
    sharded = partial_chunks.withColumn(
        "shard", F.pmod(F.xxhash64("place"), F.lit(num_shards)).cast("int")
    )
    packed = (
        sharded.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, full_chunks.schema)
    )
    return unnest_row(
        full_chunks.union(packed),
        {"sequence_id": F.col("sequence_id"), "offset": F.col("offset")},
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence: `ids`, `n_tokens`, and the chunks' `doc_ids` and `offsets`."""
    chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
