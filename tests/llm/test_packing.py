"""Tests for best-fit vector bin packing."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import make_edge_case_documents
from tests.support import collect_sorted_rows
from tillsight.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    chunk_documents,
    pack_sequences,
)


def reference_pack(lengths, capacity, weights) -> list[tuple[int, int]]:
    limits, residuals, placements = capacity.limits, [], []
    for length in lengths:
        demand = np.array([length, 1, length**2])
        norms = {
            bin_index: (np.square((residual - demand) / limits) * weights).sum()
            for bin_index, residual in enumerate(residuals)
            if (residual >= demand).all()
        }
        best_bin = min(norms, key=norms.get, default=len(residuals))
        residuals += [limits] * (best_bin == len(residuals))
        placements.append((best_bin, limits[0] - residuals[best_bin][0]))
        residuals[best_bin] = residuals[best_bin] - demand
    return placements


def assert_valid_packing(packed, capacity: SequenceCapacity) -> None:
    for _, chunks in packed.sort_values("offset").groupby("sequence_id"):
        lengths = chunks["length"].to_numpy()
        assert chunks["offset"].tolist() == (lengths.cumsum() - lengths).tolist()
        assert (
            np.array([lengths.sum(), len(lengths), (lengths**2).sum()])
            <= capacity.limits
        ).all()


def reference_chunk_documents(tokenizer, rows, max_length: int) -> list[tuple]:
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            start // max_length,
            start,
            len(chunk),
            np.array(chunk, "<u4").tobytes(),
        )
        for doc_id, token_ids in encoded
        for start in range(0, len(token_ids), max_length)
        if (chunk := token_ids[start : start + max_length])
    ]


@pytest.mark.parametrize(
    "capacity",
    [
        SequenceCapacity(64),
        SequenceCapacity(64, documents=3),
        SequenceCapacity(64, 5, attention=1700),
    ],
)
@pytest.mark.parametrize("weights", [(1, 0, 0), (1, 1, 1), (0.1, 0, 2)])
def test_batched_best_fit_matches_sequential_reference(capacity, weights):
    lengths = np.sort(
        np.random.default_rng(3).geometric(0.08, 250).clip(1, capacity.longest_piece)
    )[::-1]
    assert list(zip(*best_fit(lengths, capacity, weights))) == reference_pack(
        lengths, capacity, weights
    )


@pytest.mark.parametrize(
    "capacity",
    [SequenceCapacity(100), SequenceCapacity(100, documents=4, attention=4000)],
)
def test_sharded_packing_respects_capacity_and_preserves_rows(
    scattered, table, capacity
):
    lengths = (
        np.random.default_rng(5).integers(1, capacity.longest_piece + 1, 2000).tolist()
    )
    rows = [
        (None if index % 3 else index, length) for index, length in enumerate(lengths)
    ]
    chunks_df = table(rows, "doc_id long, length int").selectExpr(
        "*", "'mine' AS place", "0 AS row", "-1 AS offset"
    )
    packed_df = pack_sequences(chunks_df, capacity, shard_pieces=300)
    assert Counter(
        collect_sorted_rows(packed_df.select("doc_id", "length", "place"))
    ) == Counter((*row, "mine") for row in rows)
    assert_valid_packing(packed_df.toPandas(), capacity)


def test_rejects_oversized_chunk_and_invalid_capacity(table):
    with pytest.raises(Exception, match="1 to 10 tokens"):
        pack_sequences(
            table([(11,)], "length int"), SequenceCapacity(100, attention=100)
        ).collect()
    with pytest.raises(ValueError):
        SequenceCapacity(100, documents=0)


def test_edge_case_documents_round_trip_through_packing(odd, tokenizer):
    packed_df = pack_sequences(chunk_documents(odd, 500, 0), SequenceCapacity(500))
    unpacked = [
        (doc_id, bytes(row.ids[4 * start : 4 * stop]))
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.n_tokens]
        )
    ]
    expected = reference_chunk_documents(
        tokenizer, [row[:2] for row in make_edge_case_documents()], 500
    )
    assert Counter(unpacked) == Counter((chunk[0], chunk[-1]) for chunk in expected)
