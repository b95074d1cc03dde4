"""Sparse document dot products, computed per pair of query block and inverted index block."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillsight.functions.sql_text import with_sql_columns
from tillsight.operators.blocks import (
    PackedBlocks,
    meet_blocks,
    serialize_table,
    pack_blocks,
    pieces_per_block,
    batch_slices,
    run_boundaries,
    concat_ranges,
    unpack,
)
from tillsight.operators.matrices import to_numpy
from tillsight.runtime import compute_task_count, run_concurrently

WEIGHTS_PER_BLOCK = 4_000_000

# Pruning bounds are relaxed by more than the rounding error, so tied matches are never dropped.
_SLACK = 2e-9
_DENSE_TERMS = 64
# Each query runs once per index partition, so index blocks are split only up to this query-to-index size ratio.
_FEW_QUERIES = 1 / 4
_SMALLEST_BLOCK = 20_000
_WEIGHTS_PER_CHUNK = 100_000


def compute_top_dot_products(
    queries: DataFrame, index: DataFrame, limit: int
) -> DataFrame:
    """Return the top `limit` `other` documents by `score` for each query `doc` in each index partition.

    Both inputs have a positive `weight` per `doc` and `term`. Posting list scans may be skipped for terms flagged
    `is_widespread` in the index; this affects performance only, not the result.
    """
    queries, index = queries.select("doc", "term", "weight"), index.select(
        "doc", "term", "weight", "is_widespread"
    )
    query_size, index_size = run_concurrently(
        queries.sparkSession, queries.count, index.count
    )
    sides = run_concurrently(
        queries.sparkSession,
        lambda: _build_blocks(queries, query_size, _SMALLEST_BLOCK),
        lambda: _build_blocks(
            index,
            index_size,
            WEIGHTS_PER_BLOCK,
            by_term=True,
            whole=query_size > _FEW_QUERIES * index_size,
        ),
    )
    return meet_blocks(
        *sides,
        lambda left, right: _search_index(left, _InvertedIndex(right, limit)),
        _score_schema(queries),
    )


def compute_pair_dot_products(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the dot product over all `weights`, as `score`, for each (`doc`, `other`) pair.

    Expects few pairs per document. Each `other` vector is serialized and shuffled once per block that references it.
    """
    spark, weights, count = (
        pairs.sparkSession,
        weights.select("doc", "term", "weight"),
        weights.count(),
    )
    num_blocks = compute_task_count(
        spark, count, _SMALLEST_BLOCK, max(WEIGHTS_PER_BLOCK // 8, 1)
    )
    block_expr = f"int(pmod(xxhash64(doc), {num_blocks}))"

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty := [batch for batch in batches if batch.num_rows]:
            yield from _pack_requested_vectors(pa.Table.from_batches(non_empty))

    def score_block(query_block: pa.Table, payloads: pa.Table) -> pa.Table:
        query_block = _encode_block(query_block)
        block_pairs, vectors = (
            query_block.filter(query_block[name].is_valid())
            for name in ("other", "weight")
        )
        return pa.concat_tables(
            _score_pairs(block_pairs, vectors, unpack(payload))
            for payload in payloads["parcel"]
        )

    lookup_rows = weights.unionByName(
        pairs.selectExpr(f"{block_expr} AS to", "other AS doc"),
        allowMissingColumns=True,
    )
    lookup_rows = lookup_rows.repartition(
        compute_task_count(
            spark, count, _SMALLEST_BLOCK, max(WEIGHTS_PER_BLOCK // 2, 1)
        ),
        "doc",
    )
    packed_vectors = (
        lookup_rows.mapInArrow(pack_partition, "to int, parcel binary")
        .repartitionById(num_blocks, "to")
        .groupBy("to")
    )
    queries = with_sql_columns(
        weights.unionByName(pairs.select("doc", "other"), allowMissingColumns=True),
        block=block_expr,
    )
    cogrouped = (
        queries.repartitionById(num_blocks, "block")
        .groupBy("block")
        .cogroup(packed_vectors)
    )
    return cogrouped.applyInArrow(score_block, _score_schema(weights))


def _score_schema(weights: DataFrame) -> str:
    key_type = dict(weights.dtypes)["doc"]
    return f"doc {key_type}, other {key_type}, score double"


def _build_blocks(
    rows: DataFrame,
    count: int,
    min_rows: int,
    by_term: bool = False,
    whole: bool = False,
) -> PackedBlocks:
    num_blocks = compute_task_count(
        rows.sparkSession, count, min_rows, WEIGHTS_PER_BLOCK
    )
    num_splits = 1 if whole else pieces_per_block(count, num_blocks)
    return pack_blocks(
        rows.repartition(num_blocks * num_splits, "doc"),
        lambda table: _encode_block(table, by_term),
        num_splits,
    )


def _encode_block(block: pa.Table, by_term: bool = False) -> pa.Table:
    """Add each document's ordinal as `place` and dictionary-encode the terms.

    Rows are sorted by document and term, or by term and descending weight if `by_term` is set.
    """
    docs, terms = (
        column.combine_chunks().dictionary_encode()
        for column in (block["doc"], block["term"].fill_null(""))
    )
    doc_indices = (to_numpy(pc.rank(docs.dictionary)).astype(np.int32) - 1)[
        to_numpy(docs.indices)
    ]
    term_indices = to_numpy(terms.indices)
    order = np.lexsort(
        [-to_numpy(block["weight"]), term_indices]
        if by_term
        else [term_indices, doc_indices]
    )
    return (
        block.drop_columns("term")
        .append_column("term", terms)
        .append_column("place", [doc_indices])
        .take(order)
    )


def _lookup_term_indices(block: pa.Table, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each row's term in another block's vocabulary, or `len(vocabulary)` if it is missing."""
    terms = block["term"].combine_chunks()
    return to_numpy(
        pc.index_in(terms.dictionary, vocabulary).fill_null(len(vocabulary))
    )[to_numpy(terms.indices)]


class _InvertedIndex:
    """Stores the most frequent `is_widespread` terms as dense matrix columns and all others as posting lists."""

    def __init__(self, block: pa.Table, limit: int):
        terms = block["term"].combine_chunks()
        self.limit = limit
        self.vocabulary = terms.dictionary
        term_indices = to_numpy(terms.indices)
        self.places = to_numpy(block["place"]).astype(np.intp)
        self.weights = to_numpy(block["weight"])
        row_by_doc = np.empty(self.places.max() + 1, dtype=np.intp)
        row_by_doc[self.places] = np.arange(len(block))
        self.docs = block["doc"].take(row_by_doc).combine_chunks()
        self.scratch = np.zeros(len(row_by_doc))
        self.sizes = np.bincount(term_indices, minlength=len(self.vocabulary) + 1)
        self.starts = self.sizes.cumsum() - self.sizes
        # Per-term lower bound: at least `limit` documents other than the query have this weight or higher.
        self.assured = np.where(
            self.sizes > limit, self.weights.take(self.starts + limit, mode="clip"), 0
        )

        frequent_terms = np.flatnonzero(
            to_numpy(block["is_widespread"])[self.starts[:-1]]
        )
        dense_terms = frequent_terms[
            np.argsort(-self.sizes[frequent_terms])[:_DENSE_TERMS]
        ]
        self.columns = np.full(len(self.sizes), len(dense_terms))
        self.columns[dense_terms], self.sizes[dense_terms] = (
            np.arange(len(dense_terms)),
            0,
        )
        self.matrix = np.zeros((len(self.docs), len(dense_terms) + 1))
        self.matrix[self.places, self.columns[term_indices]] = self.weights
        self.matrix[:, -1] = 0
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.matrix, self.matrix))
        self.by_norm = np.argsort(self.norms)
        self.sorted_norms = self.norms[self.by_norm]

    def contenders(
        self, terms: np.ndarray, weights: np.ndarray, self_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of a query's top `limit` documents, excluding `self_index`.

        The dense terms contribute at most the product of the two norms (Cauchy-Schwarz), so they are only scored
        for documents that can reach the known lower bound on the top scores.
        """
        sizes = self.sizes[terms]
        dense_query = np.zeros(self.matrix.shape[1])
        dense_query[self.columns[terms]] = weights
        dense_query[-1] = 0
        norm = np.sqrt(dense_query @ dense_query)
        threshold = (weights * self.assured[terms]).max() - _SLACK
        postings = concat_ranges(self.starts[terms], sizes)
        matched = self.places[postings]
        np.add.at(self.scratch, matched, self.weights[postings] * weights.repeat(sizes))
        candidates = _deduplicate_sorted(
            matched[self.scratch[matched] + norm * self.norms[matched] >= threshold]
        )
        if len(candidates) > self.limit:
            threshold = max(
                threshold,
                np.partition(self.scratch[candidates], -self.limit - 1)[-self.limit - 1]
                - _SLACK,
            )
            candidates = candidates[
                self.scratch[candidates] + norm * self.norms[candidates] >= threshold
            ]
        if norm:
            dense_candidates = self.by_norm[
                self.sorted_norms.searchsorted(threshold / norm) :
            ]
            candidates = np.concatenate(
                [candidates, dense_candidates[self.scratch[dense_candidates] == 0]]
            )
        scores = self.scratch[candidates] + self.matrix[candidates] @ dense_query
        self.scratch[matched] = 0
        is_eligible = (scores > max(threshold, 0)) & (candidates != self_index)
        candidates = candidates[is_eligible]
        scores = scores[is_eligible]
        top_k = np.lexsort([candidates, -np.rint(scores * 1e9)])[: self.limit]
        return candidates[top_k], scores[top_k]


def _deduplicate_sorted(indices: np.ndarray) -> np.ndarray:
    indices.sort()
    return np.concatenate([indices[:1], indices[1:][indices[1:] != indices[:-1]]])


def _search_index(queries: pa.Table, index: _InvertedIndex) -> Iterator[tuple]:
    terms = _lookup_term_indices(queries, index.vocabulary)
    weights = to_numpy(queries["weight"])
    offsets = run_boundaries(to_numpy(queries["place"]))
    docs = queries["doc"].take(offsets[:-1])
    self_indices = to_numpy(pc.index_in(docs, index.docs).fill_null(-1))
    for batch in batch_slices(np.diff(offsets), _WEIGHTS_PER_CHUNK):
        spans = zip(
            pairwise(offsets[batch.start : batch.stop + 1].tolist()),
            self_indices[batch].tolist(),
        )
        matches, scores = zip(
            *(
                index.contenders(terms[a:b], weights[a:b], self_index)
                for (a, b), self_index in spans
            )
        )
        rows = np.repeat(np.arange(batch.start, batch.stop), list(map(len, matches)))
        yield docs.take(rows), index.docs.take(np.concatenate(matches)), np.concatenate(
            scores
        )


def _pack_requested_vectors(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Serialize the document vectors requested by each block; request rows have a `to` block ID and no weight."""
    requests = rows.select(["to", "doc"]).filter(rows["to"].is_valid()).sort_by("to")
    vectors = _encode_block(rows.drop_columns("to").filter(rows["to"].is_null()))
    offsets = run_boundaries(to_numpy(vectors["place"]))
    doc_indices = to_numpy(
        pc.index_in(requests["doc"], vectors["doc"].take(offsets[:-1]).combine_chunks())
    )
    for start, stop in pairwise(run_boundaries(to_numpy(requests["to"]))):
        requested = _deduplicate_sorted(doc_indices[start:stop].copy())
        payload = vectors.take(
            concat_ranges(
                offsets[requested], offsets[requested + 1] - offsets[requested]
            )
        )
        terms = payload["term"].combine_chunks()
        used_terms = terms.indices.dictionary_encode()
        terms = pa.DictionaryArray.from_arrays(
            used_terms.indices, terms.dictionary.take(used_terms.dictionary)
        )
        serialized = serialize_table(
            payload.select(["doc", "weight"]).append_column("term", terms)
        )
        yield pa.record_batch(
            {"to": pa.repeat(requests["to"][start], 1), "parcel": [serialized]}
        )


def _score_pairs(
    pairs: pa.Table, vectors: pa.Table, other_vectors: pa.Table
) -> pa.Table:
    """Score the pairs whose `other` document is in `other_vectors`."""
    terms = other_vectors["term"].combine_chunks()
    docs = other_vectors["doc"].combine_chunks().dictionary_encode()
    stride = len(terms.dictionary) + 1
    keys = to_numpy(docs.indices).astype(np.int64) * stride + to_numpy(terms.indices)
    order = np.argsort(keys)
    keys = keys[order]
    other_weights = to_numpy(other_vectors["weight"])[order]
    pairs = (
        pairs.select(["doc", "other", "place"])
        .filter(pc.is_in(pairs["other"], docs.dictionary))
        .sort_by("other")
    )
    term_indices = _lookup_term_indices(vectors, terms.dictionary)
    weights = to_numpy(vectors["weight"])
    offsets = run_boundaries(to_numpy(vectors["place"]))
    doc_indices = to_numpy(pairs["place"])
    starts = offsets[doc_indices]
    sizes = np.diff(offsets)[doc_indices]
    other_indices = to_numpy(pc.index_in(pairs["other"], docs.dictionary)).astype(
        np.int64
    )
    scores = np.empty(len(pairs))
    for batch in batch_slices(sizes, _WEIGHTS_PER_CHUNK):
        query_rows = concat_ranges(starts[batch], sizes[batch])
        lookup_keys = (
            other_indices[batch].repeat(sizes[batch]) * stride
            + term_indices[query_rows]
        )
        positions = np.minimum(keys.searchsorted(lookup_keys), len(keys) - 1)
        products = np.where(
            keys[positions] == lookup_keys,
            weights[query_rows] * other_weights[positions],
            0,
        )
        scores[batch] = np.add.reduceat(products, sizes[batch].cumsum() - sizes[batch])
    return pairs.drop_columns("place").append_column("score", [scores])
