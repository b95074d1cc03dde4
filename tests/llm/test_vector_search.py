"""Tests for exact and approximate inner-product search."""

import math

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows
from tillsight.llm import ball_tree, cross_polytope
from tillsight.llm.ball_tree import build_tree, exact_top_k, search_tree
from tillsight.llm.cross_polytope import (
    CrossPolytopeHash,
    approximate_top_k,
    build_index,
    hadamard_transform,
)
from tillsight.llm.vectors import TopK, get_valid_vectors

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
EDGE_CASE_VECTORS = [
    (0, [1.0, 2.0]),
    *[(1, [3.0, 1.0])] * 2,
    (2, [-1.0, 0.0]),
    (2, [1.0, 2.0]),
    (3, [0.0, 0.0]),
    (4, [-2.0]),
    (5, []),
    (20, None),
    (40, [1.0, None]),
    (60, [math.nan, 1.0]),
    (80, [-math.inf, 1.0]),
    (None, [9.0, 9.0]),
]


def brute_force_top_k(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def assert_high_recall(
    actual: list[tuple], vectors: np.ndarray, query_ids, k: int
) -> None:
    expected = brute_force_top_k(vectors, query_ids, k)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in actual], abs=1e-12
    )
    pairs = {(row[0], row[2]) for row in actual}
    assert len(pairs) == len(actual) and all(
        query_id != vec_id for query_id, vec_id in pairs
    )
    assert len(pairs & {(row[0], row[2]) for row in expected}) >= 0.9 * len(expected)


def make_clustered_vectors(count: int, dimension: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, dimension))[np.arange(count) % 40] + 0.1 * rng.normal(
        size=(count, dimension)
    )
    return rng.permutation(points / np.linalg.norm(points, axis=1, keepdims=True))


def test_tree_search_prunes_and_shared_lower_bounds_prune_more():
    points = make_clustered_vectors(8000, 8)
    query_ids = np.arange(50)
    expected = brute_force_top_k(points, query_ids, 5)

    def count_dot_products(lower_bounds: np.ndarray, shard: np.ndarray) -> int:
        top_k = TopK(query_ids, points[query_ids], 5, lower_bounds)
        count = search_tree(
            build_tree(points, shard, 16), top_k, np.arange(8000), points
        )
        pairs = {
            (row["query_id"], hit["vec_id"])
            for row in top_k.lists().to_pylist()
            for hit in row["hits"]
        }
        assert pairs >= {(row[0], row[2]) for row in expected if row[2] in shard}
        return count

    baseline = count_dot_products(np.full(50, -np.inf), np.arange(4000))
    assert (
        count_dot_products(
            np.array([row[3] for row in expected[4::5]]), np.arange(4000)
        )
        < baseline
        < 0.3 * 50 * 4000
    )


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_sharded_search_matches_brute_force_with_ties_and_skew(
    scattered, table, monkeypatch, kind
):
    monkeypatch.setattr(ball_tree, "SHARD_NUMBERS", 6 * 150)
    monkeypatch.setattr(ball_tree, "BLOCK_NUMBERS", 6 * 80)
    vectors = np.random.default_rng(1).integers(-3, 4, (1500, 6)) * (
        1 if kind == "bigint" else 0.1
    )
    vectors[::3] = vectors[0]
    df = table(enumerate(vectors.tolist()), f"vec_id long, embedding array<{kind}>")
    assert collect_sorted_rows(
        exact_top_k(df.filter("vec_id % 10 = 0"), df, 7)
    ) == brute_force_top_k(vectors, range(0, 1500, 10), 7)


def test_integer_scores_are_exact_beyond_double_precision(table):
    df = table(
        [(0, [2**30, 1]), (1, [2**30, 0]), (2, [2**30, 1])],
        "vec_id long, embedding array<bigint>",
    )
    assert collect_sorted_rows(exact_top_k(df.filter("vec_id = 0"), df, 1)) == [
        (0, 1, 2, 2**60 + 1)
    ]


@pytest.mark.parametrize(
    ("search", "zeros"), [(exact_top_k, [3, 5]), (approximate_top_k, [])]
)
def test_handles_edge_case_vectors(table, search, zeros):
    df = with_conflicting_columns(table(EDGE_CASE_VECTORS, VECTOR_SCHEMA))
    expected_hits = [
        (1, 5.0),
        (2, 5.0),
        *((vec_id, 0.0) for vec_id in zeros),
        (4, -2.0),
    ]
    actual_df = search(df.filter("vec_id % 20 = 0"), df, 20)
    assert collect_sorted_rows(actual_df) == [
        (0, rank, *hit) for rank, hit in enumerate(expected_hits, 1)
    ]


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_empty_queries_or_corpus_return_no_rows(table, search):
    vectors_df = table(EDGE_CASE_VECTORS, VECTOR_SCHEMA)
    empty_df = table([], VECTOR_SCHEMA)
    assert (
        collect_sorted_rows(search(empty_df, vectors_df, 3))
        == collect_sorted_rows(search(vectors_df, empty_df, 3))
        == []
    )


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    columns = np.random.default_rng(0).normal(size=(16, 5))
    assert hadamard_transform(columns) == pytest.approx(matrix @ columns)


def test_probe_sequence_starts_at_query_bucket_is_prefix_stable_and_covers_all_buckets():
    hasher = CrossPolytopeHash(12, 8, 3, seed=0)
    points = np.random.default_rng(0).normal(size=(30, 12))
    all_probes = hasher.probes(points, 256)
    assert (all_probes[:, :, 0] == hasher.buckets(points * 1e200)).all()
    assert (all_probes[:, :, :9] == hasher.probes(points, 9)).all()
    assert (np.sort(all_probes.reshape(30, -1)) == np.arange(3 * 256)).all()


def test_clustered_vectors_reach_target_recall_with_one_probe(table):
    vectors_df = get_valid_vectors(
        table(enumerate(make_clustered_vectors(4000, 24).tolist()), VECTOR_SCHEMA)
    )
    index = build_index(vectors_df, 24)
    assert index.entries.count() == 10 * 4000
    num_probes, recall = index.tune(vectors_df, 10, 0.96, trials=50)
    assert num_probes == 1 and recall >= 0.96


def test_recall_holds_for_unseen_queries_with_varying_norms_and_bucket_skew(
    as_if_huge, table, monkeypatch
):
    monkeypatch.setattr(cross_polytope, "TILE_NUMBERS", 20 * 2000)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4500, 20)) * rng.lognormal(0, 0.4, (4500, 1))
    vectors[::3] = vectors[0] + 1e-3 * rng.normal(size=(1500, 20))
    df = table(enumerate(vectors.tolist()), VECTOR_SCHEMA)
    actual_df = approximate_top_k(df.filter("vec_id % 5 = 0"), df, 10, tables=4)
    assert_high_recall(collect_sorted_rows(actual_df), vectors, range(0, 4500, 5), 10)
