"""Tests for b-bit MinHash, tiled pairwise comparison and connected components."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_edge_case_documents, generate_text
from tests.support import collect_sorted_rows
from tillsight.llm import components, tiles
from tillsight.llm.components import connected_components
from tillsight.llm.minhash import MinHash
from tillsight.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups

TEXT_SCHEMA = "doc_id long, text string"


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_connected_components(nodes, edges) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force_duplicate_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) > 0
    ]
    return sorted(
        (node, len(sets[node]), root, node == root)
        for node, root in reference_connected_components(sets, edges).items()
    )


def apply_random_edits(text: str, num_edits: int, seed) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_numbered_words(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def make_threshold_corpus() -> list[tuple]:
    """Build clusters well above, near and just below the 0.8 similarity threshold, plus a chain and boundary pairs."""
    texts = [
        apply_random_edits(generate_text("close", 300), 1, seed) for seed in range(60)
    ]
    texts += [
        apply_random_edits(generate_text("around", 200), seed % 5 + 1, seed)
        for seed in range(60)
    ]
    texts += [
        apply_random_edits(generate_text("below", 200), 4, seed) for seed in range(40)
    ]
    texts += [
        make_numbered_words(start, start + 100, "chain") for start in range(0, 320, 8)
    ]
    texts += [generate_text("copy", 50)] * 30 + [
        generate_text("copy", 50).upper().replace(" ", "\n\t")
    ]
    texts += [
        make_numbered_words(0, 104, "on"),
        make_numbered_words(0, 84, "on"),
        make_numbered_words(0, 105, "off"),
        make_numbered_words(0, 84, "off"),
    ]
    texts += ["a b", "A  b", "b a", "a b c", "É", "é", "", "", None, None]
    return list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


@pytest.fixture
def tiny_blocks(as_if_huge, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 8)
    monkeypatch.setattr(components, "MAX_EDGES_PER_TASK", 500)


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_estimates_are_unbiased_and_match_theoretical_variance(bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    for overlap, similarity in [(0, 0), (60, 0.5), (80, 0.8)]:
        texts = [
            make_numbered_words(start, start + 90, f"{pair}-")
            for pair in range(300)
            for start in (0, 90 - overlap)
        ]
        estimate = minhash.estimator(minhash.sketch(pa.array(texts))["signature"])
        estimates = estimate(np.arange(0, 600, 2), np.arange(1, 600, 2)).diagonal()
        mismatch_prob = (1 - similarity) * (1 - 0.5**bits)
        assert estimates.mean() == pytest.approx(similarity, abs=0.015)
        assert estimates.std() == pytest.approx(
            (mismatch_prob * (1 - mismatch_prob) / 160) ** 0.5 / (1 - 0.5**bits),
            rel=0.2,
        )


def test_pairs_at_threshold_become_candidates():
    texts = pa.array(
        [
            make_numbered_words(start, start + 18, f"{pair}-")
            for pair in range(5000)
            for start in (0, 2)
        ]
    )
    minhash = MinHash(shingle_words=1)
    sketch = minhash.sketch(texts)
    buckets = sketch["buckets"].values.to_numpy().reshape(-1, 2, 32)
    may_match = minhash.may_match(sketch["signature"])
    assert (buckets[:, 0] == buckets[:, 1]).any(axis=1).all()
    assert all(
        may_match(np.array([index]), np.array([index + 1]))
        for index in range(0, len(texts), 2)
    )


def test_short_texts_at_threshold_pass_signature_filter():
    texts = pa.array(
        [
            make_numbered_words(0, num_words, f"{pair}-")
            for pair in range(10_000)
            for num_words in (7, 8)
        ]
    )
    minhash = MinHash(shingle_words=4)
    may_match = minhash.may_match(minhash.sketch(texts)["signature"])
    assert minhash.matches(texts[:2])(np.array([0]), np.array([1]))
    assert (
        sum(
            not may_match(np.array([index]), np.array([index + 1]))
            for index in range(0, len(texts), 2)
        )
        == 0
    )


def test_connected_components_of_chain_star_and_random_graphs(table, tiny_blocks):
    rng = random.Random(2)
    chain = rng.sample(range(400), 400)
    edges = [*zip(chain, chain[1:]), *((2000, leaf) for leaf in range(1000, 1500))]
    edges += [
        (rng.randrange(3000, 4000), rng.randrange(3000, 4000)) for _ in range(600)
    ]
    actual = connected_components(
        table([(max(edge), min(edge)) for edge in edges], "node long, root long")
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_splits_edges_of_high_degree_node_across_tasks(spark, monkeypatch):
    original_contract = components._contract

    def contract_with_size_check(batches):
        batches = list(batches)
        assert sum(map(len, batches)) < 1500
        return original_contract(batches)

    monkeypatch.setattr(components, "_contract", contract_with_size_check)
    monkeypatch.setattr(components, "MAX_EDGES_PER_TASK", 1000)
    actual = connected_components(
        spark.range(6000).selectExpr("6000L AS node", "id AS root")
    )
    assert collect_sorted_rows(actual) == [(node, 0) for node in range(1, 6001)]


def test_groups_match_brute_force(table):
    assert collect_sorted_rows(
        near_duplicate_groups(table(make_threshold_corpus(), TEXT_SCHEMA))
    ) == brute_force_duplicate_groups(make_threshold_corpus(), 5)


def test_groups_match_brute_force_when_tiled(table, tiny_blocks):
    assert collect_sorted_rows(
        near_duplicate_groups(table(make_threshold_corpus(), TEXT_SCHEMA))
    ) == brute_force_duplicate_groups(make_threshold_corpus(), 5)


def test_comparison_count_is_linear_in_group_size(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_counting_matcher(_):
        return lambda left, right: comparisons.add(len(left) * len(right)) or np.ones(
            (len(left), len(right)), bool
        )

    members = spark.range(20_000).selectExpr(
        "7L AS group", "id AS node", "id % 5 AS centrality", "X'00' AS payload"
    )
    assert tiles.find_spanning_edges(members, make_counting_matcher).count() == 19_999
    assert comparisons.value < 21_000


def test_assigns_groups_to_edge_case_rows(odd):
    actual = near_duplicate_groups(odd).collect()
    expected = [
        (doc_id, len(shingles(text, 5)), doc_id, True)
        for doc_id, text, *_ in make_edge_case_documents()
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_keeps_one_row_per_group_and_doc_id(odd):
    duplicates_df = odd.filter("doc_id IN (2, 5, 6, 9)").withColumn(
        "doc_id", odd.doc_id + 1000
    )
    deduplicated_df = drop_near_duplicates(odd.union(duplicates_df))
    assert deduplicated_df.columns == odd.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [*{row[0] for row in make_edge_case_documents()}, None, 1002]
    )


def test_empty_input_returns_no_rows(nothing):
    assert collect_sorted_rows(drop_near_duplicates(nothing)) == []
