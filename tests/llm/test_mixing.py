"""Tests for per-source targets and systematic sampling."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_edge_case_documents
from tests.support import collect_sorted_rows
from tillsight.llm import mixing
from tillsight.llm.mixing import mix_sources, plan_mixture, compute_source_targets


def reference_allocate_budget(
    sizes: dict, weights: dict, budget: float, max_repeats: float
) -> dict:
    """Allocate the budget by weight, capping sources and redistributing the excess until none exceeds its cap."""
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[source] for source in sizes if source not in capped)
        shares = {
            source: total_weight and remaining * weights[source] / total_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in shares
            if shares[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.mark.parametrize("budget", [0.1, 1.5, 1.99, 3])
def test_targets_match_reference_allocation(scattered, table, budget):
    sizes = {"B": 10, "a": 5000, "b": 0, "～": 300, "\U0001f600": 900, None: 40}
    actual = compute_source_targets(
        table(sizes.items(), "source string, source_size long"), [5, 2, 1, 0], budget, 2
    )
    expected = reference_allocate_budget(
        sizes, dict(zip(sizes, [5, 2, 1, 0, 5, 2])), budget, 2
    )
    assert {row.source: row.target for row in actual.collect()} == pytest.approx(
        expected
    )


def test_accepts_named_weights_and_rejects_negative_weights(table):
    sources = table(
        [("a", 100), ("b", 100), (None, 100)], "source string, source_size long"
    )
    actual = compute_source_targets(sources, {"a": 3, None: 1, "absent": 9}, 1, 2)
    assert {row.source: row.target for row in actual.collect()} == {
        "a": 200,
        "b": 0,
        None: 100,
    }
    with pytest.raises(ValueError):
        compute_source_targets(sources, [1, -1], 1, 2)


def test_samples_skewed_sources_evenly_regardless_of_partitioning(as_if_huge):
    documents = as_if_huge.range(3000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'cold', 'hot') AS source",
        "1 + pmod(hash(id), 400) AS tokens",
    )
    baseline, repartitioned, reseeded = (
        plan_mixture(
            documents.repartition(num_partitions),
            {"hot": 1, "cold": 4},
            1,
            5,
            F.col("tokens"),
            seed,
        ).toPandas()
        for num_partitions, seed in [(1, 0), (7, 0), (1, 1)]
    )
    copies = [
        plan.sort_values("doc_id").copies.tolist()
        for plan in (baseline, repartitioned, reseeded)
    ]
    assert copies[0] == copies[1] != copies[2]
    for _, source in baseline.groupby("source"):
        rate = source.target.iloc[0] / source.tokens.sum()
        assert set(source.copies) == {int(rate), int(rate) + 1}
        # In sampling order, the cumulative copy count always differs from its expected value by less than one.
        by_size = source.groupby("size").copies.agg(["sum", "count"])[::-1].cumsum()
        assert np.abs(by_size["sum"] - rate * by_size["count"]).max() < 1


def test_splits_hot_key_across_tasks_without_changing_sample(scattered, monkeypatch):
    documents = scattered.range(3000).selectExpr(
        "if(id < 2000, NULL, id) AS doc_id", "'web' AS source", "'a' AS text"
    )
    single_task_plan = plan_mixture(documents, [1], 1.5).collect()
    monkeypatch.setattr(mixing, "REPEATS_PER_TASK", 100)
    split_plan = (
        plan_mixture(documents, [1], 1.5)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    samples = [
        Counter((row.doc_id, row.copies) for row in plan)
        for plan in (single_task_plan, split_plan)
    ]
    assert samples[0] == samples[1]
    assert samples[1][None, 1] == samples[1][None, 2] == 1000
    assert (
        max(Counter(row.task for row in split_plan if row.doc_id is None).values())
        < 1500
    )


def test_samples_each_edge_case_row_separately(odd):
    plan = plan_mixture(odd, [1], 1.5).collect()
    mixed_df = mix_sources(odd, [1], 1.5)
    sizes = [
        (row[0], len(re.findall(r"[^ \t-\r]+", row[1] or "")))
        for row in make_edge_case_documents()
    ]
    assert Counter((row.doc_id, row["size"]) for row in plan) == Counter(sizes)
    assert {row.copies for row in plan if row.source is None} == {2}
    assert sorted(row.copies for row in plan if row.doc_id == 8) == [1, 2]
    assert mixed_df.columns == odd.columns
    expected = Counter(
        (row.doc_id, row.text, "mine") for row in plan for _ in range(row.copies)
    )
    assert (
        Counter(map(tuple, mixed_df.select("doc_id", "text", "copies").collect()))
        == expected
    )


def test_empty_input_returns_no_rows(nothing):
    assert collect_sorted_rows(mix_sources(nothing, [1])) == []
