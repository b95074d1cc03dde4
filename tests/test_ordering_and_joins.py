"""Tests for ranking, running totals and skew-resistant joins, compared with pandas and plain Spark joins."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillsight.operators.joins import join_lookup, join_many
from tillsight.operators.matrices import sum_over_rows
from tillsight.operators.ordering import row_numbers, running_totals, top_per_group


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_row_numbers_follow_sort_order_across_partitions(scattered):
    df = scattered.range(0, 1000, 1, 7).selectExpr(
        "id", "IF(id % 3 = 0, 0, hash(id) % 50) AS x"
    )
    numbered, count = row_numbers(df, [F.desc("x"), "id"])
    result = numbered.toPandas().sort_values(["x", "id"], ascending=[False, True])
    assert (count, list(result.row_no)) == (1000, list(range(1, 1001)))
    assert largest_task_share(numbered) < 0.25


def test_row_numbers_on_empty_input(spark):
    numbered, count = row_numbers(spark.range(0), ["id"])
    assert (count, numbered.collect()) == (0, [])


def test_running_totals_reset_per_group(scattered):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {
            "k": rng.choice(["hot"] * 6 + ["a", "b", None], 500),
            "t": range(500),
            "x": range(500),
        }
    )
    result = (
        running_totals(scattered.createDataFrame(pdf), ["k"], ["t"], ["x"])
        .toPandas()
        .sort_values("t")
    )
    groups = pdf.groupby("k", dropna=False).x
    assert list(result.x_running) == list(groups.cumsum())
    assert list(result.x_total) == list(groups.transform("sum"))


def test_top_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    top_rows = top_per_group(
        spark.range(100).selectExpr("id % 2 AS k", "id"), ["k"], [F.desc("id")], 2
    )
    assert collect_sorted_rows(top_rows) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]
    assert "Partial" in get_query_plan(top_rows, capsys)


@pytest.fixture
def facts(spark):
    return spark.range(0, 1600, 1, 16).selectExpr(
        "id", "IF(id % 10 < 8, 1, nullif(id % 20, 9)) AS k"
    )


def test_small_lookup_is_broadcast(facts, table, capsys):
    assert "BroadcastHashJoin" in get_query_plan(
        join_lookup(facts, table([(1,)], "k bigint"), ["k"]), capsys
    )


def test_lookup_with_few_wide_rows_is_too_large_to_broadcast(spark, facts, capsys):
    wide_lookup = spark.range(40).selectExpr(
        "id AS k", "array(struct(repeat(string(id), 1000000) AS text)) AS payload"
    )
    assert "_lane" in get_query_plan(join_lookup(facts, wide_lookup, ["k"]), capsys)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(as_if_huge, facts, table, how):
    lookup = table(
        [(1, "hot"), (1, "again"), (8, "cold"), (77, "unused"), (None, "null")],
        "k bigint, name string",
    )
    assert collect_sorted_rows(
        join_lookup(facts, lookup, ["k"], how)
    ) == collect_sorted_rows(facts.join(lookup, "k", how))


def test_salted_lookup_spreads_hot_key_across_partitions(as_if_huge, facts, table):
    lookup = table([(1,)], "k bigint").hint("merge")
    for df in (facts, facts.repartition("k"), facts.select("k")):
        assert largest_task_share(join_lookup(df, lookup, ["k"])) < 0.4


def test_chained_lookups_evaluate_fact_table_once(as_if_huge, facts, table):
    rows_processed = as_if_huge.sparkContext.accumulator(0)
    lookup = table([(1,)], "k bigint")
    tracked_facts = facts.mapInArrow(
        lambda batches: (rows_processed.add(len(batch)) or batch for batch in batches),
        facts.schema,
    )
    assert (
        join_lookup(join_lookup(tracked_facts, lookup, ["k"]), lookup, ["k"]).count()
        == 1280
    )
    assert rows_processed.value == 1600


@pytest.mark.parametrize(("hot_left", "hot_right"), [(60, 60), (2000, 1), (1, 2000)])
def test_many_to_many_join_spreads_hot_key_across_partitions(
    as_if_huge, spark, hot_left, hot_right
):
    left = spark.range(-hot_left, 10).selectExpr("greatest(id, -1) AS k", "id AS a")
    right = spark.range(-hot_right, 20).selectExpr("greatest(id, -1) AS k", "id AS b")
    joined = join_many(left, right, ["k"])
    assert collect_sorted_rows(joined) == collect_sorted_rows(left.join(right, "k"))
    assert largest_task_share(joined) < 0.4


def test_sum_over_rows_tree_aggregation(spark):
    df = spark.range(0, 100, 1, 40).selectExpr("array(double(id), 1D)", "id")
    assert list(sum_over_rows(df, lambda points, weights: weights @ points)) == [
        328350,
        4950,
    ]
    assert (
        sum_over_rows(df.where("id < 0"), lambda points, weights: weights @ points)
        is None
    )
