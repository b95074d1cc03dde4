"""Tests that every job with reference SQL matches its output and has no unscalable operators in its query plan."""

import re

import pyarrow as pa
import pytest

from tests.support import assert_same_table, run_sql, get_reference_sql
from tillsight.plans.catalog import all_jobs
from tillsight.runtime import checkpoint

JOBS = {name: job for name, job in all_jobs().items() if get_reference_sql(job)}
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture
def explained_checkpoints(spark, monkeypatch):
    """Print the query plan before each checkpoint, since checkpointing truncates the lineage in the final plan."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(
    spark, data_dir, capsys, explained_checkpoints, name
):
    result_df = JOBS[name](spark, data_dir)
    expected = run_sql(data_dir, get_reference_sql(JOBS[name]))
    assert len(expected) > 0
    assert_same_table(result_df, expected)

    result_df.explain()
    assert not UNSCALABLE_OPERATOR_PATTERN.search(capsys.readouterr().out)


def test_plan_check_detects_cross_join_upstream_of_checkpoint(
    spark, capsys, explained_checkpoints
):
    checkpoint(spark.range(2).crossJoin(spark.range(2).toDF("other")))
    assert UNSCALABLE_OPERATOR_PATTERN.search(capsys.readouterr().out)


@pytest.mark.parametrize(
    "other",
    [
        {"a": [1], "b": [0.5001]},
        {"a": [1], "b": [None]},
        {"a": [1, 1], "b": [0.5, 0.5]},
    ],
)
def test_assert_same_table_raises_on_mismatch(table, other):
    df = table([(1, 0.5)], "a bigint, b double")
    with pytest.raises(AssertionError):
        assert_same_table(
            df, pa.table(other, pa.schema({"a": pa.int64(), "b": pa.float64()}))
        )
