"""Tests for shared storage, task sizing, the CLI, and running without the package installed on executors."""

import os
import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock, call

import pandas as pd
import pytest

import tillsight
from tillsight.cli import main
from tillsight.plans.catalog import all_jobs
from tillsight.runtime import map_concurrently, get_shared_folder, compute_task_count


def make_mock_session(
    master: str,
    configured_dir: str | None,
    active_dir: str | None = None,
    warehouse: str = "file:/warehouse",
) -> Mock:
    session = Mock()
    session.conf = {
        "spark.checkpoint.dir": configured_dir,
        "spark.sql.warehouse.dir": warehouse,
    }
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = active_dir
    return session


@pytest.mark.parametrize(
    ("in_use", "moves"),
    [(None, 1), ("file:/tmp/local/1", 1), ("hdfs://host/shared/1", 0)],
)
def test_checkpoints_use_configured_directory(in_use, moves):
    session = make_mock_session("yarn", "hdfs:///shared/", in_use)
    assert get_shared_folder(session) == "hdfs:///shared"
    assert (
        session.sparkContext.setCheckpointDir.call_args_list
        == [call("hdfs:///shared/")] * moves
    )


@pytest.mark.parametrize("in_use", [None, "file:/tmp/local/1"])
def test_cluster_never_falls_back_to_local_directory(in_use):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn", None, in_use))


@pytest.mark.parametrize(
    ("master", "warehouse"),
    [("yarn", "hdfs://host/tables"), ("local[2]", "file:/tables")],
)
def test_shared_folder_defaults_to_warehouse_subdirectory(master, warehouse):
    assert (
        get_shared_folder(make_mock_session(master, None, warehouse=warehouse))
        == f"{warehouse}/_tillsight"
    )


def test_task_count_scales_with_row_count(spark):
    assert compute_task_count(spark, 0, min_rows=100) == 2
    assert (
        compute_task_count(spark, 10**5, min_rows=1)
        == spark.sparkContext.defaultParallelism
    )
    assert compute_task_count(spark, 10**10, min_rows=100, max_rows=10**6) == 10**4


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), range(12)
    ) == list(range(12))
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])


def test_every_job_is_listed_and_described(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_jobs())
    for name in all_jobs():
        main(["describe", name])
    assert "--set profit_rate=0.1" in capsys.readouterr().out


@pytest.mark.parametrize(
    "mistake", ["nothing", "top_reviews --set limits=1", "top_reviews --set limit"]
)
def test_invalid_arguments_are_rejected_before_job_runs(mistake):
    with pytest.raises(SystemExit):
        main(["run", *mistake.split(), "--data", "in", "--out", "out"])


def test_readme_example_runs(spark, tiny_dir, tmp_path, capsys):
    readme = (Path(tillsight.__file__).parents[1] / "README.md").read_text()
    example = readme.partition("```python\n")[2].partition("```")[0]
    exec(example, {"spark": spark, "data_dir": tiny_dir, "out_dir": tmp_path})
    assert "champions" in capsys.readouterr().out
