"""Tests that streaming jobs produce the same final table regardless of batching, late data and restarts."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
    write_rows,
)
from tillsight.plans import diagnosis, streams
from tillsight.sources.keyed_table import KeyedTable
from tillsight.streaming.sinks import merge_batch

JOBS = {
    "invoice_lines": streams.stream_customer_metrics,
    "movie_reviews": streams.stream_review_ratings,
    "ad_trials": streams.stream_experiment_monitor,
    "service_orders": streams.stream_monthly_baskets,
    "movie_ratings": streams.current_ratings_upsert,
}


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.mark.parametrize("name", JOBS)
def test_handles_late_data_duplicates_and_crash_before_commit(
    spark, tiny_dir, tmp_path, monkeypatch, name
):
    job = JOBS[name]
    rows = read_table_rows(tiny_dir, name)
    output_dir = str(tmp_path / "out")
    input_dir = write_rows(tmp_path, name, rows[len(rows) // 2 :: 2], "newest")
    job(spark, input_dir, output_dir)

    write_rows(tmp_path, name, rows[1::2], "late")
    write_rows(tmp_path, name, rows[:40] * 3, "repeated")
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(target, changes):
        original_upsert(target, changes)
        raise RuntimeError("stopped before the batch was recorded as done")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        job(spark, input_dir, output_dir, files_per_batch=1)
    assert_same_table(
        job(spark, input_dir, output_dir, files_per_batch=1),
        run_sql(input_dir, get_reference_sql(job)),
    )


def test_new_patients_are_scored_exactly_once_with_initial_model(
    spark, tiny_dir, tmp_path
):
    rows = read_table_rows(tiny_dir, "patients")
    output_dir = str(tmp_path / "out")
    input_dir = write_rows(tmp_path, "patients", rows[:90], "first")
    streams.stream_clinical_scoring(spark, input_dir, output_dir, training_dir=tiny_dir)
    write_rows(tmp_path, "patients", rows[90:], "second")
    for _ in range(2):
        stream_scores = streams.stream_clinical_scoring(spark, input_dir, output_dir)
    batch_scores = (
        diagnosis.clinical_logistic_regression(spark, tiny_dir)
        .filter("outcome IS NULL")
        .drop("outcome")
    )
    assert_same_table(stream_scores, batch_scores.toArrow())


def test_merge_batch_ignores_stale_and_duplicate_records(spark, table, tmp_path):
    schema = "k int, rating double, rated_at timestamp_ntz"
    order_by = ["rated_at", "rating"]
    older_ts = dt.datetime(2024, 1, 1)
    newer_ts = dt.datetime(2024, 2, 1)
    target = KeyedTable(spark, str(tmp_path), schema, ["k"])
    first_batch = [(1, 2.0, newer_ts), (2, 1.0, newer_ts)]
    for batch in (
        first_batch,
        [
            (1, 5.0, older_ts),
            (2, 4.0, newer_ts),
            (2, 3.0, newer_ts),
            (3, 3.0, older_ts),
        ],
        first_batch,
    ):
        merge_batch(target, table(batch, schema), order_by)
    assert collect_sorted_rows(target.read()) == [
        (1, 2.0, newer_ts),
        (2, 4.0, newer_ts),
        (3, 3.0, older_ts),
    ]
