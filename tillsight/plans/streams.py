"""Streaming jobs that ingest new files from a table's directory and incrementally update an output table.

Rerunning a job with the same `out_dir` resumes from its checkpoint. It processes all available files, at most
`files_per_batch` per micro-batch, and returns the output table. Set `every` to a trigger interval, such as
"1 minute", to keep it running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.features.patients import fit_robust_scaled_features
from tillsight.models.base import fit_classifier
from tillsight.models.linear import Logistic
from tillsight.models.storage import model_exists, load_model, save_model
from tillsight.plans.catalog import job
from tillsight.plans.diagnosis import patient_examples
from tillsight.recommend.rules import build_monthly_baskets
from tillsight.sources.outputs import resolve_output_folder
from tillsight.sources.tables import read_stream, read_table
from tillsight.streaming.aggregates import (
    aggregate_customer_metrics,
    aggregate_review_ratings,
    aggregate_weekly_arm_totals,
)
from tillsight.streaming.sinks import append_rows, upsert_aggregates, upsert_latest

FILES_PER_BATCH = 1000


@job
def stream_customer_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert each customer's purchase totals from a stream of invoice lines, for use in segmentation."""
    metrics = aggregate_customer_metrics(
        read_stream(spark, data_dir, "invoice_lines", files_per_batch)
    )
    return upsert_aggregates(
        metrics, ["customer_id"], resolve_output_folder(spark, out_dir), every
    )


@job
def stream_review_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate a stream of reviews and upsert each movie's mean rating and Bayesian lower-bound rating."""
    ratings = aggregate_review_ratings(
        read_stream(spark, data_dir, "movie_reviews", files_per_batch)
    )
    return upsert_aggregates(
        ratings, ["movie_id"], resolve_output_folder(spark, out_dir), every
    )


@job
def stream_experiment_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert weekly traffic, conversion and earnings per experiment arm from a stream of observations."""
    weekly_totals = aggregate_weekly_arm_totals(
        read_stream(spark, data_dir, "ad_trials", files_per_batch)
    )
    return upsert_aggregates(
        weekly_totals,
        ["experiment_id", "arm", "week_start"],
        resolve_output_folder(spark, out_dir),
        every,
    )


@job
def stream_monthly_baskets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert each user's monthly basket of services from a stream of orders, for association rule mining."""
    baskets = build_monthly_baskets(
        read_stream(spark, data_dir, "service_orders", files_per_batch)
    )
    return upsert_aggregates(
        baskets,
        ["user_id", "month_start"],
        resolve_output_folder(spark, out_dir),
        every,
    )


@job
def current_ratings_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest rating per user and movie, breaking timestamp ties by the highest rating."""
    ratings = read_stream(spark, data_dir, "movie_ratings", files_per_batch).filter(
        "rating IS NOT NULL"
    )
    return upsert_latest(
        ratings,
        ["user_id", "movie_id"],
        ["rated_at", "rating"],
        resolve_output_folder(spark, out_dir),
        every,
    )


@job
def stream_clinical_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Score each incoming undiagnosed patient exactly once, using the classifier saved as `model`.

    If no saved model exists, first fits a logistic regression on the patients in `training_dir` (default: `data_dir`).
    """
    output_folder = resolve_output_folder(spark, out_dir)
    if not model_exists(spark, f"{output_folder}/model"):
        training_patients = read_table(spark, training_dir or data_dir, "patients")
        examples = patient_examples(
            training_patients, fit_robust_scaled_features(training_patients)
        )
        save_model(
            spark, fit_classifier(Logistic(), examples), f"{output_folder}/model"
        )
    undiagnosed_patients = read_stream(
        spark, data_dir, "patients", files_per_batch
    ).filter("outcome IS NULL")
    scores = load_model(spark, f"{output_folder}/model").predict(undiagnosed_patients)
    return append_rows(
        scores.select("patient_id", "probability", "prediction"), output_folder, every
    )
