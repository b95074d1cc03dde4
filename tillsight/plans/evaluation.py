"""Jobs that evaluate a fixed rule or formula against ground-truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.features.patients import filter_labelled_patients
from tillsight.functions.sql_text import literal
from tillsight.operators.metrics import (
    class_report,
    confusion_matrix,
    regression_errors,
    roc_points,
    with_prediction,
)
from tillsight.plans.catalog import job
from tillsight.runtime import checkpoint
from tillsight.sources.outputs import write_outputs
from tillsight.sources.tables import read_table


def _load_risk_scores(spark: SparkSession, data_dir: str, score: str) -> DataFrame:
    patients = filter_labelled_patients(read_table(spark, data_dir, "patients"))
    return patients.selectExpr("outcome AS label", f"double({score}) AS score").dropna()


@job
def regression_metrics(
    spark: SparkSession, data_dir: str, *, intercept: float = 275, slope: float = 90
) -> DataFrame:
    """Compute regression metrics for house prices predicted as `intercept + slope * living_area`."""
    score_expr = f"{literal(intercept)} + {literal(slope)} * living_area AS score"
    return regression_errors(
        read_table(spark, data_dir, "houses")
        .selectExpr("sale_price AS label", score_expr)
        .dropna()
    )


@job
def classification_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    score: str = "glucose",
    threshold: float = 140,
    inclusive: bool = True,
) -> DataFrame:
    """Compute per-class and average precision, recall and F1 for a diagnostic threshold on the SQL `score`.

    If `inclusive` is true, a score equal to the threshold is positive. Also writes a `confusion_matrix` report.
    """
    predictions = with_prediction(
        _load_risk_scores(spark, data_dir, score),
        threshold=threshold,
        inclusive=inclusive,
    )
    confusion = checkpoint(confusion_matrix(predictions))
    write_outputs(spark, out_dir, csv={"confusion_matrix": confusion})
    return class_report(confusion)


@job
def roc_curve(
    spark: SparkSession, data_dir: str, *, score: str = "round(glucose * bmi, 2)"
) -> DataFrame:
    """Compute the full ROC curve and exact AUC of the SQL risk `score` against the diagnosis label."""
    return roc_points(_load_risk_scores(spark, data_dir, score))
