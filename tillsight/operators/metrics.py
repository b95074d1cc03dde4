"""Exact model evaluation metrics, computed in one job for any number of models and folds (`group_cols`)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.sql_text import (
    Scalar,
    with_sql_columns,
    literal,
    aliased_columns,
)
from tillsight.operators.ordering import running_totals
from tillsight.sources.tables import inline_table

# Rank-based AUC over descending distinct scores: each negative counts higher-scored positives plus half the tied ones.
_AUC_SQL = """try_divide(
    sum(negatives * (positives_running - positives / 2)), double(sum(positives)) * sum(negatives))"""


def regression_errors(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute regression metrics for `score` against `label`; `r2` is null if the label is constant."""
    mse_sql = "avg(pow(label - score, 2))"
    return scored_df.groupBy(*group_cols).agg(
        *aliased_columns(
            row_count="count(*)",
            mean_error="avg(label - score)",
            mse=mse_sql,
            rmse=f"sqrt({mse_sql})",
            mae="avg(abs(label - score))",
            r2=f"IF(min(label) < max(label), 1 - try_divide({mse_sql}, var_pop(label)), NULL)",
        )
    )


def binary_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = (), with_auc: bool = True
) -> DataFrame:
    """Compute counts, accuracy, precision, recall and F1 from a 0/1 `prediction`, and ROC AUC from `score`.

    AUC requires sorting the scores; pass `with_auc=False` to skip it.
    """
    count_aggs = aliased_columns(
        positives="count_if(label = 1)",
        negatives="count_if(label != 1)",
        hits="count_if(label = 1 AND prediction = 1)",
        false_alarms="count_if(label != 1 AND prediction = 1)",
    )
    if with_auc:
        counts_df = running_totals(
            scored_df.groupBy(*group_cols, "score").agg(*count_aggs),
            group_cols,
            [F.desc("score")],
            ["positives"],
        )
    else:
        counts_df = scored_df.groupBy(*group_cols).agg(*count_aggs)
    return counts_df.groupBy(*group_cols).agg(
        *aliased_columns(
            row_count="sum(positives + negatives)",
            positives="sum(positives)",
            true_positives="sum(hits)",
            false_positives="sum(false_alarms)",
            accuracy="try_divide(sum(hits + negatives - false_alarms), sum(positives + negatives))",
            precision="coalesce(try_divide(sum(hits), sum(hits + false_alarms)), 0D)",
            recall="coalesce(try_divide(sum(hits), sum(positives)), 0D)",
            f1="coalesce(try_divide(2 * sum(hits), sum(positives + hits + false_alarms)), 0D)",
        ),
        *(aliased_columns(auc=_AUC_SQL) if with_auc else []),
    )


def roc_points(scored_df: DataFrame) -> DataFrame:
    """Return one ROC curve point per distinct `score`, with the overall AUC on every row."""
    counts_df = scored_df.groupBy("score").agg(
        *aliased_columns(
            positives="count_if(label = 1)", negatives="count_if(label != 1)"
        )
    )
    cumulative_df = running_totals(
        counts_df, [], [F.desc("score")], ["positives", "negatives"]
    )
    auc = cumulative_df.agg(*aliased_columns(auc=_AUC_SQL)).first().auc
    return cumulative_df.selectExpr(
        "score AS threshold",
        "positives_running AS true_positives",
        "negatives_running AS false_positives",
        "try_divide(positives_running, positives_total) AS tpr",
        "try_divide(negatives_running, negatives_total) AS fpr",
        f"double({literal(auc)}) AS auc",
    )


def with_prediction(
    scored_df: DataFrame,
    score_col: str = "score",
    threshold: float = 0.5,
    inclusive: bool = False,
) -> DataFrame:
    """Add a 0/1 `prediction` column: 1 where the score exceeds `threshold`, or equals it if `inclusive`."""
    return with_sql_columns(
        scored_df,
        prediction=f"int({score_col} {'>=' if inclusive else '>'} {literal(threshold)})",
    )


def confusion_matrix(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the `row_count` for each observed combination of `label` and `prediction`."""
    return scored_df.groupBy(*group_cols, "label", "prediction").agg(
        F.count("*").alias("row_count")
    )


def class_report(
    confusion_df: DataFrame, classes: Sequence[Scalar] = (0, 1)
) -> DataFrame:
    """Compute per-class precision, recall and F1 from a confusion matrix, plus `macro` and `weighted` averages."""

    def build_count_sql(condition: str) -> str:
        return f"coalesce(sum(IF({condition}, row_count, 0)), 0)"

    count_exprs = [
        f"array({build_count_sql(f'label = {c}')}, {build_count_sql(f'prediction = {c}')},"
        f" {build_count_sql(f'label = {c} AND prediction = {c}')})"
        for c in map(literal, classes)
    ]
    class_counts = list(confusion_df.selectExpr(*count_exprs).first())
    class_metrics = [
        (
            correct / (predicted or 1),
            correct / (support or 1),
            2 * correct / (support + predicted or 1),
        )
        for support, predicted, correct in class_counts
    ]
    rows = [
        (str(label), *counts, *metrics)
        for label, counts, metrics in zip(classes, class_counts, class_metrics)
    ]
    totals = [sum(column) for column in zip(*class_counts)]
    for scope, weights in (
        ("macro", [1] * len(classes)),
        ("weighted", [support for support, _, _ in class_counts]),
    ):
        means = [
            sum(w * x for w, x in zip(weights, column)) / (sum(weights) or 1)
            for column in zip(*class_metrics)
        ]
        rows.append((scope, *totals, *means))
    schema = """scope string, support bigint, predicted bigint, correct bigint, precision double, recall double,
        f1 double, accuracy double"""
    return inline_table(
        confusion_df.sparkSession,
        [(*row, totals[2] / (totals[0] or 1)) for row in rows],
        schema,
    )
