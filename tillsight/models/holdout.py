"""Classifier evaluation on a shared holdout set."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tillsight.functions.sql_text import with_sql_columns, literal
from tillsight.models.base import Examples, Learner, importance_report
from tillsight.operators.metrics import (
    binary_metrics,
    confusion_matrix,
    with_prediction,
)
from tillsight.operators.reshape import union_all
from tillsight.runtime import checkpoint, map_concurrently


@dataclass(frozen=True)
class HoldoutResult:
    """Each `model`'s `score` and `prediction` for every example, with `is_test` marking the holdout."""

    scores: DataFrame
    importances: DataFrame

    def reports(self) -> dict[str, DataFrame]:
        """Return each model's holdout metrics, holdout confusion matrix and ranked feature importances."""
        test_df = self.scores.filter("is_test")
        return {
            "holdout_quality": binary_metrics(test_df, ["model"]),
            "confusion_matrix": confusion_matrix(
                with_sql_columns(test_df, label="int(label)"), ["model"]
            ),
            "importances": self.importances,
        }


def compare_on_holdout(
    candidates: Mapping[str, tuple[Learner, Examples]], is_test: Column
) -> HoldoutResult:
    """Fit each named learner on its training split, then score both its training and holdout examples."""

    def fit_and_score(name: str) -> tuple[DataFrame, DataFrame]:
        learner, examples = candidates[name]
        split = examples.holding_out(is_test)
        model = learner.fit(split, without=1)
        scored_df = with_sql_columns(
            model.score(split.rows), model=literal(name), is_test="fold = 1"
        ).drop("features", "fold")
        predictions_df = checkpoint(
            with_prediction(scored_df, threshold=learner.threshold)
        )
        return predictions_df, importance_report(split, **{name: model})

    _, examples = next(iter(candidates.values()))
    return HoldoutResult(
        *map(
            union_all,
            zip(
                *map_concurrently(examples.rows.sparkSession, fit_and_score, candidates)
            ),
        )
    )
