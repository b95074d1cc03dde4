"""Job that trains a classifier to predict ship passenger survival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.features.passengers import (
    engineer_passenger_features,
    fit_passenger_preprocessor,
    fit_raw_passenger_preprocessor,
)
from tillsight.models.base import Examples, make_examples
from tillsight.models.holdout import compare_on_holdout
from tillsight.models.trees import Forest
from tillsight.operators.sampling import chance
from tillsight.plans.catalog import job
from tillsight.runtime import run_concurrently
from tillsight.sources.outputs import write_outputs
from tillsight.sources.tables import read_table

KEY = ["passenger_id"]


def _build_engineered_examples(passengers: DataFrame) -> Examples:
    features = engineer_passenger_features(passengers)
    return make_examples(
        features, KEY, "survived", fit_passenger_preprocessor(features)
    )


@job
def passenger_survival_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_share: float = 0.3,
    seed: int = 17,
) -> DataFrame:
    """Predict each passenger's survival probability with a random forest trained on engineered features.

    Reports `holdout_quality`, `confusion_matrix` and `importances` for this model and a baseline forest on raw columns.
    """
    passengers = read_table(spark, data_dir, "passengers")
    engineered_examples, raw_examples = run_concurrently(
        spark,
        lambda: _build_engineered_examples(passengers),
        lambda: make_examples(
            passengers, KEY, "survived", fit_raw_passenger_preprocessor(passengers)
        ),
    )
    candidates = {
        "engineered": (Forest(), engineered_examples),
        "raw": (Forest(), raw_examples),
    }
    comparison = compare_on_holdout(candidates, chance(KEY, test_share, seed))
    write_outputs(spark, out_dir, csv=comparison.reports())
    return comparison.scores.filter("model = 'engineered'").selectExpr(
        *KEY, "int(label) AS survived", "is_test", "score AS probability", "prediction"
    )
