"""Job that trains a classifier to predict which players scouts will highlight."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillsight.features.matrix import Preprocessor
from tillsight.features.scaling import Standardize
from tillsight.features.scouting import (
    ATTRIBUTES,
    parse_scout_lines,
    build_player_matrix,
)
from tillsight.models.base import importance_report, make_examples
from tillsight.models.ensembles import TUNING_GRIDS, tune_ensemble
from tillsight.models.selection import Grid
from tillsight.operators.sampling import with_random_folds
from tillsight.plans.catalog import job
from tillsight.runtime import checkpoint, run_concurrently
from tillsight.sources.outputs import write_outputs
from tillsight.sources.tables import read_table

LABEL = "highlighted"
KEY = ["player_id", "position_id", LABEL]


@job
def scouting_potential_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grids: Mapping[str, Grid] = TUNING_GRIDS,
    folds: int = 3,
    seed: int = 17,
) -> DataFrame:
    """Predict each player's out-of-fold probability of being highlighted, using a tuned voting ensemble.

    Missing scores are imputed with the mean. Writes the `base_classifiers`, `tuning` and `ensemble_quality`
    reports, and the feature `importances` of the boosted trees.
    """
    players = checkpoint(
        build_player_matrix(
            parse_scout_lines(read_table(spark, data_dir, "scout_lines"))
        )
    )
    preprocessor = Preprocessor(
        Standardize(list(ATTRIBUTES)).fit(players), ["position_id", *ATTRIBUTES]
    )
    examples = make_examples(
        with_random_folds(players, KEY, folds, seed, LABEL), KEY, LABEL, preprocessor
    )
    ensemble = tune_ensemble(examples, grids)
    reports, boosted_model = run_concurrently(
        spark,
        lambda: ensemble.reports(base_metric="accuracy"),
        lambda: ensemble.tuned["boosted"].fit(examples),
    )
    write_outputs(
        spark,
        out_dir,
        csv={
            **reports,
            "importances": importance_report(examples, boosted=boosted_model),
        },
    )
    return ensemble.votes.drop("label")
