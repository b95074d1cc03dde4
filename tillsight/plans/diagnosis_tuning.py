"""Jobs for cross-validated model selection and hyperparameter tuning of the diagnosis classifiers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.features.patients import filter_labelled_patients, fit_model_features
from tillsight.models.base import make_examples
from tillsight.models.ensembles import BASE_CLASSIFIERS
from tillsight.models.selection import (
    Grid,
    cross_validate,
    grid_candidates,
    random_candidates,
    search,
    validation_curve,
)
from tillsight.models.trees import Boosted, Forest
from tillsight.operators.sampling import with_ordered_folds
from tillsight.plans.catalog import job
from tillsight.plans.diagnosis import KEY, patient_examples
from tillsight.sources.outputs import resolve_output_folder, write_outputs
from tillsight.sources.tables import inline_table, read_table, infer_sql_type

BOOSTING_GRID = {"max_depth": (3, 6), "learning_rate": (0.01, 0.1)}
FOREST_SPACE = {
    "max_depth": (3, 4, 5, 6, 7, 8),
    "features_per_split": ("2", "3", "5", "7"),
    "min_leaf_rows": (5, 10, 20, 35, 50),
    "trees": (10, 15, 20, 30, 40),
}


@job
def classifier_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    metric: str = "auc",
    folds: int = 3,
) -> DataFrame:
    """Cross-validate seven classifiers on the same folds to shortlist models for tuning.

    Writes a `ranking` report that orders the models by mean `metric`.
    """
    patients = read_table(spark, data_dir, "patients")
    patients_with_folds = with_ordered_folds(
        filter_labelled_patients(patients), KEY, folds, "outcome"
    )
    examples = make_examples(
        patients_with_folds, KEY, "outcome", fit_model_features(patients)
    )
    cv_results = cross_validate(examples, BASE_CLASSIFIERS.values())
    write_outputs(
        spark,
        out_dir,
        csv={"ranking": cv_results.leaderboard(BASE_CLASSIFIERS, metric)},
    )
    rows = [
        (
            name,
            f.held_out,
            f.row_count,
            f.positives,
            f.true_positives,
            f.false_positives,
            f.accuracy,
            f.f1,
            f.auc,
        )
        for name, learner in BASE_CLASSIFIERS.items()
        for f in cv_results.folds(learner)
    ]
    schema = """model string, fold int, test_rows bigint, positives bigint, true_positives bigint,
        false_positives bigint, accuracy double, f1 double, auc double"""
    return inline_table(spark, rows, schema)


@job
def boosting_grid_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = BOOSTING_GRID,
    rounds: int = 20,
    folds: int = 5,
) -> DataFrame:
    """Run a grid search over gradient-boosted trees and return cross-validated metrics per candidate.

    The grid may also include `rounds`, `row_share` and `feature_share`. The first candidate with the highest
    accuracy is refitted on all labelled patients and saved as `model`.
    """
    examples = patient_examples(read_table(spark, data_dir, "patients"), folds=folds)
    search_results = search(
        examples, grid_candidates(Boosted(rounds), grid), ["accuracy", "f1", "auc"]
    )
    search_results.store_best(f"{resolve_output_folder(spark, out_dir)}/model")
    return search_results.table(["learning_rate", "max_depth", "rounds", *grid])


@job
def forest_random_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    space: Mapping[str, Sequence] = FOREST_SPACE,
    budget: int = 12,
    folds: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Run a random search over `budget` random forest candidates and return their cross-validated metrics.

    The most accurate candidate is refitted on all labelled patients and saved as `model`.
    """
    examples = patient_examples(read_table(spark, data_dir, "patients"), folds=folds)
    search_results = search(
        examples,
        random_candidates(Forest(), space, budget, seed),
        ["accuracy", "f1", "auc"],
    )
    search_results.store_best(f"{resolve_output_folder(spark, out_dir)}/model")
    return search_results.table(list(space))


@job
def tree_validation_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "tree",
    setting: str = "max_depth",
    values: Sequence = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10),
    metric: str = "auc",
    folds: int = 10,
) -> DataFrame:
    """Compute training and validation scores across values of one hyperparameter to detect overfitting."""
    examples = patient_examples(read_table(spark, data_dir, "patients"), folds=folds)
    curve = validation_curve(examples, BASE_CLASSIFIERS[model], setting, values, metric)
    schema = f"{setting} {infer_sql_type(values)}, train_{metric} double, validation_{metric} double"
    return inline_table(spark, curve, schema)
