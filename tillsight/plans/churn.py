"""Jobs that train, compare and tune subscriber churn models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.features.subscribers import (
    CHURN_LABEL_SQL,
    fit_churn_features,
    fit_churn_preprocessor,
)
from tillsight.functions.sql_text import with_sql_columns
from tillsight.models.base import Examples, make_examples
from tillsight.models.holdout import compare_on_holdout
from tillsight.models.linear import Logistic, SupportVectors
from tillsight.models.naive_bayes import NaiveBayes
from tillsight.models.nearest import Neighbors
from tillsight.models.selection import (
    Grid,
    grid_candidates,
    log_uniform,
    only_for,
    random_candidates,
    search,
)
from tillsight.models.trees import Forest
from tillsight.operators.sampling import chance, with_ordered_folds
from tillsight.plans.catalog import job
from tillsight.sources.outputs import resolve_output_folder, write_outputs
from tillsight.sources.tables import read_table

KEY = ["subscriber_id"]
CONTENDERS = {
    "logistic": Logistic(),
    "forest": Forest(),
    "svm": SupportVectors(),
    "bayes": NaiveBayes(),
    "knn": Neighbors(k=5),
}
GRIDS = {
    "logistic": {"c": (0.01, 0.1, 1.0, 10.0, 100.0), "penalty": ("l1", "l2")},
    "svm": {"c": (0.1, 1.0, 10.0), "balanced": (False, True)},
    "knn": {"k": (5, 15, 25, 35, 49), "weighted": (False, True)},
    "bayes": {"smoothing": (1e-9, 1e-7, 1e-5, 1e-3, 1e-1)},
    "forest": {
        "features_per_split": ("sqrt", "log2", "all"),
        "use_entropy": (False, True),
    },
}


def _load_examples(spark: SparkSession, data_dir: str, folds: int = 0) -> Examples:
    """Load the labelled subscribers as examples, optionally split into stratified `folds` in ID order."""
    subscribers_df = read_table(spark, data_dir, "subscribers")
    feature_pipeline = fit_churn_features(subscribers_df)
    preprocessor = fit_churn_preprocessor(
        feature_pipeline.transform(subscribers_df)
    ).after(feature_pipeline)
    labelled_df = with_sql_columns(subscribers_df, churned=CHURN_LABEL_SQL).filter(
        "churned IS NOT NULL"
    )
    examples_df = (
        with_ordered_folds(labelled_df, KEY, folds, "churned") if folds else labelled_df
    )
    return make_examples(examples_df, KEY, "churned", preprocessor)


@job
def churn_model_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_share: float = 0.2,
    seed: int = 17,
) -> DataFrame:
    """Score every labelled subscriber with five churn classifiers that use the same train/test split.

    Reports each model's `holdout_quality` and `confusion_matrix`, and the feature `importances`.
    """
    examples = _load_examples(spark, data_dir)
    candidates = {name: (estimator, examples) for name, estimator in CONTENDERS.items()}
    comparison = compare_on_holdout(candidates, chance(KEY, test_share, seed))
    write_outputs(spark, out_dir, csv=comparison.reports())
    return comparison.scores.selectExpr(
        "model", *KEY, "int(label) AS churned", "is_test", "score", "prediction"
    )


@job
def churn_logistic_grid_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strengths: Sequence[float] = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0),
    penalties: Sequence[str] = ("l1", "l2"),
    folds: int = 5,
) -> DataFrame:
    """Return the logistic churn model's cross-validated accuracy for each regularisation strength and penalty.

    The first candidate with the best accuracy is refitted on all labelled subscribers and saved as `model`.
    """
    candidates = grid_candidates(Logistic(), {"c": strengths, "penalty": penalties})
    result = search(_load_examples(spark, data_dir, folds), candidates, ["accuracy"])
    result.store_best(f"{resolve_output_folder(spark, out_dir)}/model")
    return result.table(["c", "penalty"])


@job
def churn_grid_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str = "knn",
    grid: Grid | None = None,
    folds: int = 5,
) -> DataFrame:
    """Return cross-validated metrics for one churn classifier over a hyperparameter grid.

    `grid` defaults to the model's entry in `GRIDS`. The most accurate candidate is saved as `model`.
    """
    grid = grid or GRIDS[model]
    result = search(
        _load_examples(spark, data_dir, folds),
        grid_candidates(CONTENDERS[model], grid),
        ["accuracy", "f1"],
    )
    result.store_best(f"{resolve_output_folder(spark, out_dir)}/model")
    return result.table(list(grid))


@job
def kernel_svm_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    kernels: Sequence[str] = ("linear", "poly", "rbf", "sigmoid"),
    budget: int = 12,
    landmarks: int = 96,
    folds: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Run a random search over `budget` SVM churn models and return their cross-validated metrics.

    Candidates are split evenly across the kernels. The most accurate model is refitted on all labelled subscribers
    and saved as `model`.
    """
    search_space = {
        "kernel": kernels,
        "c": log_uniform(0.01, 100),
        "gamma": only_for("kernel", ("poly", "rbf"), log_uniform(0.001, 10)),
        "degree": only_for("kernel", ("poly",), (2, 3, 4, 5)),
        "balanced": (False, True),
    }
    candidates = random_candidates(
        SupportVectors(landmarks=landmarks), search_space, budget, seed
    )
    result = search(
        _load_examples(spark, data_dir, folds), candidates, ["accuracy", "f1"]
    )
    result.store_best(f"{resolve_output_folder(spark, out_dir)}/model")
    return result.table(list(search_space))
