"""Jobs that train diabetes classifiers on screening data and use them to score patients."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillsight.features.matrix import Preprocessor, passthrough
from tillsight.features.patients import (
    filter_labelled_patients,
    fit_model_features,
    fit_robust_scaled_features,
    fit_study_features,
    fit_study_preprocessor,
)
from tillsight.functions.sql_text import with_sql_columns, aliased_columns
from tillsight.models.base import (
    Examples,
    fit_classifier,
    importance_report,
    make_examples,
)
from tillsight.models.combined import SoftVote
from tillsight.models.ensembles import TUNING_GRIDS, tune_ensemble
from tillsight.models.holdout import compare_on_holdout
from tillsight.models.linear import Logistic
from tillsight.models.naive_bayes import NaiveBayes
from tillsight.models.nearest import Neighbors
from tillsight.models.selection import Grid, cross_validate
from tillsight.models.storage import model_exists, load_model, save_model
from tillsight.models.tree_rules import extract_tree_rules
from tillsight.models.trees import Boosted, Forest, Tree
from tillsight.operators.metrics import with_prediction
from tillsight.operators.sampling import chance, with_random_folds
from tillsight.plans.catalog import job
from tillsight.runtime import checkpoint, run_concurrently
from tillsight.sources.outputs import resolve_output_folder, write_outputs
from tillsight.sources.schemas import PATIENT_MEASURES
from tillsight.sources.tables import inline_table, read_table

KEY = ["patient_id"]
RAW_MEASURES = passthrough(PATIENT_MEASURES)
DEFAULT_ENSEMBLE = SoftVote((Neighbors(k=25), Forest(), Boosted()))


def patient_examples(
    df: DataFrame,
    preprocessor: Preprocessor = RAW_MEASURES,
    folds: int = 0,
    seed: int = 17,
) -> Examples:
    """Build examples from the labelled patients, optionally split at random into stratified `folds`."""
    examples_df = (
        with_random_folds(filter_labelled_patients(df), KEY, folds, seed, "outcome")
        if folds
        else df
    )
    return make_examples(examples_df, KEY, "outcome", preprocessor)


@job
def clinical_logistic_regression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    c: float = 1.0,
    folds: int = 5,
) -> DataFrame:
    """Score every patient with a regularised logistic regression trained on robust-scaled features.

    Reports the `coefficients` and the cross-validated `quality`.
    """
    patients_df = read_table(spark, data_dir, "patients")
    estimator = Logistic(c)
    examples = patient_examples(
        patients_df, fit_robust_scaled_features(patients_df), folds
    )
    classifier, cv_result = run_concurrently(
        spark,
        lambda: fit_classifier(estimator, examples),
        lambda: cross_validate(examples, [estimator]),
    )
    terms = classifier.model.terms(examples.feature_names)
    reports = {
        "coefficients": inline_table(spark, terms, "term string, coefficient double"),
        "quality": cv_result.leaderboard({"logistic": estimator}, "auc"),
    }
    write_outputs(spark, out_dir, csv=reports)
    return classifier.predict(patients_df).select(
        *KEY, "outcome", "probability", "prediction"
    )


@job
def gaussian_naive_bayes(
    spark: SparkSession, data_dir: str, *, smoothing: float = 1e-9
) -> DataFrame:
    """Score every patient with a Gaussian naive Bayes model trained on the raw features."""
    patients_df = read_table(spark, data_dir, "patients")
    classifier = fit_classifier(NaiveBayes(smoothing), patient_examples(patients_df))
    return classifier.predict(patients_df).select(
        *KEY, "outcome", "probability", "prediction"
    )


@job
def decision_tree_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_depth: int = 5,
) -> DataFrame:
    """Export a decision tree as one SQL rule per leaf, so that any database can score patients without the model.

    Saves the `model` and extracts the rules from the reloaded copy. Also writes the whole tree as a single SQL
    `expression`, and a `scores` table with each patient's probability from both the expression and the model.
    """
    patients_df = read_table(spark, data_dir, "patients")
    folder = resolve_output_folder(spark, out_dir)
    save_model(
        spark,
        fit_classifier(Tree(max_depth), patient_examples(patients_df)),
        f"{folder}/model",
    )
    classifier = load_model(spark, f"{folder}/model")
    rules = extract_tree_rules(classifier.model, classifier.preparation.features)

    predictions_df = rules.score(
        classifier.predict(patients_df, "model_probability"), "probability"
    )
    scores_df = checkpoint(
        predictions_df.select(
            *KEY, "outcome", "leaf_no", "probability", "model_probability"
        )
    )
    if not scores_df.filter("NOT probability <=> model_probability").isEmpty():
        raise RuntimeError("The exported rules disagree with the model.")
    expression_df = inline_table(spark, [(rules.expression,)], "sql string")
    write_outputs(
        spark, folder, csv={"expression": expression_df}, tables={"scores": scores_df}
    )

    leaves_df = inline_table(
        spark, enumerate(rules.conditions, start=1), "leaf_no int, rule string"
    )
    aggregations = aliased_columns(
        row_count="count(*)",
        positives="count_if(outcome = 1)",
        probability="avg(outcome)",
    )
    return with_prediction(
        leaves_df.join(
            filter_labelled_patients(scores_df).groupBy("leaf_no").agg(*aggregations),
            "leaf_no",
        ),
        "probability",
    )


@job
def forest_feature_importance(
    spark: SparkSession, data_dir: str, *, trees: int = 60, max_depth: int = 6
) -> DataFrame:
    """Rank the clinical features by their normalised impurity-based importance in a random forest."""
    examples = patient_examples(read_table(spark, data_dir, "patients"))
    return importance_report(
        examples, forest=Forest(trees, max_depth).fit(examples)
    ).drop("model")


@job
def clinical_feature_uplift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_share: float = 0.3,
    seed: int = 17,
) -> DataFrame:
    """Compare probabilities from identically configured random forests trained on raw and on engineered features.

    Reports both forests' `holdout_quality`, `confusion_matrix` and `importances`.
    """
    patients_df = read_table(spark, data_dir, "patients")

    def build_engineered_examples() -> Examples:
        features_df = fit_study_features(patients_df).transform(patients_df)
        return patient_examples(features_df, fit_study_preprocessor(features_df))

    raw, engineered = run_concurrently(
        spark, lambda: patient_examples(patients_df), build_engineered_examples
    )
    candidates = {"raw": (Forest(), raw), "engineered": (Forest(), engineered)}
    comparison = compare_on_holdout(candidates, chance(KEY, test_share, seed))
    write_outputs(spark, out_dir, csv=comparison.reports())
    probabilities = {
        f"probability_{name}": f"max(IF(model = '{name}', score, NULL))"
        for name in candidates
    }
    return comparison.scores.groupBy(
        *KEY, *aliased_columns(outcome="int(label)"), "is_test"
    ).agg(*aliased_columns(**probabilities))


@job
def clinical_ensemble_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grids: Mapping[str, Grid] = TUNING_GRIDS,
    folds: int = 3,
) -> DataFrame:
    """Compare and tune classifiers, then train a voting ensemble of k-NN, random forest and boosted trees.

    Returns each labelled patient's out-of-fold predictions. Reports `base_classifiers`, `tuning` and
    `ensemble_quality`. The ensemble is refitted on all labelled patients and saved with its preprocessing as `model`.
    """
    patients_df = read_table(spark, data_dir, "patients")
    folder = resolve_output_folder(spark, out_dir)
    examples = patient_examples(patients_df, fit_model_features(patients_df), folds)
    ensemble = tune_ensemble(examples, grids)
    run_concurrently(
        spark,
        lambda: save_model(
            spark, fit_classifier(ensemble.learner, examples), f"{folder}/model"
        ),
        lambda: write_outputs(spark, folder, csv=ensemble.reports(base_metric="auc")),
    )
    return with_sql_columns(ensemble.votes, label="int(label)").withColumnRenamed(
        "label", "outcome"
    )


@job
def clinical_batch_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every patient's raw measurements with the ensemble saved as `model`, without refitting.

    Pass the `out_dir` of the training run. If no model is saved there, an untuned ensemble is trained first.
    """
    patients_df = read_table(spark, data_dir, "patients")
    model_path = f"{resolve_output_folder(spark, out_dir)}/model"
    if not model_exists(spark, model_path):
        examples = patient_examples(patients_df, fit_model_features(patients_df))
        save_model(spark, fit_classifier(DEFAULT_ENSEMBLE, examples), model_path)
    predictions_df = load_model(spark, model_path).predict(patients_df)
    return predictions_df.selectExpr(
        *KEY, "outcome IS NULL AS is_new", "probability", "prediction"
    )
