"""Tests for the model jobs: out-of-sample performance and job outputs."""

from dataclasses import asdict
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    reference_roc_auc,
    read_pandas,
    read_report,
    collect_sorted_rows,
    run_sql,
)
from tillsight.models.storage import load_model
from tillsight.plans import churn, diagnosis, diagnosis_tuning, scouting, survival
from tillsight.sources.schemas import PATIENT_MEASURES
from tillsight.sources.tables import read_table

BASE_MODEL_COLUMNS = ["p_knn", "p_forest", "p_boost"]


def assert_stratified(pdf, label_col):
    assert (
        np.ptp(pdf.groupby([label_col, "fold"]).size().unstack().values, axis=1).max()
        <= 1
    )


def test_logistic_regression_matches_reference_newton_solver(spark, data_dir, tmp_path):
    patients = read_pandas(data_dir, "patients").set_index("patient_id")
    features = patients[list(PATIENT_MEASURES)].astype(float)
    is_labeled = patients.outcome.notna()
    low, high = features.insulin[is_labeled].quantile([0.05, 0.95])
    features["insulin"] = features.insulin.clip(
        low - 1.5 * (high - low), high + 1.5 * (high - low)
    )
    q1, median, q3 = features[is_labeled].quantile([0.25, 0.5, 0.75]).values
    design = ((features - median) / (q3 - q1)).assign(intercept=1.0)
    x = design[is_labeled].values
    y = patients.outcome[is_labeled].values
    weights = np.zeros(9)
    penalty = np.diag([1] * 8 + [0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ weights
        )

    result = diagnosis.clinical_logistic_regression(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    np.testing.assert_allclose(
        result.probability,
        1 / (1 + np.exp(-design.loc[result.patient_id] @ weights)),
        atol=1e-9,
    )
    assert dict(read_report(tmp_path / "coefficients").values) == pytest.approx(
        dict(zip(design, weights))
    )
    assert read_report(tmp_path / "quality").auc[0] > 0.8


def test_tree_rules_are_portable_sql(spark, data_dir, tmp_path):
    leaves = (
        diagnosis.decision_tree_rules(spark, data_dir, str(tmp_path))
        .orderBy("leaf_no")
        .collect()
    )
    assert [leaf.leaf_no for leaf in leaves] == list(range(1, len(leaves) + 1))
    match_count_sql = " + ".join(f"({leaf.rule})::INT" for leaf in leaves)
    when_clauses = " ".join(f"WHEN {leaf.rule} THEN {leaf.leaf_no}" for leaf in leaves)
    score_sql = read_report(tmp_path / "expression").sql[0]
    columns = f"outcome, {match_count_sql} AS matches, CASE {when_clauses} END AS leaf_no, {score_sql}::DOUBLE AS p"
    scored = run_sql(data_dir, f"SELECT {columns} FROM patients").to_pandas()
    assert set(scored.matches) == {1}
    counts = scored.groupby("leaf_no").outcome.agg(["count", "sum"]).values.tolist()
    assert counts == [[leaf.row_count, leaf.positives] for leaf in leaves]
    assert reference_roc_auc(scored.outcome, scored.p) > 0.8


def test_forest_importance_is_deterministic_and_ranks_glucose_first(spark, data_dir):
    first, second = (
        diagnosis.forest_feature_importance(spark, data_dir).collect() for _ in range(2)
    )
    assert first == second and sum(row.importance for row in first) == pytest.approx(1)
    assert [row.feature for row in first[:2]] == ["glucose", "bmi"]


def test_feature_uplift(spark, data_dir, tmp_path):
    holdout = (
        diagnosis.clinical_feature_uplift(spark, data_dir, str(tmp_path))
        .where("is_test")
        .toPandas()
    )
    reported_auc = read_report(tmp_path / "holdout_quality").set_index("model").auc
    for model in ("raw", "engineered"):
        auc = reference_roc_auc(holdout.outcome, holdout[f"probability_{model}"])
        assert auc > 0.75 and reported_auc[model] == pytest.approx(auc)


def test_batch_scoring_loads_trained_ensemble(spark, data_dir, tiny_dir, tmp_path):
    predictions = diagnosis.clinical_ensemble_training(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assert_stratified(predictions, "outcome")
    np.testing.assert_allclose(
        predictions.probability, predictions[BASE_MODEL_COLUMNS].mean(axis=1)
    )
    assert 0.78 < reference_roc_auc(predictions.outcome, predictions.probability) < 0.9
    tuning = read_report(tmp_path / "tuning")
    assert len(tuning) == 4 and (tuning.auc_after >= tuning.auc_before).all()
    for score_col, model_name in zip(BASE_MODEL_COLUMNS, ["knn", "forest", "boosted"]):
        fold_aucs = [
            reference_roc_auc(fold.outcome, fold[score_col])
            for _, fold in predictions.groupby("fold")
        ]
        assert tuning.set_index("model").auc_after[model_name] == pytest.approx(
            np.mean(fold_aucs), abs=1e-3
        )
    assert (tuning.auc_after - tuning.auc_before).max() > 0.02
    assert len(read_report(tmp_path / "base_classifiers")) == 7

    scored = diagnosis.clinical_batch_scoring(spark, tiny_dir, str(tmp_path)).toPandas()
    scored = scored.merge(read_pandas(tiny_dir, "patients"))
    assert [version.name for version in (tmp_path / "model").iterdir()] == ["000001"]
    assert (scored.is_new == scored.outcome.isna()).all() and reference_roc_auc(
        scored.outcome, scored.probability
    ) > 0.75


def test_batch_scoring_trains_model_if_none_is_saved(spark, data_dir):
    scored = (
        diagnosis.clinical_batch_scoring(spark, data_dir)
        .toPandas()
        .merge(read_pandas(data_dir, "patients"))
    )
    assert reference_roc_auc(scored.outcome, scored.probability) > 0.8
    assert scored.groupby(list(PATIENT_MEASURES)).probability.nunique().max() == 1


def test_classifier_comparison(spark, data_dir):
    result = diagnosis_tuning.classifier_comparison(spark, data_dir).toPandas()
    assert (
        len(result) == 21 and result.groupby("model").auc.mean().between(0.7, 0.9).all()
    )
    misclassified = result.positives - result.true_positives + result.false_positives
    np.testing.assert_allclose(result.accuracy, 1 - misclassified / result.test_rows)


def test_boosting_grid_search_accepts_custom_param_grid(spark, data_dir, tmp_path):
    grid = {"rounds": [1, 8], "max_depth": [1], "feature_share": [0.75]}
    result = diagnosis_tuning.boosting_grid_search(
        spark, data_dir, str(tmp_path), grid=grid, folds=2
    )
    one_round, eight_rounds = result.orderBy("rounds").collect()
    assert (
        eight_rounds.is_best
        and not one_round.is_best
        and eight_rounds.auc > one_round.auc + 0.05
    )
    assert load_model(spark, str(tmp_path / "model")).model.fitted.getNumTrees == 8


def test_boosting_grid_search_with_default_grid(spark, data_dir):
    result = diagnosis_tuning.boosting_grid_search(spark, data_dir).toPandas()
    assert list(zip(result.max_depth, result.learning_rate)) == [
        (3, 0.01),
        (3, 0.1),
        (6, 0.01),
        (6, 0.1),
    ]
    assert (
        list(result.index[result.is_best]) == [result.accuracy.idxmax()]
        and result.auc.between(0.68, 0.93).all()
    )
    assert (
        result.accuracy.max()
        > read_pandas(data_dir, "patients").outcome.value_counts(normalize=True).max()
    )


def get_default_param_candidates(
    module, job, spark, data_dir, monkeypatch
) -> pd.DataFrame:
    """Return the hyperparameter combinations that a search job evaluates by default."""
    monkeypatch.setattr(module, "search", mock_search := Mock())
    job(spark, data_dir)
    return pd.DataFrame(map(asdict, mock_search.call_args.args[1]))


def test_default_searches_vary_every_declared_hyperparameter(
    spark, tiny_dir, monkeypatch
):
    svm_params = get_default_param_candidates(
        churn, churn.kernel_svm_search, spark, tiny_dir, monkeypatch
    )
    distinct_counts = svm_params.groupby("kernel").nunique()
    assert distinct_counts.c.tolist() == [3] * 4 and svm_params.balanced.sum() == 6
    assert (
        distinct_counts.gamma["rbf"],
        distinct_counts.gamma["poly"],
        distinct_counts.degree["poly"],
    ) == (3, 3, 3)
    forest_params = get_default_param_candidates(
        diagnosis_tuning,
        diagnosis_tuning.forest_random_search,
        spark,
        tiny_dir,
        monkeypatch,
    )
    assert all(
        set(forest_params[name]) == set(options)
        for name, options in diagnosis_tuning.FOREST_SPACE.items()
    )


def test_forest_random_search(spark, data_dir):
    result = diagnosis_tuning.forest_random_search(spark, data_dir, budget=2).toPandas()
    assert (
        list(result.is_best) == list(result.accuracy == result.accuracy.max())
        and result.auc.min() > 0.75
    )


def test_deep_trees_overfit(spark, data_dir):
    curve = (
        diagnosis_tuning.tree_validation_curve(spark, data_dir)
        .toPandas()
        .set_index("max_depth")
    )
    assert curve.train_auc.is_monotonic_increasing
    assert (
        curve.train_auc[10]
        > curve.validation_auc.max()
        > max(0.75, curve.validation_auc[10])
    )


def test_churn_models(spark, data_dir, tmp_path):
    result = churn.churn_model_comparison(spark, data_dir, str(tmp_path)).toPandas()
    assert result.groupby("subscriber_id").is_test.nunique().max() == 1
    assert (
        result.prediction == (result.score > np.where(result.model == "svm", 0, 0.5))
    ).all()
    aucs = {
        model: reference_roc_auc(rows.churned, rows.score)
        for model, rows in result[result.is_test].groupby("model")
    }
    assert (
        len(aucs) == 5 and 0.66 < min(aucs.values()) and 0.8 < max(aucs.values()) < 0.95
    )
    assert set(read_report(tmp_path / "importances").model) == {
        "logistic",
        "forest",
        "svm",
    }


@pytest.mark.parametrize(
    ("job", "settings"),
    [
        (churn.churn_logistic_grid_search, {}),
        (churn.kernel_svm_search, {"budget": 4}),
        (churn.churn_grid_search, {}),
    ],
)
def test_churn_searches_save_best_model_that_scores_raw_records(
    spark, data_dir, tmp_path, job, settings
):
    result = job(spark, data_dir, str(tmp_path), **settings).toPandas()
    assert (
        list(result.index[result.is_best]) == [result.accuracy.idxmax()]
        and result.accuracy.max() > 0.75
    )
    predictions = load_model(spark, str(tmp_path / "model")).predict(
        read_table(spark, data_dir, "subscribers"), "score"
    )
    assert (
        predictions.selectExpr("avg(int((churn = 'Yes') = (prediction = 1)))").first()[
            0
        ]
        > 0.75
    )


def test_survival_model(spark, data_dir, tmp_path):
    first, second = (
        survival.passenger_survival_model(spark, data_dir, str(tmp_path))
        for _ in range(2)
    )
    assert collect_sorted_rows(first) == collect_sorted_rows(second)
    holdout = first.where("is_test").toPandas()
    assert 0.75 < reference_roc_auc(holdout.survived, holdout.probability) < 0.95
    assert set(read_report(tmp_path / "holdout_quality").model) == {"engineered", "raw"}


def test_scouting_model(spark, data_dir, tmp_path):
    predictions = scouting.scouting_potential_model(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assert_stratified(predictions, "highlighted")
    assert predictions[BASE_MODEL_COLUMNS].stack(future_stack=True).between(0, 1).all()
    assert (
        0.8 < reference_roc_auc(predictions.highlighted, predictions.probability) < 0.98
    )
    assert read_report(tmp_path / "importances").importance.sum() == pytest.approx(1)
