"""Tests for estimators on synthetic data, and for optimized cross-validation against independently fitted models."""

import numpy as np
import pandas as pd
import pytest

from tests.support import collect_sorted_rows
from tillsight.features.matrix import passthrough
from tillsight.models.base import fit_classifier, make_examples
from tillsight.models.tree_rules import extract_tree_rules
from tillsight.models.trees import Tree
from tillsight.operators.sampling import chance

RNG = np.random.default_rng(9)
X = RNG.normal(size=(600, 3)) + [0, 0, 50]
LINEAR_LABELS = (2 * X[:, 0] - X[:, 1] + RNG.logistic(size=600) > 0).astype(float)
RADIAL_LABELS = (X[:, 0] ** 2 + X[:, 1] ** 2 > 1.4).astype(float)


@pytest.fixture
def records(spark):
    def build_records(points, labels):
        pdf = (
            pd.DataFrame(points).add_prefix("x").assign(y=labels, id=range(len(points)))
        )
        return spark.createDataFrame(pdf).selectExpr("*", "int(id % 3 + 1) AS fold")

    return build_records


@pytest.fixture
def examples(records):
    def build_examples(points, labels, is_binary=True):
        features = passthrough([f"x{i}" for i in range(points.shape[1])])
        return make_examples(records(points, labels), ["id"], "y", features, is_binary)

    return build_examples


def collect_scores(df) -> np.ndarray:
    return df.toPandas().sort_values("id").score.to_numpy()


def test_tree_rule_scores_match_model_scores(records, examples):
    classifier = fit_classifier(Tree(6), examples(X * [1e-6, 1, 1e9], LINEAR_LABELS))
    test_df = records(
        RNG.normal(size=(600, 3)) * [2e-6, 2, 2e9] + [0, 0, 5e10], LINEAR_LABELS
    )
    rule_scores = extract_tree_rules(
        classifier.model, classifier.preparation.features
    ).score(test_df)
    assert collect_sorted_rows(
        rule_scores.select("id", "score")
    ) == collect_sorted_rows(classifier.predict(test_df, "score").select("id", "score"))
