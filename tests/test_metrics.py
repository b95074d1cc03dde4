"""Tests for evaluation metrics, checked against worked examples and a pairwise AUC reference."""

import numpy as np
import pytest

from tests.support import reference_roc_auc
from tillsight.operators import metrics

SCORED_SCHEMA = "label int, score double"
EXAMPLE = list(
    zip([1] * 6 + [0] * 4, [0.7, 0.8, 0.65, 0.9, 0.45, 0.5, 0.55, 0.35, 0.4, 0.25])
)


def test_binary_metrics_match_worked_example(table):
    inclusive_metrics = metrics.binary_metrics(
        metrics.with_prediction(table(EXAMPLE, SCORED_SCHEMA), inclusive=True)
    ).first()
    assert tuple(inclusive_metrics) == pytest.approx(
        (10, 6, 5, 1, 0.8, 5 / 6, 5 / 6, 5 / 6, 22 / 24)
    )
    exclusive_metrics = metrics.binary_metrics(
        metrics.with_prediction(table(EXAMPLE, SCORED_SCHEMA)), with_auc=False
    ).first()
    assert exclusive_metrics.true_positives == 4


def test_auc_per_group_counts_ties_as_half(scattered, table):
    rng = np.random.default_rng(4)
    groups = rng.choice([0, 0, 0, 1, 2], 600)
    labels = rng.integers(0, 2, 600)
    scores = (labels + rng.normal(size=600)).round(1)
    df = table([*zip(groups, labels, scores), (3, 1, 0.5)], f"k int, {SCORED_SCHEMA}")
    actual = {
        row.k: row.auc
        for row in metrics.binary_metrics(metrics.with_prediction(df), ["k"]).collect()
    }
    expected = {
        k: reference_roc_auc(labels[groups == k], scores[groups == k]) for k in range(3)
    }
    assert actual == pytest.approx({**expected, 3: None})


def test_roc_curve_without_negatives(table):
    roc_df = metrics.roc_points(table([(1, 0.2), (1, 0.9)], SCORED_SCHEMA)).orderBy(
        "threshold"
    )
    assert [tuple(row) for row in roc_df.collect()] == [
        (0.2, 2, 0, 1.0, None, None),
        (0.9, 1, 0, 0.5, None, None),
    ]


def test_class_report_with_a_class_that_is_never_predicted(table):
    confusion_df = table(
        [(0, 0, 90), (1, 0, 10)], "label int, prediction int, row_count bigint"
    )
    report = {
        row.scope: row[1:] for row in metrics.class_report(confusion_df).collect()
    }
    assert report["1"] == (10, 0, 0, 0, 0, 0, 0.9)
    assert report["macro"] == pytest.approx((100, 100, 90, 0.45, 0.5, 90 / 190, 0.9))
    assert report["weighted"][3] == pytest.approx(0.81)


def test_regression_errors_match_worked_example(table):
    years = [5, 7, 3, 3, 2, 7, 3, 10, 6, 4, 8, 1, 1, 9, 1]
    salaries = [
        600,
        900,
        550,
        500,
        400,
        950,
        540,
        1200,
        900,
        550,
        1100,
        460,
        400,
        1000,
        380,
    ]
    actual = metrics.regression_errors(
        table([(y, 275.0 + 90 * x) for x, y in zip(years, salaries)], SCORED_SCHEMA)
    ).first()
    assert (actual.mse, actual.rmse, actual.mae) == pytest.approx(
        (4438.333333, 66.620818, 54.333333)
    )


def test_regression_errors_with_empty_input_or_constant_labels(table):
    assert tuple(metrics.regression_errors(table([], SCORED_SCHEMA)).first()) == (
        0,
        None,
        None,
        None,
        None,
        None,
    )
    assert (
        metrics.regression_errors(table([(3, 1.0), (3, 2.0)], SCORED_SCHEMA)).first().r2
        is None
    )
