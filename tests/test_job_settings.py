"""Tests for jobs run with non-default settings."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.support import read_pandas, read_report, write_rows
from tillsight.plans import (
    churn,
    clusters,
    diagnosis_tuning,
    exploration,
    profiles,
    rankings,
    retail,
)
from tillsight.sources.schemas import SCHEMAS


@pytest.mark.parametrize(
    "job",
    [profiles.table_profile, profiles.approx_table_profile, profiles.column_roles],
)
@pytest.mark.parametrize("name", ["movies", "ad_trials"])
def test_profiles_work_on_any_table(spark, tiny_dir, job, name):
    columns = [field.split()[0] for field in SCHEMAS[name].split(",")]
    assert [
        row.column_name for row in job(spark, tiny_dir, table=name).collect()
    ] == columns


def test_best_selling_products_pagination_is_contiguous(spark, tiny_dir):
    first_page, second_page = (
        exploration.best_selling_products(
            spark, tiny_dir, limit=3, skip=offset
        ).collect()
        for offset in (0, 3)
    )
    assert (
        first_page + second_page
        == exploration.best_selling_products(spark, tiny_dir, limit=6).collect()
    )


def test_historical_cltv_is_proportional_to_profit_rate(spark, tiny_dir):
    low, high = (
        retail.retail_cltv_historical(spark, tiny_dir, profit_rate=rate).toPandas()
        for rate in (0.1, 0.3)
    )
    assert high.cltv.sum() == pytest.approx(3 * low.cltv.sum())


def test_cltv_forecast_includes_one_time_buyers_when_first_purchase_is_not_counted(
    spark, data_dir
):
    forecast = retail.retail_cltv_forecast(
        spark, data_dir, months=12, count_first_purchase=False
    ).toPandas()
    assert (
        forecast.frequency.min() == 0
        and (forecast.purchases_3_month > forecast.purchases_1_week).all()
    )
    assert (forecast.clv[forecast.frequency > 0] > 0).all() and not (
        forecast.clv < 0
    ).any()


def test_skipping_empty_bands_rates_every_product(spark, tiny_dir):
    strict, lenient = (
        rankings.review_blended_rating(spark, tiny_dir, skip_empty_bands=skip)
        .toPandas()
        .set_index("movie_id")
        for skip in (False, True)
    )
    non_null_ratings = strict.blended_rating.dropna()
    assert (
        0 < len(non_null_ratings) < len(lenient)
        and lenient.blended_rating.round(9).between(1, 5).all()
    )
    np.testing.assert_allclose(
        lenient.blended_rating[non_null_ratings.index], non_null_ratings
    )


@pytest.mark.parametrize("linkage", ["average", "complete"])
def test_hierarchical_clustering_with_non_default_linkage(spark, tiny_dir, linkage):
    segments = clusters.shopper_hierarchical_segments(
        spark, tiny_dir, clusters=3, branches=4, linkage=linkage
    ).toPandas()
    assert (segments.cluster.nunique(), segments.branch.nunique()) == (3, 4)


def test_validation_curve_with_non_default_model_and_metric(spark, tiny_dir):
    settings = {
        "model": "logistic",
        "setting": "c",
        "values": [1e-7, 1.0],
        "metric": "recall",
        "folds": 3,
    }
    strongly_regularized, weakly_regularized = diagnosis_tuning.tree_validation_curve(
        spark, tiny_dir, **settings
    ).collect()
    assert (
        strongly_regularized.train_recall == 0
        and weakly_regularized.validation_recall > 0.3
    )


@pytest.mark.parametrize("model", ["bayes", "logistic", "svm"])
def test_churn_grid_search_with_non_default_model(spark, tiny_dir, model):
    assert churn.GRIDS.keys() == churn.CONTENDERS.keys()
    result_df = churn.churn_grid_search(spark, tiny_dir, model=model, folds=2)
    grid = churn.GRIDS[model]
    assert list(map(tuple, result_df.select(*grid).collect())) == list(
        product(*grid.values())
    )
    assert result_df.where("is_best").count() == 1


def test_backtest_forecasts_without_leaking_holdout_data(spark, data_dir, tmp_path):
    lines = (
        read_pandas(data_dir, "invoice_lines")
        .dropna()
        .query("quantity > 0 and price > 0")
    )
    lines = lines[~lines.invoice.str.contains("C")].astype({"customer_id": int})
    is_holdout = (
        lines.invoice_date
        >= lines.invoice_date.max().normalize() - np.timedelta64(83, "D")
    )
    calibration_dir = write_rows(
        tmp_path, "invoice_lines", lines[~is_holdout].to_dict("records")
    )
    forecast = (
        retail.retail_cltv_forecast(spark, calibration_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    holdout = lines[is_holdout].eval("spend = quantity * price").groupby("customer_id")

    backtest = retail.cltv_forecast_backtest(
        spark, data_dir, str(tmp_path / "out")
    ).toPandas()
    backtest = backtest.set_index("customer_id").sort_index()
    assert backtest.frequency.equals(forecast.frequency)
    np.testing.assert_allclose(
        backtest.predicted_spend,
        forecast.purchases_3_month * forecast.expected_value,
        rtol=1e-6,
    )
    np.testing.assert_allclose(
        backtest.actual_purchases,
        holdout.invoice.nunique().reindex(backtest.index, fill_value=0),
    )
    np.testing.assert_allclose(
        backtest.actual_spend, holdout.spend.sum().reindex(backtest.index, fill_value=0)
    )
    errors = read_report(tmp_path / "out/errors").set_index("measure")
    assert errors.mae["purchases"] == pytest.approx(
        (backtest.predicted_purchases - backtest.actual_purchases).abs().mean()
    )


def test_latest_snapshot_matches_current_rfm_scores_with_custom_segment_map(
    spark, tiny_dir, tmp_path
):
    retail.rfm_segment_migration(
        spark, tiny_dir, str(tmp_path), segments=[("5(.)", "fresh_$1"), ("..", "other")]
    )
    snapshots = pd.read_parquet(tmp_path / "snapshots")
    latest = snapshots[
        snapshots.month_start == snapshots.month_start.max()
    ].sort_values("customer_id")
    current_scores = (
        retail.retail_rfm_segments(spark, tiny_dir)
        .drop("segment")
        .toPandas()
        .sort_values("customer_id")
    )
    assert (
        latest[current_scores.columns].values.tolist() == current_scores.values.tolist()
    )
    assert latest.segment.tolist() == [
        f"fresh_{f}" if r == 5 else "other"
        for r, f in zip(latest.r_score, latest.f_score)
    ]
