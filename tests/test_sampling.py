"""Tests that samples, holdouts and folds have exact sizes and do not depend on partitioning."""

import numpy as np
import pytest

from tests.support import read_pandas, collect_sorted_rows
from tillsight.operators.sampling import (
    chance,
    sample_rows,
    with_exact_holdout,
    with_ordered_folds,
    with_random_folds,
)
from tillsight.plans.experiments import bootstrap_means
from tillsight.plans.preparation import holdout_and_folds


@pytest.fixture
def people(scattered):
    return scattered.range(103).selectExpr("id", "int(id % 4 = 0) AS label")


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sample_rows(df, ["id"], 10, seed),
        lambda df, seed: df.where(chance(["id"], 0.3, seed)),
        lambda df, seed: with_exact_holdout(df, ["id"], 0.2, seed),
        lambda df, seed: with_random_folds(df, ["id"], 5, seed, "label"),
    ],
)
def test_sampling_depends_on_seed_not_partitioning(people, draw):
    baseline = collect_sorted_rows(draw(people, 1))
    assert baseline == collect_sorted_rows(draw(people.repartition(3), 1))
    assert baseline != collect_sorted_rows(draw(people, 2))


def test_sample_larger_than_input_returns_all_rows(people):
    assert collect_sorted_rows(
        sample_rows(people, ["id"], 500, 1)
    ) == collect_sorted_rows(people)


def test_ordered_folds_are_consecutive_within_each_label(people):
    for _, group in (
        with_ordered_folds(people, ["id"], 5, "label")
        .toPandas()
        .sort_values("id")
        .groupby("label")
    ):
        assert list(group.fold) == [
            1 + 5 * position // len(group) for position in range(len(group))
        ]


def test_holdout_and_folds(spark, data_dir):
    result = holdout_and_folds(spark, data_dir).toPandas()
    assert sorted(result.patient_id) == sorted(
        read_pandas(data_dir, "patients").dropna().patient_id
    )
    assert result.is_test.sum() == -(-len(result) // 5)
    fold_sizes = result.groupby(["outcome", "fold"]).size().unstack()
    assert (
        list(fold_sizes.columns) == [1, 2, 3, 4, 5]
        and np.ptp(fold_sizes.values, axis=1).max() <= 1
    )
    assert result.groupby("fold").is_test.mean().between(0.12, 0.28).all()
    assert abs(result.patient_id.corr(result.is_test)) < 0.1


def test_bootstrap_means_match_theoretical_standard_error(spark, data_dir):
    draws = bootstrap_means(spark, data_dir).toPandas()
    prices = read_pandas(data_dir, "houses").set_index("house_id").sale_price.dropna()
    assert len(draws) == len(draws.drop_duplicates(["sample_no", "draw_no"])) == 50_000
    assert (draws.sale_price.values == prices[draws.house_id].values).all()
    assert draws.house_id.nunique() == len(prices)
    assert np.allclose(
        draws.sample_mean, draws.groupby("sample_no").sale_price.transform("mean")
    )
    assert draws.grand_mean.unique() == pytest.approx(
        [prices.mean()], abs=5 * prices.std() / 50_000**0.5
    )
    assert draws.sample_mean.std() == pytest.approx(prices.std() / 500**0.5, rel=0.35)
