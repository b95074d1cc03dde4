"""Tests for exact quantiles and quantile binning, compared with NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest

from tillsight.operators.quantiles import exact_quantiles, grouped_quantiles, with_tiers

LEVELS = [0, 0.01, 0.25, 1 / 3, 0.5, 0.99, 1]
RNG = np.random.default_rng(1)
COLUMNS = {
    "smooth": RNG.normal(size=5000),
    "heavy_tail": RNG.pareto(0.3, size=5000),
    "crowded": 1e9 + RNG.random(5000) * 1e-3,
    "one_hot_value": np.where(
        RNG.random(5000) < 0.4, 2.5, RNG.normal(2.5, 1e-4, size=5000)
    ),
    "tiny": RNG.normal(size=5000) * 1e-200,
    "signed_zeros": RNG.choice([-0.0, 0.0, 1.0], size=5000),
    "constant": np.full(5000, -7.1),
}


def test_quantiles_match_numpy_across_distributions(scattered):
    df = scattered.createDataFrame(pd.DataFrame(COLUMNS)).repartition(5)
    for column, quantiles in exact_quantiles(df, list(COLUMNS), LEVELS).items():
        assert quantiles == pytest.approx(
            np.quantile(COLUMNS[column], LEVELS), rel=1e-11, abs=0
        ), column
    (median,) = exact_quantiles(df, ["crowded"], [0.5])["crowded"]
    assert median == pytest.approx(np.median(COLUMNS["crowded"]), rel=2e-16)


def test_quantiles_ignore_missing_values_and_keep_infinities(table):
    rows = [
        (1.0, None),
        (2.0, None),
        (4.0, None),
        (np.inf, None),
        (np.nan, None),
        (None, None),
    ]
    result = exact_quantiles(table(rows, "a double, b double"), ["a", "b"], [0.3, 1])
    assert result == {"a": [pytest.approx(1.9), np.inf], "b": [None, None]}


def test_quantile_at_integer_rank_is_not_interpolated(table):
    assert exact_quantiles(
        table([(n / 7,) for n in range(101)], "x double"), ["x"], [0.57]
    ) == {"x": [57 / 7]}


def test_grouped_quantiles_with_skewed_and_null_keys(scattered, table):
    keys = RNG.choice(["hot", "hot", "a", "b", None], size=900)
    rows = [
        *zip(keys, RNG.integers(0, 200, size=900) / 4),
        ("single", 3.0),
        ("empty", None),
    ]
    result = grouped_quantiles(
        table(rows, "k string, x double"), ["k"], "x", {"median": 0.5, "q90": 0.9}
    )
    values_by_key = {
        key: [x for k, x in rows if k == key]
        for key in ("hot", "a", "b", None, "single")
    }
    assert {row.k: [row.median, row.q90] for row in result.collect()} == {
        key: pytest.approx(np.quantile(values, [0.5, 0.9]))
        for key, values in values_by_key.items()
    }


@pytest.mark.parametrize("count", [5, 7, 102])
def test_tiers_match_pandas_qcut(table, count):
    values = np.arange(count) ** 2 / 10
    tiers = with_tiers(table([(value,) for value in values], "x double"), "x").orderBy(
        "x"
    )
    assert [row.segment for row in tiers.collect()] == list(
        pd.qcut(values, 4, labels=list("DCBA"))
    )


def test_equal_values_share_a_tier(table):
    tiers = with_tiers(table([(1.0,)] * 7 + [(9.0,), (None,)], "x double"), "x")
    assert set(map(tuple, tiers.collect())) == {(1.0, "D"), (9.0, "A"), (None, None)}
