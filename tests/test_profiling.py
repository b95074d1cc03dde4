"""Tests for profiling edge cases: all-null and constant columns, missing values, and column names that need quoting."""

import numpy as np
import pandas as pd
import pytest

from tests.support import read_pandas, collect_sorted_rows
from tillsight.operators import missing, profiling
from tillsight.operators.correlation import correlations, redundancy_report
from tillsight.operators.exploration import explore
from tillsight.operators.outliers import (
    Bounds,
    drop_outliers,
    outlier_bounds,
    outlier_counts,
    outlier_keys,
)
from tillsight.plans.profiles import (
    approx_table_profile,
    pca_explained_variance,
    pca_projection,
)
from tillsight.sources.schemas import HOUSE_MEASURES, PATIENT_MEASURES


@pytest.fixture
def awkward(table):
    rows = [
        (1, 0.1, None, "a", 1.0),
        (2, 0.1, None, "A", 2.0),
        (3, 0.1, None, "", 3.0),
        (4, 0.1, None, None, 99.0),
    ]
    return table(
        [*rows, (5, 0.1, None, "a", None)],
        "id int, same double, void double, `te.xt` string, x double",
    )


def test_profile(awkward):
    result = {row.column_name: row for row in profiling.profile(awkward).collect()}
    assert result["te.xt"][1:6] == ("text", 5, 1, 3, None)
    assert result["void"][1:6] == ("number", 5, 5, 0, None)
    assert (result["x"].q0, result["x"].q50, result["x"].q100) == (1, 2.5, 99)


def test_summary_of_all_null_and_constant_columns(awkward):
    constant_stats, all_null_stats = profiling.describe_numeric(
        awkward, ["same", "void"], {"q50": 0.5}
    ).collect()
    assert tuple(constant_stats) == ("same", 5, 0.1, 0.0, 0.1, 0.1, 0.1)
    assert tuple(all_null_stats) == ("void", 0, None, None, None, None, None)


def test_column_roles_are_exact_at_cardinality_thresholds(spark):
    df = spark.range(100).selectExpr(
        "id % 9 AS a", "id % 10 AS b", "string(id % 20) AS c", "string(id % 21) AS d"
    )
    roles = [row.role for row in profiling.infer_column_roles(df).collect()]
    assert roles == ["categorical", "numeric", "categorical", "high_cardinality"]


def test_histograms_keep_empty_bins_and_widen_constant_column_range(awkward):
    result = (
        profiling.histograms(awkward, ["same", "x"], bins=4)
        .toPandas()
        .sort_values(["column_name", "bin"])
    )
    assert list(result.row_count) == [0, 0, 5, 0, 3, 0, 0, 1]
    assert (result.low.iloc[0], result.high.iloc[3]) == pytest.approx((-0.4, 0.6))


def test_crosstabs_include_zero_count_combinations(table):
    df = table([("x", 1), ("x", 1), ("y", 2), ("z", None)], "a string, b int")
    cells = {
        row[2:4]: row.row_count
        for row in profiling.crosstabs(df, [("a", "b")]).collect()
    }
    assert cells == {("x", "1"): 2, ("x", "2"): 0, ("y", "1"): 0, ("y", "2"): 1}


def test_correlations_use_pairwise_complete_rows(scattered):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        rng.normal(size=(300, 3)).cumsum(axis=1) + [1e7, 0, -5], columns=list("abc")
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3)
    pdf["steady_with_a"], pdf["constant"] = (
        np.where(pdf.a.isna(), rng.random(300), 0.3),
        0.7,
    )
    result = correlations(scattered.createDataFrame(pdf).repartition(4), list(pdf))
    np.testing.assert_allclose(result.pearson, pdf.corr(), atol=1e-8)
    np.testing.assert_array_equal(
        result.pair_counts, pdf.notna().T.astype(int) @ pdf.notna()
    )


def test_redundancy_report_compares_with_earlier_columns_even_if_flagged(spark):
    df = spark.range(200).selectExpr(
        "id AS a", "-id AS b", "id * 2 AS c", "hash(id) AS d", "string(id = 0) AS e"
    )
    flags = [
        (row.is_correlated, row.is_near_constant)
        for row in sorted(redundancy_report(df).collect())
    ]
    assert flags == [
        (False, False),
        (True, False),
        (True, False),
        (False, False),
        (False, True),
    ]


def test_missing_value_reports(awkward):
    assert tuple(missing.missing_totals(awkward).first()) == (5, 7, 5)
    patterns = collect_sorted_rows(missing.gap_patterns(awkward))
    assert patterns == [
        ("void", 1, 3, 0.6),
        ("void,te.xt", 2, 1, 0.2),
        ("void,x", 2, 1, 0.2),
    ]
    assert collect_sorted_rows(missing.gap_correlations(awkward))[1] == (
        "te.xt",
        "x",
        5,
        pytest.approx(-0.25),
    )
    assert missing.gap_correlations(awkward.select("id")).isEmpty()


def test_impute_by_group_skips_rows_with_null_key(table):
    rows = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", 9.0),
        ("a", None),
        ("b", None),
        (None, 5.0),
        (None, None),
    ]
    df = table(
        [(row_id, *row) for row_id, row in enumerate(rows)],
        "id int, k string, x double",
    )
    for statistic, fill_value in (("median", 2.0), ("mean", 4.0)):
        imputed = missing.impute_by_group(df, "x", ["k"], statistic).orderBy("id")
        assert [row.x for row in imputed.collect()] == [
            1,
            2,
            9,
            fill_value,
            None,
            5,
            None,
        ]


def test_outliers_are_strictly_outside_bounds_and_never_null(awkward):
    bounds = outlier_bounds(awkward, ["same", "void", "x"])
    counts = {
        row.column_name: (row.below, row.above)
        for row in outlier_counts(awkward, bounds).collect()
    }
    assert counts == {"same": (0, 0), "void": (0, 0), "x": (0, 1)}
    assert collect_sorted_rows(outlier_keys(awkward, "id", bounds)) == [(4, "x")]
    assert [row.id for row in drop_outliers(awkward, bounds).collect()] == [1, 2, 3, 5]


def test_approximate_profile_is_within_error_bounds(spark, data_dir):
    invoice_lines = read_pandas(data_dir, "invoice_lines")
    for row in approx_table_profile(spark, data_dir).collect():
        values = invoice_lines[row.column_name].dropna()
        assert row.value_count == len(values)
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.02)
        for level, estimate in ((0.01, row.q01), (0.5, row.q50), (0.99, row.q99)):
            if row.column_name in ("quantity", "price"):
                assert (
                    (values < estimate).mean() - 0.001
                    <= level
                    <= (values <= estimate).mean() + 0.001
                )
            else:
                assert estimate is None


def test_pca_matches_numpy_svd(spark, data_dir):
    houses = read_pandas(data_dir, "houses")[list(HOUSE_MEASURES)].dropna()
    singular_values = np.linalg.svd(
        (houses - houses.mean()) / houses.std(ddof=0), compute_uv=False
    )
    result = pca_explained_variance(spark, data_dir).toPandas()
    np.testing.assert_allclose(
        result.variance, singular_values**2 / len(houses), atol=1e-9
    )
    assert result.cumulative_share.iloc[-1] == pytest.approx(1)

    patients = read_pandas(data_dir, "patients").set_index("patient_id")[
        list(PATIENT_MEASURES)
    ]
    scaled = (patients - patients.mean()) / patients.std(ddof=0)
    components = np.linalg.svd(scaled, full_matrices=False).Vh[:2]
    components *= np.sign(components[[0, 1], np.abs(components).argmax(axis=1)])[
        :, None
    ]
    projected = (
        pca_projection(spark, data_dir)
        .toPandas()
        .set_index("patient_id")
        .loc[patients.index]
    )
    np.testing.assert_allclose(
        projected[["pc1", "pc2"]], scaled @ components.T, atol=1e-9
    )


def test_outlier_counts_use_reported_bounds(table):
    df = table([(1.0,), (2.0,)], "x double")
    bounds = {"x": Bounds(1.4, 1.6, 1 + 1e-12, 2 - 1e-12)}
    counts = outlier_counts(df, bounds).first()
    assert (counts.below, counts.above, drop_outliers(df, bounds).count()) == (1, 1, 2)


def test_explore_summarizes_each_column_by_role(awkward):
    summary, reports = explore(
        awkward, "id", "x", {"x": "numeric", "void": "numeric"}, edge_rows=2
    )
    assert {row[0]: row[1:] for row in summary.collect()} == {
        "same": ("categorical", 0, 1, None, None, "0.1", "0.1", 0),
        "void": ("numeric", 5, 0, None, None, None, None, None),
        "te.xt": ("categorical", 1, 3, None, None, "a", "", 2),
        "x": ("numeric", 1, 4, 2.5, 1, None, None, None),
    }
    assert [
        [row.id for row in reports[name].collect()] for name in ("head", "tail")
    ] == [[1, 2], [4, 5]]
    assert collect_sorted_rows(reports["shape"]) == [(5, 5)]
    with pytest.raises(ValueError, match="number"):
        explore(awkward, "id", "x", {"x": "number"})
