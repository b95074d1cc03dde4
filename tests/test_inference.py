"""Tests for statistical inference, checked against published results on classic datasets and reference implementations."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from tests.support import read_pandas, read_report
from tillsight.inference.many_samples import (
    compare_many_samples,
    studentized_range_tail,
    tukey_hsd,
)
from tillsight.inference.samples import Samples
from tillsight.inference.shape import skewness_tests
from tillsight.inference.two_samples import (
    compare_two_samples,
    confidence_intervals,
    mann_whitney,
    proportion_tests,
    t_tests,
)
from tillsight.plans import clusters, experiments

# Student (1908): extra hours of sleep under two drugs.
SLEEP = {
    "a": [0.7, -1.6, -0.2, -1.2, -0.1, 3.4, 3.7, 0.8, 0.0, 2.0],
    "b": [1.9, 0.8, 1.1, 0.1, -0.1, 4.4, 5.5, 1.6, 4.6, 3.4],
}
# Dobson (1983): dried plant weights under a control and two treatments.
PLANTS = {
    "control": [4.17, 5.58, 5.18, 6.11, 4.50, 4.61, 5.17, 4.53, 5.33, 5.14],
    "first": [4.81, 4.17, 4.41, 3.59, 5.87, 3.83, 6.03, 4.89, 4.32, 4.69],
    "second": [6.31, 5.12, 5.54, 5.50, 5.37, 5.29, 4.92, 6.15, 5.80, 5.26],
}
# Shapiro and Wilk (1965): weights of eleven men. Henderson and Velleman (1981): fuel economy of 32 cars.
WEIGHTS = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
MILEAGES = [
    21.0,
    21.0,
    22.8,
    21.4,
    18.7,
    18.1,
    14.3,
    24.4,
    22.8,
    19.2,
    17.8,
    16.4,
    17.3,
    15.2,
    10.4,
    10.4,
    14.7,
    32.4,
    30.4,
    33.9,
    21.5,
    15.5,
    15.2,
    13.3,
    19.2,
    27.3,
    26.0,
    30.4,
    15.8,
    19.7,
    15.0,
    21.4,
]


@pytest.fixture
def samples(scattered, table):
    def build_samples(groups):
        rows = [
            (name, value)
            for name, values in groups.items()
            for value in [*values, None]
        ]
        return Samples(
            table([*rows, ("unused", 1.0), (None, 2.0)], "g string, x double"),
            "x",
            "g",
            list(groups),
        )

    return build_samples


def student_p_value(t: float, dof: float) -> float:
    """Compute the two-sided p-value by numerically integrating the Student's t density."""
    x = np.linspace(0, abs(t), 200_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    return 1 - 2 * np.trapezoid(scale * (1 + x * x / dof) ** (-(dof + 1) / 2), x)


def t_statistic(a, b, method: str) -> tuple[float, float]:
    va = a.var(ddof=1) / len(a)
    vb = b.var(ddof=1) / len(b)
    if method == "welch":
        return (a.mean() - b.mean()) / (va + vb) ** 0.5, (va + vb) ** 2 / (
            va**2 / (len(a) - 1) + vb**2 / (len(b) - 1)
        )
    dof = len(a) + len(b) - 2
    pooled_variance = (a.var() * len(a) + b.var() * len(b)) / dof
    return (a.mean() - b.mean()) / (
        pooled_variance * (1 / len(a) + 1 / len(b))
    ) ** 0.5, dof


def reference_mann_whitney(a, b) -> tuple[float, float]:
    """Return the Mann-Whitney U statistic, computed by pairwise comparison, and its two-sided p-value."""
    u = ((np.sign(a[:, None] - b) + 1) / 2).sum()
    n = len(a) + len(b)
    tie_counts = np.unique(np.concatenate([a, b]), return_counts=True)[1]
    u_std = math.sqrt(
        len(a)
        * len(b)
        / 12
        * (n + 1 - (tie_counts**3 - tie_counts).sum() / (n * (n - 1)))
    )
    return u, 2 * NormalDist().cdf(-max(0, abs(u - len(a) * len(b) / 2) - 0.5) / u_std)


def f_statistic(groups) -> float:
    values = np.concatenate(groups)
    ss_within = sum(group.var() * len(group) for group in groups)
    return (
        (values.var() * len(values) - ss_within)
        / (len(groups) - 1)
        / (ss_within / (len(values) - len(groups)))
    )


def read_values_by_arm(data_dir: str, metric_col: str) -> dict:
    trials = read_pandas(data_dir, "ad_trials").dropna(subset=metric_col)
    return {
        key: values.to_numpy(float)
        for key, values in trials.groupby(["experiment_id", "arm"])[metric_col]
    }


def test_t_tests_and_mann_whitney_on_sleep_data(samples):
    actual = {
        row.method: (row.t, row.degrees, row.p_value)
        for row in t_tests(samples(SLEEP)).collect()
    }
    assert actual["student"] == pytest.approx((-1.8608, 18, 0.07919), rel=1e-4)
    assert actual["welch"] == pytest.approx((-1.8608, 17.776, 0.07939), rel=1e-4)
    u_test = mann_whitney(samples(SLEEP)).first()
    assert (u_test.u, u_test.p_value) == pytest.approx((25.5, 0.06933), rel=1e-4)


def test_shapiro_wilk(samples):
    groups = {
        "weights": WEIGHTS,
        "mileages": MILEAGES,
        "three": [1, 2, 4],
        "even": [1, 2, 3],
        "two": [1, 2],
    }
    actual = {
        row.g: (row.w, row.p_normal)
        for row in samples({**groups, "same": [0.1] * 9}).diagnostics().collect()
    }
    assert actual["weights"] == pytest.approx((0.78881, 0.006704), rel=1e-4)
    assert actual["mileages"] == pytest.approx((0.94756, 0.1229), rel=3e-4)
    assert actual["three"] == pytest.approx((0.96429, 0.6369), rel=1e-4)
    assert actual["even"] == pytest.approx((1, 1))
    assert actual["two"] == actual["same"] == (None, None)


def test_long_runs_of_ties_get_a_normal_score_for_every_rank(samples):
    tied = np.repeat([1.0, 2.0, 5.0], [1500, 3000, 7])
    perturbed = tied + np.arange(len(tied)) * 1e-13
    first, second = samples({"tied": tied, "nudged": perturbed}).diagnostics().collect()
    assert (first.w, first.variance) == pytest.approx((second.w, tied.var(ddof=1)))


def test_multi_sample_tests_on_plant_data(samples):
    plants = samples(PLANTS)
    actual = {
        row.method: row
        for row in compare_many_samples(plants, plants.diagnostics()).collect()
    }
    assert actual["anova"][1:] == pytest.approx(
        (30, 3, 4.8461, 0.01591, True), rel=2e-4
    )
    assert actual["levene"][3:] == pytest.approx((1.1192, 0.3412, False), rel=2e-4)
    assert actual["kruskal"][3:] == pytest.approx((7.9882, 0.018424, False), rel=2e-4)
    pairs = tukey_hsd(plants).collect()
    assert [row.p_adjusted for row in pairs] == pytest.approx(
        [0.3908711, 0.1979960, 0.0120064], abs=1e-5
    )
    assert (pairs[0].low, pairs[0].high) == pytest.approx(
        (-1.0622161, 0.3202161), abs=1e-5
    )
    assert [row.reject for row in pairs] == [False, False, True]


@pytest.mark.parametrize(
    ("groups", "degrees", "critical"),
    [(2, 1, 17.969), (7, 10, 5.124), (7, 10**9, 4.170)],
)
def test_studentized_range_matches_published_tables(groups, degrees, critical):
    assert studentized_range_tail(groups, degrees)(critical) == pytest.approx(
        0.05, abs=1e-4
    )


def test_hypothesis_tests_are_undefined_for_constant_samples(samples):
    constant_samples = samples({"a": [0.1] * 7, "b": [0.1] * 3})
    assert {row[2:] for row in t_tests(constant_samples).collect()} == {
        (None, None, None, None)
    }
    assert mann_whitney(constant_samples).select("u", "z", "p_value").first() == (
        10.5,
        None,
        None,
    )
    assert (
        compare_two_samples(constant_samples).isEmpty()
        and tukey_hsd(constant_samples).isEmpty()
    )
    assert {
        row.p_value
        for row in compare_many_samples(
            constant_samples, constant_samples.diagnostics()
        ).collect()
    } == {None}


def test_confidence_intervals_for_single_value_and_constant_samples(samples):
    actual = {
        row.g: row
        for row in confidence_intervals(
            samples({"one": [3], "same": [2, 2], "two": [1, 3]})
        ).collect()
    }
    assert actual["one"][3:] == (None, None, None)
    assert actual["same"][3:] == (0, 2, 2)
    assert actual["two"].high == pytest.approx(14.7062047)


def test_two_proportion_z_test(table):
    rows = [
        (1, "a", 300, 1000),
        (1, "b", 250, 1100),
        (2, "a", 0, 5),
        (2, "b", 0, 9),
        (3, "a", 1, 2),
    ]
    df = table(rows, "e int, g string, hits int, trials int")
    first, second = (
        proportion_tests(df, "hits", "trials", "g", ("a", "b"), ["e"])
        .orderBy("e")
        .collect()
    )
    assert (first.z, first.p_value) == pytest.approx((3.785786, 0.000153223), rel=1e-5)
    assert (second.z, second.p_value, second.reject) == (None, None, None)


def test_skewness(table):
    columns = [
        [2, 8, 0, 4, 1, 9, 9, 0],
        [1, 2, 3, 4, 5, 6, 7, 8000],
        [1, 2, 9] + [None] * 5,
        [0.1] * 8,
    ]
    df = table(zip(*columns), "mild double, strong double, short double, same double")
    actual = {row.column_name: row for row in skewness_tests(df, df.columns).collect()}
    assert actual["mild"][3:] == pytest.approx((0.44626385, 0.65540666))
    assert actual["strong"][3:] == pytest.approx((3.57177351, 0.00035457199))
    assert actual["short"].skewness > 0 and actual["short"][3:] == (None, None)
    assert actual["same"][2:] == (None, None, None)


def test_ab_decisions_match_reference(spark, data_dir):
    arms = read_values_by_arm(data_dir, "purchase")
    decisions = experiments.ab_test_decision(spark, data_dir).collect()
    valid_arms = {
        key for key, values in arms.items() if len(values) >= 3 and np.ptp(values) > 0
    }
    assert {row.experiment_id for row in decisions} == {
        e for e, _ in valid_arms if {(e, "control"), (e, "test")} <= valid_arms
    }
    assert {row.method for row in decisions} == {"student", "welch", "mann_whitney"}
    for row in decisions:
        a = arms[row.experiment_id, "control"]
        b = arms[row.experiment_id, "test"]
        p_levene = student_p_value(
            *t_statistic(abs(a - np.median(a)), abs(b - np.median(b)), "student")
        )
        if min(row.p_normal_control, row.p_normal_test) < 0.05:
            method, (statistic, p_value) = "mann_whitney", reference_mann_whitney(a, b)
        else:
            method = "welch" if p_levene < 0.05 else "student"
            statistic = t_statistic(a, b, method)[0]
            p_value = student_p_value(*t_statistic(a, b, method))
        assert (row.method, row.reject) == (method, p_value < 0.05)
        assert (row.p_levene, row.statistic, row.p_value) == pytest.approx(
            (p_levene, statistic, p_value), abs=1e-8
        )


def test_earning_tests_match_reference(spark, data_dir):
    arms = read_values_by_arm(data_dir, "earning")
    for row in experiments.two_sample_t_test(spark, data_dir).dropna().collect():
        t, dof = t_statistic(
            arms[row.experiment_id, "control"],
            arms[row.experiment_id, "test"],
            row.method,
        )
        assert (row.t, row.degrees, row.p_value) == pytest.approx(
            (t, dof, student_p_value(t, dof)), abs=1e-8
        )
    for row in experiments.arm_rank_test(spark, data_dir).dropna().collect():
        expected = reference_mann_whitney(
            arms[row.experiment_id, "control"], arms[row.experiment_id, "test"]
        )
        assert (row.u, row.p_value) == pytest.approx(expected, abs=1e-9)
    for row in (
        experiments.mean_confidence_intervals(spark, data_dir)
        .where("std > 0")
        .collect()
    ):
        values = arms[row.experiment_id, row.arm]
        t = (row.high - values.mean()) / values.std(ddof=1) * len(values) ** 0.5
        assert student_p_value(t, len(values) - 1) == pytest.approx(0.05)


def test_shapiro_wilk_approximates_squared_qq_correlation(spark, data_dir):
    arms = read_values_by_arm(data_dir, "earning")
    for row in (
        experiments.arm_normality_test(spark, data_dir)
        .where("row_count > 20")
        .dropna()
        .collect()
    ):
        values = np.sort(arms[row.experiment_id, row.arm])
        normal_quantiles = [
            NormalDist().inv_cdf((rank + 0.625) / (len(values) + 0.25))
            for rank in range(len(values))
        ]
        assert row.w == pytest.approx(
            np.corrcoef(values, normal_quantiles)[0, 1] ** 2, abs=0.04
        )


def test_weekday_tests_match_reference(spark, data_dir, tmp_path):
    trials = read_pandas(data_dir, "ad_trials").dropna(subset="earning")
    weekday = trials.trial_date.map(lambda day: day.isoweekday())
    weekday_groups = [
        values.to_numpy() for _, values in trials.earning.groupby(weekday)
    ]
    ranks = trials.earning.rank()
    expected = {
        "anova": f_statistic(weekday_groups),
        "levene": f_statistic(
            [abs(group - np.median(group)) for group in weekday_groups]
        ),
        "kruskal": (len(ranks) - 1)
        * ranks.groupby(weekday).transform("mean").var()
        / ranks.var(),
    }
    actual = experiments.weekday_earning_test(spark, data_dir, str(tmp_path)).collect()
    assert {row.method: row.statistic for row in actual} == pytest.approx(expected)
    assert list(
        read_report(tmp_path / "weekdays").sort_values("weekday")["median"]
    ) == pytest.approx([np.median(group) for group in weekday_groups])
    for row in experiments.weekday_tukey_pairs(spark, data_dir).collect():
        assert row.difference == pytest.approx(
            weekday_groups[row.day_b - 1].mean() - weekday_groups[row.day_a - 1].mean()
        )
        assert row.reject == (row.p_adjusted < 0.05)


def test_progress_rating_test_matches_reference(spark, data_dir):
    reviews = (
        read_pandas(data_dir, "movie_reviews")
        .drop_duplicates("review_id")
        .dropna(subset="rating")
    )
    expected = reference_mann_whitney(
        reviews.rating[reviews.progress > 75].values,
        reviews.rating[reviews.progress < 25].values,
    )
    actual = experiments.progress_rating_test(spark, data_dir).first()
    assert (actual.u, actual.p_value) == pytest.approx(expected, abs=1e-9)
    assert experiments.progress_rating_test(spark, data_dir, high=1000).isEmpty()


def test_proportion_z_scores_match_scaled_phi_coefficient(spark, data_dir):
    passengers = read_pandas(data_dir, "passengers")
    actual = (
        experiments.survival_rate_tests(spark, data_dir)
        .where("trait = 'has_cabin'")
        .first()
    )
    assert actual.z == pytest.approx(
        passengers.survived.corr(passengers.cabin.notna()) * len(passengers) ** 0.5
    )

    trials = read_pandas(data_dir, "ad_trials").query("0 <= purchase <= click")
    totals = trials.groupby(["experiment_id", "arm"])[["purchase", "click"]].sum()
    for row in experiments.conversion_z_test(spark, data_dir).collect():
        (x, n), (y, m) = (
            totals.loc[row.experiment_id, "control"],
            totals.loc[row.experiment_id, "test"],
        )
        margin_product = n * m * (x + y) * (n + m - x - y)
        assert row.z == (
            pytest.approx((x * m - y * n) * math.sqrt((n + m) / margin_product))
            if margin_product
            else None
        )


def test_shopper_metrics_are_right_skewed(spark, data_dir):
    actual = clusters.skewness_test(spark, data_dir).collect()
    assert len(actual) == 6 and len({row.row_count for row in actual}) == 1
    assert all(row.skewness > 0 and row.z > 0 and row.p_value < 0.05 for row in actual)
