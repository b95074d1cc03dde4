"""Hypothesis testing jobs that compare bidding experiment arms, weekdays and review groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.distributions import zero_tiny_p_value
from tillsight.functions.sql_text import (
    with_sql_columns,
    case_when,
    literal,
    aliased_columns,
)
from tillsight.inference.many_samples import compare_many_samples, tukey_hsd
from tillsight.inference.samples import Samples
from tillsight.inference.two_samples import (
    compare_two_samples,
    confidence_intervals,
    mann_whitney,
    proportion_tests,
    t_tests,
)
from tillsight.operators.reshape import melt
from tillsight.operators.sampling import bootstrap
from tillsight.plans.catalog import job
from tillsight.runtime import checkpoint
from tillsight.sources.outputs import write_outputs
from tillsight.sources.tables import read_table

ARMS = ("control", "test")


def _samples_by_arm(spark: SparkSession, data_dir: str, measure: str) -> Samples:
    return Samples(
        read_table(spark, data_dir, "ad_trials"),
        measure,
        "arm",
        ARMS,
        by=["experiment_id"],
    )


def _samples_by_weekday(spark: SparkSession, data_dir: str, measure: str) -> Samples:
    trials = with_sql_columns(
        read_table(spark, data_dir, "ad_trials"), weekday="weekday(trial_date) + 1"
    )
    return Samples(trials, measure, "weekday", range(1, 8))


@job
def ab_test_decision(
    spark: SparkSession,
    data_dir: str,
    *,
    measure: str = "purchase",
    alpha: float = 0.05,
) -> DataFrame:
    """Compare each experiment's arms, selecting the test based on normality and equal-variance checks."""
    return compare_two_samples(_samples_by_arm(spark, data_dir, measure), alpha)


@job
def arm_normality_test(
    spark: SparkSession, data_dir: str, *, measure: str = "earning"
) -> DataFrame:
    """Compute the Shapiro-Wilk statistic and p-value for each experiment arm.

    The approximation is calibrated for up to 5,000 values; `is_calibrated` flags arms within that limit.
    """
    stat_columns = aliased_columns(
        row_count="n",
        w="w",
        p_value=zero_tiny_p_value("p_normal"),
        is_calibrated="n <= 5000",
    )
    return (
        _samples_by_arm(spark, data_dir, measure)
        .diagnostics()
        .select("experiment_id", "arm", *stat_columns)
    )


@job
def arm_rank_test(
    spark: SparkSession, data_dir: str, *, measure: str = "earning", alpha: float = 0.05
) -> DataFrame:
    """Run the nonparametric Mann-Whitney U test between the arms of each experiment."""
    return mann_whitney(_samples_by_arm(spark, data_dir, measure), alpha)


@job
def two_sample_t_test(
    spark: SparkSession, data_dir: str, *, measure: str = "earning", alpha: float = 0.05
) -> DataFrame:
    """Run the pooled and unequal-variance (Welch) t-tests between the arms of each experiment."""
    return t_tests(_samples_by_arm(spark, data_dir, measure), alpha)


@job
def mean_confidence_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    measure: str = "earning",
    confidence: float = 0.95,
) -> DataFrame:
    """Compute the mean and its confidence interval for each experiment arm."""
    return confidence_intervals(_samples_by_arm(spark, data_dir, measure), confidence)


@job
def conversion_z_test(
    spark: SparkSession, data_dir: str, *, alpha: float = 0.05
) -> DataFrame:
    """Test whether click-to-purchase conversion rates differ between the arms of each experiment."""
    valid_trials = read_table(spark, data_dir, "ad_trials").filter(
        "purchase BETWEEN 0 AND click"
    )
    return proportion_tests(
        valid_trials, "purchase", "click", "arm", ARMS, ["experiment_id"], alpha
    )


@job
def survival_rate_tests(
    spark: SparkSession, data_dir: str, *, alpha: float = 0.05
) -> DataFrame:
    """Compare survival rates of passengers with and without each trait to screen candidate features."""
    trait_exprs = {
        "female": "sex = 'female'",
        "has_cabin": "cabin IS NOT NULL",
        "is_alone": "sib_sp + parch = 0",
    }
    passengers = with_sql_columns(
        read_table(spark, data_dir, "passengers"), **trait_exprs
    )
    groups = melt(passengers, list(trait_exprs), "boolean", keep=["survived"])
    groups = groups.selectExpr(
        "column_name AS trait", "IF(value, 'with', 'without') AS side", "survived"
    )
    return proportion_tests(
        groups, "survived", "1", "side", ("with", "without"), ["trait"], alpha
    )


@job
def weekday_earning_test(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    measure: str = "earning",
    alpha: float = 0.05,
) -> DataFrame:
    """Compare weekdays using ANOVA and a rank-based test, and report which one the assumption checks support.

    Writes a `weekdays` report with each day's count, mean, median and normality p-value; Monday is 1.
    """
    samples = _samples_by_weekday(spark, data_dir, measure)
    weekday_stats = checkpoint(samples.diagnostics())
    report = weekday_stats.selectExpr(
        "weekday",
        "n AS row_count",
        "mean",
        "median",
        f"{zero_tiny_p_value('p_normal')} AS p_normal",
    )
    write_outputs(spark, out_dir, csv={"weekdays": report})
    return compare_many_samples(samples, weekday_stats, alpha)


@job
def weekday_tukey_pairs(
    spark: SparkSession, data_dir: str, *, measure: str = "earning", alpha: float = 0.05
) -> DataFrame:
    """Run Tukey's HSD on weekday means, with intervals and p-values adjusted for multiple comparisons."""
    pairs = tukey_hsd(_samples_by_weekday(spark, data_dir, measure), alpha)
    return pairs.withColumnsRenamed({"level_a": "day_a", "level_b": "day_b"})


@job
def progress_rating_test(
    spark: SparkSession, data_dir: str, *, high: float = 75, low: float = 25
) -> DataFrame:
    """Compare film ratings from viewers with high and low watch progress using the Mann-Whitney U test."""
    reviews = (
        read_table(spark, data_dir, "movie_reviews")
        .select("review_id", "rating", "progress")
        .distinct()
    )
    progress_bucket = case_when(
        [(f"progress > {literal(high)}", "high"), (f"progress < {literal(low)}", "low")]
    )
    return mann_whitney(
        Samples(
            with_sql_columns(reviews, watched=progress_bucket),
            "rating",
            "watched",
            ("high", "low"),
        )
    ).drop("reject")


@job
def bootstrap_means(
    spark: SparkSession,
    data_dir: str,
    *,
    samples: int = 100,
    sample_size: int = 500,
    seed: int = 10,
) -> DataFrame:
    """Resample house prices with replacement to estimate the variability of the sample mean."""
    return bootstrap(
        read_table(spark, data_dir, "houses"),
        "house_id",
        "sale_price",
        samples,
        sample_size,
        seed,
    )
