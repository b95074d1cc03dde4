"""Jobs that profile a table before cleaning: distributions, correlations, missing values and outliers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillsight.features.components import PrincipalComponents, principal_axes
from tillsight.features.patients import filter_labelled_patients
from tillsight.features.subscribers import CHURN_LABEL_SQL
from tillsight.functions.sql_text import with_sql_columns
from tillsight.operators import profiling
from tillsight.operators.correlation import correlation_table, redundancy_report
from tillsight.operators.exploration import explore
from tillsight.operators.missing import (
    gap_correlations,
    gap_patterns,
    missing_totals,
    missingness_vs_target,
)
from tillsight.operators.outliers import outlier_bounds, outlier_counts, outlier_keys
from tillsight.operators.reshape import numeric_columns, text_columns
from tillsight.plans.catalog import job
from tillsight.sources.outputs import write_outputs
from tillsight.sources.schemas import HOUSE_MEASURES, HOUSE_CATEGORIES, PATIENT_MEASURES
from tillsight.sources.tables import inline_table, read_table

CHURN_CROSSTAB_PAIRS = (
    ("paperless_billing", "churn"),
    ("payment_method", "churn"),
    ("senior_citizen", "churn"),
    ("senior_citizen", "tech_support"),
)
HOUSE_ROLES = dict.fromkeys([*HOUSE_MEASURES, "sale_price"], "numeric") | {
    "overall_cond": "categorical"
}


@job
def table_profile(
    spark: SparkSession, data_dir: str, *, table: str = "invoice_lines"
) -> DataFrame:
    """Profile each column's type, null count, exact distinct count and exact quantiles."""
    return profiling.profile(read_table(spark, data_dir, table))


@job
def approx_table_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "invoice_lines",
    measures: Sequence[str] = ("quantity", "price"),
) -> DataFrame:
    """Profile a table in one scan with approximate distinct counts and quantiles, when exact ones are too expensive."""
    quantiles = {"q01": 0.01, "q50": 0.5, "q99": 0.99}
    return profiling.approximate_profile(
        read_table(spark, data_dir, table), measures, quantiles
    )


@job
def column_roles(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "houses",
    exclude: Sequence[str] = ("house_id",),
    min_numeric_values: int = 10,
    max_text_levels: int = 20,
    roles: Mapping[str, str] | None = None,
) -> DataFrame:
    """Classify each column as categorical, numeric or high-cardinality text; `roles` overrides inferred roles."""
    df = read_table(spark, data_dir, table).drop(*exclude)
    return profiling.infer_column_roles(df, min_numeric_values, max_text_levels, roles)


@job
def house_exploration_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = "houses",
    key: str = "house_id",
    target: str = "sale_price",
    roles: Mapping[str, str] = HOUSE_ROLES,
) -> DataFrame:
    """Run exploratory analysis on a raw table: each column's role, nulls, distribution and relationship to price.

    `roles` overrides inferred roles. Writes `shape`, `types`, `head` and `tail` for the table, `levels` for
    categorical columns, and `numbers`, `histograms`, `correlations` and `correlated_columns` for numeric columns.
    """
    summary, reports = explore(read_table(spark, data_dir, table), key, target, roles)
    write_outputs(spark, out_dir, csv=reports)
    return summary.withColumnsRenamed(
        {
            "target_correlation": "price_correlation",
            "lowest_level": "cheapest_level",
            "highest_level": "dearest_level",
            "target_gap": "price_gap",
        }
    )


@job
def category_level_report(
    spark: SparkSession, data_dir: str, *, rare_share: float = 0.01
) -> DataFrame:
    """Report the frequency and churn rate for each level of the categorical subscriber columns."""
    subscribers = read_table(spark, data_dir, "subscribers")
    columns = [
        "senior_citizen",
        *text_columns(subscribers, exclude=["subscriber_id", "total_charges", "churn"]),
    ]
    level_stats = profiling.describe_categorical(
        with_sql_columns(subscribers, churned=CHURN_LABEL_SQL),
        columns,
        "churned",
        rare_share,
    )
    return level_stats.withColumnRenamed("target_mean", "churn_rate")


@job
def house_level_prices(
    spark: SparkSession, data_dir: str, *, rare_share: float = 0.01
) -> DataFrame:
    """Report the frequency and mean sale price for each level of the categorical house columns."""
    level_stats = profiling.describe_categorical(
        read_table(spark, data_dir, "houses"),
        HOUSE_CATEGORIES,
        "sale_price",
        rare_share,
    )
    return level_stats.withColumnRenamed("target_mean", "mean_price")


@job
def churn_crosstabs(
    spark: SparkSession,
    data_dir: str,
    *,
    pairs: Sequence[tuple[str, str]] = CHURN_CROSSTAB_PAIRS,
    max_width: int = 10_000,
) -> DataFrame:
    """Cross-tabulate billing, payment and senior status against churn and tech support, with counts and shares."""
    return profiling.crosstabs(
        read_table(spark, data_dir, "subscribers"), pairs, max_width
    )


@job
def numeric_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "houses",
    exclude: Sequence[str] = ("house_id",),
) -> DataFrame:
    """Compute summary statistics and exact quantiles for each numeric column."""
    df = read_table(spark, data_dir, table)
    return profiling.describe_numeric(df, numeric_columns(df, exclude))


@job
def numeric_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 20
) -> DataFrame:
    """Compute a histogram with equal-width bins for each clinical measure."""
    return profiling.histograms(
        read_table(spark, data_dir, "patients"), PATIENT_MEASURES, bins
    )


@job
def numeric_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each clinical measure by outcome."""
    group_stats = profiling.describe_groups(
        filter_labelled_patients(read_table(spark, data_dir, "patients")),
        ["outcome"],
        PATIENT_MEASURES,
    )
    return group_stats.selectExpr(
        "outcome", "measure AS column_name", "row_count", "mean"
    )


@job
def correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "houses",
    exclude: Sequence[str] = ("house_id",),
) -> DataFrame:
    """Compute the Pearson correlation for each pair of numeric columns, using rows where both are non-null."""
    df = read_table(spark, data_dir, table)
    return correlation_table(df, numeric_columns(df, exclude))


@job
def redundant_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    max_correlation: float = 0.70,
    rare_share: float = 0.01,
) -> DataFrame:
    """Flag redundant house features: those highly correlated with an earlier column, or near-constant."""
    predictors = read_table(spark, data_dir, "houses").drop("house_id", "sale_price")
    return redundancy_report(predictors, max_correlation, rare_share)


@job
def missing_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count missing values per column and compare the mean sale price of null and non-null rows.

    The `totals` report counts the table's missing cells and incomplete rows.
    """
    houses = read_table(spark, data_dir, "houses")
    write_outputs(spark, out_dir, csv={"totals": missing_totals(houses)})
    return missingness_vs_target(houses, "sale_price").withColumnsRenamed(
        {
            "targets_missing": "priced_missing",
            "targets_present": "priced_present",
            "mean_missing": "price_missing",
            "mean_present": "price_present",
        }
    )


@job
def missing_patterns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = "houses",
) -> DataFrame:
    """Report the frequency of each missingness pattern (a set of columns that are null in the same row).

    Also writes `gap_correlations`, the correlations between the null indicators of all partially null columns.
    """
    df = read_table(spark, data_dir, table)
    write_outputs(spark, out_dir, csv={"gap_correlations": gap_correlations(df)})
    return gap_patterns(df)


@job
def outlier_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lower: float = 0.25,
    upper: float = 0.75,
) -> DataFrame:
    """Report outlier bounds and counts for each numeric house column, based on the `lower` and `upper` quantiles.

    The `outliers` table lists the IDs of the outlier houses for each column.
    """
    houses = read_table(spark, data_dir, "houses")
    bounds = outlier_bounds(
        houses, numeric_columns(houses, exclude=["house_id"]), (lower, upper)
    )
    write_outputs(
        spark, out_dir, tables={"outliers": outlier_keys(houses, "house_id", bounds)}
    )
    return outlier_counts(houses, bounds)


@job
def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the explained variance of each principal component of the house measures, to choose how many to keep."""
    complete_cases = read_table(spark, data_dir, "houses").dropna(
        subset=list(HOUSE_MEASURES)
    )
    variances = principal_axes(complete_cases, HOUSE_MEASURES).variances
    variance_ratios = variances / (variances.sum() or 1)
    rows = zip(
        range(1, len(variances) + 1),
        variances,
        variance_ratios,
        np.cumsum(variance_ratios),
    )
    return inline_table(
        spark,
        rows,
        "component int, variance double, share double, cumulative_share double",
    )


@job
def pca_projection(
    spark: SparkSession, data_dir: str, *, components: int = 2
) -> DataFrame:
    """Project each patient onto the leading principal components for plotting, keeping the outcome label."""
    patients = read_table(spark, data_dir, "patients")
    pca = PrincipalComponents(PATIENT_MEASURES, components).fit(patients)
    return pca.transform(patients).select("patient_id", "outcome", *pca.outputs)
