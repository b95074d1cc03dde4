"""Jobs on retail invoice lines: cleaning, RFM segmentation and customer lifetime value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.customers.history import (
    compute_monthly_segments,
    compute_segment_transitions,
)
from tillsight.customers.likelihood import build_fit_report
from tillsight.customers.purchase_model import (
    build_calibration_table,
    fit_purchase_model,
)
from tillsight.customers.rfm import (
    RFM_COLUMNS,
    SEGMENT_PATTERNS,
    compute_rfm_from_totals,
    with_segments,
)
from tillsight.customers.spend_model import fit_spend_model
from tillsight.customers.transactions import (
    cap_line_outliers,
    compute_customer_totals,
    get_first_descriptions,
    rejected_lines,
    filter_valid_lines,
)
from tillsight.customers.value import (
    forecast_clv,
    compute_historical_clv,
    build_histories_from_lines,
)
from tillsight.functions.numbers import micros_to_amount, to_micros
from tillsight.functions.sql_text import aliased_columns
from tillsight.operators.joins import join_lookup
from tillsight.operators.ordering import top_per_group
from tillsight.operators.profiling import describe_groups, group_medians
from tillsight.plans.catalog import job
from tillsight.runtime import checkpoint, run_concurrently
from tillsight.sources.outputs import write_outputs
from tillsight.sources.tables import inline_table, read_table

_FORECAST_WEEKS = {
    "purchases_1_week": 1,
    "purchases_1_month": 4,
    "purchases_3_month": 12,
}


def _read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def _checkpoint_customer_totals(lines: DataFrame) -> DataFrame:
    return checkpoint(compute_customer_totals(filter_valid_lines(lines)))


def segment_customers(lines: DataFrame, as_of: str | None = None) -> DataFrame:
    """Compute each customer's RFM metrics, scores and segment from raw invoice lines."""
    return with_segments(
        compute_rfm_from_totals(_checkpoint_customer_totals(lines), as_of),
        "customer_id",
    )


@job
def retail_clean_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return valid invoice lines with quantity and price outliers capped, so entry errors cannot dominate totals.

    Writes the result to `clean_lines`, and invalid lines with their rejection reason to `rejected_lines`.
    """
    lines = _read_invoice_lines(spark, data_dir)
    clean_lines = cap_line_outliers(filter_valid_lines(lines, priced_only=True))
    write_outputs(
        spark,
        out_dir,
        tables={
            "clean_lines": clean_lines,
            "rejected_lines": rejected_lines(lines, priced_only=True),
        },
    )
    return clean_lines


@job
def retail_rfm_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: str | None = None,
) -> DataFrame:
    """Score each customer on recency, frequency and monetary value, and assign one of ten named segments.

    Exports the result as `customers`, and the IDs of new customers as `new_customers`. Recency is measured from
    `as_of`, which defaults to two days after the latest purchase date.
    """
    customers = segment_customers(_read_invoice_lines(spark, data_dir), as_of).drop(
        "rfm_score"
    )
    new_customers = customers.filter("segment = 'new_customers'").select("customer_id")
    write_outputs(
        spark, out_dir, csv={"customers": customers, "new_customers": new_customers}
    )
    return customers


@job
def rfm_segment_migration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    segments: Sequence[tuple[str, str]] = SEGMENT_PATTERNS,
) -> DataFrame:
    """Count month-over-month customer transitions between RFM segments, to track acquisition and churn.

    Each month is scored using only the lines up to month end. `segments` pairs patterns over the recency and
    frequency scores with segment names. Writes each customer's monthly scores and segment to `snapshots`.
    """
    snapshots = checkpoint(
        compute_monthly_segments(
            filter_valid_lines(_read_invoice_lines(spark, data_dir)), segments
        )
    )
    write_outputs(spark, out_dir, tables={"snapshots": snapshots.drop("next_start")})
    return compute_segment_transitions(snapshots)


@job
def retail_cltv_historical(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    profit_rate: float = 0.10,
) -> DataFrame:
    """Compute each customer's historical lifetime value and assign a tier from D to A.

    Exports the result as `customers`, and each measure's count, sum and mean per tier as `segments`.
    """
    customers = compute_historical_clv(
        _checkpoint_customer_totals(_read_invoice_lines(spark, data_dir)), profit_rate
    )
    measures = [
        column
        for column in customers.columns
        if column not in ("customer_id", "segment")
    ]
    write_outputs(
        spark,
        out_dir,
        csv={
            "customers": customers,
            "segments": describe_groups(customers, ["segment"], measures),
        },
    )
    return customers


@job
def retail_lifetime_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str | None = None,
    count_first_purchase: bool = True,
) -> DataFrame:
    """Compute the CLV model inputs per repeat customer: frequency, recency and age in weeks, and mean spend."""
    return build_histories_from_lines(
        _read_invoice_lines(spark, data_dir), as_of, count_first_purchase
    )


@job
def purchase_model_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    penalty: float = 0.001,
) -> DataFrame:
    """Fit a BG/NBD model of purchase frequency and dropout, and return its parameters.

    Writes the convergence status to the `fits` report.
    """
    fit = fit_purchase_model(retail_lifetime_summary(spark, data_dir), penalty)
    write_outputs(spark, out_dir, csv={"fits": build_fit_report(spark, purchases=fit)})
    rows = [(fit.rows, *fit.parameters.values(), fit.objective)] if fit else []
    return inline_table(
        spark,
        rows,
        "customers bigint, r double, alpha double, a double, b double, objective double",
    )


@job
def spend_model_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    penalty: float = 0.01,
) -> DataFrame:
    """Fit a Gamma-Gamma model of spend per order and return its parameters.

    Writes the convergence status to the `fits` report.
    """
    fit = fit_spend_model(retail_lifetime_summary(spark, data_dir), penalty)
    write_outputs(spark, out_dir, csv={"fits": build_fit_report(spark, spend=fit)})
    rows = (
        [(fit.rows, *fit.parameters.values(), fit.objective, fit.parameters["q"] > 1)]
        if fit
        else []
    )
    schema = "customers bigint, p double, q double, v double, objective double, finite_mean boolean"
    return inline_table(spark, rows, schema)


@job
def purchase_calibration(
    spark: SparkSession, data_dir: str, *, top: int = 7
) -> DataFrame:
    """Compare observed and expected customer counts by number of purchases, to validate the purchase model."""
    histories = retail_lifetime_summary(spark, data_dir)
    return build_calibration_table(histories, fit_purchase_model(histories), top)


@job
def retail_cltv_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    months: int = 3,
    monthly_discount: float = 0.01,
    as_of: str | None = None,
    count_first_purchase: bool = True,
) -> DataFrame:
    """Forecast each repeat customer's purchases, discounted value over the next `months` months, and tier.

    Exports the result as `customers`, both model fits as `fits`, and total expected purchases as `total_purchases`.
    """
    histories = build_histories_from_lines(
        _read_invoice_lines(spark, data_dir), as_of, count_first_purchase
    )
    forecast = forecast_clv(histories, months, _FORECAST_WEEKS, monthly_discount)
    customers = forecast.customers.drop("recency", "age")
    reports = {
        "customers": customers,
        "fits": build_fit_report(
            spark, purchases=forecast.purchase_fit, spend=forecast.spend_fit
        ),
        "total_purchases": customers.agg(
            *aliased_columns(**{column: f"sum({column})" for column in _FORECAST_WEEKS})
        ),
    }
    write_outputs(spark, out_dir, csv=reports)
    return customers


@job
def cltv_forecast_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, weeks: int = 12
) -> DataFrame:
    """Compare each repeat customer's predicted and actual purchases and spend, holding out the last `weeks` weeks.

    Reports both model fits as `fits`, and the totals and mean absolute errors as `errors`.
    """
    lines = filter_valid_lines(_read_invoice_lines(spark, data_dir), priced_only=True)
    invoice_date = F.col("invoice_date")
    cutoff_date = lines.selectExpr(
        f"string(date_sub(date(max(invoice_date)), {7 * weeks - 1:d}))"
    ).first()[0]
    cutoff = F.lit(cutoff_date).cast("timestamp_ntz")
    forecast, holdout_totals = run_concurrently(
        spark,
        lambda: forecast_clv(
            build_histories_from_lines(lines.filter(invoice_date < cutoff)),
            1,
            {"predicted_purchases": weeks},
        ),
        lambda: checkpoint(
            compute_customer_totals(lines.filter(invoice_date >= cutoff))
        ),
    )
    comparison = forecast.customers.join(
        holdout_totals, "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "frequency",
        "predicted_purchases",
        "coalesce(invoices, 0) AS actual_purchases",
        "predicted_purchases * expected_value AS predicted_spend",
        "coalesce(unrounded_spend, 0) AS actual_spend",
    )
    stack_args = ", ".join(
        f"'{name}', predicted_{name}, double(actual_{name})"
        for name in ("purchases", "spend")
    )
    metrics = aliased_columns(
        predicted="sum(predicted)",
        actual="sum(actual)",
        mae="avg(abs(predicted - actual))",
    )
    errors = (
        comparison.selectExpr(f"stack(2, {stack_args}) AS (measure, predicted, actual)")
        .groupBy("measure")
        .agg(*metrics)
    )
    fits = build_fit_report(
        spark, purchases=forecast.purchase_fit, spend=forecast.spend_fit
    )
    write_outputs(spark, out_dir, csv={"fits": fits, "errors": errors})
    return comparison


@job
def rfm_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's size and summary statistics for recency, frequency, spend and historical CLV."""
    totals = _checkpoint_customer_totals(_read_invoice_lines(spark, data_dir))
    segments, clv = run_concurrently(
        spark,
        lambda: with_segments(compute_rfm_from_totals(totals), "customer_id"),
        lambda: compute_historical_clv(totals),
    )
    customers = checkpoint(
        segments.join(clv.select("customer_id", "cltv"), "customer_id")
    )
    measures = [*RFM_COLUMNS, "cltv"]
    return (
        describe_groups(customers, ["segment"], measures)
        .join(
            group_medians(customers, ["segment"], measures),
            ["segment", "measure"],
            "left",
        )
        .selectExpr(
            "segment",
            "measure",
            "row_count AS customers",
            "total",
            "mean",
            "minimum",
            "median",
            "maximum",
        )
    )


@job
def segment_top_products(
    spark: SparkSession, data_dir: str, *, limit: int = 5
) -> DataFrame:
    """Return the top products by units sold in each customer segment, for targeting offers."""
    raw_lines = _read_invoice_lines(spark, data_dir)
    lines = join_lookup(
        filter_valid_lines(raw_lines),
        segment_customers(raw_lines).select("customer_id", "segment"),
        ["customer_id"],
    )
    group_keys = ["segment", "stock_code"]
    revenue = micros_to_amount(f"sum({to_micros('quantity * price')})")
    metrics = {
        "units": "sum(quantity)",
        "revenue": revenue,
        "buyers": "count(DISTINCT customer_id)",
    }
    units = lines.groupBy(*group_keys).agg(F.sum("quantity").alias("units"))
    top_products = checkpoint(
        top_per_group(units, ["segment"], [F.desc("units"), "stock_code"], limit).drop(
            "units"
        )
    )
    # Distinct buyer counts and description lookups are expensive, so compute them only for the top products.
    top_product_lines = join_lookup(lines, top_products, group_keys)
    return (
        top_product_lines.groupBy(*group_keys, "rank_no")
        .agg(*aliased_columns(**metrics))
        .join(get_first_descriptions(top_product_lines, group_keys), group_keys)
        .select("segment", "rank_no", "stock_code", "description", *metrics)
    )
