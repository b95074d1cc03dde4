"""Customer analytics jobs on the customer summary table of an omnichannel (online and in-store) retailer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.customers.likelihood import build_fit_report
from tillsight.customers.rfm import (
    RFM_COLUMNS,
    Audience,
    get_audience_members,
    compute_rfm_from_summary,
    with_segments,
)
from tillsight.customers.shoppers import with_combined_totals
from tillsight.customers.value import forecast_clv, build_histories_from_summary
from tillsight.functions.sql_text import aliased_columns
from tillsight.operators.profiling import describe_groups
from tillsight.operators.reshape import numeric_columns
from tillsight.plans.catalog import job
from tillsight.sources.outputs import write_outputs
from tillsight.sources.tables import read_table

CAMPAIGNS = {
    "new_brand": Audience(
        segments=("champions", "loyal_customers"), interests=("KADIN",)
    ),
    "discount": Audience(
        segments=("cant_loose", "hibernating", "new_customers"),
        interests=("ERKEK", "COCUK"),
    ),
}

_FORECAST_WEEKS = {"purchases_3_month": 12, "purchases_6_month": 24}


@job
def channel_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, leaders: int = 10
) -> DataFrame:
    """Aggregate customer count and combined online and offline orders and spend by order channel.

    Also writes the top shoppers to the `top_spend` and `top_orders` reports.
    """
    shoppers = with_combined_totals(read_table(spark, data_dir, "shoppers"))
    shopper_totals = shoppers.select("master_id", "orders", "spend")
    reports = {
        f"top_{metric}": shopper_totals.orderBy(F.desc(metric), "master_id").limit(
            leaders
        )
        for metric in ("spend", "orders")
    }
    write_outputs(spark, out_dir, csv=reports)
    aggregations = aliased_columns(
        customers="count(*)",
        total_orders="coalesce(sum(orders), 0)",
        total_spend="coalesce(sum(spend), 0)",
    )
    return (
        shoppers.filter("order_channel IS NOT NULL")
        .groupBy("order_channel")
        .agg(*aggregations)
    )


@job
def omnichannel_rfm_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: str | None = None,
) -> DataFrame:
    """Compute each shopper's recency, frequency and monetary (RFM) scores and segment across both channels.

    Writes a `segments` report with the count and mean of each RFM metric per segment.
    """
    shoppers = with_segments(
        compute_rfm_from_summary(read_table(spark, data_dir, "shoppers"), as_of),
        "master_id",
    )
    write_outputs(
        spark,
        out_dir,
        csv={"segments": describe_groups(shoppers, ["segment"], RFM_COLUMNS)},
    )
    return shoppers


@job
def omnichannel_campaign_audiences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    audiences: Mapping[str, Audience] = CAMPAIGNS,
) -> DataFrame:
    """Select the target audience for each campaign by RFM segment and interest.

    Exports each audience's shopper IDs as a CSV named after the audience.
    """
    rfm_metrics = compute_rfm_from_summary(
        read_table(spark, data_dir, "shoppers"), keep=["interests"]
    )
    members = get_audience_members(with_segments(rfm_metrics, "master_id"), audiences)
    exports = {
        name: members.filter(members.audience == name).select("master_id")
        for name in audiences
    }
    write_outputs(spark, out_dir, csv=exports)
    return members.select("audience", "master_id", "segment")


@job
def omnichannel_cltv_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    months: int = 6,
    monthly_discount: float = 0.01,
    as_of: str | None = None,
) -> DataFrame:
    """Forecast each repeat shopper's expected purchases, discounted CLV over the next `months`, and tier.

    Writes a `fits` report for the purchase and spend models and a `segments` report with statistics per tier.
    """
    histories = build_histories_from_summary(
        read_table(spark, data_dir, "shoppers"), as_of
    )
    forecast = forecast_clv(histories, months, _FORECAST_WEEKS, monthly_discount)
    reports = {
        "fits": build_fit_report(
            spark, purchases=forecast.purchase_fit, spend=forecast.spend_fit
        ),
        "segments": describe_groups(
            forecast.customers, ["segment"], numeric_columns(forecast.customers)
        ),
    }
    write_outputs(spark, out_dir, csv=reports)
    return forecast.customers
