"""Customer lifetime value (CLV), computed from history or forecast with the purchase and spend models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.customers.likelihood import FitResult
from tillsight.customers.purchase_model import expected_purchases, fit_purchase_model
from tillsight.customers.shoppers import with_combined_totals, with_parsed_dates
from tillsight.customers.spend_model import expected_order_value, fit_spend_model
from tillsight.customers.transactions import (
    CAP_QUANTILES,
    resolve_analysis_date,
    cap_line_outliers,
    compute_customer_totals,
    filter_valid_lines,
)
from tillsight.features.cleaning import CapOutliers
from tillsight.functions.dates import elapsed_days
from tillsight.functions.sql_text import with_sql_columns, literal, weighted_sum
from tillsight.operators.quantiles import with_tiers
from tillsight.runtime import checkpoint, run_concurrently
from tillsight.sources.schemas import SHOPPER_TOTALS

WEEKS_PER_MONTH = 4.345


def compute_historical_clv(totals: DataFrame, profit_rate: float = 0.10) -> DataFrame:
    """Compute CLV from `compute_customer_totals` output as order value x purchase frequency / churn rate x profit.

    The churn rate is the share of one-time buyers; if there are none, CLV and tier are null.
    """
    customer_count, churn_rate = totals.selectExpr(
        "count(*)", "avg(double(invoices = 1))"
    ).first()
    # Order value x purchase frequency simplifies to spend / customer count, so rounding cannot split ties in spend.
    metrics = totals.selectExpr(
        "customer_id",
        "invoices AS total_transaction",
        "units AS total_unit",
        "spend AS total_price",
        "spend / invoices AS avg_order_value",
        f"try_divide(invoices, {customer_count}) AS purchase_frequency",
        f"{literal(profit_rate)} * spend AS profit_margin",
        f"try_divide(spend, {customer_count}) AS customer_value",
    )
    return with_tiers(
        with_sql_columns(
            metrics,
            cltv=f"try_divide(customer_value, {literal(churn_rate)}) * profit_margin",
        ),
        "cltv",
    )


def build_histories_from_lines(
    lines: DataFrame, as_of: str | None = None, count_first_purchase: bool = True
) -> DataFrame:
    """Build purchase histories from raw invoice lines: `frequency`, `recency` (weeks), `age` (weeks) and `monetary`.

    By default, frequency counts all invoices and one-time buyers are excluded. Set `count_first_purchase=False`
    for the standard BG/NBD definition, which counts only repeat purchases and keeps all customers.
    """
    totals = checkpoint(
        compute_customer_totals(
            cap_line_outliers(
                filter_valid_lines(lines, priced_only=True), upper_only=True
            )
        )
    )
    first_purchase = F.col("first_purchase")
    histories = totals.select(
        "customer_id",
        F.expr("invoices" if count_first_purchase else "invoices - 1").alias(
            "frequency"
        ),
        (elapsed_days(first_purchase, F.col("last_purchase")) / 7).alias("recency"),
        (
            elapsed_days(
                first_purchase, resolve_analysis_date(totals, "last_purchase", as_of)
            )
            / 7
        ).alias("age"),
        F.expr("unrounded_spend / invoices AS monetary"),
    )
    return histories.filter("frequency > 1") if count_first_purchase else histories


def build_histories_from_summary(
    shoppers: DataFrame, as_of: str | None = None
) -> DataFrame:
    """Build purchase histories for repeat buyers from a customer summary, after capping outliers in its totals."""
    capped = (
        CapOutliers(SHOPPER_TOTALS, CAP_QUANTILES, whole_numbers=True)
        .fit(shoppers)
        .transform(shoppers)
    )
    repeat_buyers = checkpoint(
        with_combined_totals(with_parsed_dates(capped))
        .filter("orders > 1 AND spend > 0 AND first_order_date <= last_order_date")
        .select("master_id", "orders", "spend", "first_order_date", "last_order_date")
    )
    return repeat_buyers.select(
        "master_id",
        F.col("orders").alias("frequency"),
        F.expr("spend / orders AS monetary"),
        F.expr("datediff(last_order_date, first_order_date) / 7 AS recency"),
        (
            F.datediff(
                resolve_analysis_date(repeat_buyers, "last_order_date", as_of),
                "first_order_date",
            )
            / 7
        ).alias("age"),
    )


@dataclass(frozen=True)
class ClvForecast:
    """Per-customer CLV predictions and the model fits; the fits are None if there are no customers."""

    customers: DataFrame
    purchase_fit: FitResult | None
    spend_fit: FitResult | None


def forecast_clv(
    histories: DataFrame,
    months: int,
    horizons: Mapping[str, float],
    monthly_discount: float = 0.01,
) -> ClvForecast:
    """Fit both models and add `expected_value` per order, the discounted `clv` over `months`, and its tier.

    `horizons` maps the names of additional expected-purchase columns to their forecast horizons in weeks.
    """
    purchase_fit, spend_fit = run_concurrently(
        histories.sparkSession,
        lambda: fit_purchase_model(histories),
        lambda: fit_spend_model(histories),
    )
    if purchase_fit is None or spend_fit is None:
        null_columns = dict.fromkeys(
            [*horizons, "expected_value", "clv"], "double(NULL)"
        )
        return ClvForecast(
            with_sql_columns(histories, **null_columns, segment="string(NULL)"),
            purchase_fit,
            spend_fit,
        )

    month_end_weeks = [WEEKS_PER_MONTH * month for month in range(months + 1)]
    purchases = expected_purchases(purchase_fit, [*month_end_weeks, *horizons.values()])
    discounted_purchases_sql = weighted_sum(
        [
            f"(_purchases[{month}] - _purchases[{month - 1}])"
            for month in range(1, months + 1)
        ],
        [(1 + monthly_discount) ** -month for month in range(1, months + 1)],
    )
    predictions = with_sql_columns(
        histories.withColumn("_purchases", purchases),
        **{
            name: f"_purchases[{i}]"
            for i, name in enumerate(horizons, start=len(month_end_weeks))
        },
        expected_value=expected_order_value(spend_fit),
        clv=f"{expected_order_value(spend_fit)} * {discounted_purchases_sql}",
    )
    return ClvForecast(
        with_tiers(checkpoint(predictions.drop("_purchases")), "clv"),
        purchase_fit,
        spend_fit,
    )
