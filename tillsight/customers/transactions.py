"""Invoice line validation and per-customer aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.features.cleaning import CapOutliers
from tillsight.functions.numbers import micros_to_amount, to_micros
from tillsight.functions.sql_text import (
    with_sql_columns,
    case_when,
    literal,
    aliased_columns,
    quoted,
)
from tillsight.operators.ordering import first_per_group

CANCELLATION_MARKER = "C"
CAP_QUANTILES = (0.01, 0.99)
ANALYSIS_DATE_OFFSET_DAYS = 2

_FIELDS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)


def _build_validation_rules(priced_only: bool) -> dict[str, str]:
    """Return the SQL predicates a valid line must satisfy, keyed by rejection reason."""
    rules = {
        "missing_value": " AND ".join(f"{field} IS NOT NULL" for field in _FIELDS),
        "cancelled": f"NOT contains(invoice, {literal(CANCELLATION_MARKER)})",
        "quantity_not_positive": "quantity > 0",
    }
    return rules | {"price_not_positive": "price > 0"} if priced_only else rules


def filter_valid_lines(lines: DataFrame, priced_only: bool = False) -> DataFrame:
    """Keep uncancelled lines with no missing fields, a positive quantity and, if `priced_only`, a positive price."""
    return lines.filter(" AND ".join(_build_validation_rules(priced_only).values()))


def rejected_lines(lines: DataFrame, priced_only: bool = False) -> DataFrame:
    """Return the lines dropped by `filter_valid_lines`, with the first failed rule as `reason`."""
    reason_sql = case_when(
        (f"NOT ({predicate})", name)
        for name, predicate in _build_validation_rules(priced_only).items()
    )
    return with_sql_columns(lines, reason=reason_sql).filter("reason IS NOT NULL")


def cap_line_outliers(lines: DataFrame, upper_only: bool = False) -> DataFrame:
    """Cap outliers in quantity and price, and add their product as `total_price`."""
    cap_model = CapOutliers(["quantity", "price"], CAP_QUANTILES, upper_only).fit(lines)
    return with_sql_columns(cap_model.transform(lines), total_price="quantity * price")


def compute_customer_totals(lines: DataFrame) -> DataFrame:
    """Compute each customer's first and last purchase, distinct `invoices`, `units`, `spend` and `unrounded_spend`.

    Pre-aggregating by invoice avoids a distinct count and reduces skew by spreading a wholesale customer's lines
    across tasks.
    """
    aggregations = {
        "first_purchase": ("min", "invoice_date"),
        "last_purchase": ("max", "invoice_date"),
        "units": ("sum", "quantity"),
        "spend": ("sum", to_micros("quantity * price")),
        "unrounded_spend": ("sum", "quantity * price"),
    }
    invoices = lines.groupBy("customer_id", "invoice").agg(
        *aliased_columns(
            **{
                name: f"{agg_fn}({expr})"
                for name, (agg_fn, expr) in aggregations.items()
            }
        )
    )
    customers = invoices.groupBy("customer_id").agg(
        *aliased_columns(
            invoices="count(*)",
            **{name: f"{agg_fn}({name})" for name, (agg_fn, _) in aggregations.items()},
        )
    )
    return with_sql_columns(customers, spend=micros_to_amount("spend"))


def get_first_descriptions(lines: DataFrame, product_keys: Sequence[str]) -> DataFrame:
    """Return the earliest `description` for each product, breaking ties lexicographically."""
    return first_per_group(lines, product_keys, ["invoice_date", "description"]).select(
        *product_keys, "description"
    )


def get_latest_baskets(lines: DataFrame) -> DataFrame:
    """Return the distinct products, as `item`, on the invoice containing each customer's latest line."""
    basket_keys = ["customer_id", "invoice"]
    basket_items = lines.groupBy(*basket_keys, F.col("stock_code").alias("item")).agg(
        F.max("invoice_date").alias("time")
    )
    latest_invoices = first_per_group(
        basket_items, ["customer_id"], [F.desc("time"), F.desc("invoice")]
    ).select(*basket_keys)
    return basket_items.join(latest_invoices, basket_keys).select("customer_id", "item")


def resolve_analysis_date(
    df: DataFrame, date_column: str, as_of: str | None = None
) -> Column:
    """Return the ISO date `as_of` as a column, defaulting to two days after the latest purchase in `df`."""
    if as_of is None:
        as_of = df.selectExpr(
            f"string(date_add(date(max({quoted(date_column)})), {ANALYSIS_DATE_OFFSET_DAYS}))"
        ).first()[0]
    return F.lit(as_of).cast("date")
