"""Preprocessing for customer summaries with separate online and offline totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.customers.transactions import resolve_analysis_date
from tillsight.functions.dates import parse_strict_date
from tillsight.functions.sql_text import with_sql_columns
from tillsight.operators.reshape import columns_containing
from tillsight.runtime import checkpoint
from tillsight.sources.schemas import SHOPPER_TOTALS

BEHAVIOUR_COLUMNS = (*SHOPPER_TOTALS, "recency", "tenure")


def with_parsed_dates(shoppers: DataFrame) -> DataFrame:
    """Parse every column with "date" in its name; values that are not valid yyyy-MM-dd dates become null."""
    return shoppers.withColumns(
        {
            column: parse_strict_date(column)
            for column in columns_containing(shoppers, "date")
        }
    )


def with_combined_totals(shoppers: DataFrame) -> DataFrame:
    """Add `orders` and `spend` summed across both channels; a total is null if either channel's value is null."""
    return with_sql_columns(
        shoppers,
        orders="orders_online + orders_offline",
        spend="spend_online + spend_offline",
    )


def compute_behaviour_features(
    shoppers: DataFrame, as_of: str | None = None
) -> DataFrame:
    """Compute `BEHAVIOUR_COLUMNS` for shoppers with non-negative totals and valid, chronological order dates.

    `recency` is the days since the last order and `tenure` is the days from the first order to the last.
    """
    is_valid_sql = " AND ".join(
        [
            *(f"{column} >= 0" for column in SHOPPER_TOTALS),
            "first_order_date <= last_order_date",
        ]
    )
    valid_shoppers = checkpoint(
        with_parsed_dates(shoppers)
        .filter(is_valid_sql)
        .select("master_id", *SHOPPER_TOTALS, "first_order_date", "last_order_date")
    )
    return valid_shoppers.select(
        "master_id",
        *SHOPPER_TOTALS,
        F.datediff(
            resolve_analysis_date(valid_shoppers, "last_order_date", as_of),
            "last_order_date",
        )
        .cast("bigint")
        .alias("recency"),
        F.datediff("last_order_date", "first_order_date")
        .cast("bigint")
        .alias("tenure"),
    )
