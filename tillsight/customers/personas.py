"""Rule-based buyer personas by country, device, sex and age band, with expected revenue per persona."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numbers import round_for_comparison
from tillsight.functions.sql_text import bands, with_sql_columns
from tillsight.operators.joins import join_lookup
from tillsight.operators.ordering import first_per_group
from tillsight.operators.quantiles import with_tiers
from tillsight.runtime import checkpoint

# Age bands are right-closed; the last label uses the maximum buyer age.
AGE_EDGES = (0, 18, 23, 30, 40, math.inf)
AGE_LABELS = ("0_18", "19_23", "24_30", "31_40", "41_{oldest}")

_DEMOGRAPHIC_COLUMNS = ("country", "device", "sex", "age")


@dataclass(frozen=True)
class Personas:
    """A lookup `table` of price and tier per persona, and the SQL expression (`spelling`) for an order's persona key."""

    table: DataFrame
    spelling: str

    def for_prospects(self, orders: DataFrame) -> DataFrame:
        """Return the expected price and tier for each user who never paid, using the persona of their latest order."""
        unpaid_orders = with_sql_columns(
            orders.filter("price IS NULL"), persona=self.spelling
        )
        latest_orders = first_per_group(
            unpaid_orders,
            ["user_id"],
            [F.desc("create_date"), F.asc_nulls_last("persona")],
        )
        paying_users = orders.filter("price IS NOT NULL").select("user_id").distinct()
        prospects = latest_orders.select("user_id", "persona").join(
            paying_users, "user_id", "left_anti"
        )
        return join_lookup(prospects, self.table, ["persona"], "left").selectExpr(
            "user_id", "persona", "price AS expected_price", "segment"
        )


def build_personas(orders: DataFrame) -> Personas:
    """Build personas priced at the unweighted mean of their per-age mean prices, so no single age dominates a band."""
    paid_orders = orders.dropna(subset=["price", *_DEMOGRAPHIC_COLUMNS]).filter(
        "age > 0"
    )
    demographic_prices = checkpoint(
        paid_orders.groupBy(*_DEMOGRAPHIC_COLUMNS).agg(F.avg("price").alias("price"))
    )
    max_age = demographic_prices.agg(F.max("age")).first()[0]
    age_band_sql = bands(
        "age", AGE_EDGES, [label.format(oldest=max_age or "") for label in AGE_LABELS]
    )
    persona_sql = f"concat(upper(country), '_', upper(device), '_', upper(sex), '_', {age_band_sql})"
    persona_prices = demographic_prices.groupBy(
        F.expr(persona_sql).alias("persona")
    ).agg(F.avg("price").alias("price"))
    rounded_prices = checkpoint(
        persona_prices.withColumn("_price", round_for_comparison("price"))
    )
    return Personas(with_tiers(rounded_prices, "_price").drop("_price"), persona_sql)
