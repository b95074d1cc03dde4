"""Jobs that estimate expected revenue for users of a services app from their demographic persona."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.customers.personas import build_personas
from tillsight.plans.catalog import job
from tillsight.sources.tables import read_table


@job
def persona_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build buyer personas such as TUR_ANDROID_FEMALE_31_40, with expected revenue and a tier from D to A."""
    return build_personas(read_table(spark, data_dir, "service_orders")).table


@job
def persona_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the expected revenue and tier for each user with no paid orders; null if no persona matches."""
    orders = read_table(spark, data_dir, "service_orders")
    return build_personas(orders).for_prospects(orders)
