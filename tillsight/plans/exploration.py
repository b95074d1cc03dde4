"""Exploratory data analysis jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.customers.transactions import get_first_descriptions, filter_valid_lines
from tillsight.functions.sql_text import aliased_columns
from tillsight.operators.profiling import level_counts
from tillsight.plans.catalog import job
from tillsight.sources.schemas import SUBSCRIBER_ADD_ONS
from tillsight.sources.tables import read_table


@job
def retail_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid invoice lines into one row: count, date range, units, and mean and stddev of line value."""
    aggregations = aliased_columns(
        line_count="count(*)",
        first_purchase="min(invoice_date)",
        last_purchase="max(invoice_date)",
        units="sum(quantity)",
        mean_value="avg(quantity * price)",
        std_value="stddev_samp(quantity * price)",
    )
    return filter_valid_lines(read_table(spark, data_dir, "invoice_lines")).agg(
        *aggregations
    )


@job
def country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of invoices, customers and products per country from raw invoice lines."""
    columns_by_alias = {
        "invoices": "invoice",
        "customers": "customer_id",
        "products": "stock_code",
    }
    lines = read_table(spark, data_dir, "invoice_lines").filter("country IS NOT NULL")
    return lines.groupBy("country").agg(
        *(
            F.count_distinct(column).alias(name)
            for name, column in columns_by_alias.items()
        )
    )


@job
def best_selling_products(
    spark: SparkSession, data_dir: str, *, limit: int = 20, skip: int = 0
) -> DataFrame:
    """Return the top product descriptions by units sold; `skip` is the pagination offset."""
    lines = filter_valid_lines(read_table(spark, data_dir, "invoice_lines"))
    units_by_product = lines.groupBy("description").agg(
        F.sum("quantity").alias("units")
    )
    return (
        units_by_product.orderBy(F.desc("units"), "description")
        .offset(skip)
        .limit(limit)
    )


@job
def product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest description for each stock code, as a product name lookup for recommendations."""
    lines_with_description = read_table(spark, data_dir, "invoice_lines").filter(
        "description IS NOT NULL"
    )
    return get_first_descriptions(lines_with_description, ["stock_code"])


@job
def service_value_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("country", "device", "sex", "age"),
) -> DataFrame:
    """Count service orders for each distinct value of the given buyer attributes."""
    return level_counts(read_table(spark, data_dir, "service_orders"), columns)


@job
def service_sales(
    spark: SparkSession, data_dir: str, *, by: Sequence[str] = ("country", "device")
) -> DataFrame:
    """Aggregate paid order count, revenue and mean price by buyer attributes, highest mean price first."""
    paid_orders = read_table(spark, data_dir, "service_orders").dropna(
        subset=["price", *by]
    )
    sales = paid_orders.groupBy(*by).agg(
        *aliased_columns(
            orders="count(*)", revenue="sum(price)", mean_price="avg(price)"
        )
    )
    return sales.orderBy(F.desc("mean_price"), *by)


@job
def add_on_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adoption rate of each add-on for churned and retained subscribers."""
    adoption_rates = aliased_columns(
        **{
            add_on: f"count_if({add_on} = 'Yes') / count(*)"
            for add_on in SUBSCRIBER_ADD_ONS
        }
    )
    subscribers = read_table(spark, data_dir, "subscribers").filter("churn IS NOT NULL")
    return subscribers.groupBy("churn").agg(
        F.count("*").alias("subscribers"), *adoption_rates
    )


@job
def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating for every film, including unrated films."""
    aggregations = aliased_columns(ratings="count(rating)", mean_rating="avg(rating)")
    rating_stats = (
        read_table(spark, data_dir, "movie_ratings")
        .groupBy("movie_id")
        .agg(*aggregations)
    )
    movies = read_table(spark, data_dir, "movies").select("movie_id", "title")
    return movies.join(rating_stats, "movie_id", "left").fillna({"ratings": 0})
