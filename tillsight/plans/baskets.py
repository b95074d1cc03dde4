"""Market basket analysis jobs for retail invoices and monthly service orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.customers.transactions import (
    get_first_descriptions,
    get_latest_baskets,
    filter_valid_lines,
)
from tillsight.functions.numbers import round_for_comparison
from tillsight.operators.joins import join_lookup
from tillsight.operators.ordering import top_per_group
from tillsight.plans.catalog import job
from tillsight.plans.retail import segment_customers
from tillsight.recommend.rules import (
    generate_association_rules,
    get_basket_recommendations,
    get_item_recommendations,
    frequent_sets,
    build_monthly_baskets,
    extract_monthly_services,
)
from tillsight.runtime import checkpoint, run_concurrently
from tillsight.sources.outputs import write_outputs
from tillsight.sources.tables import read_table

COUNTRY = "France"
MIN_SUPPORT = 0.01


def _read_country_lines(spark: SparkSession, data_dir: str, country: str) -> DataFrame:
    lines_df = filter_valid_lines(
        read_table(spark, data_dir, "invoice_lines"), priced_only=True
    )
    return lines_df.filter(lines_df.country == country)


def _mine_product_rules(lines_df: DataFrame, min_support: float) -> DataFrame:
    return generate_association_rules(
        frequent_sets(lines_df, ["invoice"], "stock_code", min_support)
    )


def _top_by_lift(
    recommendations_df: DataFrame, group_key: str, limit: int | None
) -> DataFrame:
    return top_per_group(
        recommendations_df,
        [group_key],
        [round_for_comparison("lift").desc(), "recommended"],
        limit,
    )


@job
def invoice_baskets(
    spark: SparkSession, data_dir: str, *, item: str = "stock_code"
) -> DataFrame:
    """Return the sorted distinct products of each valid invoice; basket size is bounded by the catalogue size."""
    lines_df = filter_valid_lines(
        read_table(spark, data_dir, "invoice_lines"), priced_only=True
    )
    return lines_df.groupBy("invoice").agg(
        F.sort_array(F.collect_set(item)).alias("items")
    )


@job
def service_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the services that each user ordered in each calendar month."""
    return build_monthly_baskets(read_table(spark, data_dir, "service_orders"))


@job
def retail_association_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    country: str = COUNTRY,
    item: str = "stock_code",
    min_support: float = MIN_SUPPORT,
    min_confidence: float = 0.0,
    min_lift: float = 0.0,
) -> DataFrame:
    """Mine association rules from one country's invoices, with support, confidence, lift, leverage and conviction.

    `item` is `stock_code` or `description`. Also writes the `frequent_sets` table.
    """
    itemsets_df = frequent_sets(
        _read_country_lines(spark, data_dir, country), ["invoice"], item, min_support
    )
    write_outputs(spark, out_dir, tables={"frequent_sets": itemsets_df})
    rules_df = generate_association_rules(itemsets_df)
    return rules_df.filter(
        (rules_df.confidence >= min_confidence) & (rules_df.lift >= min_lift)
    )


@job
def retail_basket_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = COUNTRY,
    min_support: float = MIN_SUPPORT,
    limit: int = 3,
) -> DataFrame:
    """Return the top recommendations for each product, with descriptions, ranked by maximum rule lift."""
    lines_df = _read_country_lines(spark, data_dir, country)
    top_df = checkpoint(
        _top_by_lift(
            get_item_recommendations(_mine_product_rules(lines_df, min_support)),
            "item",
            limit,
        )
    )
    matched_df = join_lookup(
        lines_df,
        top_df.selectExpr("recommended AS stock_code").distinct(),
        ["stock_code"],
        "left_semi",
    )
    descriptions_df = get_first_descriptions(
        matched_df, ["stock_code"]
    ).withColumnRenamed("stock_code", "recommended")
    return top_df.join(descriptions_df, "recommended").selectExpr(
        "item AS stock_code",
        "rank_no",
        "recommended AS recommended_code",
        "description",
        "lift",
    )


@job
def customer_next_products(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = COUNTRY,
    min_support: float = MIN_SUPPORT,
    limit: int = 3,
) -> DataFrame:
    """Recommend products based on each customer's latest basket, and include their segment for targeting."""
    lines_df = _read_country_lines(spark, data_dir, country)
    recommendations_df, segments_df = run_concurrently(
        spark,
        lambda: get_basket_recommendations(
            checkpoint(get_latest_baskets(lines_df)),
            "customer_id",
            _mine_product_rules(lines_df, min_support),
        ),
        lambda: segment_customers(read_table(spark, data_dir, "invoice_lines")),
    )
    return (
        _top_by_lift(recommendations_df, "customer_id", limit)
        .join(segments_df, "customer_id", "left")
        .selectExpr(
            "customer_id", "rank_no", "recommended AS stock_code", "lift", "segment"
        )
    )


@job
def service_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = MIN_SUPPORT,
    limit: int | None = None,
) -> DataFrame:
    """Rank recommendations for each service, based on what users order within the same calendar month."""
    rules_df = generate_association_rules(
        frequent_service_sets(spark, data_dir, min_support=min_support)
    )
    return _top_by_lift(
        get_item_recommendations(rules_df), "item", limit
    ).withColumnRenamed("item", "service")


@job
def frequent_service_sets(
    spark: SparkSession, data_dir: str, *, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return the frequent itemsets of services that users order within the same month, with their support."""
    orders_df = extract_monthly_services(read_table(spark, data_dir, "service_orders"))
    return frequent_sets(orders_df, ["user_id", "month_start"], "service", min_support)
