"""Frequent itemsets, association rules and rule-based recommendations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.sql_text import with_sql_columns
from tillsight.operators.joins import join_lookup
from tillsight.runtime import checkpoint, compute_task_count
from tillsight.sources.tables import inline_table


def extract_monthly_services(orders: DataFrame) -> DataFrame:
    """Return `user_id`, `month_start` and `service` per order; `service` is a composite service and category key."""
    return orders.filter("category_id IS NOT NULL").selectExpr(
        "user_id",
        "trunc(date(create_date), 'month') AS month_start",
        "concat(string(service_id), '_', string(category_id)) AS service",
    )


def build_monthly_baskets(orders: DataFrame) -> DataFrame:
    """Collect each user's sorted distinct services per month; basket size is bounded by the service catalogue."""
    grouped = extract_monthly_services(orders).groupBy("user_id", "month_start")
    return grouped.agg(F.sort_array(F.collect_set("service")).alias("services"))


def frequent_sets(
    basket_items: DataFrame,
    basket_keys: Sequence[str],
    item_column: str,
    min_support: float = 0.01,
) -> DataFrame:
    """Return the sorted itemsets (`items`) of any size whose support is at least `min_support`.

    `basket_items` has a row per basket and item, and may contain duplicates. Infrequent items are filtered
    out before baskets are collected, which keeps the arrays small even for very large baskets. `baskets` is
    the number of baskets containing an itemset, and `support` is their fraction of all baskets.
    """
    spark = basket_items.sparkSession
    basket_items = checkpoint(basket_items.select(*basket_keys, item_column).distinct())
    num_baskets = basket_items.select(*basket_keys).distinct().count()
    if not num_baskets:
        return inline_table(
            spark,
            [],
            f"items array<{dict(basket_items.dtypes)[item_column]}>, baskets bigint, support double",
        )
    min_count = max(
        1, math.ceil(Fraction(min_support).limit_denominator(10**9) * num_baskets)
    )

    frequent_items = checkpoint(
        basket_items.groupBy(item_column)
        .count()
        .filter(f"count >= {min_count}")
        .select(item_column)
    )
    filtered_items = join_lookup(
        basket_items, frequent_items, [item_column], "left_semi"
    )
    baskets = checkpoint(
        filtered_items.groupBy(*basket_keys)
        .agg(F.collect_list(item_column).alias("items"))
        .select("items")
    )
    # Subtract 0.5 so that floating-point error cannot change the effective minimum count.
    threshold = (min_count - 0.5) / max(baskets.count(), min_count)
    fp_growth = FPGrowth(
        minSupport=threshold,
        numPartitions=compute_task_count(spark, num_baskets, min_rows=5_000),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets
    return checkpoint(
        itemsets.selectExpr(
            "sort_array(items) AS items",
            "freq AS baskets",
            f"freq / {num_baskets} AS support",
        )
    )


def generate_association_rules(itemsets: DataFrame) -> DataFrame:
    """Return every split of each frequent itemset into a non-empty antecedent and consequent, with rule metrics."""
    splits = with_sql_columns(
        itemsets.filter("size(items) > 1"),
        split="explode(sequence(1L, shiftleft(1L, size(items)) - 2))",
    )
    rules = splits.selectExpr(
        "filter(items, (item, i) -> bit_get(split, i) = 1) AS antecedent",
        "filter(items, (item, i) -> bit_get(split, i) = 0) AS consequent",
        "support",
    )
    for side in ("antecedent", "consequent"):
        rules = rules.join(
            itemsets.selectExpr(f"items AS {side}", f"support AS {side}_support"), side
        )
    return with_sql_columns(
        rules, confidence="support / antecedent_support"
    ).selectExpr(
        "antecedent",
        "consequent",
        "antecedent_support",
        "consequent_support",
        "support",
        "confidence",
        "confidence / consequent_support AS lift",
        "support - antecedent_support * consequent_support AS leverage",
        "try_divide(1 - consequent_support, 1 - confidence) AS conviction",
    )


def get_item_recommendations(rules: DataFrame) -> DataFrame:
    """Return the maximum `lift` for each pair of antecedent `item` and `recommended` consequent item."""
    return (
        rules.selectExpr("explode(antecedent) AS item", "consequent", "lift")
        .selectExpr("item", "explode(consequent) AS recommended", "lift")
        .groupBy("item", "recommended")
        .agg(F.max("lift").alias("lift"))
    )


def get_basket_recommendations(
    baskets: DataFrame, basket_key: str, rules: DataFrame
) -> DataFrame:
    """Recommend items for each basket from (`basket_key`, `item`) rows, excluding items it already contains."""
    candidates = join_lookup(
        baskets, checkpoint(get_item_recommendations(rules)), ["item"]
    )
    recommendations = candidates.groupBy(basket_key, "recommended").agg(
        F.max("lift").alias("lift")
    )
    return recommendations.join(
        baskets.withColumnRenamed("item", "recommended"),
        [basket_key, "recommended"],
        "left_anti",
    )
