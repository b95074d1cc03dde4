"""Stateful streaming aggregations for the update output mode.

No watermarks are set because arbitrarily late rows must still be counted, so state is retained indefinitely.
`build_session` configures the RocksDB state store; do the same if you create your own session.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.customers.transactions import filter_valid_lines
from tillsight.functions.numbers import micros_to_amount, to_micros
from tillsight.functions.scores import bayesian_rating
from tillsight.functions.sql_text import with_sql_columns, aliased_columns


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate rows across all micro-batches. Each Arrow batch is deduplicated before the shuffle to avoid hot keys."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def aggregate_customer_metrics(lines_df: DataFrame) -> DataFrame:
    """Compute first and last purchase times, exact distinct invoice count, total units and spend per customer."""
    lines_df = filter_valid_lines(lines_df)
    distinct_invoices_df = deduplicate_stream(lines_df.select("customer_id", "invoice"))
    amounts_df = lines_df.selectExpr(
        "customer_id",
        "invoice_date",
        "quantity",
        f"{to_micros('quantity * price')} AS amount",
    )
    agg_exprs = aliased_columns(
        first_purchase="min(invoice_date)",
        last_purchase="max(invoice_date)",
        frequency="count(invoice)",
        units="sum(quantity)",
        monetary=micros_to_amount("sum(amount)"),
    )
    return (
        amounts_df.unionByName(distinct_invoices_df, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(*agg_exprs)
    )


def aggregate_review_ratings(reviews_df: DataFrame) -> DataFrame:
    """Compute review count, mean and Bayesian ratings, and latest review time per movie, ignoring duplicates."""
    valid_df = reviews_df.filter("rating BETWEEN 1 AND 5").select(
        "review_id", "movie_id", "rating", "reviewed_at"
    )
    agg_exprs = aliased_columns(
        reviews="count(*)",
        mean_rating="avg(rating)",
        bar_score=bayesian_rating(
            [f"count_if(ceil(rating) = {stars})" for stars in range(1, 6)]
        ),
        last_review="max(reviewed_at)",
    )
    return deduplicate_stream(valid_df).groupBy("movie_id").agg(*agg_exprs)


def aggregate_weekly_arm_totals(trials_df: DataFrame) -> DataFrame:
    """Compute weekly traffic, earnings and rates per experiment arm, excluding rows with missing measures."""
    measures = ["impression", "click", "purchase", "earning"]
    valid_df = trials_df.filter("arm IN ('control', 'test')").dropna(subset=measures)
    totals_df = valid_df.groupBy(
        "experiment_id", "arm", *aliased_columns(week_start="trunc(trial_date, 'week')")
    ).agg(
        *aliased_columns(
            row_count="count(*)", **{measure: f"sum({measure})" for measure in measures}
        )
    )
    return with_sql_columns(
        totals_df,
        click_rate="try_divide(click, impression)",
        conversion_rate="try_divide(purchase, click)",
    )
