"""Month-end snapshots of customer segments and the transitions between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.customers.rfm import SEGMENT_PATTERNS, with_segment_names
from tillsight.customers.transactions import ANALYSIS_DATE_OFFSET_DAYS
from tillsight.functions.dates import elapsed_days
from tillsight.functions.numbers import micros_to_amount, to_micros
from tillsight.functions.sql_text import with_sql_columns, aliased_columns
from tillsight.operators.ordering import running_totals
from tillsight.operators.quantiles import QUINTILES, grouped_quantiles
from tillsight.runtime import checkpoint, run_concurrently
from tillsight.sources.tables import inline_table

_MONTH = "trunc(date(invoice_date), 'month')"


def compute_monthly_rfm(lines: DataFrame) -> DataFrame:
    """Compute RFM metrics at the end of each month with valid lines, for customers with positive cumulative spend.

    Lines are aggregated once per customer and month, and running totals then produce every snapshot. Each row
    has its `month_start` and, as `next_start`, that of the next snapshot.
    """
    spend_sql = to_micros("quantity * price")
    invoices = lines.groupBy(
        "customer_id", "invoice", *aliased_columns(month_start=_MONTH)
    ).agg(
        *aliased_columns(last_purchase="max(invoice_date)", spend=f"sum({spend_sql})")
    )
    is_new_sql = (
        "month_start = min(month_start) OVER (PARTITION BY customer_id, invoice)"
    )
    monthly_activity = checkpoint(
        with_sql_columns(invoices, is_new=is_new_sql)
        .groupBy("customer_id", "month_start")
        .agg(
            *aliased_columns(
                last_purchase="max(last_purchase)",
                invoices="count_if(is_new)",
                spend="sum(spend)",
            )
        )
    )

    # Safe to collect to the driver: there is only one row per month.
    as_of_sql = f"date_add(date(max(last_purchase)), {ANALYSIS_DATE_OFFSET_DAYS})"
    snapshot_dates = sorted(
        monthly_activity.groupBy("month_start")
        .agg(*aliased_columns(as_of=as_of_sql))
        .collect()
    )
    next_starts = [*(row.month_start for row in snapshot_dates[1:]), None]
    month_rows = [
        (month_no, *row, next_start)
        for month_no, (row, next_start) in enumerate(zip(snapshot_dates, next_starts))
    ]
    schema = "month_no int, month_start date, as_of date, next_start date"
    months = F.broadcast(inline_table(lines.sparkSession, month_rows, schema))

    window_sql = "OVER (PARTITION BY customer_id ORDER BY month_no)"
    cumulative_totals = monthly_activity.join(months, "month_start").selectExpr(
        "customer_id",
        "last_purchase",
        f"sum(invoices) {window_sql} AS frequency",
        f"{micros_to_amount(f'sum(spend) {window_sql}')} AS monetary",
        f"sequence(month_no, lead(month_no, 1, {len(snapshot_dates)}) {window_sql} - 1) AS lasting",
    )
    snapshots = with_sql_columns(
        cumulative_totals.filter("monetary > 0"), month_no="explode(lasting)"
    ).join(months, "month_no")
    recency = elapsed_days(F.col("last_purchase"), F.col("as_of")).alias("recency")
    return snapshots.select(
        "month_start", "next_start", "customer_id", recency, "frequency", "monetary"
    )


def compute_monthly_segments(
    lines: DataFrame, segment_patterns: Sequence[tuple[str, str]] = SEGMENT_PATTERNS
) -> DataFrame:
    """Score and segment the output of `compute_monthly_rfm` within each month, using the same rules as `with_segments`."""
    rfm = checkpoint(compute_monthly_rfm(lines))
    month_key = ["month_start"]

    def compute_quintile_edges(column: str) -> DataFrame:
        probabilities = {
            f"{column}_{i}": probability
            for i, probability in enumerate(QUINTILES, start=1)
        }
        return F.broadcast(
            checkpoint(grouped_quantiles(rfm, month_key, column, probabilities))
        )

    def quantile_bucket_sql(column: str, edge_template: str) -> str:
        return " + ".join(
            f"int({edge_template.format(i)} < {column})" for i in range(1, 5)
        )

    recency_edges, monetary_edges, ranked = run_concurrently(
        lines.sparkSession,
        lambda: compute_quintile_edges("recency"),
        lambda: compute_quintile_edges("monetary"),
        lambda: running_totals(
            with_sql_columns(rfm, n="1L"),
            month_key,
            ["frequency", "customer_id"],
            ["n"],
        ),
    )
    scores = aliased_columns(
        r_score=f"5 - ({quantile_bucket_sql('recency', 'recency_{}')})",
        f_score=f"1 + {quantile_bucket_sql('n_running', '1 + {} * (n_total - 1) DIV 5')}",
        m_score=f"1 + {quantile_bucket_sql('monetary', 'monetary_{}')}",
    )
    scored = (
        ranked.join(recency_edges, month_key)
        .join(monetary_edges, month_key)
        .select(*rfm.columns, *scores)
    )
    return with_segment_names(scored, segment_patterns)


def compute_segment_transitions(snapshots: DataFrame) -> DataFrame:
    """Compute the monthly count and share of customers per segment transition from `compute_monthly_segments` output.

    A customer missing from either month is assigned the segment `none` for that month.
    """
    current_segments = snapshots.selectExpr(
        "month_start", "customer_id", "NULL AS before", "segment AS after"
    )
    previous_segments = snapshots.filter("next_start IS NOT NULL").selectExpr(
        "next_start", "customer_id", "segment", "NULL"
    )
    segment_aggs = aliased_columns(
        from_segment="coalesce(max(before), 'none')",
        to_segment="coalesce(max(after), 'none')",
    )
    transitions = (
        current_segments.union(previous_segments)
        .groupBy("month_start", "customer_id")
        .agg(*segment_aggs)
    )
    transition_counts = transitions.groupBy(
        "month_start", "from_segment", "to_segment"
    ).agg(*aliased_columns(customers="count(*)"))
    return with_sql_columns(
        transition_counts,
        share="customers / sum(customers) OVER (PARTITION BY month_start, from_segment)",
    )
