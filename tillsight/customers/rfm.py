"""Recency, frequency and monetary (RFM) scoring, segmentation and campaign audiences."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import TypedDict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.customers.shoppers import with_combined_totals, with_parsed_dates
from tillsight.customers.transactions import resolve_analysis_date
from tillsight.features.cleaning import recode_patterns
from tillsight.functions.dates import elapsed_days
from tillsight.functions.sql_text import (
    with_sql_columns,
    literal_list,
    literal,
    aliased_columns,
)
from tillsight.functions.text import contains_any
from tillsight.operators.ordering import row_numbers
from tillsight.operators.quantiles import QUINTILES, bin_by_edges, exact_quantiles
from tillsight.runtime import checkpoint, run_concurrently

RFM_COLUMNS = ("recency", "frequency", "monetary")

# Recency and frequency score patterns for each segment. Marketing exports depend on the exact segment names.
SEGMENT_PATTERNS = (
    ("[12][12]", "hibernating"),
    ("[12][34]", "at_Risk"),
    ("[12]5", "cant_loose"),
    ("3[12]", "about_to_sleep"),
    ("33", "need_attention"),
    ("[34][45]", "loyal_customers"),
    ("41", "promising"),
    ("51", "new_customers"),
    ("[45][23]", "potential_loyalists"),
    ("5[45]", "champions"),
)


class Audience(TypedDict):
    """A rule matching customers in any of the `segments` whose interests column contains any of the `interests`."""

    segments: Sequence[str]
    interests: Sequence[str]


def compute_rfm_from_totals(totals: DataFrame, as_of: str | None = None) -> DataFrame:
    """Compute RFM metrics from `compute_customer_totals` output, for customers with positive spend."""
    recency = elapsed_days(
        F.col("last_purchase"), resolve_analysis_date(totals, "last_purchase", as_of)
    )
    return totals.filter("spend > 0").select(
        "customer_id",
        recency.alias("recency"),
        *aliased_columns(frequency="invoices", monetary="spend"),
    )


def compute_rfm_from_summary(
    shoppers: DataFrame, as_of: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute RFM metrics for shoppers with a valid last order date and no nulls in the four channel totals."""
    valid_shoppers = checkpoint(
        with_combined_totals(with_parsed_dates(shoppers))
        .select("master_id", "last_order_date", "orders", "spend", *keep)
        .dropna(subset=["last_order_date", "orders", "spend"])
    )
    recency = F.datediff(
        resolve_analysis_date(valid_shoppers, "last_order_date", as_of),
        "last_order_date",
    ).cast("bigint")
    return valid_shoppers.select(
        "master_id",
        recency.alias("recency"),
        *aliased_columns(frequency="orders", monetary="round(spend, 2)"),
        *keep,
    )


def with_segments(rfm: DataFrame, key: str) -> DataFrame:
    """Add the quintile scores `r_score`, `f_score` and `m_score` (5 is best), `rfm_score` and `segment`.

    Most customers share a few low frequency values, so frequency is scored by rank, with `key` breaking ties.
    """
    edges, (ranked, customer_count) = run_concurrently(
        rfm.sparkSession,
        lambda: exact_quantiles(rfm, ["recency", "monetary"], QUINTILES),
        lambda: row_numbers(rfm, ["frequency", key], "_rank"),
    )
    rank_edges = [1 + i * (customer_count - 1) // 5 for i in range(1, 5)]
    scored = with_sql_columns(
        ranked,
        r_score=bin_by_edges("recency", edges["recency"], range(5, 0, -1)),
        f_score=bin_by_edges("_rank", rank_edges, range(1, 6)),
        m_score=bin_by_edges("monetary", edges["monetary"], range(1, 6)),
    )
    rfm_score_sql = "concat(string(r_score), string(f_score), string(m_score))"
    return with_segment_names(
        with_sql_columns(scored, rfm_score=rfm_score_sql).drop("_rank")
    )


def with_segment_names(
    scored: DataFrame, segment_patterns: Sequence[tuple[str, str]] = SEGMENT_PATTERNS
) -> DataFrame:
    """Add `segment` using the first pattern that matches the concatenated `r_score` and `f_score`."""
    rf_codes = with_sql_columns(
        scored, segment="concat(string(r_score), string(f_score))"
    )
    return recode_patterns(["segment"], segment_patterns).transform(rf_codes)


def get_audience_members(
    segmented: DataFrame, audiences: Mapping[str, Audience]
) -> DataFrame:
    """Return one row per customer and matching `audience`."""
    memberships_sql = ", ".join(
        f"""IF(segment IN ({literal_list(rule["segments"])}) AND {contains_any("interests", rule["interests"])},
            {literal(name)}, NULL)"""
        for name, rule in audiences.items()
    )
    return with_sql_columns(
        segmented, audience=f"explode(array_compact(array({memberships_sql})))"
    )
