"""DuckDB reference queries for the omnichannel jobs."""

from tillsight.plans.retail_sql import rfm_segments_sql

CHANNEL_TOTALS = """
SELECT order_channel, count(*) AS customers, coalesce(sum(orders_online + orders_offline), 0) AS total_orders,
    coalesce(sum(spend_online + spend_offline), 0) AS total_spend
FROM shoppers WHERE order_channel IS NOT NULL GROUP BY order_channel"""

_RFM_MEASURES = r"""
SELECT master_id, max(last_day) OVER () - last_day + 2 AS recency, frequency, monetary
FROM (
    SELECT master_id, try_cast(last_order_date AS DATE) AS last_day, orders_online + orders_offline AS frequency,
        round(spend_online + spend_offline, 2) AS monetary
    FROM shoppers WHERE regexp_full_match(last_order_date, '\d{4}-\d\d-\d\d'))
WHERE last_day IS NOT NULL AND frequency IS NOT NULL AND monetary IS NOT NULL"""

OMNICHANNEL_RFM_SEGMENTS = f"""
SELECT * EXCLUDE (segment), concat(r_score, f_score, m_score) AS rfm_score, segment
FROM ({rfm_segments_sql(_RFM_MEASURES, "master_id")})"""

OMNICHANNEL_CAMPAIGN_AUDIENCES = f"""
WITH known AS (SELECT * FROM ({OMNICHANNEL_RFM_SEGMENTS}) JOIN shoppers USING (master_id))
SELECT 'new_brand' AS audience, master_id, segment FROM known
WHERE segment IN ('champions', 'loyal_customers') AND interests LIKE '%KADIN%'
UNION ALL
SELECT 'discount', master_id, segment FROM known
WHERE segment IN ('cant_loose', 'hibernating', 'new_customers') AND regexp_matches(interests, 'ERKEK|COCUK')"""
