"""DuckDB reference queries for the retail jobs."""

VALID_LINES = """
SELECT * FROM invoice_lines
WHERE description IS NOT NULL AND price IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL
    AND quantity > 0 AND invoice NOT LIKE '%C%'"""
PRICED_LINES = f"{VALID_LINES} AND price > 0"


def quantile_bucket_sql(column: str, num_buckets: int, window: str = "") -> str:
    """Build SQL for the zero-based quantile bucket of `column`; boundary values fall in the lower bucket."""
    edges = (
        f"quantile_cont({column}::DOUBLE, {i / num_buckets}) OVER ({window})"
        for i in range(1, num_buckets)
    )
    return f"({' + '.join(f'({edge} < {column} - 1e-13 * abs({column}))::INT' for edge in edges)})"


def quartile_tier_sql(column: str) -> str:
    """Build SQL that maps the quartile of `column` to a tier from D (lowest) to A (highest)."""
    return f"['D', 'C', 'B', 'A'][1 + {quantile_bucket_sql(column, 4)}]"


def cap_outliers_sql(
    column: str, lower: float, upper: float, quantile_filter: str = "TRUE"
) -> str:
    """Build SQL that clips `column` at 1.5 interquantile ranges beyond the `lower` and `upper` quantiles."""
    low, high = (
        f"quantile_cont({column}::DOUBLE, {level}) FILTER ({quantile_filter}) OVER ()"
        for level in (lower, upper)
    )
    lower_bound = f"{low} - 1.5 * ({high} - {low})"
    upper_bound = f"{high} + 1.5 * ({high} - {low})"
    return f"CASE WHEN {column} IS NOT NULL THEN least(greatest({column}::DOUBLE, {lower_bound}), {upper_bound}) END"


def rfm_segments_sql(rfm_query: str, key: str, window: str = "") -> str:
    """Build a query that adds the three RFM scores and the segment to `rfm_query`."""
    return f"""
    SELECT *, CASE
        WHEN concat(r_score, f_score) ~ '[12][12]' THEN 'hibernating'
        WHEN concat(r_score, f_score) ~ '[12][34]' THEN 'at_Risk'
        WHEN concat(r_score, f_score) ~ '[12]5' THEN 'cant_loose'
        WHEN concat(r_score, f_score) ~ '3[12]' THEN 'about_to_sleep'
        WHEN concat(r_score, f_score) ~ '33' THEN 'need_attention'
        WHEN concat(r_score, f_score) ~ '[34][45]' THEN 'loyal_customers'
        WHEN concat(r_score, f_score) ~ '41' THEN 'promising'
        WHEN concat(r_score, f_score) ~ '51' THEN 'new_customers'
        WHEN concat(r_score, f_score) ~ '[45][23]' THEN 'potential_loyalists'
        WHEN concat(r_score, f_score) ~ '5[45]' THEN 'champions' END AS segment
    FROM (
        SELECT * EXCLUDE (place), 5 - {quantile_bucket_sql("recency", 5, window)} AS r_score,
            1 + {quantile_bucket_sql("place", 5, window)} AS f_score, 1 + {quantile_bucket_sql("monetary", 5, window)} AS m_score
        FROM (SELECT *, row_number() OVER ({window} ORDER BY frequency, {key}) AS place FROM ({rfm_query})))"""


RETAIL_CLEAN_LINES = f"""
SELECT *, quantity * price AS total_price FROM (
    SELECT * REPLACE ({cap_outliers_sql("quantity", 0.01, 0.99)} AS quantity, {cap_outliers_sql("price", 0.01, 0.99)} AS price)
    FROM ({PRICED_LINES}))"""

_AS_OF = "(max(max(invoice_date)) OVER ()::DATE + 2)::TIMESTAMP"

RETAIL_RFM_SEGMENTS = rfm_segments_sql(
    f"""SELECT customer_id, date_sub('day', max(invoice_date), {_AS_OF}) AS recency,
        count(DISTINCT invoice) AS frequency, round(sum(quantity * price), 2) AS monetary
    FROM ({VALID_LINES}) GROUP BY customer_id QUALIFY monetary > 0""",
    "customer_id",
)

_MONTHS = f"""
SELECT date_trunc('month', invoice_date)::DATE AS month_start, (max(invoice_date)::DATE + 2)::TIMESTAMP AS as_of,
    row_number() OVER (ORDER BY month_start) AS month_no
FROM ({VALID_LINES}) GROUP BY month_start"""

_SNAPSHOTS = rfm_segments_sql(
    f"""SELECT month_no, customer_id, date_sub('day', max(invoice_date), max(as_of)) AS recency,
        count(DISTINCT invoice) AS frequency, round(sum(quantity * price), 2) AS monetary
    FROM ({_MONTHS}) JOIN ({VALID_LINES}) ON date_trunc('month', invoice_date) <= month_start
    GROUP BY month_no, customer_id HAVING monetary > 0""",
    "customer_id",
    "PARTITION BY month_no",
)

RFM_SEGMENT_MIGRATION = f"""
WITH snapshots AS MATERIALIZED ({_SNAPSHOTS})
SELECT month_start, coalesce(a.segment, 'none') AS from_segment, coalesce(b.segment, 'none') AS to_segment,
    count(*) AS customers, count(*) / sum(count(*)) OVER (PARTITION BY month_start, from_segment) AS share
FROM (SELECT * REPLACE (month_no + 1 AS month_no) FROM snapshots) a
    FULL JOIN snapshots b USING (month_no, customer_id) JOIN ({_MONTHS}) USING (month_no)
GROUP BY month_start, from_segment, to_segment"""

RETAIL_CLTV_HISTORICAL = f"""
WITH totals AS (
    SELECT customer_id, count(DISTINCT invoice) AS total_transaction, sum(quantity)::BIGINT AS total_unit,
        round(sum(quantity * price), 2) AS total_price
    FROM ({VALID_LINES}) GROUP BY customer_id),
valued AS (
    SELECT *, total_price / total_transaction AS avg_order_value,
        total_transaction / count(*) OVER () AS purchase_frequency, 0.10 * total_price AS profit_margin,
        avg_order_value * purchase_frequency AS customer_value,
        customer_value / nullif(avg((total_transaction = 1)::INT) OVER (), 0) * profit_margin AS cltv
    FROM totals)
SELECT *, {quartile_tier_sql("cltv")} AS segment FROM valued"""

RETAIL_LIFETIME_SUMMARY = f"""
SELECT customer_id, count(DISTINCT invoice) AS frequency,
    date_sub('day', min(invoice_date), max(invoice_date)) / 7 AS recency,
    date_sub('day', min(invoice_date), {_AS_OF}) / 7 AS age, sum(amount) / frequency AS monetary
FROM (
    SELECT *, least(quantity, {cap_outliers_sql("quantity", 0.01, 0.99)}) * least(price, {cap_outliers_sql("price", 0.01, 0.99)})
        AS amount
    FROM ({PRICED_LINES}))
GROUP BY customer_id QUALIFY frequency > 1"""

RFM_SEGMENT_PROFILE = f"""
SELECT segment, measure, count(*) AS customers, sum(value) AS total, avg(value) AS mean,
    min(value) AS minimum, median(value) AS median, max(value) AS maximum
FROM (
    SELECT s.segment, recency::DOUBLE AS recency, frequency::DOUBLE AS frequency, monetary, cltv
    FROM ({RETAIL_RFM_SEGMENTS}) s JOIN ({RETAIL_CLTV_HISTORICAL}) USING (customer_id))
    UNPIVOT INCLUDE NULLS (value FOR measure IN (recency, frequency, monetary, cltv))
GROUP BY ALL"""

SEGMENT_TOP_PRODUCTS = f"""
SELECT segment, row_number() OVER (PARTITION BY segment ORDER BY units DESC, stock_code)::INT AS rank_no,
    * EXCLUDE (segment)
FROM (
    SELECT segment, stock_code, first(description ORDER BY invoice_date, description) AS description,
        sum(quantity)::BIGINT AS units, round(sum(quantity * price), 2) AS revenue,
        count(DISTINCT customer_id) AS buyers
    FROM ({VALID_LINES}) JOIN ({RETAIL_RFM_SEGMENTS}) USING (customer_id) GROUP BY ALL)
QUALIFY rank_no <= 5"""
