"""DuckDB SQL for the expected results of the profiling jobs, computed per column."""

from collections.abc import Iterable

from tillsight.sources.schemas import (
    HOUSE_MEASURES,
    HOUSE_CATEGORIES,
    PATIENT_MEASURES,
    SUBSCRIBER_ADD_ONS,
)

SUBSCRIBER_CATEGORIES = (
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "phone_service",
    "multiple_lines",
    "internet_service",
    *SUBSCRIBER_ADD_ONS,
    "contract",
    "paperless_billing",
    "payment_method",
)
_HOUSE_NUMBERS = (*HOUSE_MEASURES, "sale_price")
_HOUSE_COLUMNS = (*HOUSE_CATEGORIES, *_HOUSE_NUMBERS)
_LINE_KINDS = {
    "invoice": "text",
    "stock_code": "text",
    "description": "text",
    "quantity": "number",
    "invoice_date": "time",
    "price": "number",
    "customer_id": "number",
    "country": "text",
}


def unpivot_sql(
    table: str,
    columns: Iterable[str],
    value_type: str,
    passthrough: str = "NULL AS nothing",
) -> str:
    """Return SQL that unpivots `columns` into rows of `column_name`, `place` (the column's position) and `value`."""
    return " UNION ALL ".join(
        f"SELECT {passthrough}, '{column}' AS column_name, {position} AS place, {column}::{value_type} AS value FROM {table}"
        for position, column in enumerate(columns)
    )


def _quantiles_sql(value: str, percentiles: Iterable[str]) -> str:
    return ", ".join(
        f"quantile_cont({value}, {int(percentile) / 100}) AS q{percentile}"
        for percentile in percentiles
    )


def _category_summary_sql(
    table: str, columns: Iterable[str], target: str, mean_alias: str
) -> str:
    return f"""
    SELECT column_name, value AS level, count(*) AS row_count,
        100 * count(*) / (SELECT count(*) FROM {table}) AS percent,
        count(*) OVER (PARTITION BY column_name) AS level_count, avg(target) AS {mean_alias},
        100 * count(*) < (SELECT count(*) FROM {table}) AS is_rare
    FROM ({unpivot_sql(table, columns, "VARCHAR", f"{target} AS target")}) WHERE value IS NOT NULL
    GROUP BY column_name, value"""


TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, '{kind}' AS kind, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        {_quantiles_sql(f"{column if kind == 'number' else 'NULL'}::DOUBLE", ["0", "05", "50", "95", "99", "100"])}
    FROM invoice_lines""" for column, kind in _LINE_KINDS.items()
)

COLUMN_ROLES = f"""
SELECT column_name, column_name IN {HOUSE_CATEGORIES} AS is_text, CASE
    WHEN is_text AND count(DISTINCT value) > 20 THEN 'high_cardinality'
    WHEN is_text OR count(DISTINCT value) < 10 THEN 'categorical' ELSE 'numeric' END AS role
FROM ({unpivot_sql("houses", _HOUSE_COLUMNS, "VARCHAR")}) GROUP BY column_name"""

CATEGORY_LEVEL_REPORT = _category_summary_sql(
    "subscribers",
    SUBSCRIBER_CATEGORIES,
    "CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END",
    "churn_rate",
)

HOUSE_LEVEL_PRICES = _category_summary_sql(
    "houses", HOUSE_CATEGORIES, "sale_price", "mean_price"
)

CHURN_CROSSTABS = " UNION ALL ".join(
    f"""(WITH used AS (SELECT {row}::VARCHAR AS r, {col} AS c FROM subscribers WHERE r IS NOT NULL AND c IS NOT NULL)
    SELECT '{row}' AS row_column, '{col}' AS col_column, r AS row_value, col_value,
        count(*) FILTER (c = col_value) AS row_count, row_count / (SELECT count(*) FROM used) AS total_share,
        row_count / count(*) AS row_share
    FROM used, (SELECT DISTINCT c AS col_value FROM used) GROUP BY r, col_value)"""
    for row, col in [
        ("paperless_billing", "churn"),
        ("payment_method", "churn"),
        ("senior_citizen", "churn"),
        ("senior_citizen", "tech_support"),
    ]
)

NUMERIC_SUMMARY = f"""
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS minimum, {_quantiles_sql("value", "05 10 20 30 40 50 60 70 80 90 95 99".split())},
    max(value) AS maximum
FROM ({unpivot_sql("houses", _HOUSE_NUMBERS, "DOUBLE")}) GROUP BY column_name"""

NUMERIC_HISTOGRAMS = f"""
WITH measures AS ({unpivot_sql("patients", PATIENT_MEASURES, "DOUBLE")}),
spans AS (
    SELECT column_name, IF(min(value) = max(value), 0.5, 0) AS pad, min(value) - pad AS a, max(value) + pad AS b
    FROM measures GROUP BY column_name)
SELECT column_name, bin::INT AS bin, a + (b - a) * (bin - 1) / 20 AS low, a + (b - a) * bin / 20 AS high,
    count(*) FILTER (least(1 + floor(round(20 * (value - a) / (b - a), 9)), 20) = bin) AS row_count
FROM measures JOIN spans USING (column_name), range(1, 21) bins(bin) GROUP BY ALL"""

NUMERIC_BY_TARGET = f"""
SELECT outcome, column_name, count(*) AS row_count, avg(value) AS mean
FROM ({unpivot_sql("patients", PATIENT_MEASURES, "DOUBLE", "outcome")}) WHERE outcome IS NOT NULL GROUP BY ALL"""

_CORRELATIONS = f"""
WITH numbers AS ({unpivot_sql("houses", _HOUSE_NUMBERS, "DOUBLE", "house_id")})
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS pair_count,
    nullif(corr(a.value, b.value), 'NaN') AS correlation, b.place < a.place AS b_is_earlier
FROM numbers a JOIN numbers b USING (house_id) GROUP BY ALL"""

CORRELATION_MATRIX = f"SELECT * EXCLUDE (b_is_earlier) FROM ({_CORRELATIONS})"

REDUNDANT_COLUMNS = f"""
SELECT column_name, max_correlation, coalesce(max_correlation > 0.70, FALSE) AS is_correlated, is_near_constant
FROM (
    SELECT column_name,
        count(value) = 2 AND 100 * min(n) FILTER (value IS NOT NULL) < sum(n) AS is_near_constant
    FROM (
        SELECT column_name, value, count(*) AS n
        FROM ({unpivot_sql("houses", (*HOUSE_CATEGORIES, *HOUSE_MEASURES), "VARCHAR")}) GROUP BY ALL)
    GROUP BY column_name)
LEFT JOIN (
    SELECT column_a AS column_name, max(abs(correlation)) AS max_correlation
    FROM ({_CORRELATIONS}) WHERE b_is_earlier GROUP BY column_a) USING (column_name)"""

MISSING_REPORT = f"""
SELECT column_name, count(*) - count(value) AS missing_count, 100 * missing_count / count(*) AS missing_percent,
    count(price) FILTER (value IS NULL) AS priced_missing, count(price) FILTER (value IS NOT NULL) AS priced_present,
    avg(price) FILTER (value IS NULL) AS price_missing, avg(price) FILTER (value IS NOT NULL) AS price_present
FROM ({unpivot_sql("houses", _HOUSE_COLUMNS, "VARCHAR", "sale_price AS price")})
GROUP BY column_name HAVING missing_count > 0"""

MISSING_PATTERNS = f"""
SELECT pattern, missing_columns, count(*) AS row_count, count(*) / (SELECT count(*) FROM houses) AS share
FROM (
    SELECT coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (value IS NULL), '') AS pattern,
        (count(*) - count(value))::INT AS missing_columns
    FROM ({unpivot_sql("houses", _HOUSE_COLUMNS, "VARCHAR", "house_id")}) GROUP BY house_id)
GROUP BY pattern, missing_columns"""

OUTLIER_REPORT = f"""
WITH numbers AS ({unpivot_sql("houses", _HOUSE_NUMBERS, "DOUBLE")}),
bounds AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM numbers GROUP BY column_name)
SELECT bounds.*, count(*) FILTER (value < low) AS below, count(*) FILTER (value > high) AS above,
    below + above > 0 AS has_outliers
FROM numbers JOIN bounds USING (column_name) GROUP BY bounds.column_name, q1, q3, low, high"""

HOUSE_EXPLORATION_REPORT = f"""
WITH cells AS ({unpivot_sql("houses", _HOUSE_COLUMNS, "VARCHAR", "sale_price AS price")}),
roles AS (
    SELECT column_name,
        CASE WHEN column_name = 'overall_cond' THEN 'categorical' WHEN is_text THEN role ELSE 'numeric' END AS role
    FROM ({COLUMN_ROLES})),
numbers AS (
    SELECT column_name, 'numeric' AS role, median(value) AS median,
        nullif(corr(value, price), 'NaN') AS price_correlation
    FROM ({unpivot_sql("houses", _HOUSE_NUMBERS, "DOUBLE", "sale_price AS price")}) GROUP BY column_name),
levels AS (
    SELECT column_name, 'categorical' AS role, first(value ORDER BY round(mean, 6), value) AS cheapest_level,
        first(value ORDER BY round(mean, 6) DESC, value) AS dearest_level, max(mean) - min(mean) AS price_gap
    FROM (SELECT column_name, value, avg(price) AS mean FROM cells GROUP BY ALL)
    WHERE value IS NOT NULL AND mean IS NOT NULL GROUP BY column_name),
counts AS (
    SELECT column_name, count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count
    FROM cells GROUP BY column_name)
FROM roles JOIN counts USING (column_name)
    LEFT JOIN numbers USING (column_name, role) LEFT JOIN levels USING (column_name, role)"""
