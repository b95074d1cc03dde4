"""DuckDB reference queries for the persona jobs."""

from tillsight.plans.retail_sql import quartile_tier_sql

_VALID_ORDERS = """
SELECT * FROM service_orders
WHERE price IS NOT NULL AND country IS NOT NULL AND device IS NOT NULL AND sex IS NOT NULL AND age > 0"""

_PERSONA = f"""
upper(country || '_' || device || '_' || sex) || '_' || CASE
    WHEN age > 40 THEN '41_' || (SELECT max(age) FROM ({_VALID_ORDERS}))
    WHEN age > 30 THEN '31_40' WHEN age > 23 THEN '24_30' WHEN age > 18 THEN '19_23' WHEN age > 0 THEN '0_18'
    END"""

PERSONA_SEGMENTS = f"""
SELECT *, {quartile_tier_sql("round(price, 9)")} AS segment
FROM (
    SELECT persona, avg(price) AS price
    FROM (
        SELECT {_PERSONA} AS persona, price
        FROM (SELECT country, device, sex, age, avg(price) AS price FROM ({_VALID_ORDERS}) GROUP BY ALL))
    GROUP BY persona)"""

PERSONA_LOOKUP = f"""
SELECT user_id, persona, price AS expected_price, segment
FROM (
    SELECT user_id, first(persona ORDER BY create_date DESC, persona NULLS LAST) AS persona
    FROM (SELECT *, {_PERSONA} AS persona FROM service_orders) GROUP BY user_id HAVING count(price) = 0)
LEFT JOIN ({PERSONA_SEGMENTS}) USING (persona)"""
