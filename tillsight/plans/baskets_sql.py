"""DuckDB reference queries for the basket jobs. Frequent itemsets are built recursively, one item at a time."""

from tillsight.plans.retail_sql import PRICED_LINES, RETAIL_RFM_SEGMENTS

_FRENCH_LINES = f"{PRICED_LINES} AND country = 'France'"
_PRODUCTS = f"SELECT invoice AS basket, stock_code AS item FROM ({_FRENCH_LINES})"
_SERVICES = """
SELECT user_id || strftime(create_date, ' %Y-%m') AS basket, service_id || '_' || category_id AS item
FROM service_orders WHERE category_id IS NOT NULL"""


def _frequent_itemsets_sql(items_sql: str) -> str:
    return f"""
    WITH RECURSIVE contents AS (SELECT DISTINCT *, count(DISTINCT basket) OVER () AS total FROM ({items_sql})),
    common AS (SELECT * FROM contents QUALIFY 100 * count(*) OVER (PARTITION BY item) >= total),
    subsets AS (
        SELECT basket, total, [item] AS items FROM common
        UNION ALL
        SELECT basket, s.total, list_append(items, item) AS longer
        FROM subsets s JOIN common USING (basket) WHERE item > items[-1]
        QUALIFY 100 * count(*) OVER (PARTITION BY longer) >= s.total)
    SELECT items, count(*) AS baskets, count(*) / total AS support FROM subsets GROUP BY items, total"""


def _association_rules_sql(items_sql: str) -> str:
    return f"""
    WITH sets AS MATERIALIZED ({_frequent_itemsets_sql(items_sql)})
    SELECT a.items AS antecedent, c.items AS consequent, a.support AS antecedent_support,
        c.support AS consequent_support, w.support, w.support / a.support AS confidence,
        confidence / c.support AS lift, w.support - a.support * c.support AS leverage,
        (1 - c.support) / nullif(1 - confidence, 0) AS conviction
    FROM sets w JOIN sets a ON list_has_all(w.items, a.items) AND len(a.items) < len(w.items)
        JOIN sets c ON c.items = [item FOR item IN w.items IF NOT list_contains(a.items, item)]"""


def _recommendations_sql(items_sql: str) -> str:
    return f"""
    SELECT item, recommended, max(lift) AS lift,
        row_number() OVER (PARTITION BY item ORDER BY round(max(lift), 9) DESC, recommended)::INT AS rank_no
    FROM ({_association_rules_sql(items_sql)}), unnest(antecedent) a(item), unnest(consequent) c(recommended)
    GROUP BY item, recommended"""


INVOICE_BASKETS = f"SELECT invoice, list_sort(list(DISTINCT stock_code)) AS items FROM ({PRICED_LINES}) GROUP BY ALL"

SERVICE_BASKETS = """
SELECT user_id, date_trunc('month', create_date)::DATE AS month_start,
    list_sort(list(DISTINCT service_id || '_' || category_id)) AS services
FROM service_orders WHERE category_id IS NOT NULL GROUP BY ALL"""

FREQUENT_SERVICE_SETS = _frequent_itemsets_sql(_SERVICES)

RETAIL_ASSOCIATION_RULES = _association_rules_sql(_PRODUCTS)

SERVICE_RECOMMENDATIONS = f"SELECT item AS service, recommended, lift, rank_no FROM ({_recommendations_sql(_SERVICES)})"

RETAIL_BASKET_RECOMMENDATIONS = f"""
SELECT item AS stock_code, rank_no, recommended AS recommended_code, description, lift
FROM ({_recommendations_sql(_PRODUCTS)}) JOIN (
    SELECT stock_code AS recommended, first(description ORDER BY invoice_date, description) AS description
    FROM ({_FRENCH_LINES}) GROUP BY stock_code) USING (recommended)
WHERE rank_no <= 3"""

CUSTOMER_NEXT_PRODUCTS = f"""
WITH baskets AS (
    SELECT customer_id, list(stock_code) AS items FROM ({_FRENCH_LINES}) GROUP BY customer_id, invoice
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY max(invoice_date) DESC, invoice DESC) = 1),
offers AS (
    SELECT customer_id, recommended AS stock_code, max(lift) AS lift
    FROM baskets JOIN ({_recommendations_sql(_PRODUCTS)})
        ON list_contains(items, item) AND NOT list_contains(items, recommended)
    GROUP BY ALL)
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY round(lift, 9) DESC, stock_code)::INT AS rank_no,
    stock_code, lift, segment
FROM offers LEFT JOIN ({RETAIL_RFM_SEGMENTS}) USING (customer_id) QUALIFY rank_no <= 3"""
