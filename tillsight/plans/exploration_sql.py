"""DuckDB reference queries for the exploration jobs."""

from tillsight.plans.retail_sql import VALID_LINES
from tillsight.sources.schemas import SUBSCRIBER_ADD_ONS

RETAIL_OVERVIEW = f"""
SELECT count(*) AS line_count, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
    sum(quantity)::BIGINT AS units, avg(quantity * price) AS mean_value,
    stddev_samp(quantity * price) AS std_value
FROM ({VALID_LINES})"""

COUNTRY_REACH = """
SELECT country, count(DISTINCT invoice) AS invoices, count(DISTINCT customer_id) AS customers,
    count(DISTINCT stock_code) AS products
FROM invoice_lines WHERE country IS NOT NULL GROUP BY country"""

BEST_SELLING_PRODUCTS = f"""
SELECT description, sum(quantity)::BIGINT AS units FROM ({VALID_LINES})
GROUP BY description ORDER BY units DESC, description LIMIT 20"""

PRODUCT_NAMES = """
SELECT stock_code, first(description ORDER BY invoice_date, description) AS description
FROM invoice_lines WHERE description IS NOT NULL GROUP BY stock_code"""

SERVICE_VALUE_COUNTS = """
SELECT column_name, value, count(*) AS row_count
FROM (SELECT country, device, sex, age::VARCHAR AS age FROM service_orders)
    UNPIVOT (value FOR column_name IN (country, device, sex, age))
GROUP BY ALL"""

SERVICE_SALES = """
SELECT country, device, count(*) AS orders, sum(price) AS revenue, avg(price) AS mean_price
FROM service_orders WHERE price IS NOT NULL AND country IS NOT NULL AND device IS NOT NULL GROUP BY ALL"""

ADD_ON_UPTAKE = f"""
SELECT churn, count(*) AS subscribers,
    {", ".join(f"avg(coalesce({add_on} = 'Yes', FALSE)::INT) AS {add_on}" for add_on in SUBSCRIBER_ADD_ONS)}
FROM subscribers WHERE churn IS NOT NULL GROUP BY churn"""

MOVIE_RATING_COUNTS = """
SELECT movie_id, title, count(rating) AS ratings, avg(rating) AS mean_rating
FROM movies LEFT JOIN movie_ratings USING (movie_id) GROUP BY ALL"""
