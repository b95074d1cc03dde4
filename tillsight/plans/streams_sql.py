"""DuckDB reference queries for the streaming jobs' output tables after all input has been processed."""

from tillsight.plans.baskets_sql import SERVICE_BASKETS
from tillsight.plans.retail_sql import VALID_LINES

STREAM_CUSTOMER_METRICS = f"""
SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
    count(DISTINCT invoice) AS frequency, sum(quantity)::BIGINT AS units,
    round(sum(quantity * price), 2) AS monetary
FROM ({VALID_LINES}) GROUP BY customer_id"""

STREAM_REVIEW_RATINGS = """
SELECT movie_id, reviews, mean_rating,
    first - 1.959963984540054 * sqrt((second - first * first) / (reviews + 6)) AS bar_score, last_review
FROM (
    SELECT movie_id, count(*) AS reviews, avg(rating) AS mean_rating, max(reviewed_at) AS last_review,
        (sum(ceil(rating)) + 15) / (reviews + 5) AS first, (sum(ceil(rating) ** 2) + 55) / (reviews + 5) AS second
    FROM (SELECT DISTINCT * FROM movie_reviews) WHERE rating BETWEEN 1 AND 5 GROUP BY movie_id)"""

STREAM_EXPERIMENT_MONITOR = """
SELECT *, click / nullif(impression, 0) AS click_rate, purchase / nullif(click, 0) AS conversion_rate
FROM (
    SELECT experiment_id, arm, date_trunc('week', trial_date)::DATE AS week_start, count(*) AS row_count,
        sum(impression)::BIGINT AS impression, sum(click)::BIGINT AS click, sum(purchase)::BIGINT AS purchase,
        sum(earning) AS earning
    FROM ad_trials WHERE arm IN ('control', 'test') AND impression + click + purchase + earning IS NOT NULL
    GROUP BY ALL)"""

STREAM_MONTHLY_BASKETS = SERVICE_BASKETS

CURRENT_RATINGS_UPSERT = """
SELECT * FROM movie_ratings WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1"""
