"""DuckDB SQL for the expected results of the rating and ranking jobs."""

_REVIEWS = "SELECT DISTINCT * FROM movie_reviews"
_Z_95 = "1.959963984540054::DOUBLE"


def _bayesian_rating_sql(votes: str) -> str:
    smoothed_total = f"(list_sum({votes}) + len({votes}))"
    mean, second_moment = (
        f"(list_sum([k ** {power} * ({votes}[k] + 1) FOR k IN range(1, len({votes}) + 1)]) / {smoothed_total})"
        for power in (1, 2)
    )
    return f"IF(list_sum({votes}) = 0, 0, {mean} - {_Z_95} * sqrt(({second_moment} - {mean} ** 2) / ({smoothed_total} + 1)))"


def _scaled(value: str, upper_bound: int) -> str:
    min_expr = f"min({value}) OVER ()"
    max_expr = f"max({value}) OVER ()"
    return f"(1 + {upper_bound - 1} * ({value} - {min_expr}) / greatest({max_expr} - {min_expr}, 1))"


REVIEW_BLENDED_RATING = f"""
SELECT movie_id, count(*) AS reviews, avg(rating) AS mean_rating,
    0.28 * avg(rating) FILTER (days <= 30) + 0.26 * avg(rating) FILTER (days > 30 AND days <= 90)
        + 0.24 * avg(rating) FILTER (days > 90 AND days <= 180) + 0.22 * avg(rating) FILTER (days > 180)
        AS time_rating,
    0.22 * avg(rating) FILTER (progress <= 10) + 0.24 * avg(rating) FILTER (progress > 10 AND progress <= 45)
        + 0.26 * avg(rating) FILTER (progress > 45 AND progress <= 75)
        + 0.28 * avg(rating) FILTER (progress > 75) AS progress_rating,
    (time_rating + progress_rating) / 2 AS blended_rating
FROM (SELECT *, floor(epoch(TIMESTAMP '2025-01-05' - reviewed_at) / 86400) AS days FROM ({_REVIEWS}))
WHERE rating IS NOT NULL GROUP BY movie_id"""

REVIEW_RECENCY_RATING = f"""
SELECT movie_id, count(*) AS reviews, avg(rating) AS mean_rating,
    avg(rating) FILTER (day_diff <= 30) AS band_1, avg(rating) FILTER (day_diff BETWEEN 31 AND 90) AS band_2,
    avg(rating) FILTER (day_diff BETWEEN 91 AND 180) AS band_3,
    avg(rating) FILTER (day_diff BETWEEN 181 AND 360) AS band_4,
    avg(rating) FILTER (day_diff BETWEEN 361 AND 720) AS band_5, avg(rating) FILTER (day_diff > 720) AS band_6,
    0.30 * band_1 + 0.25 * band_2 + 0.18 * band_3 + 0.14 * band_4 + 0.08 * band_5 + 0.05 * band_6
        AS weighted_rating
FROM ({_REVIEWS}) WHERE rating IS NOT NULL GROUP BY movie_id"""

TOP_REVIEWS = f"""
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY round(wilson, 9) DESC, review_id)::INT AS rank_no,
    review_id, 2 * up - n AS vote_diff, p AS vote_ratio, wilson
FROM (
    SELECT *, helpful_yes AS up, total_vote AS n, {_Z_95} AS z, IF(n = 0, 0, up / n) AS p,
        IF(up = 0, 0, (p + z * z / (2 * n) - z * sqrt((p * (1 - p) + z * z / (4 * n)) / n)) / (1 + z * z / n))
            AS wilson
    FROM ({_REVIEWS}) WHERE helpful_yes >= 0 AND total_vote - helpful_yes >= 0)
QUALIFY rank_no <= 20"""

REVIEW_DATE_FEATURES = f"""
SELECT review_id, year(reviewed_at)::INT AS review_year, month(reviewed_at)::INT AS review_month,
    review_year || '_' || review_month AS year_month, dayname(reviewed_at) AS day_name,
    2025 - review_year AS year_diff, 12 * year_diff + 1 - review_month AS month_diff
FROM ({_REVIEWS})"""

STORE_HYBRID_RANKING = f"""
SELECT *, row_number() OVER (ORDER BY round(hybrid_score, 9) DESC NULLS LAST, movie_id) AS rank_no
FROM (
    SELECT movie_id,
        0.32 * {_scaled("comment_count", 5)} + 0.26 * {_scaled("purchase_count", 5)} + 0.42 * store_rating
            AS weighted_score,
        {_bayesian_rating_sql("five_star_votes")} AS bar_score, 0.6 * bar_score + 0.4 * weighted_score AS hybrid_score
    FROM movies)"""

MOVIE_VOTE_CHARTS = f"""
SELECT chart, row_number() OVER (PARTITION BY chart ORDER BY round(score, 9) DESC, movie_id)::INT AS rank_no,
    movie_id, title, score
FROM (
    SELECT movie_id, title, IF(vote_count > 400, vote_average, NULL) AS average,
        vote_average * {_scaled("vote_count", 10)} AS average_count,
        (vote_count * vote_average + 2500 * avg(vote_average) OVER ()) / (vote_count + 2500) AS weighted,
        {_bayesian_rating_sql("ten_star_votes")} AS bayesian
    FROM movies) UNPIVOT (score FOR chart IN (average, average_count, weighted, bayesian))
QUALIFY rank_no <= 20"""
