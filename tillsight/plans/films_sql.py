"""DuckDB reference queries for the film jobs. The queries compare all pairs without pruning."""

PLOT_TERM_WEIGHTS = r"""
SELECT movie_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY movie_id)) AS weight
FROM (
    SELECT movie_id, term,
        count(*) * (ln((1 + (SELECT count(*) FROM movies)) / (1 + count(*) OVER (PARTITION BY term))) + 1) AS raw
    FROM (SELECT movie_id, unnest(regexp_extract_all(lower(overview), '[\pL\pN_]{2,}')) AS term FROM movies)
    WHERE term NOT IN ('an', 'and', 'for', 'in', 'is', 'of', 'on', 'the', 'to', 'with')
    GROUP BY movie_id, term)"""

CONTENT_RECOMMENDATIONS = f"""
WITH weights AS MATERIALIZED ({PLOT_TERM_WEIGHTS}),
scores AS (
    SELECT title, b.movie_id, sum(a.weight * b.weight) AS score
    FROM (SELECT title, max(movie_id) AS movie_id FROM movies WHERE title IS NOT NULL GROUP BY title)
        JOIN weights a USING (movie_id) JOIN weights b ON a.term = b.term AND a.movie_id != b.movie_id
    GROUP BY ALL)
SELECT title, row_number() OVER (PARTITION BY title ORDER BY round(score, 9) DESC, movie_id)::INT AS rank_no,
    movie_id, score
FROM scores QUALIFY rank_no <= 10"""

COMMON_TITLE_RATINGS = """
SELECT user_id, title, avg(rating) AS rating
FROM movie_ratings JOIN movies USING (movie_id) WHERE rating IS NOT NULL AND title IS NOT NULL
GROUP BY user_id, title
QUALIFY sum(count(*)) OVER (PARTITION BY title) > (SELECT least(1000, count(rating) / 2000) FROM movie_ratings)"""

LATEST_FAVOURITES = """
SELECT user_id, first(movie_id ORDER BY rated_at DESC, movie_id) AS movie_id, max(rated_at) AS rated_at
FROM movie_ratings WHERE rating = 5 GROUP BY user_id"""

_BOTH_HAVE_VARIANCE = "min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)"

ITEM_RECOMMENDATIONS = f"""
WITH cells AS MATERIALIZED ({COMMON_TITLE_RATINGS}),
pairs AS (
    SELECT a.title, b.title AS recommended_title, corr(a.rating, b.rating) AS correlation, count(*) AS shared_users
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.title != b.title
    GROUP BY ALL HAVING {_BOTH_HAVE_VARIANCE})
SELECT title,
    row_number() OVER (PARTITION BY title ORDER BY round(correlation, 9) DESC, recommended_title)::INT AS rank_no,
    * EXCLUDE (title)
FROM pairs QUALIFY rank_no <= 10"""

NEIGHBOUR_PAIRS = f"""
WITH cells AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM ({COMMON_TITLE_RATINGS}))
SELECT a.user_id, b.user_id AS neighbor_id, corr(a.rating, b.rating) AS correlation, count(*) AS shared_titles
FROM cells a JOIN cells b ON a.title = b.title AND a.user_id != b.user_id
GROUP BY ALL HAVING 10 * count(*) > 6 * max(a.n) AND {_BOTH_HAVE_VARIANCE} AND round(correlation, 9) >= 0.65"""

LIKE_MINDED_USERS = f"""
WITH tastes AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY list((title, rating) ORDER BY title)) AS taste
    FROM ({COMMON_TITLE_RATINGS}) GROUP BY user_id)
SELECT a.taste AS user_id, b.taste AS neighbor_id, max(correlation) AS correlation, max(shared_titles) AS shared_titles
FROM ({NEIGHBOUR_PAIRS}) JOIN tastes a USING (user_id) JOIN tastes b ON b.user_id = neighbor_id
GROUP BY a.taste, b.taste"""


def _recommendation_scores_sql(neighbours_sql: str) -> str:
    return f"""
    SELECT n.user_id, movie_id, avg(correlation * rating) AS score, count(rating) AS votes
    FROM ({neighbours_sql}) n JOIN movie_ratings r ON r.user_id = neighbor_id JOIN movies USING (movie_id)
    GROUP BY ALL HAVING round(score, 9) > 3.5"""


USER_RECOMMENDATIONS = _recommendation_scores_sql(NEIGHBOUR_PAIRS)

HYBRID_RECOMMENDATIONS = f"""
SELECT user_id, 'user' AS method,
    row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INT AS rank_no, title, score
FROM ({_recommendation_scores_sql(f"FROM ({NEIGHBOUR_PAIRS}) WHERE round(correlation, 9) > 0.65")}) JOIN movies USING (movie_id)
QUALIFY rank_no <= 5
UNION ALL
SELECT user_id, 'item', rank_no, recommended_title, correlation
FROM ({LATEST_FAVOURITES}) JOIN movies USING (movie_id) JOIN ({ITEM_RECOMMENDATIONS}) USING (title)
WHERE rank_no <= 5"""

REQUESTED_RECOMMENDATIONS = f"""
WITH requests AS (
    SELECT user_id, title AS asked_title
    FROM (
        SELECT user_id, first(movie_id ORDER BY rated_at DESC, movie_id) AS movie_id FROM movie_ratings
        WHERE rated_at::DATE > (SELECT max(rated_at)::DATE - 7 FROM movie_ratings) GROUP BY user_id)
        LEFT JOIN movies USING (movie_id))
SELECT user_id, asked_title, 'content' AS method, rank_no, movies.title, score
FROM requests JOIN ({CONTENT_RECOMMENDATIONS}) c ON c.title = asked_title JOIN movies USING (movie_id)
UNION ALL
SELECT user_id, asked_title, 'item', rank_no, recommended_title, correlation
FROM requests JOIN ({ITEM_RECOMMENDATIONS}) ON title = asked_title
UNION ALL
SELECT user_id, asked_title, 'user',
    row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INT, title, score
FROM requests JOIN ({USER_RECOMMENDATIONS}) USING (user_id) JOIN movies USING (movie_id)"""
