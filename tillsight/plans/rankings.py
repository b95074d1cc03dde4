"""Jobs that compute product ratings from reviews, and rank reviews and catalogue items."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.features.scaling import MinMaxScale
from tillsight.functions.dates import calendar_features, elapsed_days
from tillsight.functions.numbers import round_for_comparison
from tillsight.functions.scores import (
    band_means,
    bayesian_rating,
    weighted_blend,
    shrunk_rating,
    vote_difference,
    vote_ratio,
    wilson_lower_bound,
)
from tillsight.functions.sql_text import with_sql_columns, aliased_columns
from tillsight.operators.ordering import row_numbers, top_per_group
from tillsight.operators.reshape import melt
from tillsight.plans.catalog import job
from tillsight.sources.tables import read_table

AS_OF = "2025-01-05"


def _read_distinct_reviews(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read deduplicated reviews. Duplicates are identical, so only the requested columns need to be shuffled."""
    return (
        read_table(spark, data_dir, "movie_reviews")
        .select("review_id", *columns)
        .distinct()
    )


def _star_vote_exprs(column: str, num_stars: int) -> list[str]:
    return [f"get({column}, {position})" for position in range(num_stars)]


@job
def review_blended_rating(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = AS_OF,
    age_edges: Sequence[float] = (30, 90, 180),
    age_weights: Sequence[float] = (0.28, 0.26, 0.24, 0.22),
    progress_edges: Sequence[float] = (10, 45, 75),
    progress_weights: Sequence[float] = (0.22, 0.24, 0.26, 0.28),
    blend_weights: Sequence[float] = (0.5, 0.5),
    skip_empty_bands: bool = False,
) -> DataFrame:
    """Compute each product's blended rating, weighted towards recent reviews and higher viewing progress.

    An empty band makes a rating null, unless `skip_empty_bands` redistributes its weight to the other bands.
    """
    reviews = _read_distinct_reviews(
        spark, data_dir, "movie_id", "rating", "progress", "reviewed_at"
    ).filter("rating IS NOT NULL")
    reviews_with_age = reviews.withColumn(
        "age", elapsed_days(F.col("reviewed_at"), F.lit(as_of))
    )
    ratings = reviews_with_age.groupBy("movie_id").agg(
        *aliased_columns(
            reviews="count(*)",
            mean_rating="avg(rating)",
            time_rating=weighted_blend(
                band_means("rating", "age", age_edges), age_weights, skip_empty_bands
            ),
            progress_rating=weighted_blend(
                band_means("rating", "progress", progress_edges),
                progress_weights,
                skip_empty_bands,
            ),
        )
    )
    return with_sql_columns(
        ratings,
        blended_rating=weighted_blend(
            ["time_rating", "progress_rating"], blend_weights, skip_empty_bands
        ),
    )


@job
def review_recency_rating(
    spark: SparkSession,
    data_dir: str,
    *,
    edges: Sequence[float] = (30, 90, 180, 360, 720),
    weights: Sequence[float] = (0.30, 0.25, 0.18, 0.14, 0.08, 0.05),
    skip_empty_bands: bool = False,
) -> DataFrame:
    """Compute each product's overall mean rating, its mean per review-age band, and the weighted mean of the bands."""
    reviews = _read_distinct_reviews(
        spark, data_dir, "movie_id", "rating", "day_diff"
    ).filter("rating IS NOT NULL")
    band_exprs = {
        f"band_{index}": mean
        for index, mean in enumerate(band_means("rating", "day_diff", edges), start=1)
    }
    ratings = reviews.groupBy("movie_id").agg(
        *aliased_columns(reviews="count(*)", mean_rating="avg(rating)", **band_exprs)
    )
    return with_sql_columns(
        ratings,
        weighted_rating=weighted_blend(list(band_exprs), weights, skip_empty_bands),
    )


@job
def top_reviews(
    spark: SparkSession, data_dir: str, *, limit: int = 20, confidence: float = 0.95
) -> DataFrame:
    """Return the top reviews for each product, ranked by the Wilson lower bound of their helpful-vote ratio."""
    reviews = _read_distinct_reviews(
        spark, data_dir, "movie_id", "helpful_yes", "total_vote"
    )
    vote_exprs = ("helpful_yes", "total_vote - helpful_yes")
    scored = with_sql_columns(
        reviews.filter("helpful_yes BETWEEN 0 AND total_vote"),
        vote_diff=vote_difference(*vote_exprs),
        vote_ratio=vote_ratio(*vote_exprs),
        wilson=wilson_lower_bound(*vote_exprs, confidence),
    )
    ranked = top_per_group(
        scored,
        ["movie_id"],
        [round_for_comparison("wilson").desc(), "review_id"],
        limit,
    )
    return ranked.select(
        "movie_id", "rank_no", "review_id", "vote_diff", "vote_ratio", "wilson"
    )


@job
def review_date_features(
    spark: SparkSession, data_dir: str, *, as_of: str = AS_OF
) -> DataFrame:
    """Extract calendar features from each review's timestamp, including calendar years and months before `as_of`."""
    features = calendar_features("reviewed_at", dt.date.fromisoformat(as_of))
    reviews = _read_distinct_reviews(spark, data_dir, "reviewed_at").select(
        "review_id", *features
    )
    return reviews.withColumnsRenamed({"year": "review_year", "month": "review_month"})


@job
def store_hybrid_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    comment_purchase_rating_weights: Sequence[float] = (0.32, 0.26, 0.42),
    bar_weight: float = 0.6,
) -> DataFrame:
    """Rank the catalogue by a weighted blend of comment count, purchase count, store rating and Bayesian rating."""
    movies = read_table(spark, data_dir, "movies")
    count_columns = ["comment_count", "purchase_count"]
    score_columns = aliased_columns(
        weighted_score=weighted_blend(
            [*count_columns, "store_rating"], comment_purchase_rating_weights
        ),
        bar_score=bayesian_rating(_star_vote_exprs("five_star_votes", 5)),
    )
    scored = (
        MinMaxScale(count_columns, 1.0, 5.0)
        .fit(movies)
        .transform(movies)
        .select("movie_id", *score_columns)
    )
    scored = with_sql_columns(
        scored,
        hybrid_score=weighted_blend(
            ["bar_score", "weighted_score"], [bar_weight, 1 - bar_weight]
        ),
    )
    ranked, _ = row_numbers(
        scored,
        [round_for_comparison("hybrid_score").desc_nulls_last(), "movie_id"],
        "rank_no",
    )
    return ranked


@job
def movie_vote_charts(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 20,
    min_votes: int = 400,
    prior_votes: float = 2500,
) -> DataFrame:
    """Build four top-N movie rankings, each combining vote average and vote count differently."""
    movies = read_table(spark, data_dir, "movies")
    mean_vote = movies.agg(F.avg("vote_average")).first()[0]
    score_exprs = {
        "average": f"IF(vote_count > {min_votes:d}, vote_average, NULL)",
        "average_count": "vote_average * vote_count_scaled",
        "weighted": shrunk_rating("vote_average", "vote_count", mean_vote, prior_votes),
        "bayesian": bayesian_rating(_star_vote_exprs("ten_star_votes", 10)),
    }
    scaled = (
        MinMaxScale(["vote_count"], 1.0, 10.0, "_scaled").fit(movies).transform(movies)
    )
    scores = melt(
        with_sql_columns(scaled, **score_exprs),
        list(score_exprs),
        "double",
        keep=["movie_id", "title"],
    )
    non_null_scores = scores.filter("value IS NOT NULL")
    ranked = top_per_group(
        non_null_scores,
        ["column_name"],
        [round_for_comparison("value").desc(), "movie_id"],
        limit,
    )
    return ranked.selectExpr(
        "column_name AS chart", "rank_no", "movie_id", "title", "value AS score"
    )
