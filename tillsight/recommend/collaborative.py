"""Collaborative filtering with Pearson correlation on long-format rating tables, without pivoting."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numbers import round_for_comparison
from tillsight.functions.sql_text import with_sql_columns, aliased_columns
from tillsight.operators.joins import join_lookup, join_many
from tillsight.operators.ordering import row_numbers, top_per_group
from tillsight.recommend.pearson import (
    SUMS,
    compute_top_correlations_per_tile,
    correlate_tastes,
)
from tillsight.recommend.tallies import aggregate_votes
from tillsight.runtime import checkpoint, checkpoint_to_parquet, run_concurrently

# Aggregates over paired ratings x and y. Comparing min and max detects zero variance without a tolerance.
_PEARSON = {
    "shared": "count(*)",
    "correlation": """IF(min(x) < max(x) AND min(y) < max(y),
        try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))), NULL)""",
}
# Heavy users rated at least this many titles and this fraction of all titles. For them, matrix multiplication
# is cheaper than a self-join.
_BUSY_TITLES, _BUSY_SHARE = 100, 1 / 8


@dataclass(frozen=True)
class RatingMatrix:
    """Sparse user-item rating matrix.

    `cells` holds the mean `rating` per `user_id` and `item`; `titles` assigns item indices in title order.
    """

    cells: DataFrame
    titles: DataFrame
    title_count: int


def build_rating_matrix(
    ratings: DataFrame, movies: DataFrame, min_ratings: float | None = None
) -> RatingMatrix:
    """Build the rating matrix for titles with more than `min_ratings` ratings, merging movies that share a title.

    `min_ratings` defaults to the total rating count divided by 2,000, capped at 1,000.
    """
    valid_ratings = ratings.filter("rating IS NOT NULL").select(
        "user_id", "movie_id", "rating"
    )
    counts_by_movie = checkpoint(valid_ratings.groupBy("movie_id").count())
    if min_ratings is None:
        min_ratings = min(
            1000, (counts_by_movie.agg(F.sum("count")).first()[0] or 0) / 2000
        )
    movie_titles = movies.filter("title IS NOT NULL").select("movie_id", "title")
    counts_by_title = (
        counts_by_movie.join(movie_titles, "movie_id")
        .groupBy("title")
        .agg(F.sum("count").alias("count"))
    )
    titles, title_count = row_numbers(
        counts_by_title.filter(F.col("count") > min_ratings).select("title"),
        ["title"],
        "item",
    )
    items = join_lookup(movie_titles, titles, ["title"]).select("movie_id", "item")
    cells = (
        join_lookup(valid_ratings, items, ["movie_id"])
        .groupBy("user_id", "item")
        .agg(F.avg("rating").alias("rating"))
    )
    return RatingMatrix(checkpoint(cells), titles, title_count)


def find_similar_titles(
    matrix: RatingMatrix, limit: int, seeds: DataFrame | None = None
) -> DataFrame:
    """Return the `limit` most correlated titles for each title, or only for each `title` in `seeds` if given.

    Correlations use the users who rated both titles, so only co-rated titles are paired. Pairs are aggregated
    map-side into running moments, so popular titles do not become hot keys. When heavy users would generate most
    of the pairs, they skip the self-join: their contribution is computed in tiles that keep only the top results.
    """
    cells = query_cells = matrix.cells
    if seeds is not None:
        seed_items = checkpoint(
            matrix.titles.join(seeds.select("title").distinct(), "title").select("item")
        )
        query_cells = checkpoint(join_lookup(cells, seed_items, ["item"], "left_semi"))

    is_heavy = f"count >= {max(_BUSY_TITLES, _BUSY_SHARE * matrix.title_count)}"
    counts_by_user = cells.groupBy("user_id").count()
    heavy_user_count, heavy_users_dominate = counts_by_user.selectExpr(
        f"count_if({is_heavy})",
        f"2 * sum(IF({is_heavy}, pow(count, 2), 0)) > sum(pow(count, 2))",
    ).first()
    if heavy_users_dominate:
        heavy_users = checkpoint(counts_by_user.filter(is_heavy).select("user_id"))
        light_inputs, heavy_inputs = (
            [
                join_lookup(df, heavy_users, ["user_id"], how)
                for df in (query_cells, cells)
            ]
            for how in ("left_anti", "left_semi")
        )
        partial_sums = (
            _join_co_ratings(*light_inputs)
            .groupBy("item", "other")
            .agg(*aliased_columns(**SUMS))
        )
        pairs = compute_top_correlations_per_tile(
            partial_sums, *heavy_inputs, matrix.title_count, heavy_user_count, limit
        )
    else:
        co_ratings = _join_co_ratings(query_cells, cells).filter(
            "item < other" if seeds is None else "item != other"
        )
        pairs = (
            co_ratings.groupBy("item", "other")
            .agg(*aliased_columns(**_PEARSON))
            .filter("correlation IS NOT NULL")
        )
        if seeds is None:
            pairs = pairs.selectExpr(
                "stack(2, item, other, other, item) AS (item, other)",
                "correlation",
                "shared",
            )

    top_pairs = checkpoint(
        top_per_group(
            pairs,
            ["item"],
            [round_for_comparison("correlation").desc(), "other"],
            limit,
        )
    )
    title_lookup = matrix.titles.selectExpr(
        "item AS other", "title AS recommended_title"
    )
    return join_lookup(
        top_pairs.join(matrix.titles, "item"), title_lookup, ["other"]
    ).selectExpr(
        "title", "rank_no", "recommended_title", "correlation", "shared AS shared_users"
    )


def _join_co_ratings(query_cells: DataFrame, cells: DataFrame) -> DataFrame:
    """Pair each user's rating `x` of a query `item` with their rating `y` of every `other` item they rated.

    Heavy users are spread across tasks to limit skew.
    """
    query_ratings = query_cells.selectExpr("user_id", "item", "rating AS x")
    return join_many(
        query_ratings,
        cells.selectExpr("user_id", "item AS other", "rating AS y"),
        ["user_id"],
    )


@dataclass(frozen=True)
class Neighbourhoods:
    """User similarity graph. Users with identical ratings share a profile, keyed by their lowest user ID (`taste`).

    `members` maps each `user_id` to its profile, and `askers` is the subset whose neighbours were queried. `links`
    holds an edge from each queried `taste` to each neighbouring profile (`other`), with their `correlation` over
    the `shared` titles. A profile with multiple members has a self-edge.
    """

    members: DataFrame
    askers: DataFrame
    links: DataFrame


def find_neighbourhoods(
    matrix: RatingMatrix,
    overlap: float = 0.6,
    min_correlation: float = 0.65,
    strict: bool = False,
    min_shared: int = 0,
    seeds: DataFrame | None = None,
) -> Neighbourhoods:
    """Find the neighbours of every user, or only of each `user_id` in `seeds` if given.

    A neighbour must have rated more than the `overlap` fraction of the user's titles and at least `min_shared` of
    them, with a correlation of at least `min_correlation`. With `strict`, the correlation must exceed that threshold.

    Correlation requires two shared titles and non-zero variance, so users with constant ratings or only one rated
    title are never paired.
    """
    # Fingerprint each user's ratings with two order-independent 64-bit hashes to avoid collecting them into one row.
    hashes = {
        f"hash_{seed}": f"bit_xor(xxhash64({seed}, item, rating))" for seed in (1, 2)
    }
    user_aggs = aliased_columns(
        size="count(*)", varies="min(rating) < max(rating)", **hashes
    )
    users, popularity = run_concurrently(
        matrix.cells.sparkSession,
        lambda: checkpoint(matrix.cells.groupBy("user_id").agg(*user_aggs)),
        lambda: checkpoint(
            matrix.cells.groupBy("item").agg(*aliased_columns(raters="count(*)"))
        ),
    )
    profile_keys = ["size", "varies", *hashes]
    profiles = checkpoint(
        users.groupBy(*profile_keys).agg(
            *aliased_columns(taste="min(user_id)", has_twins="count(*) > 1")
        )
    )
    members = join_lookup(users, profiles, profile_keys).select("user_id", "taste")
    query_users = (
        members
        if seeds is None
        else checkpoint(members.join(seeds.select("user_id").distinct(), "user_id"))
    )

    overlap_ratio = Fraction(overlap).limit_denominator(10**6)
    min_shared_expr = f"greatest(size * {overlap_ratio.numerator} DIV {overlap_ratio.denominator} + 1, {min_shared:d}, 2)"
    scaled_min_corr = round(min_correlation * 1e9) + strict
    thresholds = profiles.filter("varies").selectExpr(
        "taste",
        "has_twins",
        f"{min_shared_expr} AS needed",
        f"{scaled_min_corr:d}L AS least",
    )
    cells = join_lookup(
        matrix.cells.withColumnRenamed("user_id", "taste"), popularity, ["item"]
    )
    # Anchor on the median-popularity title, which best predicts the other titles in a profile.
    anchor = "sort_array(collect_list(struct(raters, item)))[int(count(*) DIV 2)].item"
    vectors = cells.groupBy("taste").agg(
        *aliased_columns(cells="collect_list(struct(item, rating))", anchor=anchor)
    )
    query_vectors = vectors = checkpoint(
        vectors.join(thresholds, "taste"), free_shuffles=True
    )
    if seeds is not None:
        query_vectors = join_lookup(
            vectors, query_users.select("taste").distinct(), ["taste"], "left_semi"
        )
    return Neighbourhoods(
        members,
        query_users,
        checkpoint_to_parquet(correlate_tastes(query_vectors, vectors)),
    )


def compute_neighbour_scores(
    neighbourhoods: Neighbourhoods,
    ratings: DataFrame,
    movies: DataFrame,
    min_score: float = 3.5,
    limit: int | None = None,
) -> DataFrame:
    """Score catalogue movies for each query user as the mean of correlation times rating over neighbours' `votes`.

    Only scores above `min_score` are kept. Votes are summed per rating profile, then the user's own are subtracted.
    If `limit` is set, scores outside a user's top `limit` may be pruned.
    """
    valid_ratings = ratings.filter("rating IS NOT NULL")
    user_votes = valid_ratings.groupBy("user_id", "movie_id").agg(
        *aliased_columns(total="sum(rating)", votes="count(*)")
    )
    user_votes = join_lookup(
        user_votes, movies.select("movie_id"), ["movie_id"], "left_semi"
    )
    user_votes = checkpoint(
        join_lookup(user_votes, neighbourhoods.members, ["user_id"]), free_shuffles=True
    )
    vote_aggs = aliased_columns(total="sum(total)", votes="sum(votes)")
    profile_votes = checkpoint(
        user_votes.groupBy(F.col("taste").alias("other"), "movie_id").agg(*vote_aggs),
        free_shuffles=True,
    )
    lower_bound = min_score - 1e-9
    above_min_score = round_for_comparison("try_divide(total, votes)") > round(
        min_score * 1e9
    )

    def compute_scores(totals: DataFrame, user_column: str) -> DataFrame:
        filtered_totals = totals.filter(above_min_score)
        return filtered_totals.selectExpr(
            f"{user_column} AS user_id", "movie_id", "total / votes AS score", "votes"
        )

    # A single-user profile's totals give that user's scores directly, so they need no checkpoint or join.
    shared_profiles = checkpoint(
        neighbourhoods.members.filter("user_id != taste").select("taste").distinct()
    )
    if shared_profiles.isEmpty():
        return compute_scores(
            aggregate_votes(neighbourhoods.links, profile_votes, lower_bound, limit),
            "taste",
        )
    singleton_links, shared_links = (
        join_lookup(neighbourhoods.links, shared_profiles, ["taste"], how)
        for how in ("left_anti", "left_semi")
    )
    shared_totals = checkpoint_to_parquet(
        aggregate_votes(shared_links, profile_votes, lower_bound).filter(
            F.col("with_twins") | above_min_score
        )
    )
    user_votes = join_lookup(user_votes, shared_profiles, ["taste"], "left_semi")
    user_totals = join_many(neighbourhoods.askers, shared_totals, ["taste"]).join(
        user_votes.selectExpr(
            "user_id",
            "movie_id",
            "TRUE AS with_twins",
            "total AS own_total",
            "votes AS own_votes",
        ),
        ["user_id", "movie_id", "with_twins"],
        "left",
    )
    neighbour_totals = with_sql_columns(
        user_totals,
        total="total - coalesce(own_total, 0)",
        votes="votes - coalesce(own_votes, 0)",
    )
    return compute_scores(
        aggregate_votes(singleton_links, profile_votes, lower_bound, limit), "taste"
    ).union(compute_scores(neighbour_totals, "user_id"))
