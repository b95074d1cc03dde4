"""Tests for aggregating neighbour ratings in dense neighbourhoods."""

from tests.shuffles import measure_shuffle
from tillsight.recommend import tallies
from tillsight.recommend.collaborative import Neighbourhoods, compute_neighbour_scores


def score_dense_neighbourhood(spark, **options):
    """Compute scores for 100 fully connected users, each rating 20 movies that no other user rated."""
    members = spark.range(100).selectExpr("id AS user_id", "id AS taste")
    links = spark.range(10_000).selectExpr(
        "id DIV 100 AS taste", "id % 100 AS other", "1D AS correlation"
    )
    ratings = spark.range(2000).selectExpr(
        "id DIV 20 AS user_id", "id AS movie_id", "4D + id % 2 AS rating"
    )
    neighbourhoods = Neighbourhoods(members, members, links.filter("taste != other"))
    return compute_neighbour_scores(
        neighbourhoods, ratings, spark.range(2000).toDF("movie_id"), **options
    )


def test_scores_are_not_shuffled_for_unique_rating_profiles(spark, monkeypatch):
    monkeypatch.setattr(tallies, "FEWEST_TILED_LINKS", 0)
    shuffle = measure_shuffle(spark, lambda: score_dense_neighbourhood(spark).count())
    assert shuffle.result == 100 * 99 * 20 and 0 < shuffle.rows < shuffle.result / 5


def test_limit_keeps_only_top_scores_per_tile(spark, monkeypatch):
    monkeypatch.setattr(tallies, "FEWEST_TILED_LINKS", 0)
    scores = score_dense_neighbourhood(spark, limit=3).collect()
    first_user_scores = sorted(
        (-row.score, row.movie_id) for row in scores if row.user_id == 0
    )
    assert (
        first_user_scores[:3] == [(-5, 21), (-5, 23), (-5, 25)]
        and len(scores) == 100 * 3 * 2
    )
