"""Tests for neighbour search among many users who rated the same items."""

import numpy as np

from tests.shuffles import measure_shuffle
from tests.support import collect_sorted_rows
from tillsight.recommend.collaborative import RatingMatrix, find_neighbourhoods


def test_user_pairs_are_not_shuffled(spark, table):
    ratings = np.random.default_rng(1).integers(2, 11, (600, 12)) / 2
    rows = [(user, item, rating) for (user, item), rating in np.ndenumerate(ratings)]
    ratings_df = table(rows, "user_id bigint, item bigint, rating double")
    shuffle = measure_shuffle(
        spark,
        lambda: find_neighbourhoods(
            RatingMatrix(ratings_df, ratings_df.select("item").distinct(), 12)
        ),
    )
    expected_pairs = np.argwhere(
        (np.corrcoef(ratings).round(9) >= 0.65) & ~np.eye(600, dtype=bool)
    )
    assert collect_sorted_rows(shuffle.result.links.select("taste", "other")) == list(
        map(tuple, expected_pairs.tolist())
    )
    assert 0 < shuffle.rows < 5 * len(rows)
