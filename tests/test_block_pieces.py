"""Tests that tasks unpack blocks in chunks of bounded size. The texts and ratings are synthetic."""

import numpy as np
import pandas as pd
import pytest

from tillsight.operators import blocks
from tillsight.recommend import cosines, pearson, tallies
from tillsight.recommend.collaborative import RatingMatrix, find_neighbourhoods


def text_matches(spark):
    index_df = spark.range(3000).selectExpr(
        "id DIV 10 AS doc", "string(id % 47) AS term", "2 + sin(id) AS weight"
    )
    matches_df = cosines.compute_top_dot_products(
        index_df.where("doc < 60"),
        index_df.selectExpr("*", "term < '2' AS is_widespread"),
        3,
    )
    ranked = (
        matches_df.toPandas()
        .round(9)
        .sort_values(["score", "other"], ascending=[False, True])
    )
    return ranked.groupby("doc").head(3)


def taste_links(spark):
    ratings_df = spark.range(3000).selectExpr(
        "id DIV 10 AS user_id", "id % 13 AS item", "pmod(hash(id), 9) / 2 AS rating"
    )
    return find_neighbourhoods(
        RatingMatrix(ratings_df, spark.range(13).toDF("item"), 13)
    ).links.toPandas()


def vote_tallies(spark):
    links_df = spark.range(3000).selectExpr(
        "id DIV 10 AS taste", "id % 97 AS other", "1 - id % 7 / 20 AS correlation"
    )
    candidates_df = spark.range(3000).selectExpr(
        "id DIV 30 AS other", "id % 499 AS movie_id", "4D AS total", "1L AS votes"
    )
    return tallies.aggregate_votes(links_df, candidates_df, 3.5).toPandas()


@pytest.mark.parametrize(
    "module, search",
    [(cosines, text_matches), (pearson, taste_links), (tallies, vote_tallies)],
)
def test_chunked_blocks_match_unchunked_results(spark, monkeypatch, module, search):
    monkeypatch.setattr(tallies, "FEWEST_TILED_LINKS", 0)
    expected, chunk_sizes = search(spark), []

    def record_chunk_sizes(left, right, *args):
        chunk_sizes.extend(
            len(blocks.unpack(chunk))
            for side in (left, right)
            for chunk in side.rows.toArrow().column(1)
        )
        return blocks.meet_blocks(left, right, *args)

    monkeypatch.setattr(blocks, "ROWS_PER_PIECE", 300, raising=False)
    monkeypatch.setattr(module, "meet_blocks", record_chunk_sizes)
    sort_keys = list(expected.columns[:2])
    pd.testing.assert_frame_equal(
        *(
            pdf.sort_values(sort_keys, ignore_index=True)
            for pdf in (search(spark), expected)
        )
    )
    assert len(expected) > 100 and np.max(chunk_sizes) < 2 * 300
