"""Tests for recommenders on small skewed tables, compared with brute-force all-pairs SQL."""

import datetime as dt
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from tests.support import assert_same_table, collect_sorted_rows, run_sql, write_rows
from tillsight.plans import baskets
from tillsight.plans.films_sql import CONTENT_RECOMMENDATIONS
from tillsight.recommend import collaborative, pearson, tallies, text_similarity
from tillsight.recommend.rules import generate_association_rules, frequent_sets
from tillsight.recommend.text_similarity import find_most_similar, compute_tf_idf
from tillsight.sources.tables import read_table


@pytest.fixture
def plots(spark, tmp_path) -> str:
    """Write synthetic movie overviews with high-frequency terms, many duplicates, and templated and empty texts."""
    rng = np.random.default_rng(7)
    texts = [
        " ".join(f"w{min(word, 400)}" for word in rng.zipf(1.3, rng.integers(1, 25)))
        for _ in range(200)
    ]
    texts += ["w1 w2 same old story"] * 90 + [
        f"form letter w3 number{n}" for n in range(60)
    ]
    texts += [f"form letter {text}" for text in texts[:30]] + [None, "", "the and of"]
    rng.shuffle(texts)
    rows = [
        {"movie_id": n, "title": str(n), "overview": text}
        for n, text in enumerate(texts)
    ]
    return write_rows(tmp_path, "movies", rows)


@pytest.fixture
def ratings(spark, tmp_path) -> str:
    """Write ratings skewed to popular movies, with sparse, zero-variance and identical users and one who rated every movie."""
    rng, rows = np.random.default_rng(8), []

    def add_rating(user_id, movie_id, rating):
        rated_at = dt.datetime(2024, 1, rng.integers(1, 4))
        rows.append(
            {
                "user_id": user_id,
                "movie_id": int(movie_id),
                "rating": rating,
                "rated_at": rated_at,
            }
        )

    for user_id in range(90):
        for movie_id in np.minimum(rng.zipf(1.4, rng.integers(2, 30)), 24):
            add_rating(
                user_id,
                movie_id,
                (
                    3.0
                    if user_id < 3
                    else min(5.0, 2 + movie_id % 3 + rng.integers(0, 4) / 2)
                ),
            )
    for user_id in range(90, 130):
        for movie_id, rating in (
            (1, 3.0),
            (2, 5.0),
            (3, 2.5),
            (21, 3.0 + user_id % 3),
            (5, None),
        ):
            add_rating(user_id, movie_id, rating)
    for movie_id in range(1, 25):
        add_rating(999, movie_id, 3.0 + movie_id % 3)
    titles = {movie_id: f"Film {movie_id % 19}" for movie_id in range(1, 21)} | {
        21: None
    }
    write_rows(
        tmp_path,
        "movies",
        [{"movie_id": movie_id, "title": title} for movie_id, title in titles.items()],
    )
    return write_rows(tmp_path, "movie_ratings", rows)


def test_min_support_threshold_is_inclusive(spark):
    items_expr = "IF(id < 7, array('c', 'a', 'b', 'a'), array(string(id)))"
    basket_items = spark.range(700).selectExpr("id", f"explode({items_expr}) AS item")
    itemsets = frequent_sets(basket_items, ["id"], "item", 0.01)
    assert sorted("".join(row["items"]) for row in itemsets.collect()) == [
        "a",
        "ab",
        "abc",
        "ac",
        "b",
        "bc",
        "c",
    ]
    rules = generate_association_rules(itemsets).collect()
    assert len(rules) == 12 and (["b"], ["a", "c"]) in [row[:2] for row in rules]
    assert {(row.confidence, row.lift, row.conviction) for row in rules} == {
        (1, 100, None)
    }
    assert frequent_sets(basket_items, ["id"], "item", 0.011).isEmpty()


def test_association_rules_by_description_and_for_unknown_country(
    spark, data_dir, tmp_path
):
    assert baskets.retail_basket_recommendations(
        spark, data_dir, country="Atlantis"
    ).isEmpty()
    rule = baskets.retail_association_rules(
        spark, data_dir, str(tmp_path), item="description"
    ).first()
    support_by_itemset = {
        tuple(row["items"]): row.support
        for row in spark.read.parquet(str(tmp_path / "frequent_sets")).collect()
    }
    assert (
        support_by_itemset[tuple(sorted(rule.antecedent + rule.consequent))]
        == rule.support
    )


@pytest.mark.parametrize("max_partners", [1, 25, 1000])
def test_pruning_high_frequency_terms_does_not_change_result(
    scattered, plots, max_partners
):
    corpus = compute_tf_idf(
        read_table(scattered, plots, "movies"), "movie_id", "overview"
    )
    matches = find_most_similar(corpus, 10, max_partners)
    result = matches.selectExpr(
        "string(doc) AS title", "rank_no", "other AS movie_id", "score"
    )
    assert_same_table(result, run_sql(plots, CONTENT_RECOMMENDATIONS))


def test_search_for_seed_documents_matches_full_search(spark, plots):
    corpus = compute_tf_idf(read_table(spark, plots, "movies"), "movie_id", "overview")
    matches = find_most_similar(
        corpus, 10, max_partners=25, seeds=spark.range(0, 1000, 7).toDF("doc")
    )
    result = matches.selectExpr(
        "string(doc) AS title", "rank_no", "other AS movie_id", "score"
    )
    assert_same_table(
        result,
        run_sql(plots, f"FROM ({CONTENT_RECOMMENDATIONS}) WHERE title::INT % 7 = 0"),
    )


def test_duplicate_documents_avoid_all_pairs_comparison(spark, monkeypatch):
    doc_counts = []
    original_accumulate = text_similarity._accumulate

    def accumulate_spy(queries, index, limit):
        doc_counts.extend(
            df.select("doc").distinct().count() for df in (queries, index)
        )
        return original_accumulate(queries, index, limit)

    monkeypatch.setattr(text_similarity, "_accumulate", accumulate_spy)
    movies = spark.range(3001).selectExpr(
        "id", "IF(id < 3000, 'same old story', 'old tale') AS text"
    )
    matches = find_most_similar(compute_tf_idf(movies, "id", "text"), 10)
    assert set(doc_counts) == {12} and matches.count() == 30_010
    assert [
        row[0]
        for row in collect_sorted_rows(matches.filter("doc = 2999").select("other"))
    ] == list(range(10))


def rmse(scored, prediction=None) -> float:
    return (
        (scored.rating - (scored.prediction if prediction is None else prediction)) ** 2
    ).mean() ** 0.5


def test_candidate_pairs_exclude_users_with_undefined_correlation(table, monkeypatch):
    rows = [(user, 1, user / 100) for user in range(100, 400)]
    rows += [(user, item, user / 100) for user in range(400, 500) for item in (1, 2, 3)]
    rows += [(user, item, float(user + item)) for user in (1, 2) for item in (1, 2, 3)]
    ratings_df = table(rows, "user_id bigint, item bigint, rating double")
    pair_counts = []

    def correlate_spy(pairs, ratings_df):
        pair_counts.append(pairs.count())
        return pearson.correlate_tastes(pairs, ratings_df)

    monkeypatch.setattr(collaborative, "correlate_tastes", correlate_spy)
    result = collaborative.find_neighbourhoods(
        collaborative.RatingMatrix(ratings_df, ratings_df.select("item").distinct(), 3)
    )
    assert collect_sorted_rows(result.links.select("taste", "other")) == [
        (1, 2),
        (2, 1),
    ]
    assert pair_counts == [2] and result.members.count() == 402


@pytest.mark.parametrize(
    "votes_per_tile", [40, 10**6], ids=["crowded tastes", "all in tiles"]
)
def test_tiled_vote_aggregation_matches_brute_force(table, monkeypatch, votes_per_tile):
    monkeypatch.setattr(tallies, "FEWEST_TILED_LINKS", 0)
    monkeypatch.setattr(tallies, "VOTES_PER_TILE", votes_per_tile)
    pairs = [
        (profile, neighbour)
        for profile in range(1, 12)
        for neighbour in range(profile % 2, 22, profile)
    ]
    similarities = [
        (profile, neighbour, 1 - (profile + neighbour) % 3 / 8)
        for profile, neighbour in pairs
    ]
    rating_totals = [
        (rater, movie, 5.0 + rater * movie % 6, 2)
        for rater in range(1, 20)
        for movie in range(0, 18, rater)
    ]
    sums = defaultdict(lambda: np.zeros(3))
    for (profile, neighbour, correlation), (rater, movie, total, votes) in product(
        similarities, rating_totals
    ):
        if neighbour == rater:
            sums[profile, movie] += correlation * total, votes, profile == neighbour
    expected = [
        (*key, total, votes, self_pairs > 0)
        for key, (total, votes, self_pairs) in sums.items()
    ]
    result = tallies.aggregate_votes(
        table(
            [*similarities, (99, 0, 1.0)],
            "taste bigint, other bigint, correlation double",
        ),
        table(
            rating_totals, "other bigint, movie_id bigint, total double, votes bigint"
        ),
        floor=3.0,
    )
    qualifying_rows = sorted(row for row in expected if row[4] or row[2] >= 3 * row[3])
    assert collect_sorted_rows(
        result.filter("with_twins OR total >= 3 * votes")
    ) == qualifying_rows and len(qualifying_rows) < len(expected)
