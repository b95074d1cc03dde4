"""Tests for blockwise cosine similarity between texts. The texts are synthetic."""

import numpy as np
import pytest

from tests.shuffles import measure_shuffle
from tillsight.recommend import cosines
from tillsight.recommend.text_similarity import (
    find_most_similar,
    find_most_similar_approx,
    compute_tf_idf,
)


@pytest.fixture
def corpus(table):
    term_ids = np.random.default_rng(4).integers(0, 60, (400, 15))
    texts_df = table(
        enumerate(" ".join(f"w{term_id}" for term_id in doc) for doc in term_ids),
        "id long, text string",
    )
    return compute_tf_idf(texts_df, "id", "text")


def pairwise_cosine_similarities(corpus) -> np.ndarray:
    matrix = np.zeros((400, 60))
    for row in corpus.weights.collect():
        matrix[row.doc, int(row.term[1:])] = row.weight
    return matrix @ matrix.T - np.eye(400)


def test_frequent_terms_do_not_shuffle_document_pairs(spark, corpus, monkeypatch):
    monkeypatch.setattr(cosines, "WEIGHTS_PER_BLOCK", 2000)
    metrics = measure_shuffle(
        spark,
        lambda: find_most_similar(corpus, 5, 85)
        .select("doc", "rank_no", "other")
        .collect(),
    )
    expected_ids = np.argsort(
        -pairwise_cosine_similarities(corpus).round(9), axis=1, kind="stable"
    )[:, :5]
    assert [
        row.other for row in sorted(metrics.result)
    ] == expected_ids.ravel().tolist()
    assert 0 < metrics.rows < 4 * corpus.weights.count()


def test_candidates_are_scored_without_replicating_weights_per_pair(
    as_if_huge, spark, corpus
):
    metrics = measure_shuffle(
        spark, lambda: find_most_similar_approx(corpus, 10).collect()
    )
    expected = pairwise_cosine_similarities(corpus)
    assert [row.score for row in metrics.result] == pytest.approx(
        [expected[row.doc, row.other] for row in metrics.result]
    )
    assert (
        len(metrics.result) == 4000 and 0 < metrics.size < 400 * corpus.weights.count()
    )
