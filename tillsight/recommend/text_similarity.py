"""TF-IDF weighting and top-k cosine similarity search without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numbers import round_for_comparison
from tillsight.functions.sql_text import with_sql_columns, aliased_columns, quoted
from tillsight.functions.text import tokens
from tillsight.operators.joins import join_lookup
from tillsight.operators.ordering import top_per_group
from tillsight.recommend.cosines import (
    compute_top_dot_products,
    compute_pair_dot_products,
)
from tillsight.runtime import checkpoint

STOP_WORDS = ("an", "and", "for", "in", "is", "of", "on", "the", "to", "with")
PARTNERS = 100


@dataclass(frozen=True)
class Corpus:
    """`weights` has one row per `doc` and `term`, with the L2-normalized `weight` and document frequency `df`.

    Documents with identical term counts have the same `content` hash.
    """

    weights: DataFrame
    documents: int


def compute_tf_idf(
    frame: DataFrame, key: str, text: str, stop_words: Sequence[str] | str = STOP_WORDS
) -> Corpus:
    """Compute L2-normalized TF-IDF weights from `count * (ln((1 + documents) / (1 + df)) + 1)`.

    Null text is treated as empty. `stop_words` is a list, or a language such as "english" for Spark's built-in list.
    """
    if isinstance(stop_words, str):
        stop_words = StopWordsRemover.loadDefaultStopWords(stop_words)
    num_docs = frame.count()
    terms = frame.selectExpr(
        f"{quoted(key)} AS doc", f"explode({tokens(text, stop_words)}) AS term"
    )
    term_counts = checkpoint(terms.groupBy("doc", "term").count(), free_shuffles=True)
    doc_freqs = checkpoint(term_counts.groupBy("term").agg(F.count("*").alias("df")))
    raw_weights = with_sql_columns(
        join_lookup(term_counts, doc_freqs, ["term"]),
        weight=f"count * (ln({num_docs + 1} / (1 + df)) + 1)",
    )
    normalized_weight = (
        "weight / sqrt(sum(weight * weight) OVER (PARTITION BY doc)) AS weight"
    )
    hashes = ", ".join(
        f"bit_xor(xxhash64({seed}, term, count)) OVER (PARTITION BY doc)"
        for seed in (1, 2)
    )
    weights = raw_weights.selectExpr(
        "doc", "term", normalized_weight, "df", f"struct({hashes}) AS content"
    )
    return Corpus(checkpoint(weights, free_shuffles=True), num_docs)


def find_most_similar(
    corpus: Corpus,
    limit: int,
    max_partners: int | None = None,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return each document's exact top `limit` neighbours with positive cosine similarity.

    The output columns are `doc`, `other`, `score` and `rank_no`. If `seeds` is given, neighbours are computed only
    for its `doc` values.

    Only the first `limit` + 1 documents in a group of duplicates can appear as neighbours. Later duplicates have the
    same neighbours as the last of these, so they are removed before pairing and reuse its results.

    Scores are accumulated over blocks of an inverted index, and each task emits only the top matches per block. The
    most frequent terms with a document frequency above `max_partners` would generate too many candidates, so they
    are only scored for pairs that can still reach the top `limit`. `max_partners` affects performance, not the result.
    """
    if max_partners is None:
        max_partners = min(max(corpus.documents // 10, 500), 5_000)
    content_hashes = corpus.weights.select("doc", "content").distinct()
    weights = corpus.weights.drop("content")
    representatives = top_per_group(
        content_hashes, ["content"], ["doc"], limit + 1
    ).filter(f"rank_no > {limit:d}")
    representatives = checkpoint(
        representatives.selectExpr("content", "doc AS stand_in")
    )
    seeds = None if seeds is None else checkpoint(seeds.select("doc").distinct())
    if representatives.isEmpty():
        return _compute_exact_top_k(weights, limit, max_partners, seeds)

    duplicates = checkpoint(
        join_lookup(content_hashes, representatives, ["content"])
        .filter("doc > stand_in")
        .drop("content")
    )
    weights = join_lookup(weights, duplicates.select("doc"), ["doc"], "left_anti")
    duplicates = _filter_to_seeds(duplicates, seeds)
    query_docs = (
        None
        if seeds is None
        else checkpoint(seeds.union(duplicates.select("stand_in")).distinct())
    )
    matches = checkpoint(
        _compute_exact_top_k(weights, limit, max_partners, query_docs),
        free_shuffles=True,
    )
    duplicate_matches = join_lookup(
        duplicates, matches.withColumnRenamed("doc", "stand_in"), ["stand_in"]
    ).drop("stand_in")
    return _filter_to_seeds(matches, seeds).unionByName(duplicate_matches)


def _filter_to_seeds(rows: DataFrame, seeds: DataFrame | None) -> DataFrame:
    return rows if seeds is None else join_lookup(rows, seeds, ["doc"], "left_semi")


def _compute_exact_top_k(
    weights: DataFrame, limit: int, max_partners: int, seeds: DataFrame | None
) -> DataFrame:
    index = with_sql_columns(weights, is_widespread=f"df > {max_partners}")
    return _accumulate(_filter_to_seeds(weights, seeds), index, limit)


def find_most_similar_approx(
    corpus: Corpus, limit: int, candidates_per_term: int = PARTNERS
) -> DataFrame:
    """Approximate `find_most_similar` in time linear in the corpus size; scores are exact, but matches may be missed.

    Each term's champion list holds the `candidates_per_term` documents where its weight is highest. The pairs with
    the highest partial scores from these lists are then rescored over all their terms.
    """
    # Add a hash of each document's vocabulary as a synthetic term, so that duplicates become candidates for each other.
    vocabulary_term = aliased_columns(
        term="concat(' ', bit_xor(xxhash64(term)))", weight="1D"
    )
    terms = corpus.weights.select("doc", "term", "weight").union(
        corpus.weights.groupBy("doc").agg(*vocabulary_term)
    )
    top_postings = top_per_group(
        terms,
        ["term"],
        [round_for_comparison("weight").desc(), "doc"],
        candidates_per_term,
    )
    # A term that occurs in only one document generates no candidate pairs.
    top_postings = with_sql_columns(
        top_postings, holders="count(*) OVER (PARTITION BY term)"
    ).filter("holders > 1")
    top_postings = checkpoint(
        top_postings.selectExpr("doc", "term", "weight", "FALSE AS is_widespread"),
        free_shuffles=True,
    )
    candidates = _accumulate(terms, top_postings, 2 * limit).select("doc", "other")
    return _select_top_k(
        compute_pair_dot_products(
            checkpoint(candidates, free_shuffles=True), corpus.weights
        ),
        limit,
    )


def _select_top_k(scores: DataFrame, limit: int) -> DataFrame:
    return top_per_group(
        scores, ["doc"], [round_for_comparison("score").desc(), "other"], limit
    )


def _accumulate(queries: DataFrame, index: DataFrame, limit: int) -> DataFrame:
    """Return each query's top `limit` dot products with other documents across the entire `index`."""
    return _select_top_k(compute_top_dot_products(queries, index, limit), limit)
