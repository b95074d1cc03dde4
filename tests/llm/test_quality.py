"""Tests for the Kneser-Ney model and the quality filter. The low-quality texts are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_document,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_rows
from tillsight.llm import kneser_ney, ngram_counts
from tillsight.llm.kneser_ney import estimate_discounts, fit_kneser_ney, score_documents
from tillsight.llm.ngram_counts import pack_block, unpack_block
from tillsight.llm.quality import classify_quality

END, UNKNOWN = " end", " unknown"


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the standard Kneser-Ney recursion."""

    def __init__(self, texts: list[str]):
        self.words = {word for text in texts for word in text.split()} | {END, UNKNOWN}
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.after = defaultdict(Counter)
        self.discounts = {}
        for context_length in (2, 1, 0):
            n = Counter(counts.values())
            estimates = [
                n[k] and k - (k + 1) * n[1] / (n[1] + 2 * n[2] or 1) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            self.discounts[context_length] = [
                0,
                *(
                    estimates
                    if all(0 < d < k for k, d in enumerate(estimates, 1))
                    else (0.5, 1, 1.5)
                ),
            ]
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text: str) -> list[tuple]:
        words = [
            END,
            END,
            *(word if word in self.words else UNKNOWN for word in text.split()),
            END,
        ]
        return list(zip(words, words[1:], words[2:]))

    def chance(self, context: tuple, word: str) -> float:
        backoff_prob = (
            self.chance(context[1:], word) if context else 1 / len(self.words)
        )
        if not (next_counts := self.after.get(context)):
            return backoff_prob
        discount = self.discounts[len(context)]
        discounted_mass = sum(discount[min(count, 3)] for count in next_counts.values())
        return (
            next_counts[word]
            - discount[min(next_counts[word], 3)]
            + discounted_mass * backoff_prob
        ) / next_counts.total()

    def perplexity(self, text: str) -> float:
        probabilities = [self.chance((u, v), w) for u, v, w in self.trigrams(text)]
        return math.exp(-np.mean(np.log(probabilities)))


def generate_skewed_text(seed, num_words: int) -> str:
    """Generate text in which a single word accounts for about a third of all words."""
    rng = random.Random(seed)
    return " ".join(
        "the" if rng.random() < 1 / 3 else f"w{int(rng.paretovariate(0.4))}"
        for _ in range(num_words)
    )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey(
        [generate_skewed_text(seed, 80) for seed in range(10)]
    )
    for context in [
        (END, END),
        ("the", "the"),
        ("w1", "w2"),
        (UNKNOWN, "the"),
        ("the", UNKNOWN),
    ]:
        assert sum(
            reference.chance(context, word) for word in reference.words
        ) == pytest.approx(1)


def test_estimates_discounts_from_counts_of_counts():
    actual = estimate_discounts(np.array([[100.0, 50, 20, 10], [7, 0, 0, 0]]))
    assert actual == pytest.approx(np.array([[0.5, 1.4, 2], [0.5, 1, 1.5]]))


def test_block_compression_round_trip():
    rng = np.random.default_rng(0)
    columns = [
        np.sort(rng.integers(0, 2**63, 500)),
        rng.integers(0, 2**40, 500),
        np.ones(500, dtype=int),
    ]
    assert np.array_equal(unpack_block(pack_block(*columns), 2), columns)


def test_trigram_sort_keys_do_not_overflow_with_large_vocabulary():
    ngrams = np.random.default_rng(0).integers(-(2**63), 2**63, (4, 800_000))
    assert np.array_equal(
        np.argsort(ngram_counts.sort_keys(ngrams)), np.argsort(ngrams[1])
    )


@pytest.mark.parametrize("common_words", [10_000, 20, 0])
def test_sharded_perplexities_match_reference(
    as_if_huge, table, monkeypatch, common_words
):
    monkeypatch.setattr(ngram_counts, "COMMON_WORDS", common_words)
    monkeypatch.setattr(kneser_ney, "DOCUMENTS_PER_TILE", 12)
    training = {
        "aa": [generate_skewed_text(seed, 150) for seed in range(30)],
        "bb": [generate_skewed_text(-seed, 9) for seed in range(1, 5)],
    }
    rows = [
        make_document(0, text, lang)
        for lang, texts in training.items()
        for text in texts
    ]
    model = fit_kneser_ney(
        table(rows, DOCUMENT_SCHEMA).repartition(3), shard_trigrams=800
    )
    if common_words:
        assert model.shorthand().shards_of(np.array([len(training)]))[1] >= 2

    texts = [generate_skewed_text(seed, 1 + seed * 5) for seed in range(20, 38)] + [
        training["aa"][0],
        "never seen",
        "the " * 50,
    ]
    input_df = table(
        [make_document(1, text, lang) for text in texts for lang in training],
        DOCUMENT_SCHEMA,
    ).repartition(2)
    scored_df = score_documents(input_df.selectExpr("*", "text AS own"), model, waves=2)
    actual = {(row.own, row.lang): row.perplexity for row in scored_df.collect()}
    references = {lang: ReferenceKneserNey(training[lang]) for lang in training}
    assert actual == pytest.approx(
        {
            (text, lang): references[lang].perplexity(text)
            for text in texts
            for lang in training
        }
    )


def test_low_resource_language_keeps_rare_words_in_large_corpus(spark, table):
    text_expr = "array_join(transform(sequence(id * 1000, id * 1000 + 999), n -> concat('w', n)), ' ')"
    large_df = spark.range(2200).selectExpr(f"{text_expr} AS text", "'aa' AS lang")
    training = [generate_skewed_text(seed, 60) for seed in range(5)]
    model = fit_kneser_ney(
        large_df.union(
            table([(text, "bb") for text in training], "text string, lang string")
        )
    )
    texts = [*training, generate_skewed_text(9, 60), "never seen"]
    scored_df = score_documents(
        table(
            [make_document(*id_and_text, "bb") for id_and_text in enumerate(texts)],
            DOCUMENT_SCHEMA,
        ),
        model,
        waves=1,
    )
    expected = dict(enumerate(map(ReferenceKneserNey(training).perplexity, texts)))
    assert {row.doc_id: row.perplexity for row in scored_df.collect()} == pytest.approx(
        expected
    )


def test_trigrams_and_shards_are_each_shuffled_once(table, capsys):
    documents = table([make_document(1, "a b c")], DOCUMENT_SCHEMA)
    texts = documents.selectExpr("doc_id AS key", "0 AS language", "text")
    kneser_ney._compute_surprisal(texts, fit_kneser_ney(documents), copies=2).explain()
    # The third exchange aggregates the partial sums.
    assert capsys.readouterr().out.count("Exchange") == 3


def test_classifies_edge_case_rows(odd, table):
    extra_df = table(
        [
            make_document(doc_id, generate_text(doc_id, 40))
            for doc_id in range(200, 240)
        ],
        DOCUMENT_SCHEMA,
    )
    trusted_df = table(
        [(None,), (1,), (4,), (200,), *zip(range(200, 240))], "doc_id long"
    )
    actual = (
        classify_quality(odd.unionByName(extra_df, True), trusted_df)
        .filter("doc_id < 200 OR doc_id IS NULL")
        .collect()
    )
    assert Counter(row.doc_id for row in actual) == Counter(
        row[0] for row in make_edge_case_documents()
    )
    unscored = {(row.doc_id, row.keep) for row in actual if row.perplexity is None}
    blank_ids = [None, 1, 2, 3]
    unknown_lang_ids = [4, *range(101, 112, 2)]
    assert unscored == {
        (doc_id, doc_id in unknown_lang_ids) for doc_id in blank_ids + unknown_lang_ids
    }
    assert all(
        row.keep == (row.perplexity <= row.threshold)
        for row in actual
        if row.perplexity
    )
    assert [
        len({row.perplexity for row in actual if row.doc_id == doc_id})
        for doc_id in (8, 9)
    ] == [1, 2]


def test_empty_input_returns_no_rows(nothing):
    assert collect_sorted_rows(classify_quality(nothing, nothing)) == []
