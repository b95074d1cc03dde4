"""Tests for language identification."""

import math
import zlib
from collections import Counter
from statistics import fmean

import pyarrow as pa
import pytest
import regex

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES_BY_LANG,
    make_document,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_rows
from tillsight.llm.language import (
    fit_languages,
    identify_language,
    filter_by_language_score,
)

TRAINING_DOCUMENTS = [
    make_document(seed, generate_text(seed, 60, lang).title() + ".", lang)
    for seed, lang in enumerate([*SYLLABLES_BY_LANG] * 4)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(spark.createDataFrame(TRAINING_DOCUMENTS, DOCUMENT_SCHEMA))


def features(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[start : start + order] for start in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_identify_language(text: str) -> tuple[str, float]:
    counts = {
        (lang, order): Counter() for lang in SYLLABLES_BY_LANG for order in range(6)
    }
    for (lang, order), counter in counts.items():
        words = regex.findall(
            r"\pL+",
            " ".join(row[1] for row in TRAINING_DOCUMENTS if row[2] == lang).lower(),
        )
        counter.update(feature for word in words for feature in features(word, order))

    def compute_gain(counter: Counter, feature: str) -> float:
        return (
            math.log(counter[feature] / counter.total() / (18 / 8e6 / 10))
            if counter[feature]
            else 0
        )

    totals, words, num_scored = (
        Counter(dict.fromkeys(SYLLABLES_BY_LANG, 0)),
        regex.findall(r"\pL+", text.lower()),
        0,
    )
    for word in words:
        for order in (0, 5, 4, 3, 2, 1):
            if known_features := [
                feature
                for feature in features(word, order)
                if any(counts[lang, order][feature] for lang in totals)
            ]:
                totals.update(
                    {
                        lang: fmean(
                            compute_gain(counts[lang, order], feature)
                            for feature in known_features
                        )
                        for lang in SYLLABLES_BY_LANG
                    }
                )
                num_scored += 1
                break
    best_lang = max(totals, key=totals.get)
    normalizer = sum(
        math.exp((total - totals[best_lang]) / math.sqrt(len(words)))
        for total in totals.values()
    )
    return best_lang, num_scored / len(words) / normalizer


@pytest.mark.parametrize(
    "text",
    [
        "ba zy",
        "Bakobakobako, zy!",
        "o",
        "oo nnn wozy",
        "koxiда 12 ri-ri",
        "漢字 tu",
        "漢字",
        generate_text(9, 5, "cc"),
    ],
)
def test_scores_match_reference_backoff_model(model, text):
    (lang,), (score,) = model.predict(pa.array([text]))
    expected_lang, expected_score = reference_identify_language(text)
    assert (lang, score) == (expected_lang, pytest.approx(expected_score))


def test_prediction_uses_full_text(model):
    assert model.predict(
        pa.array([generate_text(1, 3000, "aa") + " " + generate_text(2, 9000, "bb")])
    )[0].tolist() == ["bb"]


def test_texts_without_letters_are_undetermined(model):
    languages, scores = model.predict(pa.array([None, "", " ", "12 + 3", "❤️ ́"]))
    assert set(languages) == {"und"} and not scores.any()


def test_model_respects_max_entries(table):
    small_model = fit_languages(
        table(TRAINING_DOCUMENTS, DOCUMENT_SCHEMA),
        documents_per_language=3,
        max_entries=900,
    )
    assert 0 < len(small_model.features) <= 900
    assert small_model.predict(
        pa.array([generate_text(0.5, 20, lang) for lang in SYLLABLES_BY_LANG])
    )[0].tolist() == list(SYLLABLES_BY_LANG)


def test_prunes_rare_words_only_above_max_entries(table):
    documents = table(
        [
            make_document(1, "ba " * 5000 + "zyzy", "aa"),
            make_document(2, "zy zyzyzy " * 50, "bb"),
        ],
        DOCUMENT_SCHEMA,
    )
    full_model = fit_languages(documents)
    unpruned, pruned = (
        fit_languages(documents, max_entries=len(full_model.features) - excess)
        for excess in (0, 1)
    )
    assert (
        unpruned.features.tolist() == full_model.features.tolist()
        and (unpruned.gains > 0).all()
    )
    assert unpruned.predict(pa.array(["zyzy"]))[0].tolist() == ["aa"]
    assert len(pruned.features) == (full_model.gains > full_model.gains.min()).sum()


def test_scores_and_filters_edge_case_rows(odd):
    model = fit_languages(odd)
    predictions = identify_language(odd, model).collect()
    filtered_df = filter_by_language_score(odd, model)
    assert Counter(row.doc_id for row in predictions) == Counter(
        row[0] for row in make_edge_case_documents()
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        None,
        1,
        2,
        3,
    }
    assert all(0 <= row.score <= 1 and row.verdict == "mine" for row in predictions)
    assert filtered_df.columns == odd.columns
    assert collect_sorted_rows(
        filtered_df.filter("doc_id BETWEEN 1 AND 8").select("doc_id", "lang", "score")
    ) == [(doc_id, "aa", "mine") for doc_id in (4, 5, 6, 7, 8, 8)]


def test_handles_empty_training_data_and_empty_input(odd, nothing, model):
    empty_model = fit_languages(nothing)
    assert collect_sorted_rows(
        identify_language(odd, empty_model).select("lang_pred", "score").distinct()
    ) == [("und", 0.0)]
    assert (
        filter_by_language_score(odd, empty_model).count()
        == len(make_edge_case_documents()) - 4
    )
    assert collect_sorted_rows(identify_language(nothing, model)) == []
