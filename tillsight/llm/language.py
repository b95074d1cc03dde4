"""Word-based language identification that backs off to progressively shorter character n-grams for unknown words.

Based on Jauhiainen et al., "HeLI, a word-based backoff method" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import (
    CHUNK_BYTES,
    EncodedWords,
    sizes_to_offsets,
    hash_strings,
    dictionary_encode_words,
    offsets_to_segment_ids,
    concat_ranges,
    splitmix64,
    segment_sums,
    split_words,
    iter_text_chunks,
)
from tillsight.llm.tables import language_index, count_by_language, unnest_row, nest_row
from tillsight.runtime import checkpoint

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 5

_WHOLE_WORD_ORDER = 0
_SAMPLING_BUCKETS = 1 << 40
# A feature unseen in a language is treated as this many times rarer than the rarest feature in the model.
_UNSEEN_FEATURE_FACTOR = 10


class LanguageModel(NamedTuple):
    """Sparse language identification model, stored as parallel arrays sorted by feature hash.

    `speakers` holds each entry's language index, and `gains` its log frequency ratio to an unseen feature.
    """

    languages: list[str]
    features: np.ndarray
    speakers: np.ndarray
    gains: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language and a confidence score for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        tokens = split_words(texts)
        words = _extract_letter_words(tokens.distinct)
        gains, is_scored = self._word_gains(words.distinct)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return segment_sums(
                segment_sums(word_values[words.codes], words.bounds)[tokens.codes],
                tokens.bounds,
            )

        totals = np.column_stack([sum_per_text(column) for column in gains.T])
        n_words = sum_per_text(np.ones(len(gains)))
        n_scored = sum_per_text(is_scored.astype(float))
        # Words in a text are not independent, so the evidence grows only with the square root of the word count.
        logits = (totals - totals.max(axis=1, keepdims=True)) / np.sqrt(
            np.maximum(n_words, 1)
        )[:, None]
        confidence = n_scored / np.maximum(n_words, 1) / np.exp(logits).sum(axis=1)
        predictions = np.array(self.languages, dtype=object)[totals.argmax(axis=1)]
        return np.where(n_words > 0, predictions, UNDETERMINED), confidence

    def _word_gains(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's per-language gains at the first backoff level with any match, and a mask of matched words."""
        gains, is_scored = self._mean_gains(
            hash_strings(words), np.arange(len(words)), len(words)
        )
        for order in range(MAX_NGRAM_ORDER, 0, -1):
            unscored_idx = np.flatnonzero(~is_scored)
            gains[unscored_idx], is_scored[unscored_idx] = self._mean_gains(
                *_grams(words.take(unscored_idx), order), len(unscored_idx)
            )
        return gains, is_scored

    def _mean_gains(
        self, features: np.ndarray, word_idx: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(features)
        n_languages = len(self.languages)
        starts = np.empty_like(order)
        sizes = np.empty_like(order)
        starts[order] = np.searchsorted(self.features, features[order])
        sizes[order] = (
            np.searchsorted(self.features, features[order], "right") - starts[order]
        )
        entry_idx = concat_ranges(starts, sizes)
        sums = np.bincount(
            np.repeat(word_idx, sizes) * n_languages + self.speakers[entry_idx],
            self.gains[entry_idx],
            n_words * n_languages,
        )
        match_counts = np.bincount(word_idx[sizes > 0], minlength=n_words)
        return (
            sums.reshape(n_words, n_languages) / np.maximum(match_counts, 1)[:, None],
            match_counts > 0,
        )


def fit_languages(
    documents: DataFrame,
    documents_per_language: int = 20_000,
    max_entries: int = 8_000_000,
) -> LanguageModel:
    """Fit word and character n-gram frequencies from `text` and `lang`, skipping rows where either is null.

    Languages with more than `documents_per_language` rows are downsampled to roughly that size using a hash of
    `doc_id` and `text`. If the total across languages exceeds `max_entries`, the features with the lowest relative
    frequencies are pruned until the model fits. Features with equal frequencies are pruned together.
    """
    labelled_docs = documents.select(
        "doc_id", F.col("lang").cast("string"), F.col("text").cast("string")
    )
    doc_counts = count_by_language(labelled_docs)
    if not doc_counts:
        return LanguageModel(
            [], np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0)
        )

    sample_rates = F.lit(
        [min(documents_per_language / n_docs, 1.0) for n_docs in doc_counts.values()]
    )
    sample = (
        labelled_docs.dropna(subset=["lang", "text"])
        .withColumn("speaker", language_index(list(doc_counts)))
        .filter(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(_SAMPLING_BUCKETS))
            < F.get(sample_rates, "speaker") * _SAMPLING_BUCKETS
        )
        .select("speaker", "text")
    )
    partial_word_counts = sample.mapInArrow(
        _count_words, "speaker int, text string, n long"
    )
    word_counts = partial_word_counts.groupBy("speaker", "text").agg(
        F.sum("n").alias("n")
    )
    partial_feature_counts = word_counts.mapInArrow(
        _count_features, "speaker int, level int, feature long, n long"
    )
    feature_counts = checkpoint(
        partial_feature_counts.groupBy("speaker", "level", "feature").agg(
            F.sum("n").alias("n")
        )
    )

    totals = feature_counts.groupBy("speaker", "level").agg(F.sum("n").alias("total"))
    frequencies = feature_counts.join(
        F.broadcast(totals), ["speaker", "level"]
    ).withColumn("share", F.expr("n / total"))
    min_frequency = _find_share_cutoff(frequencies, max_entries)
    # A small corpus has no rare features, but an unseen feature must still penalize a language.
    unseen_frequency = (
        min(min_frequency, len(doc_counts) * (MAX_NGRAM_ORDER + 1) / max_entries)
        / _UNSEEN_FEATURE_FACTOR
    )
    retained_features = frequencies.filter(F.col("share") >= min_frequency)
    entries = retained_features.select(
        "feature", "speaker", F.log(F.col("share") / unseen_frequency)
    ).toArrow()
    hashes, language_ids, gains = (column.to_numpy() for column in entries.columns)
    order = np.lexsort([language_ids, hashes.view(np.uint64)])
    return LanguageModel(
        list(doc_counts),
        hashes.view(np.uint64)[order],
        language_ids[order],
        gains[order],
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1, based only on the full `text`. Requires no shuffle.

    Text that is null or has no letters gets `und` with score 0, as does all text if the model has no languages.
    Words with no known letters lower the score, down to 0 for an unseen script. Ties go to the first language in
    code point order. Rows are scored independently, so duplicates and null ids are preserved, and empty input
    returns an empty result. Other columns are preserved unless they share a name with an added column.
    """
    return unnest_row(
        _with_language_prediction(documents, model),
        {name: F.col("verdict")[name] for name in ("lang_pred", "score")},
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language `identify_language` detects with at least `min_score`, filling in any null `lang`.

    All other values are unchanged. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    language = F.col("verdict.lang_pred")
    score = F.col("verdict.score")
    accepted_docs = _with_language_prediction(documents, model).filter(
        (language != UNDETERMINED) & (score >= min_score)
    )
    return unnest_row(
        accepted_docs.select(
            F.col("row")
            .withField("lang", F.coalesce("row.lang", language))
            .alias("row")
        ),
        {},
    )


def _find_share_cutoff(frequencies: DataFrame, max_entries: int) -> float:
    """Return the lowest `share` with at most `max_entries` rows at or above it, or infinity if there is none."""
    # Safe to collect: a language and level with n total occurrences has fewer than sqrt(2n) distinct shares.
    shares, entry_counts = (
        column.to_numpy()
        for column in frequencies.groupBy("share").count().toArrow().columns
    )
    descending_order = np.argsort(-shares)
    return float(
        shares[descending_order][
            np.cumsum(entry_counts[descending_order]) <= max_entries
        ].min(initial=np.inf)
    )


def _with_language_prediction(documents: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))
    # Each distinct word in a chunk needs one value per language, so use smaller chunks for more languages.
    chunk_bytes = CHUNK_BYTES // (1 + len(model.languages) // 32)

    def predict_batch(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})], chunk_bytes)
        languages, scores = zip(
            *(
                LanguageModel(*broadcast_model.value).predict(chunk["text"])
                for chunk in chunks
            )
        )
        columns = [
            pa.array(np.concatenate(languages), pa.string()),
            pa.array(np.concatenate(scores)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    # Mark the UDF nondeterministic so Spark does not evaluate it once for a filter and again for a projection.
    predict_udf = F.arrow_udf(
        predict_batch, "lang_pred string, score double"
    ).asNondeterministic()
    return nest_row(documents, verdict=predict_udf(F.col("text").cast("string")))


def _extract_letter_words(tokens: pa.Array) -> EncodedWords:
    """Extract lowercased runs of letters, including combining marks, from each token."""
    words = dictionary_encode_words(
        pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+")
    )
    has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )[words.codes]
    return EncodedWords(
        words.distinct,
        words.codes[has_letter],
        sizes_to_offsets(has_letter)[words.bounds],
    )


def _grams(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and word index of each character n-gram. For n > 1, words are space-padded on both sides."""
    padding = " " if order > 1 else ""
    joined = (
        padding + (2 * padding).join(words.to_numpy(zero_copy_only=False)) + padding
    )
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(words).to_numpy() + 2 * len(padding)
    counts = np.maximum(lengths - order + 1, 0)
    starts = concat_ranges(sizes_to_offsets(lengths)[:-1], counts)
    hashes = np.full(len(starts), order, dtype=np.uint64)
    for offset in range(order):
        hashes = hashes * 0x9E3779B97F4A7C15 + code_points[starts + offset]
    return splitmix64(hashes), offsets_to_segment_ids(sizes_to_offsets(counts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        for language_id in pc.unique(chunk["speaker"]):
            tokens = split_words(
                chunk["text"].filter(pc.equal(chunk["speaker"], language_id))
            )
            words = _extract_letter_words(tokens.distinct)
            token_counts = np.bincount(tokens.codes, minlength=len(tokens.distinct))[
                offsets_to_segment_ids(words.bounds)
            ]
            counts = np.bincount(words.codes, token_counts, len(words.distinct)).astype(
                np.int64
            )
            word_counts = pa.record_batch(
                {
                    "speaker": pa.repeat(language_id, len(counts)),
                    "text": words.distinct,
                    "n": counts,
                }
            )
            yield word_counts.filter(counts > 0)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        features_by_level = {
            order: _grams(chunk["text"], order)
            for order in range(1, MAX_NGRAM_ORDER + 1)
        }
        features_by_level[_WHOLE_WORD_ORDER] = hash_strings(chunk["text"]), np.arange(
            len(chunk)
        )
        for level, (features, word_idx) in features_by_level.items():
            occurrences = pa.table(
                chunk.drop_columns("text")
                .take(word_idx)
                .append_column("feature", features.view(np.int64))
            )
            for sums in (
                occurrences.group_by(["speaker", "feature"], use_threads=False)
                .aggregate([("n", "sum")])
                .to_batches()
            ):
                columns = [
                    sums["speaker"],
                    np.full(len(sums), level, np.int32),
                    sums["feature"],
                    sums["n_sum"],
                ]
                yield pa.record_batch(columns, ["speaker", "level", "feature", "n"])
