"""Per-language word trigram models with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998)."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import (
    lookup_sorted,
    offsets_to_segment_ids,
    find_run_offsets,
    segment_sums,
    broadcast_factory,
    iter_text_chunks,
)
from tillsight.llm.ngram_counts import (
    RARE_COUNTS,
    ShardWordIndex,
    Vocabulary,
    group_by_shard,
    count_ngrams,
    fit_vocabulary,
    pack_block,
    pack_ngrams,
    sort_keys,
    sum_blocks,
    unpack_block,
    unpack_ngrams,
)
from tillsight.llm.tables import (
    has_words,
    language_index,
    count_by_language,
    unnest_row,
    nest_row,
)
from tillsight.operators.joins import join_lookup
from tillsight.operators.reshape import union_all
from tillsight.runtime import checkpoint

SHARD_TRIGRAMS = 750_000
# Limits on the text size and document count scored by one shard replica.
TEXT_BYTES_PER_TILE = 64 << 20
DOCUMENTS_PER_TILE = 4_000_000

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Log probabilities are summed in fixed point (multiples of 2 ** -24), so sums are order-independent.
_UNITS = 1 << 24


@dataclass(frozen=True)
class NgramModel:
    """A trained trigram model. The sharded count `blocks` stay distributed; the bounded-size parts are broadcast."""

    languages: list[str]
    blocks: DataFrame
    shards: int
    shorthand: Callable[[], Vocabulary]
    tallies: dict[int, np.ndarray]


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate per-language discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    counts = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        scale = counts_of_counts[:, :1] / (
            counts_of_counts[:, :1] + 2 * counts_of_counts[:, 1:2]
        )
        discounts = (
            counts
            - (counts + 1) * scale * counts_of_counts[:, 1:] / counts_of_counts[:, :3]
        )
    is_valid = ((discounts > 0) & (discounts < counts)).all(axis=1, keepdims=True)
    return np.where(is_valid, discounts, _FALLBACK_DISCOUNTS)


class _NgramLevel:
    """Discounted probabilities and per-context backoff weights for one n-gram order."""

    def __init__(
        self, words: np.ndarray, counts: np.ndarray, taken: np.ndarray, size: int
    ):
        self._size = size
        contexts = self._context_keys(words)
        offsets = find_run_offsets(contexts)
        totals = segment_sums(counts, offsets)
        context_idx = offsets_to_segment_ids(offsets)
        self._grams = context_idx * size + words[-1]
        self._kept = (counts - taken) / totals[context_idx]
        self._contexts = contexts[offsets[:-1]]
        self._places = np.arange(len(totals))
        # The last entry is for unseen contexts, which have a backoff weight of 1.
        self._passed = np.append(segment_sums(taken, offsets) / totals, 1.0)

    def interpolate(
        self, words: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each n-gram's last word, interpolated with its lower-order probability."""
        context_idx = lookup_sorted(
            self._contexts, self._places, self._context_keys(words), len(self._places)
        )
        return (
            lookup_sorted(
                self._grams, self._kept, context_idx * self._size + words[-1], 0.0
            )
            + self._passed[context_idx] * lower_order_probs
        )

    def _context_keys(self, words: np.ndarray) -> np.ndarray:
        return words[0] * self._size + words[1] if len(words) == 3 else words[0]


class _ModelShard:
    """One shard of the model, holding the trigrams for a subset of middle words."""

    def __init__(self, blocks: pa.Table, count_stats: dict[int, np.ndarray]):
        discounts = {
            level: estimate_discounts(stats[:, :RARE_COUNTS])
            for level, stats in count_stats.items()
        }

        def load_level(level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            ngrams, counts = sum_blocks(
                blocks.filter(pc.field("level") == level)["block"], level
            )
            return (
                ngrams,
                counts,
                discounts[level][ngrams[0], np.minimum(counts, 3) - 1],
            )

        ((languages, words), counts, ngram_discounts), bigrams, trigrams = map(
            load_level, (1, 2, 3)
        )
        type_counts = count_stats[1][:, :-1]
        totals = count_stats[1][:, -1]
        # Only the first words of trigrams can be missing from the shard's unigrams.
        self._number = ShardWordIndex(np.concatenate([words, trigrams[0][2]]))
        self._kept = np.zeros(self._number.size)
        self._kept[self._number(words)] = (counts - ngram_discounts) / totals[languages]
        # Distribute the discounted mass uniformly over the language's vocabulary plus one unknown word.
        discounted_mass = (
            type_counts
            * discounts[1].take(range(type_counts.shape[1]), axis=1, mode="clip")
        ).sum(axis=1)
        self._share = discounted_mass / (type_counts.sum(axis=1) + 1) / totals
        self._bigrams, self._trigrams = (
            _NgramLevel(
                self._number(ngrams[1:]), counts, ngram_discounts, self._number.size
            )
            for ngrams, counts, ngram_discounts in (bigrams, trigrams)
        )

    def surprise(self, trigrams: np.ndarray) -> np.ndarray:
        """Return -log(P(w | u v) * P(v) / P(w)) in fixed point for each trigram u v w.

        These terms sum to a text's surprisal, because each word and the end token occur once as v and once as w.
        A shard has P(v) for all its trigrams, and P(w) if v w was seen in training. Otherwise, P(w | u v) is
        proportional to P(w), so the value used for P(w) cancels out.
        """
        words = self._number(trigrams[1:])
        uniform_probs = self._share[trigrams[0]]
        middle_probs = self._kept[words[0]] + uniform_probs
        last_probs = self._kept[words[2]] + uniform_probs
        trigram_probs = self._trigrams.interpolate(
            words, self._bigrams.interpolate(words[::2], last_probs)
        )
        return np.rint(-np.log(trigram_probs / last_probs * middle_probs) * _UNITS)


def fit_kneser_ney(
    reference_docs: DataFrame, *, shard_trigrams: int = SHARD_TRIGRAMS
) -> NgramModel:
    """Train a model per `lang` on the full `text` of each row, skipping rows with a null in either or no words.

    Text is split on ASCII whitespace without normalization, and words are identified by 64-bit hashes. N-grams are
    never pruned and words are never merged, regardless of vocabulary size.
    """
    reference_docs = reference_docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).filter(has_words("text"))
    languages = list(count_by_language(reference_docs))
    texts = reference_docs.select(
        language_index(languages).alias("language"), "text"
    ).filter("language >= 0")
    get_vocabulary, n_shards = fit_vocabulary(
        texts, max(len(languages), 1), shard_trigrams
    )
    blocks, count_stats = count_ngrams(texts, get_vocabulary, len(languages), n_shards)
    return NgramModel(languages, blocks, n_shards, get_vocabulary, count_stats)


def score_documents(
    documents: DataFrame, model: NgramModel, waves: int = 3
) -> DataFrame:
    """Replace `text` with its `perplexity` under the model for its `lang`, over all words and the end token.

    The text itself is not shuffled. Per-document trigram counts are joined with the model shards, which return
    summed log probabilities. Shards are replicated according to corpus size, which also mitigates skew from trigrams
    common to all documents. The join runs in `waves` passes, each of which frees its shuffle files, so peak disk
    usage is roughly the compressed corpus size divided by `waves`.

    Perplexity is null if the text is null or blank, or its language is not in the model. Duplicate rows and null
    ids are scored normally, and empty input returns an empty result. Other columns are preserved, but an existing
    `perplexity` column is overwritten.
    """
    keyed_docs = nest_row(documents, key=_document_key(), size=F.octet_length("text"))
    keyed_docs = checkpoint(
        keyed_docs.withColumn("row", F.col("row").dropFields("text"))
    )
    total_bytes, n_docs = keyed_docs.selectExpr(
        "coalesce(sum(size), 0)", "count(*)"
    ).first()
    n_replicas = max(
        math.ceil(
            max(
                total_bytes / model.shards / TEXT_BYTES_PER_TILE,
                n_docs / DOCUMENTS_PER_TILE,
            )
            / waves
        ),
        1,
    )

    texts = documents.select(
        _document_key().alias("key"),
        language_index(model.languages).alias("language"),
        "text",
    )
    texts = texts.filter((F.col("language") >= 0) & has_words("text"))
    splits = (
        texts.filter(F.pmod("key", F.lit(waves)) == wave) for wave in range(waves)
    )
    surprisal_sums = union_all(
        [
            checkpoint(_compute_surprisal(split, model, n_replicas), free_shuffles=True)
            for split in splits
        ]
    )
    scores = checkpoint(
        surprisal_sums.groupBy("key").agg(
            F.expr(f"exp(sum(surprise) / sum(tokens) / {_UNITS}) AS perplexity")
        )
    )
    return unnest_row(
        join_lookup(keyed_docs, scores, ["key"], "left"),
        {"perplexity": F.col("perplexity")},
    )


def _document_key() -> Column:
    return F.xxhash64("doc_id", "lang", "text")


def _compute_surprisal(texts: DataFrame, model: NgramModel, copies: int) -> DataFrame:
    """Compute the negative log probability and token count for each document `key`."""
    get_vocabulary = model.shorthand
    count_stats = model.tallies

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_shard_requests(chunk, get_vocabulary())
            for chunk in iter_text_chunks(batches)
        )

    def score_requests(requests: pa.Table, blocks: pa.Table) -> pa.Table:
        return _score_shard_requests(requests, _ModelShard(blocks, count_stats))

    requests = texts.mapInArrow(
        build_requests, "origin long, shard long, keys binary, block binary"
    )
    requests = requests.selectExpr(
        "*", f"int(shard * {copies} + pmod(xxhash64(origin), {copies})) AS tile"
    )
    tile_expr = f"explode(sequence(int(shard * {copies}), int((shard + 1) * {copies} - 1))) AS tile"
    cogroup_inputs = requests, model.blocks.selectExpr("level", "block", tile_expr)
    requests, blocks = (
        df.repartitionById(model.shards * copies, "tile").groupBy("tile")
        for df in cogroup_inputs
    )
    responses = requests.cogroup(blocks).applyInArrow(
        score_requests, "origin long, keys binary, sums binary"
    )
    return responses.groupBy("origin").applyInArrow(
        _sum_shard_responses, "key long, surprise long, tokens long"
    )


def _build_shard_requests(
    chunk: pa.RecordBatch, vocabulary: Vocabulary
) -> pa.RecordBatch:
    """Build one request row per shard, packing each trigram with its document's index in the chunk and its count.

    Document `keys` are incompressible, so only the first row includes them. Their hash, `origin`, identifies the chunk.
    """
    ngrams, doc_offsets = vocabulary.trigrams(chunk)
    ngram_keys = sort_keys(ngrams)
    doc_keys = chunk["key"].to_numpy().tobytes()
    order = np.argsort(ngram_keys, kind="stable")
    doc_idx = offsets_to_segment_ids(doc_offsets)[order]
    run_offsets = find_run_offsets(ngram_keys[order], doc_idx)
    ngrams = ngrams.take(order[run_offsets[:-1]], axis=1)
    doc_idx = doc_idx[run_offsets[:-1]]
    counts = np.diff(run_offsets)
    chunk_id = xxhash.xxh3_64_intdigest(doc_keys) - 2**63
    rows = []
    for shard, indices in group_by_shard(vocabulary.shard_of(ngrams)):
        block = pack_ngrams(
            ngrams.take(indices, axis=1), doc_idx[indices], counts[indices]
        )
        rows.append(
            {
                "origin": chunk_id,
                "shard": shard,
                "keys": b"" if rows else doc_keys,
                "block": block,
            }
        )
    return pa.RecordBatch.from_pylist(rows)


def _score_shard_requests(requests: pa.Table, shard: _ModelShard) -> pa.Table:
    """Score each request, returning a packed block of document indices, surprisal sums and token counts."""
    partial_sums = []
    for block in requests["block"]:
        ngrams, doc_idx, counts = unpack_ngrams(block.as_py(), 3, 2)
        weights = shard.surprise(ngrams) * counts, counts
        surprisal, token_counts = (
            np.bincount(doc_idx, values).astype(np.int64) for values in weights
        )
        scored_idx = np.flatnonzero(token_counts)
        partial_sums.append(
            pack_block(scored_idx, surprisal[scored_idx], token_counts[scored_idx])
        )
    return requests.select(["origin", "keys"]).append_column(
        "sums", pa.array(partial_sums, pa.binary())
    )


def _sum_shard_responses(answers: pa.Table) -> pa.Table:
    doc_keys = np.frombuffer(max(answers["keys"].to_pylist(), key=len), np.int64)
    totals = np.zeros((2, len(doc_keys)), dtype=np.int64)
    for block in answers["sums"]:
        doc_idx, *partial_sums = unpack_block(block.as_py(), 2)
        totals[:, doc_idx] += partial_sums
    return pa.table({"key": doc_keys, "surprise": totals[0], "tokens": totals[1]})
