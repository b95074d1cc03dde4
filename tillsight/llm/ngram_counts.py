"""Word trigram counts for multiple languages, partitioned by a shard id that serves as the join key.

A word id is a 64-bit hash of its spelling and language or, for frequent words, a compact id mapped from that hash.
N-grams are the columns of a matrix whose first row is their language. For the words u v w, the other rows are
(v, u, w) for the trigram, (v, w) for the bigram and w for the unigram, so that sorting groups all entries for v.
N-grams are shuffled as sorted, compressed blocks, which are much smaller than the equivalent rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import (
    EncodedWords,
    sizes_to_offsets,
    hash_strings,
    lookup_sorted,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    splitmix64,
    segment_sums,
    broadcast_factory,
    split_words,
    iter_text_chunks,
)
from tillsight.operators.reshape import union_all
from tillsight.runtime import checkpoint, compute_task_count

# Maximum number of words with a compact id. This affects block sizes and shard assignment, but never the counts.
COMMON_WORDS = 1_000_000
RARE_COUNTS = 4

# Exclusive upper bound for compact ids, also used as the sentinel for a hashed word in a block.
_HASHED = 1 << 20
_SMALLEST_SHARD = 100_000
_BLOCKS = pa.schema({"level": pa.int32(), "shard": pa.int32(), "block": pa.binary()})
_BLOCKS_DDL = "level int, shard int, block binary"


class Vocabulary:
    """Maps frequent words to compact ids; id l is the text boundary marker for language l. Other words keep their hash.

    Each frequent word is assigned one slot per occurrence, beginning at its offset in `starts`, and every
    `shard_size` slots form a shard. Trigrams with that middle word are salted across its slots by the preceding
    word, so even the most frequent word is split. All other trigrams are hash-partitioned by their middle word.

    Built from the hash `keys` of the words in id order, excluding boundary markers, and from `frequency_runs`,
    the run-length encoded frequencies of all ids as (frequency, run length) rows.
    """

    def __init__(
        self,
        keys: np.ndarray,
        frequency_runs: np.ndarray,
        num_languages: int,
        num_shards: int,
    ):
        order = np.argsort(keys)
        self.keys = keys[order]
        self.numbers = (order + num_languages).astype(np.int32)
        self.starts = sizes_to_offsets(np.repeat(*frequency_runs.T))
        self.shards, self.shard_size = num_shards, math.ceil(
            self.starts[-1] / num_shards
        )

    def trigrams(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return a ragged array of trigrams for each `text` in its `language`: one per word and one for the end."""
        words = split_words(chunk["text"])
        languages = chunk["language"].to_numpy().astype(np.int64)
        ids = np.empty(len(words.codes), dtype=np.int64)
        for indices, counts, keys in _words_by_language(words, languages):
            code_to_id = np.empty(len(words.distinct), dtype=np.int64)
            compact_ids = lookup_sorted(self.keys, self.numbers, keys, -1)
            code_to_id[counts > 0] = np.where(compact_ids < 0, keys, compact_ids)
            ids[indices] = code_to_id[words.codes[indices]]
        offsets = sizes_to_offsets(np.diff(words.bounds) + 1)
        language, middle, first, last = ngrams = np.empty(
            (4, offsets[-1]), dtype=np.int64
        )
        language[:], last[:] = np.repeat(languages, np.diff(offsets)), np.insert(
            ids, words.bounds[1:], languages
        )
        for earlier, later in ((middle, last), (first, middle)):
            earlier[1:] = later[:-1]
            earlier[offsets[:-1]] = languages
        return ngrams, offsets

    def shard_of(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the shard id of each trigram. Trigrams with the same context are co-located."""
        _, middle, first, _ = trigrams
        return self._shard_at(
            middle, (splitmix64(first.view(np.uint64)) >> 1).view(np.int64)
        )

    def shards_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard id and the number of shards spanned by the trigrams centred on each word."""
        first_shard = self._shard_at(words, 0)
        return first_shard, self._shard_at(words, -1) - first_shard + 1

    def _shard_at(self, words: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
        is_hashed = _is_hashed(words)
        compact_ids = np.where(is_hashed, 0, words)
        start = self.starts[compact_ids]
        shard_ids = (
            start + salts % (self.starts[compact_ids + 1] - start)
        ) // self.shard_size
        shard_ids[is_hashed] = words[is_hashed] % self.shards
        return shard_ids


class ShardWordIndex:
    """Maps a shard's words to ids below `size`, in `sort_keys` order. Unknown hashes map to the last id."""

    def __init__(self, words: np.ndarray):
        hashes = np.sort(words[_is_hashed(words)])
        self._hashes = hashes[find_run_offsets(hashes)[:-1]]
        self.size = _HASHED + len(self._hashes) + 1
        self._numbers = np.arange(_HASHED, self.size - 1)

    def __call__(self, words: np.ndarray) -> np.ndarray:
        ids, is_hashed = words.copy(), _is_hashed(words)
        ids[is_hashed] = lookup_sorted(
            self._hashes, self._numbers, words[is_hashed], self.size - 1
        )
        return ids


class NgramCounts(NamedTuple):
    """Count `blocks` for every `level` and `shard`, and count-of-counts statistics (`tallies`) for each level.

    A tally has one row per language: the number of n-grams with count 1, 2, 3, 4 and above, and the total count.
    """

    blocks: DataFrame
    tallies: dict[int, np.ndarray]


def pack_block(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Compress mostly ascending keys and their values, delta-encoding keys and splitting columns into byte planes."""
    columns = np.stack([np.diff(keys, prepend=0), *values]).astype("<i8", copy=False)
    planes = columns.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    widths = [
        (int(column.max(initial=1)).bit_length() + 7) // 8
        for column in columns.view("<u8")
    ]
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=sum(widths) * len(keys))
    # Flush a zstd block after each plane so that every plane is entropy-coded separately.
    parts = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for column, width in zip(planes, widths)
        for plane in column[:width]
    ]
    return b"".join([bytes(widths), *parts, stream.flush()])


def unpack_block(block: bytes, values: int) -> list[np.ndarray]:
    """Decode a block written by `pack_block`. `values` is the number of value columns."""
    layout = [
        (column, byte_idx)
        for column, width in enumerate(block[: values + 1])
        for byte_idx in range(width)
    ]
    planes = np.frombuffer(zstandard.decompress(block[values + 1 :]), np.uint8).reshape(
        len(layout), -1
    )
    columns = np.zeros((values + 1, planes.shape[1]), dtype=np.int64)
    for (column, byte_idx), plane in zip(layout, planes):
        columns[column] |= plane.astype(np.int64) << 8 * byte_idx
    return [np.cumsum(columns[0]), *columns[1:]]


def pack_ngrams(ngrams: np.ndarray, *values: np.ndarray) -> bytes:
    """Compress sorted n-grams and their values. Hashes are incompressible, so they go in a length-prefixed array."""
    is_hashed = _is_hashed(ngrams[1:])
    hashes = ngrams[1:][is_hashed].astype("<i8")
    words = list(np.where(is_hashed, _HASHED, ngrams[1:]))
    if len(words) == 3:
        words[:2] = [words[0] * 2 * _HASHED + words[1]]
    return (
        len(hashes).to_bytes(4)
        + hashes.tobytes()
        + pack_block(*words, ngrams[0], *values)
    )


def unpack_ngrams(block: bytes, level: int, values: int) -> list[np.ndarray]:
    """Decode a block written by `pack_ngrams`, for n-grams of order `level`."""
    hashes = np.frombuffer(block, "<i8", int.from_bytes(block[:4]), 4)
    columns = unpack_block(block[4 + hashes.nbytes :], min(level, 2) + values)
    if level == 3:
        columns[:1] = np.divmod(columns[0], 2 * _HASHED)
    ngrams = np.stack([columns[level], *columns[:level]])
    ngrams[ngrams == _HASHED] = hashes
    return [ngrams, *(column.copy() for column in columns[level + 1 :])]


def sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return keys that identify each n-gram within the input and sort by word, with compact ids before hashes."""
    words = ngrams[1:].copy()
    is_hashed = _is_hashed(ngrams[1:])
    words[is_hashed] = _HASHED + np.unique(words[is_hashed], return_inverse=True)[1]
    keys = words[0]
    radix = int(words.max(initial=0)) + 1
    for row in words[1:]:
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + row
    return keys


def sum_blocks(blocks: pa.ChunkedArray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge count blocks into sorted, distinct n-grams and their total counts."""
    unpacked = [unpack_ngrams(block.as_py(), level, 1) for block in blocks]
    if len(unpacked) < 2:
        return (
            tuple(unpacked[0])
            if unpacked
            else (np.empty((level + 1, 0), np.int64), np.empty(0, np.int64))
        )
    ngrams, counts = map(np.hstack, zip(*unpacked))
    del unpacked
    return _sum_counts(ngrams, counts)


def group_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard id with the indices at which it occurs, in ascending order."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    return (
        (int(shard_ids[order[start]]), order[start:stop])
        for start, stop in pairwise(find_run_offsets(shard_ids[order]))
    )


def fit_vocabulary(
    texts: DataFrame, num_languages: int, shard_size: int
) -> tuple[Callable[[], Vocabulary], int]:
    """Assign compact ids to up to `COMMON_WORDS` (word, `language`) pairs from `text`, most frequent first.

    Returns a getter for the broadcast vocabulary, which takes eight bytes per word, and the number of shards.
    """
    freqs = texts.mapInArrow(_count_words, "key long, uses long")
    word_counts = checkpoint(
        freqs.groupBy("key").agg(F.sum("uses").alias("uses")), free_shuffles=True
    )
    # Safe to collect: a corpus of n words has fewer than sqrt(2n) distinct word frequencies.
    freqs, num_words = (
        column.to_numpy()
        for column in word_counts.groupBy("uses").count().toArrow().columns
    )
    order = np.argsort(-freqs)
    min_freq = (
        freqs[order][np.cumsum(num_words[order]) > COMMON_WORDS].max(initial=0) + 1
    )

    frequency_runs = np.vstack(
        [
            (1, num_languages),
            np.column_stack([freqs, num_words])[order][freqs[order] >= min_freq],
        ]
    )
    frequent_words = word_counts.filter(F.col("uses") >= int(min_freq)).orderBy(
        F.desc("uses"), "key"
    )
    keys = frequent_words.select("key").toArrow()["key"].to_numpy()
    num_shards = compute_task_count(
        texts.sparkSession, int(freqs @ num_words), _SMALLEST_SHARD, shard_size
    )
    return (
        broadcast_factory(
            texts.sparkSession,
            Vocabulary,
            keys,
            frequency_runs,
            num_languages,
            num_shards,
        ),
        num_shards,
    )


def count_ngrams(
    texts: DataFrame,
    get_vocab: Callable[[], Vocabulary],
    num_languages: int,
    num_shards: int,
) -> NgramCounts:
    """Count all trigrams, then compute continuation counts (distinct preceding words) for bigrams and unigrams.

    A bigram is replicated to every shard that may back off to it, and a unigram to every shard with a bigram that
    contains it.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            ngrams, offsets = get_vocab().trigrams(chunk)
            ngrams, counts = _sum_counts(ngrams, np.ones(offsets[-1], dtype=np.int64))
            yield _build_partial_blocks(3, get_vocab().shard_of(ngrams), ngrams, counts)

    def count_lower_order(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            partial = _build_lower_order_blocks(get_vocab(), **row)
            yield partial.append_column(
                "sender", pa.array([row["shard"]] * len(partial), pa.int32())
            )

    def derive_lower_order(blocks: DataFrame) -> DataFrame:
        return blocks.drop("tally").mapInArrow(
            count_lower_order, f"{_BLOCKS_DDL}, sender int"
        )

    def apply_per_shard(
        partial: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return (
            partial.repartitionById(num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(func, schema)
        )

    def merge_counts(partial: DataFrame) -> DataFrame:
        merged = apply_per_shard(
            partial,
            lambda table: _merge_shard(table, get_vocab()),
            f"{_BLOCKS_DDL}, tally array<long>",
        )
        return checkpoint(merged, free_shuffles=True)

    trigrams = merge_counts(texts.mapInArrow(count_trigrams, _BLOCKS_DDL))
    bigrams = merge_counts(derive_lower_order(trigrams))
    unigrams = merge_counts(
        apply_per_shard(
            derive_lower_order(bigrams), _unigram_totals_by_sender, _BLOCKS_DDL
        )
    )
    blocks = union_all([trigrams, bigrams, unigrams])
    tallies = {level: np.zeros((num_languages, RARE_COUNTS + 2)) for level in (3, 2, 1)}
    tally_totals = (
        blocks.select("level", F.posexplode("tally")).groupBy("level", "pos").sum("col")
    )
    for level, pos, count in tally_totals.collect():
        tallies[level].flat[pos] = count
    return NgramCounts(blocks.drop("tally"), tallies)


def _is_hashed(words: np.ndarray) -> np.ndarray:
    return words.view(np.uint64) >= _HASHED


def _sum_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = sort_keys(ngrams)
    order = np.argsort(keys)
    offsets = find_run_offsets(keys[order])
    return ngrams.take(order[offsets[:-1]], axis=1), segment_sums(
        counts[order], offsets
    )


def _words_by_language(
    words: EncodedWords, languages: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per language, its word indices, the count of each distinct word, and the hash keys of those present."""
    hashes = hash_strings(words.distinct)
    sizes = np.diff(words.bounds)
    for language in np.unique(languages).tolist():
        indices = concat_ranges(
            words.bounds[:-1][languages == language], sizes[languages == language]
        )
        counts = np.bincount(words.codes[indices], minlength=len(hashes))
        yield indices, counts, splitmix64(hashes[counts > 0] + language).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        for _, counts, keys in _words_by_language(
            split_words(chunk["text"]), chunk["language"].to_numpy()
        ):
            yield pa.record_batch({"key": keys, "uses": counts[counts > 0]})


def _build_partial_blocks(
    level: int, shard_ids: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    rows = [
        {
            "level": level,
            "shard": shard,
            "block": pack_ngrams(ngrams.take(indices, axis=1), counts[indices]),
        }
        for shard, indices in group_by_shard(shard_ids)
    ]
    return pa.RecordBatch.from_pylist(rows, _BLOCKS)


def _is_owned_by_shard(
    vocab: Vocabulary, level: int, shard: int, ngrams: np.ndarray
) -> np.ndarray:
    """Flag the n-grams that `shard` owns. A replicated bigram or unigram belongs to its first word's first shard."""
    return (
        vocab.shards_of(ngrams[1])[0] == shard
        if level < 3
        else np.full(ngrams.shape[1], True)
    )


def _merge_shard(partial: pa.Table, vocab: Vocabulary) -> pa.Table:
    level = partial["level"][0].as_py()
    shard = partial["shard"][0].as_py()
    ngrams, counts = sum_blocks(partial["block"], level)
    is_owned = _is_owned_by_shard(vocab, level, shard, ngrams)
    width = RARE_COUNTS + 2
    languages = ngrams[0][is_owned]
    owned_counts = counts[is_owned]
    num_rows = ngrams[0].max() + 1
    tally = np.bincount(
        languages * width + np.minimum(owned_counts - 1, RARE_COUNTS),
        minlength=num_rows * width,
    )
    tally[width - 1 :: width] = np.bincount(languages, owned_counts, num_rows)
    merged = pa.Table.from_pylist(
        [{"level": level, "shard": shard, "block": pack_ngrams(ngrams, counts)}],
        _BLOCKS,
    )
    return merged.append_column("tally", pa.array([tally], pa.list_(pa.int64())))


def _build_lower_order_blocks(
    vocab: Vocabulary, level: int, shard: int, block: bytes
) -> pa.RecordBatch:
    """Build partial continuation counts: each distinct n-gram in a merged block adds 1 to its (n-1)-gram suffix."""
    ngrams, counts = unpack_ngrams(block, level, 1)
    if level == 2:
        # A count of 0 requests the word's total without changing it.
        counts = np.concatenate(
            [np.zeros_like(counts), _is_owned_by_shard(vocab, level, shard, ngrams)]
        )
        unigrams, counts = _sum_counts(
            np.hstack([ngrams[[0, 1]], ngrams[[0, 2]]]), counts
        )
        return _build_partial_blocks(1, unigrams[1] % vocab.shards, unigrams, counts)
    bigrams, counts = _sum_counts(ngrams[[0, 1, 3]], np.ones_like(counts))
    first_shard, num_replicas = vocab.shards_of(bigrams[1])
    indices = offsets_to_segment_ids(sizes_to_offsets(num_replicas))
    return _build_partial_blocks(
        2,
        concat_ranges(first_shard, num_replicas),
        bigrams.take(indices, axis=1),
        counts[indices],
    )


def _unigram_totals_by_sender(partial: pa.Table) -> pa.Table:
    """Return one block per `sender` with the unigrams it sent and their counts summed over all senders."""
    ngrams, counts = zip(
        *(unpack_ngrams(block.as_py(), 1, 1) for block in partial["block"])
    )
    senders = np.repeat(partial["sender"].to_numpy(), [len(part) for part in counts])
    ngrams, counts = np.hstack(ngrams), np.hstack(counts)
    word_idx = np.unique(ngrams[1], return_inverse=True)[1]
    return pa.table(
        _build_partial_blocks(
            1, senders, ngrams, np.bincount(word_idx, counts).astype(np.int64)[word_idx]
        )
    )
