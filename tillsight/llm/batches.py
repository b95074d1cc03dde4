"""NumPy and Arrow helpers used inside Spark tasks: batch chunking, tokenisation, hashing and ragged arrays.

A ragged array is a flat array of `values` plus `offsets`: segment i is values[offsets[i]:offsets[i + 1]].
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

CHUNK_BYTES = 4 << 20

Built = TypeVar("Built")


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts: `codes` index into the `distinct` words, and `bounds` holds each text's offsets."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def broadcast_factory(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter that lazily builds `factory(*args)` once per worker. Only the arguments are broadcast."""
    broadcast = spark.sparkContext.broadcast({"parts": args})

    def get_or_create() -> Built:
        # Workers cache broadcast values across tasks, so the instance stored here is reused.
        cache = broadcast.value
        if "built" not in cache:
            cache["built"], cache["parts"] = factory(*cache["parts"]), None
        return cache["built"]

    return get_or_create


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all `keys` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that start at `starts[i]` and have length `sizes[i]`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype=values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, lookup_keys: np.ndarray, default
) -> np.ndarray:
    """Return the value for each of `lookup_keys` by binary search in the sorted `keys`, or `default` if missing."""
    if not len(keys):
        return np.full(len(lookup_keys), default, dtype=values.dtype)
    indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    return np.where(keys[indices] == lookup_keys, values[indices], default)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array of each segment's raw bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def split_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose total size is at most `limit` plus the size of their first row."""
    for start, stop in pairwise(
        find_run_offsets(np.cumsum(row_sizes, dtype=np.int64) // limit)
    ):
        yield batch.slice(start, stop - start)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with about `limit` bytes of `text`, so task memory does not depend on Spark's batch size."""
    for batch in batches:
        yield from split_batch(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), limit
        )
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. Null texts yield no words."""
    return dictionary_encode_words(pc.ascii_split_whitespace(texts.fill_null("")))


def dictionary_encode_words(word_lists: pa.Array) -> EncodedWords:
    """Dictionary-encode lists of strings, dropping empty strings."""
    encoded = word_lists.flatten().dictionary_encode()
    offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
    codes = encoded.indices.to_numpy()
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return EncodedWords(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    as_bytes = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(strings))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers in which each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
