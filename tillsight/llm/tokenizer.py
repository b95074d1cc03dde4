"""Encode text to token ids on the executors using a `tokenizers` file."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator
from itertools import islice
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillsight.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
    broadcast_factory,
    split_words,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 2_000
_PROBE_TEXT = " It's  2024,\tsaid\nÉlodie.\x0b\x0c(OK)\r\n" + " ".join(
    f"Word{mark}{mark}" for mark in punctuation
)


class Encoder:
    """Batch text encoder whose ids exactly match the tokenizer's output with `add_special_tokens=False`.

    A tokenizer that discards whitespace and case encodes each word and its trailing punctuation independently.
    Each distinct part can then be encoded once and cached, which is many times faster on natural text. A probe
    text detects whether this fast path applies; otherwise, whole texts are passed to the tokenizer.
    """

    def __init__(self, definition: str, specials_are_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_are_text
        self._known = pa.array([], pa.string())
        self._spellings = pa.array([], pa.large_binary())
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe_text = _PROBE_TEXT + "".join(
            f" {token} a{token}" for token in added_tokens
        )
        self._is_by_word = self._encode_by_word(pa.array([probe_text]))[
            0
        ].tolist() == self._ids(probe_text)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a ragged array (values, offsets). Null texts have no tokens."""
        if self._is_by_word:
            return self._encode_by_word(texts)
        ids_per_text = [
            np.array(self._ids(text or ""), ID_TYPE) for text in texts.to_pylist()
        ]
        return np.concatenate(ids_per_text), sizes_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        parts = pa.concat_arrays(
            _split_trailing_punctuation(words.distinct)
        ).dictionary_encode()
        encoded_parts = self._recall(parts.dictionary).take(parts.indices)
        stems = encoded_parts[: len(words.distinct)]
        suffixes = encoded_parts[len(words.distinct) :]
        encoded_words = pc.binary_join_element_wise(
            stems, suffixes, pa.scalar(b"", encoded_parts.type)
        )
        token_counts = (
            pc.binary_length(encoded_words).to_numpy().astype(np.int64)
            // ID_TYPE.itemsize
        )
        offsets = sizes_to_offsets(
            segment_sums(token_counts[words.codes], words.bounds)
        )
        return (
            np.frombuffer(
                encoded_words.take(words.codes).buffers()[2] or b"",
                ID_TYPE,
                offsets[-1],
            ),
            offsets,
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's ids as bytes, cached in two Arrow arrays that use far less memory than a dict."""
        word_indices = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_hits = np.flatnonzero(word_indices >= 0)
        cache_indices[word_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        new_encodings = pa.array(
            self._spell(new_words.to_numpy(zero_copy_only=False)), pa.large_binary()
        )
        encodings = pa.concat_arrays([self._spellings, new_encodings]).take(
            cache_indices
        )

        is_cacheable = pc.utf8_length(new_words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        if len(
            to_cache := np.flatnonzero(is_cacheable)[
                : _REMEMBERED_WORDS - len(self._known)
            ]
        ):
            self._known = pa.concat_arrays([self._known, new_words.take(to_cache)])
            self._spellings = pa.concat_arrays(
                [self._spellings, new_encodings.take(to_cache)]
            )
        return encodings

    def _spell(self, words: np.ndarray) -> Iterator[bytes]:
        pipeline_encodings = self._through_all_steps(
            word for word in words if not (word.isascii() and word.isalpha())
        )
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            if word.isascii() and word.isalpha():
                # These words need no normalization or pre-tokenization, which is most of the tokenizer's work.
                ids = [token.id for token in tokenize(word)]
                yield struct.pack(f"<{len(ids)}I", *ids)
            else:
                yield next(pipeline_encodings)

    def _through_all_steps(self, words: Iterator[str]) -> Iterator[bytes]:
        while batch := list(islice(words, _WORDS_PER_CALL)):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            yield from to_binary_array(
                np.array(encoding.ids, ID_TYPE), sizes_to_offsets(token_counts)
            ).to_numpy(zero_copy_only=False)


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def token_id(token: str, path: str | None = None) -> int:
    """Look up the id of a token in the tokenizer's vocabulary."""
    if (
        vocab_id := Tokenizer.from_str(read_tokenizer_definition(path)).token_to_id(
            token
        )
    ) is None:
        raise ValueError(f"The tokenizer has no token {token!r}.")
    return vocab_id


def broadcast_encoder(
    spark: SparkSession, path: str | None, specials_are_text: bool = False
) -> Callable[[], Encoder]:
    """Return an encoder factory for use in tasks. The tokenizer file is broadcast, so executors need no local copy."""
    return broadcast_factory(
        spark, Encoder, read_tokenizer_definition(path), specials_are_text
    )


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split trailing punctuation from alphabetic words and lowercase ASCII stems. Other words are not split."""
    trimmed = pc.ascii_rtrim(words, punctuation)
    # Lowercasing a non-ASCII final letter may produce a combining mark, which would be grouped with the punctuation.
    is_splittable = pc.and_(
        pc.utf8_is_alpha(trimmed),
        pc.ascii_is_alpha(pc.utf8_slice_codeunits(trimmed, -1)),
    )
    stems = pc.if_else(is_splittable, trimmed, words)
    stem_sizes, word_sizes = (
        pc.binary_length(array).to_numpy() for array in (stems, words)
    )
    word_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    suffix_sizes = word_sizes - stem_sizes
    suffixes = to_binary_array(
        word_bytes[
            concat_ranges(sizes_to_offsets(word_sizes)[:-1] + stem_sizes, suffix_sizes)
        ],
        sizes_to_offsets(suffix_sizes),
    )
    return [
        pc.if_else(pc.ascii_is_alpha(stems), pc.ascii_lower(stems), stems),
        suffixes.view(pa.string()),
    ]
