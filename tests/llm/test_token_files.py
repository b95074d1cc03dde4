"""Tests for tokenization and for locating document boundaries in flat token files."""

import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import DOCUMENT_SCHEMA, make_document, make_edge_case_documents
from tests.support import collect_sorted_rows
from tillsight.llm.token_files import count_tokens, list_token_files, write_token_files
from tillsight.llm.tokenizer import Encoder, read_tokenizer_definition, token_id

EDGE_CASE_FRAGMENTS = [*" \t\n\x0b\x1c\x85  ́'sΣİ1!a\U0001f600", "'ll", "<|endoftext|>"]
TEXT_STRATEGY = (
    st.none() | st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
)


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(file):
    definition = read_tokenizer_definition(str(Path(os.environ["TOKENIZER_DIR"], file)))
    encoder = Encoder(definition)
    reference_tokenizer = Tokenizer.from_str(definition)

    @given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
    @settings(max_examples=150, deadline=None, derandomize=True, database=None)
    def assert_encodings_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            token_ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected

    assert_encodings_match()


def test_default_tokenizer_caches_one_entry_per_normalized_word():
    encoder = Encoder(read_tokenizer_definition())
    cached_before = set(encoder._known.to_pylist())
    encoder.encode(pa.array(["Kori KORI!! kori, kori"]))
    cached_after = set(encoder._known.to_pylist())
    assert cached_after - cached_before <= {"kori", ","} <= cached_after


def test_encoding_is_unchanged_when_cache_is_full(tokenizer, monkeypatch):
    monkeypatch.setattr("tillsight.llm.tokenizer._REMEMBERED_WORDS", 100)
    encoder = Encoder(read_tokenizer_definition())
    for start in (0, 40, 80, 0):
        text = " ".join(["long" * 30, *(f"wörd{i}" for i in range(start, start + 70))])
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
    assert len(encoder._known) == len(encoder._known.unique()) == 100


def reference_split_documents(token_ids: list[int], separator: int) -> list[tuple]:
    spans, start = [], 0
    for offset, token in enumerate(token_ids):
        if token == separator:
            spans.append((len(spans), start, offset - start, True))
            start = offset + 1
    return spans + [(len(spans), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u2", 10_000)]
)
def test_document_spans_are_merged_across_blocks(
    spark, tmp_path, id_type, block_tokens
):
    # The sequence 1280, 0 contains the separator's bytes at an unaligned offset.
    ids_by_file = {
        "random.bin": np.random.default_rng(1).integers(0, 9, 300).tolist(),
        "one long.bin": [1] * 200 + [5, 5, 5, 2, 5],
        "unfinished.bin": [1280, 0, 3],
        "bare.bin": [5],
        "empty.bin": [],
    }
    for name, ids in ids_by_file.items():
        (tmp_path / name).write_bytes(
            np.array(ids, id_type).tobytes() + b"\x05" * (name == "random.bin")
        )
    (tmp_path / "notes.txt").write_text("not tokens")
    files_df = list_token_files(spark, str(tmp_path))
    input_df = (
        files_df.union(files_df)
        .union(spark.sql("SELECT NULL, 8L"))
        .selectExpr("*", "'mine' AS total", "1 AS first")
    )
    actual = [
        (Path(file).name, *rest)
        for file, *rest in count_tokens(input_df, 5, id_type, block_tokens).collect()
    ]
    assert sorted(actual) == sorted(
        (name, *row)
        for name, ids in ids_by_file.items()
        for row in reference_split_documents(ids, 5)
    )


def test_documents_round_trip_through_token_files(spark, odd, tokenizer, tmp_path):
    separator, tokenizer.encode_special_tokens = token_id("<|endoftext|>"), True
    manifest_df = write_token_files(odd, str(tmp_path), separator)
    spans_df = manifest_df.join(
        count_tokens(list_token_files(spark, str(tmp_path)), separator),
        ["file", "ordinal"],
        "full",
    )
    actual = [
        (
            row.doc_id,
            np.fromfile(
                tmp_path / Path(row.file).name,
                "<u2",
                row.n_tokens,
                offset=2 * row.start,
            ).tolist(),
        )
        for row in spans_df.collect()
    ]
    expected = [
        (row[0], tokenizer.encode(row[1] or "", add_special_tokens=False).ids)
        for row in make_edge_case_documents()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input_writes_no_files(spark, nothing, tmp_path):
    assert collect_sorted_rows(write_token_files(nothing, str(tmp_path), 1)) == []
    assert (
        collect_sorted_rows(count_tokens(list_token_files(spark, str(tmp_path)), 1))
        == []
    )


def test_raises_when_text_contains_separator(table, tmp_path):
    with pytest.raises(Exception, match="differ from the separator"):
        write_token_files(
            table([make_document(1, "the end")], DOCUMENT_SCHEMA),
            str(tmp_path),
            token_id("the</w>"),
        )
