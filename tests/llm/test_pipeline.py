"""Tests for each stage of the corpus pipeline. The credential in the test data is fake."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_document,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

INJECTED_DOCUMENTS = [
    make_document(20, "12 345 + 678"),
    make_document(21, generate_text("original", 200)),
    make_document(22, generate_text("original", 200)),
    make_document(23, generate_text("original", 200) + " ko"),
    make_document(
        24,
        f"{generate_text('leak', 30)} password = 'hunter2hunter2' ba",
        source="forum",
    ),
]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline on documents and returns each stage's input and the final output."""

    def run_pipeline(documents):
        stage_inputs = []

        def capture_input(stage):
            return lambda spark, docs, sf_dir: stage_inputs.append(docs) or stage(
                spark, docs, sf_dir
            )

        stages = [
            (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        documents.write.parquet(str(tmp_path / "documents.parquet"))
        return stage_inputs, corpus_pipeline.run(spark, str(tmp_path))

    return run_pipeline


def ids(docs) -> Counter:
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_each_stage_transforms_edge_case_rows(table, run):
    stage_inputs, packed_df = run(
        with_conflicting_columns(
            table(make_edge_case_documents() + INJECTED_DOCUMENTS, DOCUMENT_SCHEMA)
        ).coalesce(2)
    )
    raw_df, filtered_df, deduplicated_df, redacted_df, mixed_df = stage_inputs
    assert all(docs.dtypes == raw_df.dtypes for docs in stage_inputs)
    assert (ids(raw_df) - ids(filtered_df)).keys() == {None, 1, 2, 3, 20}
    assert ids(filtered_df) - ids(deduplicated_df) == Counter([8, 9, 22, 23])

    (redacted_row,) = set(redacted_df.collect()) - set(deduplicated_df.collect())
    assert ids(redacted_df) == ids(deduplicated_df)
    assert redacted_row.text.endswith(
        "password = '[REDACTED]' ba"
    ) and redacted_row.n_chars == len(redacted_row.text)

    assert set(mixed_df.collect()) <= set(redacted_df.collect()) and set(
        ids(mixed_df).values()
    ) == {1, 2}
    assert ids(packed_df.filter("piece = 0")) == ids(mixed_df)
    assert (
        packed_df.groupBy("sequence_id")
        .sum("length")
        .filter("`sum(length)` > 2048")
        .isEmpty()
    )


def test_all_stages_handle_empty_input(nothing, run):
    stage_inputs, packed_df = run(nothing)
    assert (
        len(stage_inputs) == 5
        and packed_df.isEmpty()
        and "sequence_id" in packed_df.columns
    )
