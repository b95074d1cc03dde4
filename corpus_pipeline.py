"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages but the last
preserve their input columns, regardless of name, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm import jobs
from tillsight.llm.language import fit_languages, filter_by_language_score
from tillsight.llm.mixing import mix_sources
from tillsight.llm.near_duplicates import drop_near_duplicates
from tillsight.llm.secret_scan import redact_secrets
from tillsight.llm.tables import read_corpus_table
from tillsight.runtime import new_temp_folder


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, using a model trained on rows with a `lang` label.

    Null texts and texts without letters are dropped, and a null `lang` is filled in. Duplicate rows get the same
    result. If no document has a `lang`, there is no training data, so every document containing a letter is kept.
    """
    return filter_by_language_score(docs, fit_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest `doc_id` in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    Only one row is kept per `doc_id`. Null or blank texts and rows with a null `doc_id` never match other documents.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars`. All rows are kept; clean or null texts are unchanged."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice so that each source meets its target word count. Copies keep their `doc_id`.

    A null source is treated as a separate source, a null text has zero words, and duplicates are sampled separately.
    """
    return mix_sources(docs, jobs.SOURCE_WEIGHTS, jobs.MIXTURE_BUDGET, jobs.MAX_REPEATS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2,048-token sequences. A null text is treated as an empty document."""
    return jobs.sequence_layout(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each stage's output to shared storage and reading it back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    staging_dir = new_temp_folder(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{staging_dir}/{name}")
    return docs
