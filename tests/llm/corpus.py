"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES_BY_LANG = {
    "aa": "ba ko ri tu me sal non".split(),
    "bb": "zy qué wo xi fjä gh ëp".split(),
    "cc": "да ни ко ру жи ве ст".split(),
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row size lot origin copies target step offset place shard length node root group payload key verdict score "
    "lang_pred secrets perplexity language kept weight count tile floor rank"
).split()


def generate_text(seed, num_words: int, lang: str = "aa") -> str:
    """Generate seeded random text with one to four syllables per word."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES_BY_LANG[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_document(doc_id, text, lang="aa", source="web") -> tuple:
    return doc_id, text, lang, source, text and len(text) or 0


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, a duplicate, and an ID with two texts."""
    return [
        *(
            make_document(doc_id, generate_text(doc_id, 40, lang), lang)
            for doc_id, lang in enumerate(["aa", "bb"] * 6, 100)
        ),
        (None, None, None, None, None),
        make_document(None, generate_text("no id", 30)),
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\r\n\x0b\x0c"),
        make_document(4, generate_text("no language", 30), None),
        make_document(5, generate_text("no source", 30), source=None),
        make_document(6, generate_text("long", 150_000)),
        make_document(7, "ko" * 20_000),
        *[make_document(8, generate_text("twice", 30))] * 2,
        make_document(9, generate_text("one version", 30)),
        make_document(9, generate_text("another version", 30)),
        make_document(-(2**63), "\U0001f600 Σ́ \x00 İ x <|endoftext|>"),
    ]


def with_conflicting_columns(df):
    """Add a string column for each name in `CONFLICTING_COLUMNS`, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "odd.name"])
    )


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{Path(data_dir, table)}.parquet'"
            )
        return pa.table(connection.sql(sql).arrow())
