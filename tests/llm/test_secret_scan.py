"""Tests for secret scanning. All credentials and keys in this file are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_document,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_rows
from tillsight.llm.randomness import (
    ENCODINGS,
    TESTS,
    combined_p_value,
    infer_encoding,
    randomness_tests,
)
from tillsight.llm.secret_scan import (
    CUTOFFS,
    find_secrets,
    fit_cutoffs,
    select_cutoff,
    redact_secrets,
    secret_spans,
)

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    *[
        "token",
        "API_KEY",
        "Passwd",
        "toKen",
        "=",
        ":",
        " ",
        " ",
        '"',
        "'",
        "\n",
        "é",
        "\U0001f600",
        "abc",
    ],
    *["AKIA", "Q7ZP2XW9", "0123456789ab", "token=", "secret: '"],
]


def reference_rule_spans(text: str | None, group: int = 1) -> list[tuple]:
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_key(seed, encoding: str, length: int) -> str:
    return "".join(
        random.Random(f"{seed}{encoding}").choices(
            "".join(ENCODINGS[encoding]), k=length
        )
    )


def test_rule_spans_match_reference_regexes(table):
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=120)) for seed in range(300)
    ]
    texts += [
        "token=token = abcdefgh",
        "token=" + "a1" * 12,
        "é" + "token=abcdef \U0001f600" * 3000,
    ]
    rows = find_secrets(table(enumerate(texts), "doc_id long, text string")).collect()
    assert {span.kind for row in rows for span in row.secrets} >= {
        "assign",
        "access",
        "hex",
    }
    for row in rows:
        assert [
            tuple(span) for span in row.secrets if span.kind != "random"
        ] == reference_rule_spans(row.text)


def test_infers_narrowest_encoding(table):
    expected = {
        "a1": "hex",
        "A1": "upper_hex",
        "Z2": "base32",
        "Z1": "upper_base36",
        "z1": "base36",
        "zZ": "base62",
    }
    expected |= {
        "z+1": "base64",
        "z_1": "base64url",
        "z_+1": None,
        "word": None,
        "2024": None,
        "SNAKE_CASE": None,
    }
    assert (
        dict(
            table(zip(expected), "t string")
            .select("t", infer_encoding(F.col("t")))
            .collect()
        )
        == expected
    )


def test_p_values_of_random_strings_are_approximately_uniform(table):
    keys = [
        (random_key(seed, name, 24 + seed % 40), name)
        for name in ENCODINGS
        for seed in range(400)
    ]
    token = F.col("token")
    encoding = F.col("encoding")
    results_df = table(keys, "token string, encoding string").select(
        randomness_tests(token, encoding).alias("each"),
        combined_p_value(token, encoding).alias("combined"),
    )
    p_values = results_df.select("each.*", "combined").toPandas()
    for name in (*TESTS, "combined"):
        assert (p_values[name] < 0.05).mean() == pytest.approx(0.05, abs=0.035)
        assert (p_values[name] < 0.5).mean() == pytest.approx(0.5, abs=0.06)


@pytest.mark.parametrize(
    ("test", "token"),
    [
        ("symbols", "a1B" * 12),
        ("classes", "Thequickbrownfoxjumpsoverlazydgs"),
        ("runs", "QWERTYUIOPASDFqwertyuiopasdf19283"),
        ("serial", "z0y1x2w3v4u5t6s7r8q9pAoBnCmD"),
    ],
)
def test_each_randomness_test_rejects_its_target_pattern(spark, test, token):
    assert (
        spark.range(1)
        .select(randomness_tests(F.lit(token), F.lit("base62"))[test])
        .first()[0]
        < 1e-3
    )


def test_flags_unlabelled_keys_but_not_natural_tokens(table):
    keys = [
        random_key(seed, name, 40)
        for name in ("base62", "base64", "base32", "upper_hex")
        for seed in range(50)
    ]
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "INTERNATIONALIZATIONCOMMITTEE",
        "AbstractSingletonProxyFactoryBeanImplementation",
        "example.com/articles/2024/how-to-bake-bread",
        "some_long_variable_name_number_2",
        "12345678901234567890123",
        generate_text(1, 2000),
    ]
    rows = find_secrets(
        table([(f"é {token}.",) for token in keys + non_secrets], "text string")
    ).collect()
    flagged = {
        row.text[span.start : span.end]
        for row in rows
        for span in row.secrets
        if span.kind == "random"
    }
    assert flagged <= set(keys) and len(flagged) >= 0.95 * len(keys)


def test_redacts_short_keys_and_keys_inside_tokens_matching_no_encoding(table):
    webhook_url = "example.com/hooks/my-team/"
    cases = [
        ("", "base62", 16),
        ("", "base62", 19),
        (webhook_url, "base62", 40),
        (webhook_url, "base64url", 40),
    ]
    cases += [("ci/deploy-key_", "base64", 40)]
    rows = [
        (case_id, f"é {prefix}{random_key(seed, encoding, length)}.")
        for case_id, (prefix, encoding, length) in enumerate(cases)
        for seed in range(60)
    ]
    non_secret = (
        f"{webhook_url}how-to-bake-bread-in-2024/some_long_variable_name_number_2"
    )
    redacted = redact_secrets(
        table([*rows, (-1, non_secret)], "doc_id long, text string"), placeholder="#"
    ).collect()
    assert (-1, non_secret) in redacted
    for case_id, (prefix, *_) in enumerate(cases):
        # The word before the key uses the same alphabet, so it may be redacted along with the key.
        expected = {
            f"é {retained}#."
            for retained in (prefix, re.sub("team/|deploy-key_", "", prefix))
        }
        assert (
            sum(doc_id == case_id and text in expected for doc_id, text in redacted)
            >= 0.95 * 60
        )


def test_cutoff_increases_only_with_excess_borderline_tokens():
    uniform_counts = [10, 30, 50, 100, 300, 500, 1000, 3000, 5000]
    assert (
        select_cutoff(uniform_counts, 0.05)
        == select_cutoff([1] + [0] * 8, 0.05)
        == CUTOFFS[0]
    )
    assert select_cutoff([5000, 3000, 2000, *uniform_counts[3:]], 0.05) == 0.01
    assert select_cutoff([5000, 3000, 2000, *uniform_counts[3:]], 0.2) == 0.005


def test_per_length_cutoffs_control_false_discovery_rate_on_identifiers(table):
    words = "get set user name list item file path load save node tree view data type size".split()
    identifiers = {
        "".join(word.title() for word in random.Random(seed).sample(words, 6)) + "2"
        for seed in range(6000)
    }
    keys = [
        random_key(seed, "base62", length)
        for seed in range(1500)
        for length in (25, 50)
    ]
    df = table(zip([*identifiers, *keys]), "text string")

    def measure_fdr(cutoffs: dict) -> float:
        flagged = df.where(
            (F.length("text") < 32) & (F.size(secret_spans(df.text, cutoffs)) > 0)
        ).collect()
        assert len(flagged) > 0.95 * 1500
        return sum(row.text in identifiers for row in flagged) / len(flagged)

    cutoffs = fit_cutoffs(df, false_discovery_rate=0.05)
    assert cutoffs["base62/9"] > cutoffs["base62/11"] == CUTOFFS[0]
    # Allow the false discovery rate a tolerance of three standard errors for a count of 1,500.
    assert measure_fdr(cutoffs) < 0.05 + 3 / 1500**0.5 < measure_fdr({}) / 2


def test_redaction_replaces_exactly_the_detected_spans(table):
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=80)) for seed in range(200)
    ] + ["ab" * 12]
    docs_df = table(
        [make_document(doc_id, text) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    redacted = {
        row.doc_id: (row.text, row.n_chars)
        for row in redact_secrets(docs_df, placeholder="#").collect()
    }
    for row in find_secrets(docs_df).collect():
        secret_offsets = {
            i for span in row.secrets for i in range(span.start, span.end)
        }
        expected = re.sub(
            "#+",
            "#",
            "".join("#" if i in secret_offsets else c for i, c in enumerate(row.text)),
        )
        assert redacted[row.doc_id] == (expected, len(expected))


def test_edge_case_rows_are_unchanged_and_plan_has_no_python_udfs(odd, nothing, capsys):
    scanned_df = find_secrets(odd)
    redacted_df = redact_secrets(odd)
    assert [row.secrets for row in scanned_df.collect()] == [[]] * len(
        make_edge_case_documents()
    )
    assert redacted_df.columns == odd.columns and Counter(
        redacted_df.collect()
    ) == Counter(odd.collect())
    assert collect_sorted_rows(redact_secrets(nothing)) == []
    redacted_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
