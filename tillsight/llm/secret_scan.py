"""Finding and removing secrets, by their form and by their randomness, in built-in functions only."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.randomness import combined_p_value, infer_encoding
from tillsight.llm.spans import find_spans, let, merge_spans, replace_spans
from tillsight.llm.tables import unnest_row, nest_row


class SecretRule(NamedTuple):
    """A secret is `group` of a match of `pattern`, if it has at least `shortest` characters."""

    pattern: str
    group: int
    shortest: int


# The forms that are secrets whatever they hold: assigned credentials, cloud access key ids and long hex strings.
RULES = {
    "assign": SecretRule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": SecretRule(r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": SecretRule(r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
PLACEHOLDER = "[REDACTED]"

# The p-values at which a cut-off may lie. Tokens below the first are never secrets.
CUTOFFS = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5)

_MIN_TOKEN_LENGTH = 16
# A run of the symbols of all encodings, and the tokens in it: its longest parts in base64, base64url and base62.
_RUN, *_TOKENS = (
    f"[A-Za-z0-9{marks}]{{{_MIN_TOKEN_LENGTH},}}" for marks in ("+/_-", "+/", "_-", "")
)
_NOISE_STDDEVS = 3


def select_cutoff(counts: Sequence[int], false_discovery_rate: float) -> float:
    """The lowest of `CUTOFFS` at which the estimated share of written tokens among those flagged is within the rate.

    `counts[i]` tokens have a p-value from `CUTOFFS[i]` up to the next. Random strings spread evenly over all
    p-values, so those in the top bin tell how many to expect below it (Storey, 2002). A surplus over that, beyond
    sampling noise, consists of written tokens, which would be false discoveries.
    """
    random_tokens = counts[-1] / (1 - CUTOFFS[-1])
    for place, cutoff in enumerate(CUTOFFS[:-1]):
        flagged = sum(counts[place:])
        surplus = (
            flagged - random_tokens * (1 - cutoff) - _NOISE_STDDEVS * math.sqrt(flagged)
        )
        if surplus <= false_discovery_rate * flagged:
            return cutoff
    return CUTOFFS[-1]


def fit_cutoffs(
    documents: DataFrame, false_discovery_rate: float = 0.05
) -> dict[str, float]:
    """The p-value from which a token counts as random, for each encoding and half octave of length in the corpus.

    The tests say less about short tokens, so each such stratum gets its own cut-off, from the tokens of all texts.
    Only a histogram is collected: at most 8 encodings, 54 lengths and 9 bins.
    """
    runs = documents.select(
        F.explode(F.regexp_extract_all("text", F.lit(_RUN), 0)).alias("run")
    )
    parts = F.concat(
        *(F.regexp_extract_all("run", F.lit(pattern), 0) for pattern in _TOKENS)
    )
    tokens = runs.select(F.explode(F.array_distinct(parts)).alias("token"))
    # A token that the corpus repeats is one piece of evidence.
    distinct = (
        tokens.withColumn("encoding", infer_encoding(F.col("token")))
        .filter("encoding IS NOT NULL")
        .distinct()
    )
    token = F.col("token")
    encoding = F.col("encoding")
    passed = let(
        combined_p_value(token, encoding),
        lambda p: F.size(F.filter(F.lit(list(CUTOFFS)), lambda c: c <= p)),
    )
    bins = distinct.groupBy(
        _stratum(token, encoding).alias("stratum"), passed.alias("passed")
    ).count()
    histograms = defaultdict(lambda: [0] * (len(CUTOFFS) + 1))
    for stratum, place, count in bins.collect():
        histograms[stratum][place] = count
    return {
        stratum: select_cutoff(counts[1:], false_discovery_rate)
        for stratum, counts in sorted(histograms.items())
    }


def secret_spans(
    text: Column, cutoffs: Mapping[str, float], whole_matches: bool = False
) -> Column:
    """The `kind`, `start` and `end` of every secret in `text`: by start, then in the order of `RULES`, `random` last.

    A `random` span is a token of 16 or more characters that passes the randomness tests and is not, to the
    character, the span of a rule. The parts of a run between `/`, `+`, `-` or `_` are tokens too, and random tokens
    that overlap are one span. Spans of different kinds may overlap. This also works on a stream.

    The span of a rule is the secret itself, or with `whole_matches` all that its pattern matched, such as `token=...`.
    """
    text, kinds = F.coalesce(text.cast("string"), F.lit("")), F.lit([*RULES, RANDOM])

    def places(spans: Column, start: str = "start") -> Column:
        return F.transform(
            spans, lambda span: F.shiftleft(span[start].cast("long"), 32) + span["end"]
        )

    def by_rule(rule: SecretRule) -> Column:
        found = find_spans(text, rule.pattern, rule.group)
        return F.filter(
            found, lambda span: span["end"] - span["start"] >= rule.shortest
        )

    def labelled(found: Column, kind: Column) -> Column:
        return F.transform(
            found,
            lambda place: F.struct(
                F.shiftright(place, 32).cast("int").alias("start"),
                kind.alias("kind"),
                place.bitwiseAND(0xFFFFFFFF).cast("int").alias("end"),
            ),
        )

    parts = F.concat(*(find_spans(text, pattern) for pattern in _TOKENS))
    tokens = F.when(text.rlike(_RUN), F.array_distinct(parts)).otherwise(F.array())
    random = places(
        let(
            F.filter(tokens, lambda span: _is_random(span["value"], cutoffs)),
            merge_spans,
        )
    )
    by_kind = let(
        F.array(*map(by_rule, RULES.values())),
        lambda ruled: F.concat(
            F.transform(
                ruled,
                lambda spans: places(
                    spans, "match_start" if whole_matches else "start"
                ),
            ),
            F.array(F.array_except(random, places(F.flatten(ruled)))),
        ),
    )

    def named(span: Column) -> Column:
        return F.struct(
            kinds[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    return F.transform(F.sort_array(F.flatten(F.transform(by_kind, labelled))), named)


def find_secrets(
    documents: DataFrame,
    false_discovery_rate: float = 0.05,
    whole_matches: bool = False,
) -> DataFrame:
    """Add `secrets`, the `secret_spans` of the whole `text`, with cut-offs fitted on these documents.

    A null or empty text has none. Texts are never shuffled, so repeated rows and null ids stay as they are, and an
    empty table gives an empty result. Other columns are kept, except one named `secrets`.
    """
    cutoffs = fit_cutoffs(documents, false_discovery_rate)
    return documents.withColumn(
        "secrets", secret_spans(F.col("text"), cutoffs, whole_matches)
    )


def redact_secrets(
    documents: DataFrame,
    false_discovery_rate: float = 0.05,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """The same rows and columns, with `placeholder` in `text` for whatever `find_secrets` finds.

    Texts without secrets, null ones included, are unchanged. In the others, a column `n_chars` is brought up to date.
    """
    scanned = nest_row(
        documents,
        secrets=secret_spans(
            F.col("text"), fit_cutoffs(documents, false_discovery_rate)
        ),
    )
    cleaned = scanned.withColumn(
        "text", replace_spans(F.col("row.text"), F.col("secrets"), placeholder)
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.size("secrets") > 0, length).otherwise(F.col("row.n_chars")),
        )
    return unnest_row(cleaned.select(row.alias("row")), {})


def _stratum(token: Column, encoding: Column) -> Column:
    return F.concat_ws("/", encoding, F.floor(2 * F.log2(F.length(token))))


def _is_random(token: Column, cutoffs: Mapping[str, float]) -> Column:
    fitted = F.create_map(
        *(F.lit(part) for entry in cutoffs.items() for part in entry)
    ).cast("map<string, double>")

    def passes(encoding: Column) -> Column:
        cutoff = F.coalesce(fitted[_stratum(token, encoding)], F.lit(CUTOFFS[0]))
        return encoding.isNotNull() & (combined_p_value(token, encoding) >= cutoff)

    return let(infer_encoding(token), passes)
