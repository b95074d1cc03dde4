"""SQL expressions for matching, tokenising and parsing string columns."""

from __future__ import annotations

from collections.abc import Sequence

from tillsight.functions.sql_text import literal_list, literal, quoted


def contains_any(column: str, substrings: Sequence[str]) -> str:
    """Check whether the column contains any of the substrings (case-sensitive). Null input returns false."""
    conditions = " OR ".join(
        f"contains({quoted(column)}, {literal(substring)})" for substring in substrings
    )
    return f"coalesce({conditions}, FALSE)" if substrings else "FALSE"


def count_space_separated_tokens(column: str) -> str:
    """Count the tokens produced by splitting on single spaces, including empty tokens."""
    return f"size(split({quoted(column)}, ' '))"


def count_words_starting_with(column: str, prefix: str) -> str:
    """Count the whitespace-separated words that start with `prefix`."""
    return rf"size(filter(split({quoted(column)}, r'(?U)\s+'), word -> startswith(word, {literal(prefix)})))"


def extract_first_group(column: str, pattern: str) -> str:
    """Extract the first capture group from the first match of `pattern`, or null if there is no match."""
    return f"nullif(regexp_extract({quoted(column)}, {literal(pattern)}, 1), '')"


def parse_decimal_number(column: str) -> str:
    """Parse the trimmed string as a double, returning null unless it is a plain decimal number."""
    trimmed = f"trim({quoted(column)})"
    return rf"IF({trimmed} RLIKE r'\A[+-]?(\d+\.?\d*|\.\d+)\z', try_cast({trimmed} AS double), NULL)"


def tokens(column: str, stop_words: Sequence[str] = ()) -> str:
    """Extract lowercase tokens of two or more Unicode letters, digits or underscores, excluding stop words."""
    words = rf"regexp_extract_all(lower(coalesce({quoted(column)}, '')), r'[\p{{L}}\p{{N}}_]{{2,}}', 0)"
    return (
        f"filter({words}, word -> word NOT IN ({literal_list(stop_words)}))"
        if stop_words
        else words
    )
