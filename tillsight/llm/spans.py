"""Helpers to find, merge and replace regex match spans in text, using only built-in Spark functions.

Positions are 0-based code point offsets, and ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRIDE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def find_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the `start`, `end` and `value` of capture `group` for each leftmost non-overlapping match.

    The group must end where the match ends. `match_start` is the start of the whole match.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = let(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            _prefix_sums,
        )
        values = F.regexp_extract_all(text, F.lit(pattern), group) if group else matches
        spans = F.zip_with(
            F.zip_with(values, ends, _make_span), matches, _with_match_start
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent `spans` into sorted intervals with a `start` and an `end`."""

    def merge_intervals(starts: Column, ends: Column) -> Column:
        new_starts = F.filter(
            starts, lambda start, i: (i == 0) | (F.get(ends, i - 1) < start)
        )
        new_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
        )
        return F.zip_with(
            new_starts,
            new_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    endpoints = F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"]))
    return let(endpoints, lambda arrays: merge_intervals(arrays[0], arrays[1]))


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace `spans` in `text` with `replacement`. Overlapping or adjacent spans share a single replacement."""
    # With starts and ends sorted separately, a gap exists exactly where an end precedes the next start.
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    gap_ends = F.array_append(F.sort_array(spans["start"]), F.length(text))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.struct(start.alias("start"), (end - start).alias("size")),
    )
    valid_gaps = F.filter(
        gaps, lambda gap, i: (gap["size"] > 0) | (i == 0) | (i == F.size(spans))
    )

    def join_segments(chars: Column) -> Column:
        segments = F.transform(
            valid_gaps,
            lambda gap: F.array_join(F.slice(chars, gap["start"] + 1, gap["size"]), ""),
        )
        return F.array_join(segments, replacement)

    # Each substring call scans the text from the start, so slicing a character array is cheaper for many spans.
    return F.when(F.size(spans) > 0, let(F.split(text, ""), join_segments)).otherwise(
        text
    )


def _make_span(value: Column, end: Column) -> Column:
    return F.struct(
        (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")
    )


def _with_match_start(span: Column, match: Column) -> Column:
    fields = (span[name].alias(name) for name in ("start", "end", "value"))
    return F.struct(*fields, (span["end"] - F.length(match)).alias("match_start"))


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums in two levels, so that a text with very many matches does not take quadratic time."""
    block_starts = F.sequence(F.lit(1), F.size(numbers), F.lit(_STRIDE))
    block_sums = F.transform(
        block_starts, lambda start: total(F.slice(numbers, start, _STRIDE))
    )
    block_offsets = let(
        block_sums,
        lambda sums: F.transform(sums, lambda _, i: total(F.slice(sums, 1, i))),
    )

    def prefix_sum_at(idx: Column, offsets: Column) -> Column:
        idx_in_block = idx % _STRIDE
        partial_sum = total(F.slice(numbers, idx - idx_in_block + 1, idx_in_block + 1))
        return (offsets[(idx / _STRIDE).cast("int")] + partial_sum).cast("int")

    return let(
        block_offsets,
        lambda offsets: F.transform(numbers, lambda _, i: prefix_sum_at(i, offsets)),
    )
