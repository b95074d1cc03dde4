"""Main text extraction from web pages using maximum subsequence segmentation (Pasternack and Roth, 2009)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.markup import BLOCK_TAGS, Element, ParsedPage, parse_html

# (is_word, zone, kind): word or tag, page region, and element category. The "furniture" kind means boilerplate.
Feature = tuple[bool, str, str]

# Prior probability that a token in each zone belongs to the article. The first two zones apply to pages that label
# their article; on other pages, the element with the most prose is used as a proxy.
ZONE_PRIORS = {"marked": 0.99, "unmarked": 0.01, "core": 0.95, "fringe": 0.5}
# Tags that structure prose, as opposed to layout tags.
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 inline p pre".split())

_PRIOR_WEIGHT = 20
_MIN_TAG_PROBABILITY = 0.01
_ARTICLE_LABEL_PATTERN = r"(?i)<(article|main)\b|role\W+main|articleBody"
_SAMPLING_BUCKETS = 1 << 40


def fit_weights(pages: DataFrame, max_pages: int = 5_000) -> dict[Feature, float]:
    """Fit word and tag feature weights on pages that label their article.

    The label is an `article` or `main` element, or one with `role="main"`; add that role to label a page manually.
    If there are more than `max_pages` labelled pages, roughly that many are sampled using a hash of `html`. Each page
    is used twice: as is, and with the label hidden to fit weights for unlabelled pages. There are at most 350 features.
    """
    labelled_pages = pages.select(F.col("html").cast("string")).filter(
        F.col("html").rlike(_ARTICLE_LABEL_PATTERN)
    )
    sample_rate = max_pages / max(labelled_pages.count(), 1)
    sample = labelled_pages.filter(
        F.pmod(F.xxhash64("html"), F.lit(_SAMPLING_BUCKETS))
        < sample_rate * _SAMPLING_BUCKETS
    )
    counts = sample.mapInArrow(
        _count_features,
        "is_word boolean, zone string, kind string, inside long, seen long",
    )
    totals = (
        counts.groupBy("is_word", "zone", "kind")
        .agg(F.sum("inside"), F.sum("seen"))
        .collect()
    )
    return {
        (is_word, zone, kind): compute_feature_weight((is_word, zone, kind), *sums)
        for is_word, zone, kind, *sums in totals
    }


def compute_feature_weight(
    feature: Feature, article_count: int = 0, total_count: int = 0
) -> float:
    """Return the smoothed in-article probability for a word feature (always positive), or its log for a tag."""
    is_word, zone, kind = feature
    prior = ZONE_PRIORS[zone]
    if is_word and kind == "furniture":
        prior = 0.001
    elif zone == "fringe" and (kind == "link" if is_word else kind not in PROSE_TAGS):
        prior = 0.05
    probability = (article_count + _PRIOR_WEIGHT * prior) / (
        total_count + _PRIOR_WEIGHT
    )
    return probability if is_word else math.log(max(probability, _MIN_TAG_PROBABILITY))


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return (start, stop) of the first maximum-sum subarray (Kadane's algorithm); empty if no sum is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for stop, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = stop, 0.0
        elif running_sum > best_sum:
            best_span, best_sum = (start, stop), running_sum
    return best_span


def extract_article(html: str | None, weights: Mapping[Feature, float]) -> str:
    """Return the text blocks that overlap the highest-scoring span, without boilerplate, joined by blank lines."""
    page = parse_html(html or "")
    features = _extract_features(page, hide_label=page.marked is None)
    start, stop = find_max_subarray(
        count and count * (weights.get(feature) or compute_feature_weight(feature))
        for feature, count in features
    )
    if start == stop:
        return ""
    first_block = page.pieces[start].block
    last_block = page.pieces[stop - 1].block
    selected_tokens = (
        token for token in page.pieces if first_block <= token.block <= last_block
    )
    content_tokens = (
        token
        for token in selected_tokens
        if token.text and not token.element.is_furniture
    )
    blocks = (
        "".join(unescape(token.text) for token in block)
        for _, block in groupby(content_tokens, lambda token: token.block)
    )
    return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def extract_main_text(pages: DataFrame, weights: Mapping[Feature, float]) -> DataFrame:
    """Add the article `text` extracted from each page's full `html`, and its length `n_chars`. Requires no shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed.
    Character references are decoded, whitespace within a block (including line breaks) collapses to one space, and
    blocks are joined by two newlines. `weights` come from `fit_weights`; missing features fall back to their priors.

    Null, empty and boilerplate-only pages produce empty text, and malformed HTML is parsed on a best-effort basis.
    Ties go to the first span. Rows are processed independently, so duplicates and null ids are preserved, and empty
    input returns an empty result. Other columns are preserved unless they share a name with an added column.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article(html.as_py(), weights) for html in html_batch),
            pa.string(),
            size=len(html_batch),
        )

    texts = pages.withColumn(
        "text", F.arrow_udf(extract_batch, "string")(F.col("html").cast("string"))
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _extract_features(
    page: ParsedPage, hide_label: bool
) -> Iterator[tuple[Feature, int]]:
    """Yield (feature, count) for each HTML token. All tags in a boilerplate subtree count as a single tag."""
    content_root, zones = (
        (page.core, ("fringe", "core"))
        if hide_label
        else (page.marked, ("unmarked", "marked"))
    )
    for position, (element, _, text, n_words) in enumerate(page.pieces):
        zone = zones[
            content_root.first < position < content_root.stop - 1
            or content_root.parent is None
        ]
        if text:
            yield (True, zone, _classify_element(element, element.block.name)), n_words
        else:
            is_counted = not element.is_furniture or (
                position == element.first and not element.parent.is_furniture
            )
            yield (False, zone, _classify_element(element, element.name)), int(
                is_counted
            )


def _classify_element(element: Element, tag_name: str) -> str:
    return (
        "furniture"
        if element.is_furniture
        else (
            "link"
            if element.in_link
            else tag_name if tag_name in BLOCK_TAGS else "inline"
        )
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    article_counts = Counter()
    total_counts = Counter()
    for page in (
        parse_html(html.as_py()) for batch in batches for html in batch["html"]
    ):
        for hide_label in (False, True) if page.marked else ():
            for position, (feature, count) in enumerate(
                _extract_features(page, hide_label)
            ):
                is_word, _, kind = feature
                total_counts[feature] += count
                if page.marked.first < position < page.marked.stop - 1 and not (
                    is_word and kind == "furniture"
                ):
                    article_counts[feature] += count
    if total_counts:
        rows = [
            (*feature, article_counts[feature], count)
            for feature, count in total_counts.items()
        ]
        yield pa.record_batch(
            list(map(list, zip(*rows))), ["is_word", "zone", "kind", "inside", "seen"]
        )
