"""SQL for rating and ranking scores. Arguments are column names or any other SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

from tillsight.functions.sql_text import literal, weighted_sum


def _two_sided_z(confidence: float) -> float:
    return NormalDist().inv_cdf((1 + confidence) / 2)


def vote_difference(up: str, down: str) -> str:
    """Return upvotes minus downvotes."""
    return f"(({up}) - ({down}))"


def vote_ratio(up: str, down: str) -> str:
    """Return the proportion of upvotes, or 0 if there are no votes."""
    return f"IF(({up}) + ({down}) = 0, 0D, try_divide({up}, ({up}) + ({down})))"


def wilson_lower_bound(up: str, down: str, confidence: float = 0.95) -> str:
    """Return the Wilson score lower bound for the proportion of upvotes, or exactly 0 if there are no upvotes."""
    z = _two_sided_z(confidence)
    votes = f"(double({up}) + ({down}))"
    spread = (
        f"sqrt(try_divide(double({up}) * ({down}), {votes}) + {literal(z * z / 4)})"
    )
    bound = f"(({up}) + {literal(z * z / 2)} - {literal(z)} * {spread}) / ({votes} + {literal(z * z)})"
    return f"IF(({up}) = 0, 0D, {bound})"


def bayesian_rating(star_votes: Sequence[str], confidence: float = 0.95) -> str:
    """Return the Bayesian rating from the vote counts for 1, 2, ... stars, or 0 if there are no votes.

    Applies add-one smoothing to each star level and takes the lower confidence bound of the resulting mean,
    so an item with a few top ratings cannot outrank one with many good ratings.
    """
    stars = range(1, len(star_votes) + 1)
    smoothed = [f"(({votes}) + 1D)" for votes in star_votes]
    total = f"({' + '.join(smoothed)})"
    mean = f"({weighted_sum(smoothed, stars)} / {total})"
    variance = f"({weighted_sum(smoothed, [star * star for star in stars])} / {total} - pow({mean}, 2))"
    bound = f"{mean} - {literal(_two_sided_z(confidence))} * sqrt({variance} / ({total} + 1))"
    return f"IF({total} = {len(stars)}, 0D, {bound})"


def shrunk_rating(
    rating: str, votes: str, prior_rating: float | None, prior_votes: float
) -> str:
    """Shrink the rating towards `prior_rating`, weighting the prior as `prior_votes` additional votes."""
    prior = f"{literal(prior_votes)} * {literal(prior_rating)}"
    return f"try_divide(({votes}) * ({rating}) + {prior}, ({votes}) + {literal(prior_votes)})"


def band_means(value: str, bin_by: str, edges: Sequence[float]) -> list[str]:
    """Return aggregates for the mean of `value` per right-closed bin of `bin_by`. The outer bins are unbounded."""
    lower_bounds = [-math.inf, *edges]
    upper_bounds = [*edges, math.inf]
    return [
        f"avg(IF({bin_by} > {literal(low)} AND {bin_by} <= {literal(high)}, {value}, NULL))"
        for low, high in zip(lower_bounds, upper_bounds)
    ]


def weighted_blend(
    values: Sequence[str], weights: Sequence[float], skip_missing: bool = False
) -> str:
    """Return the weighted sum. Nulls propagate unless `skip_missing` redistributes their weight to other values."""
    if not skip_missing:
        return weighted_sum(values, weights)
    total = weighted_sum([f"coalesce({value}, 0D)" for value in values], weights)
    non_null_weight = weighted_sum(
        [f"int({value} IS NOT NULL)" for value in values], weights
    )
    return f"try_divide({total} * {literal(sum(weights))}, {non_null_weight})"
