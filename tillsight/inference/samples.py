"""Aggregate observations into one row of summary statistics per sample."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.sql_text import (
    Scalar,
    with_sql_columns,
    literal_list,
    literal,
    aliased_columns,
    quoted,
)
from tillsight.inference.shape import (
    SHAPIRO_SUMS,
    with_normal_scores,
    with_shapiro_wilk,
)
from tillsight.operators.joins import join_lookup
from tillsight.operators.ordering import running_totals
from tillsight.operators.quantiles import quantile_from_ranks
from tillsight.runtime import checkpoint

_RANKS_PER_CHUNK = 1024


@dataclass(frozen=True)
class Samples:
    """Non-null `value` observations for the given `levels` of `group`, split into experiments by the `by` columns."""

    frame: DataFrame
    value: str
    group: str
    levels: Sequence[Scalar]
    by: Sequence[str] = ()

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a sample."""
        return [*self.by, self.group]

    def moments(self) -> DataFrame:
        """Return each sample's `n`, `mean` and sample `variance`, which is exactly 0 for a constant sample."""
        variance = "IF(count(*) > 1 AND min(value) = max(value), 0D, var_samp(value))"
        return (
            self._observations()
            .groupBy(*self.keys)
            .agg(*aliased_columns(n="count(*)", mean="avg(value)", variance=variance))
        )

    def rank_sums(self) -> DataFrame:
        """Return each sample's `n`, `mean`, `median`, and the sum and sum of squares of its centred pooled mid-ranks."""
        return self._rank_sums(self._runs())

    def diagnostics(self) -> DataFrame:
        """Return `moments`, `rank_sums`, moments of the absolute deviations from the median, and Shapiro-Wilk results."""
        runs_df = checkpoint(self._runs())
        rank_sums_df = checkpoint(self._rank_sums(runs_df))
        # Each rank has its own normal score, so runs of tied values are exploded back to one row per rank.
        # Split long runs into chunks and repartition first to avoid skew.
        chunks_df = with_sql_columns(
            runs_df,
            first=f"explode(sequence(below + 1, below + ties, {_RANKS_PER_CHUNK}))",
        )
        chunks_df = join_lookup(
            chunks_df, rank_sums_df.select(*self.keys, "mean", "median"), self.keys
        )
        ranks_df = with_sql_columns(
            chunks_df.repartition(*self.keys, "first"),
            rank=f"explode(sequence(first, least(first + {_RANKS_PER_CHUNK - 1}, below + ties)))",
        )
        aggregates = aliased_columns(
            **SHAPIRO_SUMS,
            variance="try_divide(sum(centred * centred), count(*) - 1)",
            distance_mean="avg(distance)",
            distance_variance="IF(max(distance) - min(distance) > 1e-14 * max(abs(value)), var_samp(distance), 0D)",
        )
        scored_df = with_sql_columns(
            with_normal_scores(ranks_df),
            centred="value - mean",
            distance="abs(value - median)",
        )
        return with_shapiro_wilk(
            scored_df.groupBy(*self.keys).agg(*aggregates).join(rank_sums_df, self.keys)
        )

    def side_by_side(self, stats_df: DataFrame) -> DataFrame:
        """Group per-sample statistics into one row per experiment, with a `samples` array in level order."""
        position = f"array_position(array({literal_list(self.levels)}), {quoted(self.group)}) AS position"
        fields = ", ".join(
            quoted(column) for column in stats_df.columns if column not in self.keys
        )
        samples_array = f"sort_array(collect_list(struct({position}, {fields})))"
        return stats_df.groupBy(*self.by).agg(*aliased_columns(samples=samples_array))

    def _observations(self) -> DataFrame:
        predicate = f"{quoted(self.value)} IS NOT NULL AND {quoted(self.group)} IN ({literal_list(self.levels)})"
        return self.frame.filter(predicate).select(
            *self.keys, F.expr(f"double({quoted(self.value)}) AS value")
        )

    def _runs(self) -> DataFrame:
        """Return each sample's runs of tied values. A single sort yields both within-sample and pooled ranks."""
        level_literals = {
            f"c{position}": literal(level) for position, level in enumerate(self.levels)
        }
        counts = {
            c: f"count_if({quoted(self.group)} = {level})"
            for c, level in level_literals.items()
        }
        value_counts_df = (
            self._observations()
            .groupBy(*self.by, "value")
            .agg(*aliased_columns(**counts))
        )
        below_minus_above = " + ".join(
            f"2 * {c}_running - {c} - {c}_total" for c in counts
        )
        stack_args = ", ".join(
            f"{level}, {c}, {c}_running - {c}, {c}_total"
            for c, level in level_literals.items()
        )
        return (
            running_totals(value_counts_df, self.by, ["value"], list(counts))
            .selectExpr(
                *map(quoted, self.by),
                "value",
                f"({below_minus_above}) / 2 AS centred_rank",
                f"stack({len(counts)}, {stack_args}) AS ({quoted(self.group)}, ties, below, n)",
            )
            .filter("ties > 0")
        )

    def _rank_sums(self, runs_df: DataFrame) -> DataFrame:
        return runs_df.groupBy(*self.keys).agg(
            *aliased_columns(
                n="sum(ties)",
                mean="IF(count(*) = 1, min(value), sum(ties * value) / sum(ties))",
                median=quantile_from_ranks(0.5),
                rank_sum="sum(ties * centred_rank)",
                rank_squares="sum(ties * centred_rank * centred_rank)",
            )
        )
