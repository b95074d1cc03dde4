"""Mix sources to target weights using systematic sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.tables import unnest_row, word_count, nest_row
from tillsight.operators.joins import join_lookup
from tillsight.operators.ordering import row_numbers, running_totals
from tillsight.runtime import checkpoint
from tillsight.sources.tables import inline_table

Weights = Mapping[str | None, float] | Sequence[float]

REPEATS_PER_TASK = 10_000

# Key columns of a sampling unit. Rows with the same key are adjacent in the sampling order.
_UNIT = ["origin", "size", "lot"]
# Sum expected copy counts in fixed point (multiples of 2 ** -24) so that rounding is independent of partitioning.
_FRACTION_BITS = 24


def compute_source_targets(
    sources: DataFrame, weights: Weights, budget: float, max_repeats: float
) -> DataFrame:
    """Add each source's `target` size to a DataFrame of `source` and `source_size`.

    `budget` times the total size is allocated across sources by weight. Each source is capped at `max_repeats` times
    its own size, and the excess is redistributed to the others by weight. `weights` is either a mapping from source
    to weight (0 if missing) or a sequence cycled over the sources in code point order, nulls last.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_repeats) < 0:
        raise ValueError(
            "A mixture needs weights, and no weight, budget or number of repeats may be negative."
        )
    weighted = _with_weights(sources, weights).withColumn(
        "ceiling", F.col("source_size") * float(max_repeats)
    )
    # Sources reach their caps in this order as the allocation per unit of weight rises. Assuming all preceding
    # sources are capped gives a lower bound on that allocation, which is exact for the first uncapped source.
    cap_order = [F.try_divide("ceiling", "weight").asc_nulls_last(), "source"]
    cumulative = running_totals(
        weighted, [], cap_order, ["source_size", "ceiling", "weight"]
    )
    remaining_budget = F.col("source_size_total") * float(budget) - F.expr(
        "ceiling_running - ceiling"
    )
    lower_bound = F.try_divide(
        remaining_budget, F.expr("weight_total - weight_running + weight")
    )
    size_per_weight = (
        cumulative.filter("weight > 0").agg(F.max(lower_bound)).first()[0] or 0.0
    )
    return weighted.select(
        "source",
        "source_size",
        F.least("ceiling", F.col("weight") * size_per_weight).alias("target"),
    )


def plan_mixture(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each row's number of `copies` in the mixture, along with its `size`, `source_size` and `target`.

    Targets come from `compute_source_targets`, and `size` defaults to the word count of `text`. A document's
    expected copy count is target / source_size. Expected counts are accumulated from one random offset per source,
    and a document gets one copy for each integer its interval crosses: its expected count, rounded up or down.
    Documents are sorted by size, so a source deviates from its target by less than its largest document. Both the
    prefix sum and the numbering of heavily duplicated rows use range partitions to split skewed keys across tasks.

    A null source is treated as its own source, a null size as 0, and sources of size 0 are not sampled. Size ties
    are broken by a hash of `seed` and `doc_id`, so results are deterministic. Duplicate rows and null ids count as
    separate documents. Other columns are preserved unless an added column has the same name. Empty input returns
    an empty result.
    """
    copy_counts = _compute_copy_counts(
        documents, weights, budget, max_repeats, size, seed
    )
    return unnest_row(
        copy_counts,
        {name: F.col(name) for name in ("size", "source_size", "target", "copies")},
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the mixture, replicating each row by its `plan_mixture` copy count with all columns unchanged."""
    copy_counts = _compute_copy_counts(
        documents, weights, budget, max_repeats, size, seed
    )
    return unnest_row(
        copy_counts.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        ),
        {},
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weight_lookup = inline_table(
            sources.sparkSession, rows, "name string, weight double"
        )
        return checkpoint(
            sources.join(weight_lookup, F.expr("source <=> name"), "left").fillna(
                0.0, "weight"
            )
        )
    numbered, _ = row_numbers(sources, [F.asc_nulls_last("source")], "number")
    weight_array = F.lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", weight_array[(F.col("number") - 1) % len(weights)]
    )


def _compute_copy_counts(
    documents: DataFrame,
    weights: Weights,
    budget: float,
    max_repeats: float,
    size: Column | None,
    seed: int,
) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").cast("string").alias("source"))
    size = (
        word_count("text") if size is None else F.coalesce(size.cast("long"), F.lit(0))
    )
    rows = nest_row(
        documents, origin=source_key, size=size, lot=F.xxhash64(F.lit(seed), "doc_id")
    )
    unit_counts = checkpoint(rows.groupBy(_UNIT).agg(F.count("*").alias("repeats")))

    sources = unit_counts.groupBy("origin.source").agg(
        F.expr("sum(size * repeats) AS source_size")
    )
    sampling_rates = compute_source_targets(
        sources, weights, budget, max_repeats
    ).select(
        source_key.alias("origin"),
        "source_size",
        "target",
        F.expr(
            f"bigint(round(coalesce(try_divide(target, source_size), 0) * {1 << _FRACTION_BITS})) AS step"
        ),
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), F.lit("offset"), "source"), 64 - _FRACTION_BITS
        ).alias("offset"),
    )
    expected_copies = join_lookup(
        unit_counts, checkpoint(sampling_rates), ["origin"]
    ).withColumn("expected", F.expr("step * repeats"))
    prefix_sums = running_totals(
        expected_copies, ["origin"], [F.desc("size"), "lot"], ["expected"]
    )

    content = F.xxhash64("row.text") if "text" in documents.columns else F.col("lot")
    numbered = _with_repeat_index(rows, unit_counts, prefix_sums, content)
    interval_end = F.expr("offset + expected_running - expected + repeat * step")
    copy_count = F.expr(
        f"shiftright(reached, {_FRACTION_BITS}) - shiftright(reached - step, {_FRACTION_BITS})"
    )
    return numbered.withColumn("reached", interval_end).withColumn("copies", copy_count)


def _with_repeat_index(
    rows: DataFrame, units: DataFrame, prefix_sums: DataFrame, content: Column
) -> DataFrame:
    """Join each row to its unit in `prefix_sums` and add `repeat`, its row number in the unit ordered by `content`."""

    def number_with_window(df: DataFrame) -> DataFrame:
        repeat_index = F.row_number().over(Window.partitionBy(_UNIT).orderBy(content))
        return df.join(prefix_sums.hint("merge"), _UNIT).withColumn(
            "repeat", repeat_index
        )

    is_skewed = F.col("repeats") > REPEATS_PER_TASK
    if not units.filter(is_skewed).count():
        return number_with_window(rows)
    skewed_units = checkpoint(prefix_sums.filter(is_skewed))
    numbered_regular = number_with_window(
        join_lookup(rows, skewed_units, _UNIT, "anti")
    )
    # Checkpoint to keep the generated row ids stable, as they are the only tiebreaker between identical rows.
    helper_columns = {
        "content": content,
        "place": F.monotonically_increasing_id(),
        "rows": F.lit(1),
    }
    skewed_rows = checkpoint(
        join_lookup(rows, skewed_units, _UNIT).withColumns(helper_columns)
    )
    numbered_skewed = running_totals(
        skewed_rows, _UNIT, ["content", "place"], ["rows"]
    ).withColumnRenamed("rows_running", "repeat")
    return numbered_regular.union(numbered_skewed.select(numbered_regular.columns))
