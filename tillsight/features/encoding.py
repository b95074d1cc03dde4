"""Categorical encoding steps. Levels are compared exactly and ordered by code point."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.features.projection import Projection
from tillsight.functions.sql_text import (
    with_sql_columns,
    case_when,
    literal_list,
    literal,
    quoted,
)
from tillsight.operators.joins import join_lookup
from tillsight.operators.ordering import row_numbers
from tillsight.operators.profiling import first_distinct_values, level_counts
from tillsight.runtime import checkpoint

MAX_LEVELS = 500

Levels = Mapping[str, Sequence[str]]


class MergeRareLevels(Estimator):
    """Replace levels that occur in strictly less than `share` of all rows with `label`, preserving nulls.

    The model stores only the frequent levels, at most `1 / share` per column.
    """

    def __init__(
        self, columns: Sequence[str], share: float = 0.01, label: str = "Rare"
    ):
        super().__init__()
        self.columns = columns
        self.share = share
        self.label = label

    def _fit(self, dataset: DataFrame) -> Projection:
        is_frequent = (
            f"try_divide(row_count, {dataset.count()}) >= {literal(self.share)}"
        )
        frequent_levels = defaultdict(list)
        for column, level, _ in (
            level_counts(dataset, self.columns).filter(is_frequent).collect()
        ):
            frequent_levels[column].append(level)
        layer = {}
        for column in self.columns:
            value = quoted(column)
            in_list = literal_list(sorted(frequent_levels[column])) or "NULL"
            layer[column] = (
                f"IF({value} IS NULL OR {value} IN ({in_list}), {value}, {literal(self.label)})"
            )
        return Projection(layer)


class LabelEncoder(Estimator):
    """Encode levels as 0, 1, ... in sorted order, with no cardinality limit. Null and unseen levels become null."""

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = columns

    def _fit(self, dataset: DataFrame) -> LabelEncoderModel:
        numbered, _ = row_numbers(
            level_counts(dataset, self.columns), ["column_name", "value"], "number"
        )
        # Safe to broadcast: there is only one offset per column.
        offsets = F.broadcast(
            numbered.groupBy("column_name").agg(F.min("number").alias("first"))
        )
        codes = numbered.join(offsets, "column_name").selectExpr(
            "column_name", "value", "int(number - first)"
        )
        return LabelEncoderModel(
            list(self.columns), checkpoint(codes.toDF("column_name", "_old", "_new"))
        )


@dataclass(eq=False)
class LabelEncoderModel(Model):
    """Map each column's values by joining to a lookup table. Persist the model with `save_model`."""

    columns: Sequence[str]
    table: DataFrame

    def __post_init__(self):
        super().__init__()

    def inverse(self) -> LabelEncoderModel:
        """Return a model that maps codes back to the original levels."""
        return LabelEncoderModel(
            self.columns,
            self.table.selectExpr("column_name", "_new AS _old", "_old AS _new"),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for column in self.columns:
            lookup = self.table.filter(F.col("column_name") == column).drop(
                "column_name"
            )
            keyed = dataset.withColumn(
                "_old", F.col(quoted(column)).cast(lookup.schema["_old"].dataType)
            )
            dataset = with_sql_columns(
                join_lookup(keyed, lookup, ["_old"], "left"), **{column: "_new"}
            ).drop("_old", "_new")
        return dataset


class OneHot(Estimator):
    """Add a 0/1 indicator column `<column>_<level>` per level; see `indicators`.

    To limit the output width, fitting raises `ValueError` if a column has more than `max_levels` levels.
    """

    def __init__(
        self,
        columns: Sequence[str],
        drop_first: bool = True,
        flag_missing: bool = False,
        max_levels: int = MAX_LEVELS,
    ):
        super().__init__()
        self.columns = columns
        self.drop_first = drop_first
        self.flag_missing = flag_missing
        self.max_levels = max_levels

    def _fit(self, dataset: DataFrame) -> Projection:
        levels = first_distinct_values(dataset, self.columns, self.max_levels + 1)
        if over_limit := [
            column for column, values in levels.items() if len(values) > self.max_levels
        ]:
            raise ValueError(
                f"More than {self.max_levels} levels in {over_limit}; merge rare ones or raise max_levels."
            )
        indicator_exprs = indicators(levels, self.drop_first, self.flag_missing)
        return Projection(
            deduplicate_column_names(indicator_exprs, taken=dataset.columns)
        )


def build_label_encoding(levels: Levels) -> Projection:
    """Build an invertible projection that encodes each column's levels by their index."""
    encoders, decoders = {}, {}
    for column, values in levels.items():
        encode_sql = case_when(
            (f"{quoted(column)} = {literal(level)}", code)
            for code, level in enumerate(values)
        )
        decode_sql = case_when(
            (f"{quoted(column)} = {code}", level) for code, level in enumerate(values)
        )
        encoders[column], decoders[column] = (
            f"int({encode_sql})",
            f"string({decode_sql})",
        )
    return Projection(encoders, undo=[decoders])


def indicators(
    levels: Levels, drop_first: bool = True, flag_missing: bool = False
) -> list[tuple[str, str]]:
    """Return `(name, SQL)` for each 0/1 indicator. Null is all zeros, or sets `<column>_nan` with `flag_missing`."""
    indicator_exprs = []
    for column, values in levels.items():
        indicator_exprs += [
            (f"{column}_{level}", f"int(string({quoted(column)}) <=> {literal(level)})")
            for level in (values[1:] if drop_first else values)
        ]
        if flag_missing:
            indicator_exprs.append((f"{column}_nan", f"int({quoted(column)} IS NULL)"))
    return indicator_exprs


def deduplicate_column_names(
    columns: Iterable[tuple[str, str]], taken: Iterable[str]
) -> dict[str, str]:
    """Add numeric suffixes to colliding names. Levels are case-sensitive, but Spark column names are not."""
    used_names = {name.lower() for name in taken}
    layer = {}
    for name, sql in columns:
        candidates = (
            name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1)
        )
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(unique_name.lower())
        layer[unique_name] = sql
    return layer
