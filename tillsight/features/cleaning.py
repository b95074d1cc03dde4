"""Outlier capping and imputation steps. Each step shares its scans across all of its columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.features.projection import Projection
from tillsight.functions.sql_text import Scalar, literal, quoted
from tillsight.operators.ordering import first_per_group
from tillsight.operators.outliers import outlier_bounds
from tillsight.operators.profiling import level_counts
from tillsight.operators.quantiles import exact_quantiles


class CapOutliers(Estimator):
    """Clip values to the outlier bounds derived from the two quantile `levels`, preserving nulls.

    With `whole_numbers`, values are compared with the exact bound but replaced by the bound rounded half-even,
    so count columns keep integer values.
    """

    def __init__(
        self,
        columns: Sequence[str],
        levels: tuple[float, float] = (0.25, 0.75),
        upper_only: bool = False,
        whole_numbers: bool = False,
    ):
        super().__init__()
        self.columns, self.levels = columns, levels
        self.upper_only = upper_only
        self.whole_numbers = whole_numbers

    def _fit(self, dataset: DataFrame) -> Projection:
        layer = {}
        for column, bounds in outlier_bounds(
            dataset, self.columns, self.levels
        ).items():
            value = f"double({quoted(column)})"
            checks = (
                [(">", bounds.high)]
                if self.upper_only
                else [(">", bounds.high), ("<", bounds.low)]
            )
            branches = " ".join(
                f"WHEN {value} {op} {literal(bound)} THEN {self._cap(bound)}"
                for op, bound in checks
            )
            layer[column] = f"CASE {branches} ELSE {value} END"
        return Projection(layer)

    def _cap(self, bound: float | None) -> str:
        return f"rint({literal(bound)})" if self.whole_numbers else literal(bound)


class FillMissing(Estimator):
    """Impute nulls with the column's `mean`, exact `median`, or `mode` (the smallest value on ties)."""

    def __init__(self, columns: Sequence[str], statistic: str):
        super().__init__()
        self.columns = columns
        self.measure = {
            "mean": _compute_means,
            "median": _compute_medians,
            "mode": _compute_modes,
        }[statistic]

    def _fit(self, dataset: DataFrame) -> Projection:
        return fill_constants(self.measure(dataset, self.columns))


class MarkZerosAsMissing(Estimator):
    """Replace 0 with null in the `columns` whose minimum is 0, for sources that encode missing values as 0."""

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = columns

    def _fit(self, dataset: DataFrame) -> Projection:
        minima = dataset.selectExpr(
            *(f"min({quoted(column)})" for column in self.columns)
        ).first()
        return zero_as_null(
            [column for column, minimum in zip(self.columns, minima) if minimum == 0]
        )


def zero_as_null(columns: Sequence[str]) -> Projection:
    """Build a projection that replaces 0 with null."""
    return Projection({column: f"nullif({quoted(column)}, 0)" for column in columns})


def fill_constants(values: Mapping[str, Scalar]) -> Projection:
    """Build a projection that fills nulls with a constant per column."""
    return Projection(
        {
            column: f"coalesce({quoted(column)}, {literal(fill)})"
            for column, fill in values.items()
        }
    )


def recode(columns: Sequence[str], replacements: Mapping[Scalar, Scalar]) -> Projection:
    """Build a projection that applies `replacements`, leaving unmapped values unchanged."""
    branches = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in replacements.items()
    )
    return Projection(
        {
            column: f"CASE {quoted(column)} {branches} ELSE {quoted(column)} END"
            for column in columns
        }
    )


def recode_patterns(
    columns: Sequence[str], rules: Sequence[tuple[str, str]]
) -> Projection:
    """Build a projection that applies the first matching `(regex, replacement)` rule to each string.

    Unmatched strings are unchanged. A replacement may reference capture groups as $1, $2 and so on.
    """
    layer = {}
    for column in columns if rules else ():
        text = quoted(column)
        branches = (
            f"WHEN {text} RLIKE {literal(pattern)} THEN regexp_replace({text}, {literal(pattern)}, {literal(new)})"
            for pattern, new in rules
        )
        layer[column] = f"CASE {' '.join(branches)} ELSE {text} END"
    return Projection(layer)


def _compute_means(frame: DataFrame, columns: Sequence[str]) -> dict[str, Scalar]:
    return dict(
        zip(
            columns,
            frame.selectExpr(*(f"avg({quoted(column)})" for column in columns)).first(),
        )
    )


def _compute_medians(frame: DataFrame, columns: Sequence[str]) -> dict[str, Scalar]:
    return {
        column: median
        for column, (median,) in exact_quantiles(frame, columns, [0.5]).items()
    }


def _compute_modes(frame: DataFrame, columns: Sequence[str]) -> dict[str, Scalar]:
    dtypes = dict(frame.dtypes)
    modes = {}
    for dtype in {dtypes[column] for column in columns}:
        counts = level_counts(
            frame, [column for column in columns if dtypes[column] == dtype], dtype
        )
        most_frequent = first_per_group(
            counts, ["column_name"], [F.desc("row_count"), "value"]
        )
        modes |= dict(most_frequent.select("column_name", "value").collect())
    return modes
