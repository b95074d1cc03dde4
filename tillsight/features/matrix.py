"""The final step of every feature pipeline: building a numeric feature matrix for any model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillsight.features.encoding import MAX_LEVELS, OneHot
from tillsight.features.projection import Projection
from tillsight.features.scaling import Standardize
from tillsight.functions.sql_text import quoted
from tillsight.runtime import run_concurrently


@dataclass(frozen=True)
class Preprocessor:
    """A fitted projection and the numeric output columns to use as model features."""

    projection: Projection
    features: Sequence[str]

    def matrix(self, df: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
        """Apply the projection and select `extra_columns` followed by the features."""
        return self.projection.transform(df).selectExpr(
            *map(quoted, [*extra_columns, *self.features])
        )

    def after(self, upstream: Projection) -> Preprocessor:
        """Return a preprocessor that applies `upstream` before this one's projection."""
        return Preprocessor(upstream.then(self.projection), self.features)


def passthrough(columns: Sequence[str]) -> Preprocessor:
    """Return a preprocessor that uses `columns` as features without transforming them."""
    return Preprocessor(Projection(), list(columns))


def fit_preprocessor(
    df: DataFrame,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
    standardize: bool = True,
    max_levels: int = MAX_LEVELS,
) -> Preprocessor:
    """Fit optional standardisation for numeric columns and drop-first one-hot encoding for categorical columns."""
    scaling, encoding = run_concurrently(
        df.sparkSession,
        lambda: Standardize(numeric_columns).fit(df) if standardize else Projection(),
        lambda: OneHot(categorical_columns, max_levels=max_levels).fit(df),
    )
    return Preprocessor(scaling.then(encoding), [*numeric_columns, *encoding.outputs])
