"""Scaling and binning steps for numeric columns.

MLlib's scalers operate on vectors and use the sample standard deviation and approximate quantiles. These steps
operate on named columns and use population moments and exact quantiles. A scale of zero is treated as 1 and nulls
are preserved. Set `suffix` to write to a new column instead of overwriting the input.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from tillsight.features.projection import Projection
from tillsight.functions.sql_text import literal, quoted
from tillsight.operators.profiling import column_moments
from tillsight.operators.quantiles import QUARTILES, bin_by_edges, exact_quantiles

ScalingParams = dict[str, tuple[float, float]]


class _LinearScaler(Estimator):
    def __init__(self, columns: Sequence[str], suffix: str = ""):
        super().__init__()
        self.columns, self.suffix = columns, suffix
        self.low, self.high = 0.0, 1.0

    @abstractmethod
    def _measure(self, df: DataFrame) -> ScalingParams:
        """Return `(offset, scale)` per non-empty column; `offset` maps to `low` and `offset + scale` to `high`."""

    def _fit(self, dataset: DataFrame) -> Projection:
        scaling_params = self._measure(dataset)
        low = literal(self.low)
        width = literal(self.high - self.low)
        forward, inverse = {}, {}
        for column in self.columns:
            offset, scale = scaling_params.get(column, (0.0, 1.0))
            offset = literal(offset)
            scale = literal(scale or 1.0)
            output_column = column + self.suffix
            forward[output_column] = (
                f"({quoted(column)} - {offset}) / {scale} * {width} + {low}"
            )
            inverse[column] = (
                f"({quoted(output_column)} - {low}) / {width} * {scale} + {offset}"
            )
        return Projection(forward, undo=[inverse])


class Standardize(_LinearScaler):
    """Convert values to z-scores using the mean and population standard deviation."""

    def _measure(self, df: DataFrame) -> ScalingParams:
        return {
            column: (m.mean, m.deviation)
            for column, m in column_moments(df, self.columns).items()
        }


class RobustScale(_LinearScaler):
    """Subtract the median and divide by the interquartile range."""

    def _measure(self, df: DataFrame) -> ScalingParams:
        quartiles = exact_quantiles(df, self.columns, QUARTILES)
        return {
            column: (q2, q3 - q1)
            for column, (q1, q2, q3) in quartiles.items()
            if q2 is not None
        }


class MinMaxScale(_LinearScaler):
    """Rescale linearly so the minimum maps to `low` and the maximum to `high`. A constant column maps to `low`."""

    def __init__(
        self,
        columns: Sequence[str],
        low: float = 0.0,
        high: float = 1.0,
        suffix: str = "",
    ):
        super().__init__(columns, suffix)
        self.low, self.high = low, high

    def _measure(self, df: DataFrame) -> ScalingParams:
        moments = column_moments(df, self.columns)
        return {
            column: (m.minimum, m.maximum - m.minimum) for column, m in moments.items()
        }


class QuantileBins(Estimator):
    """Assign values to equal-frequency bins numbered from 1. Equal values share a bin."""

    def __init__(self, columns: Sequence[str], bins: int = 5, suffix: str = ""):
        super().__init__()
        self.columns = columns
        self.bins = bins
        self.suffix = suffix

    def _fit(self, dataset: DataFrame) -> Projection:
        edges = exact_quantiles(
            dataset, self.columns, [i / self.bins for i in range(1, self.bins)]
        )
        labels = range(1, self.bins + 1)
        return Projection(
            {
                c + self.suffix: bin_by_edges(quoted(c), edges[c], labels)
                for c in self.columns
            }
        )
