"""Fitted preprocessing steps, represented as layers of SQL expressions with the statistics inlined."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tillsight.functions.sql_text import quoted
from tillsight.runtime import map_concurrently

Layer = Mapping[str, str]


class Projection(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Add or replace columns by applying layers of SQL expressions in order.

    Expressions depend only on the current row, so they behave the same on training data, new data and streams.
    The model is persisted as plain text.
    """

    layers = Param(
        Params._dummy(), "layers", "for each layer, the SQL expression of each column"
    )
    undo_layers = Param(
        Params._dummy(),
        "undo_layers",
        "the layers that turn the output back, if there are any",
    )

    def __init__(self, *layers: Layer, undo: Sequence[Layer] = ()):
        super().__init__()
        self._set(
            layers=[dict(layer) for layer in layers],
            undo_layers=[dict(layer) for layer in undo],
        )

    @property
    def outputs(self) -> list[str]:
        """The output column names of the last layer."""
        return list(self.getOrDefault(self.layers)[-1])

    def inverse(self) -> Projection:
        """Return the inverse projection, which maps scaled or encoded values back to the originals."""
        inverse_layers = self.getOrDefault(self.undo_layers)
        if not inverse_layers:
            raise ValueError("This step cannot be turned back.")
        return Projection(*inverse_layers, undo=self.getOrDefault(self.layers))

    def then(self, other: Projection) -> Projection:
        """Return a projection that applies this one followed by `other`."""
        return Projection(
            *self.getOrDefault(self.layers), *other.getOrDefault(other.layers)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for layer in self.getOrDefault(self.layers):
            select_exprs = {column: quoted(column) for column in dataset.columns}
            select_exprs |= {
                column: f"{sql} AS {quoted(column)}" for column, sql in layer.items()
            }
            dataset = dataset.selectExpr(*select_exprs.values())
        return dataset


def fit_steps(df: DataFrame, *steps: Estimator | Projection) -> Projection:
    """Fit each step on the output of the previous steps and compose them into one projection."""
    fitted = Projection()
    for step in steps:
        projection = step if isinstance(step, Projection) else step.fit(df)
        df = projection.transform(df)
        fitted = fitted.then(projection)
    return fitted


def fit_steps_in_parallel(df: DataFrame, *steps: Estimator) -> Projection:
    """Fit independent steps concurrently and compose them into one projection."""
    return reduce(
        Projection.then,
        map_concurrently(df.sparkSession, lambda step: step.fit(df), steps),
    )
