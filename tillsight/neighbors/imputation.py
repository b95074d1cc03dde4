"""K-nearest-neighbour imputation of missing values (Troyanskaya et al., 2001)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillsight.features.encoding import OneHot
from tillsight.features.scaling import MinMaxScale
from tillsight.functions.numbers import double_array
from tillsight.functions.sql_text import with_sql_columns, quoted
from tillsight.neighbors.distances import Metric
from tillsight.neighbors.join import with_neighbors
from tillsight.neighbors.votes import mean_value
from tillsight.runtime import run_concurrently


def impute_knn(
    df: DataFrame,
    key: str,
    column: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    k: int = 5,
) -> DataFrame:
    """Fill nulls in `column` with the mean of the `k` nearest non-null rows, and flag them as `imputed`.

    Distances use the min-max scaled `numeric_cols` and one-hot encoded `categorical_cols`, skipping numeric
    features that are missing in either row.
    """
    scaler, encoder = run_concurrently(
        df.sparkSession,
        lambda: MinMaxScale(numeric_cols, suffix="_scaled").fit(df),
        lambda: OneHot(categorical_cols).fit(df),
    )
    features_df = (
        scaler.then(encoder)
        .transform(df)
        .select(
            *map(quoted, df.columns),
            double_array(scaler.outputs + encoder.outputs).alias("features"),
        )
    )
    features_df = with_sql_columns(features_df, imputed=f"{quoted(column)} IS NULL")
    donors_df = features_df.filter("NOT imputed")
    missing_df = with_neighbors(
        features_df.filter("imputed"),
        donors_df,
        k,
        key,
        column,
        Metric(skip_missing=True),
    )
    return (
        with_sql_columns(missing_df, **{column: mean_value(k)})
        .drop("neighbors")
        .unionByName(donors_df)
        .drop("features")
    )
