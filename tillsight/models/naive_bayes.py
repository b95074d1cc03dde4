"""Gaussian naive Bayes, fitted with a single aggregation and scored with a single SQL expression."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tillsight.functions.sql_text import (
    with_sql_columns,
    literal,
    aliased_columns,
    weighted_sum,
)
from tillsight.models.base import Examples, Learner, Model


@dataclass(frozen=True)
class NaiveBayesModel(Model):
    """The prior probability of label 1, and the mean and variance of each feature for labels 0 and 1."""

    prior: float
    means: np.ndarray
    variances: np.ndarray

    def score(self, df: DataFrame, name: str = "score") -> DataFrame:
        if self.prior in (0, 1):
            return with_sql_columns(df, **{name: literal(self.prior)})

        def log_density(label: int) -> str:
            squared_deviations = [
                f"pow(features[{i}] - {literal(mean)}, 2)"
                for i, mean in enumerate(self.means[label])
            ]
            return weighted_sum(squared_deviations, -0.5 / self.variances[label])

        intercept = (
            math.log(self.prior / (1 - self.prior))
            + np.log(self.variances[0] / self.variances[1]).sum() / 2
        )
        return with_sql_columns(
            df,
            **{
                name: f"1 / (1 + exp({log_density(0)} - {log_density(1)} - {literal(intercept)}))"
            },
        )


@dataclass(frozen=True)
class NaiveBayes(Learner):
    """Gaussian naive Bayes that adds `smoothing` times the largest overall feature variance to every variance."""

    smoothing: float = 1e-9

    def fit(self, examples: Examples, without: int | None = None) -> NaiveBayesModel:
        moments_df = (
            examples.training(without)
            .selectExpr(
                "int(label = 1) AS side", "posexplode(features) AS (position, value)"
            )
            .groupBy("side", "position")
            .agg(
                *aliased_columns(
                    count="count(*)", mean="avg(value)", variance="var_pop(value)"
                )
            )
        )
        moments = np.zeros((3, 2, len(examples.feature_names)))
        for label, feature_index, *stats in moments_df.collect():
            moments[:, label, feature_index] = stats
        counts, means, variances = moments
        priors = counts / np.maximum(counts.sum(axis=0), 1)
        total_variances = (
            priors * (variances + (means - (priors * means).sum(axis=0)) ** 2)
        ).sum(axis=0)
        return NaiveBayesModel(
            float(priors[1, 0]),
            means,
            variances + self.smoothing * (total_variances.max() or 1.0),
        )
