"""AdaBoost over decision stumps (Freund and Schapire, 1997)."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from tillsight.models.base import ArrayModel, Examples, SharedPassLearner, FitTask
from tillsight.operators.matrices import sum_over_rows
from tillsight.operators.quantiles import exact_quantiles
from tillsight.runtime import cached

_BINS = 32

# (feature index, threshold, vote for label 1 above the threshold). The vote is negated at or below the threshold.
Stump = tuple[int, float, float]


def _sum_weighted_votes(stumps: Sequence[Stump], features: np.ndarray) -> np.ndarray:
    votes = (
        np.where(features[:, feature] > threshold, vote, -vote)
        for feature, threshold, vote in stumps
    )
    return sum(votes, np.zeros(len(features)))


@dataclass(frozen=True)
class AdaBoostModel(ArrayModel):
    """Ensemble of stumps whose weighted vote is interpreted as half the log-odds of label 1."""

    stumps: Sequence[Stump]

    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        stumps = self.stumps
        return lambda features: 0.5 + 0.5 * np.tanh(
            _sum_weighted_votes(stumps, features)
        )


@dataclass(frozen=True)
class AdaBoost(SharedPassLearner):
    """Adds one stump per pass, chosen from histograms of the reweighted rows.

    Sample weights are recomputed from the current ensemble, so they are not stored between passes.
    """

    stumps: int = 25
    learning_rate: float = 1.0

    @classmethod
    def fit_many(
        cls, examples: Examples, tasks: Sequence[FitTask]
    ) -> list[AdaBoostModel]:
        ensembles = [[] for _ in tasks]
        with cached(examples.rows.select("features", "label", "fold")) as df:
            features_df = df.selectExpr(
                *(f"features[{i}] AS f{i}" for i in range(len(examples.feature_names)))
            )
            quantile_levels = [i / _BINS for i in range(_BINS)]
            thresholds = np.array(
                list(
                    exact_quantiles(
                        features_df, features_df.columns, quantile_levels
                    ).values()
                )
            )
            for iteration in range(max(task.learner.stumps for task in tasks)):
                active = [
                    (task, stumps)
                    for task, stumps in zip(tasks, ensembles)
                    if task.learner.stumps > iteration
                ]
                compute_histograms = _weighted_histograms(
                    [(task.without, stumps) for task, stumps in active], thresholds
                )
                histograms = sum_over_rows(df, compute_histograms).reshape(
                    len(active), len(thresholds), _BINS + 1, 2
                )
                for (task, stumps), histogram in zip(active, histograms):
                    stumps.append(
                        _find_best_stump(
                            histogram, thresholds, task.learner.learning_rate
                        )
                    )
        return [AdaBoostModel(stumps) for stumps in ensembles]


def _weighted_histograms(
    ensembles: Sequence[tuple[int | None, Sequence[Stump]]], thresholds: np.ndarray
) -> Callable[..., np.ndarray]:
    def compute_histograms(
        features: np.ndarray, label: np.ndarray, fold: np.ndarray
    ) -> np.ndarray:
        bin_label_indices = [
            2 * np.searchsorted(edges, column) + (label == 1)
            for edges, column in zip(thresholds, features.T)
        ]
        histograms = []
        for held_out_fold, stumps in ensembles:
            weights = np.exp(
                (1 - 2 * label) * _sum_weighted_votes(stumps, features)
            ) * (fold != held_out_fold)
            histograms += [
                np.bincount(indices, weights, 2 * (_BINS + 1))
                for indices in bin_label_indices
            ]
        return np.concatenate(histograms)

    return compute_histograms


def _find_best_stump(
    histogram: np.ndarray, thresholds: np.ndarray, learning_rate: float
) -> Stump:
    """Return the stump with the lowest weighted error. `histogram` holds the weight per feature, bin and label."""
    negative_weight, positive_weight = histogram[0].sum(axis=0)
    cumulative = histogram.cumsum(axis=1)[:, :-1]
    errors = (cumulative[..., 1] + negative_weight - cumulative[..., 0]) / (
        negative_weight + positive_weight
    )
    best_split = np.unravel_index(np.abs(errors - 0.5).round(12).argmax(), errors.shape)
    error = min(max(errors[best_split], 1e-9), 1 - 1e-9)
    return (
        int(best_split[0]),
        float(thresholds[best_split]),
        learning_rate * math.log((1 - error) / error) / 2,
    )
