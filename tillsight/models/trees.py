"""Decision trees, random forests and gradient-boosted trees, trained by MLlib.

Binary labels are fitted with regression trees where possible. The variance of a 0/1 label is half its Gini
impurity, so the splits are the same, and MLlib does not merge leaves with the same class but different probabilities.

MLlib scans the data once per level of every boosted tree, so large grid searches grow the same trees in shared passes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from threading import Semaphore
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.features.matrix import passthrough
from tillsight.functions.numbers import constant_array
from tillsight.functions.sql_text import with_sql_columns, literal, quoted
from tillsight.models.base import (
    Examples,
    Learner,
    Model,
    SharedPassLearner,
    FitTask,
    explode_candidate_scores,
)
from tillsight.models.boosting import DEEPEST, Edges, TreeSum, boost_together
from tillsight.operators.reshape import union_all
from tillsight.runtime import cached, map_concurrently

# Shared passes first need a small probe fit per feature and fold, which only pays off for large searches on many rows.
MIN_SHARED_ROWS = 50_000
MIN_SHARED_PASSES_PER_FEATURE = 20
ENSEMBLES_PER_PASS = 24
# Each probe fit caches its own copy of the rows, so limit their concurrency on large tables.
MAX_PROBE_ROWS_PER_BATCH = 25_000_000

_BINS = 32
_NODE_PATTERN = re.compile(
    r"^( +)(?:(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)|Predict: (\S+))$", re.MULTILINE
)


class Leaf(NamedTuple):
    """A leaf's value and its decision path as (feature index, operator, threshold) tuples."""

    path: tuple[tuple[int, str, float], ...]
    value: float


def _with_vectors(df: DataFrame) -> DataFrame:
    return (
        df
        if "_vector" in df.columns
        else df.withColumn("_vector", array_to_vector("features"))
    )


@dataclass(frozen=True)
class TreeModel(Model):
    """A fitted MLlib tree, forest or boosted ensemble."""

    fitted: Transformer

    def score(self, df: DataFrame, name: str = "score") -> DataFrame:
        scored_df = self.fitted.transform(_with_vectors(df))
        is_classifier = self.fitted.hasParam("probabilityCol")
        score = (
            vector_to_array("_probability")[1]
            if is_classifier
            else F.col("_prediction")
        )
        return scored_df.select(*map(quoted, df.columns), score.alias(name))

    def importances(self) -> list[float]:
        return self.fitted.featureImportances.toArray().tolist()

    def leaves(self) -> list[Leaf]:
        """Return a single tree's leaves from left to right, matching MLlib's leaf indices."""
        path, leaves = [], []
        for indent, feature, op, threshold, value in _NODE_PATTERN.findall(
            self.fitted.toDebugString
        ):
            del path[len(indent) - 2 :]
            if value:
                leaves.append(Leaf(tuple(path), float(value)))
            else:
                path.append((int(feature), op, float(threshold)))
        return leaves


def _train(estimator: Estimator, examples: Examples, without: int | None) -> TreeModel:
    """Fit `estimator`, declaring the vector size and class count so MLlib skips the jobs that infer them."""
    estimator.setParams(featuresCol="_vector", predictionCol="_prediction")
    label = F.col("label")
    if estimator.hasParam("probabilityCol"):
        estimator.setProbabilityCol("_probability").setRawPredictionCol(
            ""
        ).setPredictionCol("")
        label = label.alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
        )
    vector_metadata = {"ml_attr": {"num_attrs": len(examples.feature_names)}}
    train_df = _with_vectors(examples.training(without)).select(
        label, F.col("_vector").alias("_vector", metadata=vector_metadata)
    )
    return TreeModel(estimator.fit(train_df))


@dataclass(frozen=True)
class _TreeLearner(Learner):
    @classmethod
    def fold_scores(
        cls, examples: Examples, candidates: Mapping[int, Learner], with_training: bool
    ) -> DataFrame:
        """Score all folds, converting to MLlib vectors once and caching, as each fit scans its rows three times."""
        with cached(_with_vectors(examples.rows).drop("features")) as vectors_df:
            return cls._vector_fold_scores(
                replace(examples, rows=vectors_df), candidates, with_training
            )

    @classmethod
    def _vector_fold_scores(
        cls, examples: Examples, candidates: Mapping, with_training: bool
    ) -> DataFrame:
        return super().fold_scores(examples, candidates, with_training)


@dataclass(frozen=True)
class Tree(_TreeLearner):
    """A decision tree that scores each row with the mean label of its leaf."""

    max_depth: int = 5
    min_leaf_rows: int = 1
    bins: int = 64
    seed: int = 17

    def fit(self, examples: Examples, without: int | None = None) -> TreeModel:
        tree = DecisionTreeRegressor(
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
            seed=self.seed,
        )
        return _train(tree.setLeafCol("_leaf"), examples, without)

    @classmethod
    def _vector_fold_scores(
        cls, examples: Examples, candidates: Mapping[int, Tree], with_training: bool
    ) -> DataFrame:
        """Score candidates that differ only in depth from one fit per fold, by truncating the deepest tree."""
        depths_by_config = {}
        for candidate_id, candidate in candidates.items():
            depths_by_config.setdefault(replace(candidate, max_depth=0), {})[
                candidate_id
            ] = candidate.max_depth

        def fit_and_score(task: tuple[Tree, int]) -> DataFrame:
            config, fold = task
            depths = depths_by_config[config]
            model = replace(config, max_depth=max(depths.values())).fit(examples, fold)
            leaf_df = model.fitted.transform(examples.rows)
            leaf_sizes = dict(
                leaf_df.filter(f"fold != {fold}").groupBy("_leaf").count().collect()
            )
            leaf_scores = constant_array(
                _means_at_depths(model.leaves(), leaf_sizes, list(depths.values())),
                "array<double>",
            )
            eval_df = with_sql_columns(
                leaf_df if with_training else leaf_df.filter(f"fold = {fold}"),
                held_out=str(fold),
            )
            return explode_candidate_scores(
                examples, eval_df, leaf_scores[F.expr("int(_leaf)")], list(depths)
            )

        return union_all(
            map_concurrently(
                examples.rows.sparkSession,
                fit_and_score,
                product(depths_by_config, examples.folds),
            )
        )


def _means_at_depths(
    leaves: Sequence[Leaf], leaf_sizes: Mapping[float, int], depths: Sequence[int]
) -> list[list[float]]:
    """Return the mean label of each leaf's ancestor at each of the given depths."""
    row_counts, label_sums = Counter(), Counter()
    for index, leaf in enumerate(leaves):
        for ancestor in {leaf.path[:depth] for depth in depths}:
            row_counts[ancestor] += leaf_sizes[index]
            label_sums[ancestor] += leaf_sizes[index] * leaf.value
    return [
        [
            label_sums[leaf.path[:depth]] / row_counts[leaf.path[:depth]]
            for depth in depths
        ]
        for leaf in leaves
    ]


@dataclass(frozen=True)
class Forest(_TreeLearner):
    """A random forest. `features_per_split` is a count, a fraction, or one of sqrt, log2, onethird and all."""

    trees: int = 30
    max_depth: int = 6
    min_leaf_rows: int = 10
    features_per_split: str = "sqrt"
    use_entropy: bool = False
    seed: int = 17

    def fit(self, examples: Examples, without: int | None = None) -> TreeModel:
        forest = (
            RandomForestClassifier(impurity="entropy")
            if self.use_entropy
            else RandomForestRegressor()
        )
        forest.setParams(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=self.features_per_split,
            seed=self.seed,
        )
        return _train(forest, examples, without)


@dataclass(frozen=True)
class Boosted(_TreeLearner):
    """Gradient-boosted trees, with log loss for a 0/1 label and squared loss otherwise."""

    rounds: int = 15
    learning_rate: float = 0.3
    max_depth: int = 3
    min_leaf_rows: int = 10
    row_share: float = 1.0
    feature_share: float = 1.0
    seed: int = 17

    def fit(self, examples: Examples, without: int | None = None) -> TreeModel:
        gbt = (GBTClassifier if examples.is_binary else GBTRegressor)(
            maxIter=self.rounds,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            maxBins=_BINS,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            checkpointInterval=25,
            seed=self.seed,
        )
        return _train(gbt, examples, without)

    @classmethod
    def fold_scores(
        cls, examples: Examples, candidates: Mapping[int, Boosted], with_training: bool
    ) -> DataFrame:
        """Score all folds. In large searches, candidates without row or feature subsampling can share passes."""
        shareable = {
            candidate_id: candidate
            for candidate_id, candidate in candidates.items()
            if candidate.row_share == candidate.feature_share == 1
            and 1 <= candidate.max_depth <= DEEPEST
        }
        passes = sum(
            candidate.rounds * candidate.max_depth
            for candidate in set(_max_round_candidates(shareable.values()).values())
        )
        is_large_search = passes >= MIN_SHARED_PASSES_PER_FEATURE * len(
            examples.feature_names
        )
        if not (shareable and is_large_search and examples.count >= MIN_SHARED_ROWS):
            return super().fold_scores(examples, candidates, with_training)
        scores = [_SharedBoosting.fold_scores(examples, shareable, with_training)]
        if remaining := {
            candidate_id: candidate
            for candidate_id, candidate in candidates.items()
            if candidate_id not in shareable
        }:
            scores.append(super().fold_scores(examples, remaining, with_training))
        return union_all(scores)

    @classmethod
    def _vector_fold_scores(
        cls, examples: Examples, candidates: Mapping, with_training: bool
    ) -> DataFrame:
        """Score candidates that differ only in rounds from one fit per fold, using prefixes of the longest ensemble."""
        rounds_by_config = {}
        for candidate_id, candidate in candidates.items():
            rounds_by_config.setdefault(replace(candidate, rounds=0), {})[
                candidate_id
            ] = candidate.rounds
        if len(rounds_by_config) == len(candidates):
            return super()._vector_fold_scores(examples, candidates, with_training)

        def fit_and_score(task: tuple[Boosted, int]) -> DataFrame:
            config, fold = task
            round_counts = rounds_by_config[config]
            fitted = (
                replace(config, rounds=max(round_counts.values()))
                .fit(examples, fold)
                .fitted
            )
            weighted_leaf_values = [
                [
                    weight * float(value)
                    for *_, value in _NODE_PATTERN.findall(tree)
                    if value
                ]
                for tree, weight in zip(
                    fitted.toDebugString.split("  Tree ")[1:],
                    fitted.treeWeights,
                    strict=True,
                )
            ]
            leaf_scores = constant_array(weighted_leaf_values, "array<double>")
            tree_scores = F.zip_with(
                leaf_scores,
                vector_to_array("_leaves"),
                lambda values, leaf: values[leaf.cast("int")],
            )
            margins = [
                F.aggregate(
                    F.slice(tree_scores, 1, n), F.lit(0.0), lambda acc, x: acc + x
                )
                for n in round_counts.values()
            ]
            scores = F.array(
                *(
                    1 / (1 + F.exp(-2 * margin)) if examples.is_binary else margin
                    for margin in margins
                )
            )
            eval_df = (
                examples.rows
                if with_training
                else examples.rows.filter(f"fold = {fold}")
            )
            leaf_df = with_sql_columns(
                fitted.setLeafCol("_leaves").transform(eval_df), held_out=str(fold)
            )
            return explode_candidate_scores(
                examples, leaf_df, scores, list(round_counts)
            )

        return union_all(
            map_concurrently(
                examples.rows.sparkSession,
                fit_and_score,
                product(rounds_by_config, examples.folds),
            )
        )


@dataclass(frozen=True)
class _SharedBoosting(SharedPassLearner):
    """Fits the same trees as `Boosted.fit` for many candidates and folds at once."""

    @classmethod
    def fit_many(cls, examples: Examples, tasks: Sequence[FitTask]) -> list[TreeSum]:
        max_round_learners = _max_round_candidates([task.learner for task in tasks])
        fits_by_seed = {}
        models = {}
        fits = [
            FitTask(max_round_learners[task.learner], task.without) for task in tasks
        ]
        for fit in dict.fromkeys(fits):
            fits_by_seed.setdefault(fit.learner.seed, []).append(fit)
        for seed, seed_fits in fits_by_seed.items():
            edges = _bin_edges(examples, {fit.without for fit in seed_fits}, seed)
            for start in range(0, len(seed_fits), ENSEMBLES_PER_PASS):
                batch = seed_fits[start : start + ENSEMBLES_PER_PASS]
                models.update(zip(batch, boost_together(examples, batch, edges)))
        return [
            replace(models[fit], trees=models[fit].trees[: task.learner.rounds])
            for task, fit in zip(tasks, fits)
        ]


def _max_round_candidates(candidates: Collection[Boosted]) -> dict[Boosted, Boosted]:
    """Map each candidate to the otherwise identical candidate with the most rounds."""
    longest_by_config = {
        replace(candidate, rounds=0): candidate
        for candidate in sorted(candidates, key=lambda candidate: candidate.rounds)
    }
    return {
        candidate: longest_by_config[replace(candidate, rounds=0)]
        for candidate in candidates
    }


def _bin_edges(
    examples: Examples, folds: Collection[int], seed: int
) -> dict[int, Edges]:
    """Return MLlib's candidate split thresholds for each feature and held-out fold.

    They do not depend on the label, so a single-feature probe tree uses all of them if each value has a distinct
    label. Hashing the value achieves that at any scale, and adding its approximate rank keeps the tree shallow.
    """
    names = [f"f{index}" for index in range(len(examples.feature_names))]
    columns = {name: f"features[{index}]" for index, name in enumerate(names)}
    semaphore = Semaphore(max(MAX_PROBE_ROWS_PER_BATCH // examples.count, 1))
    with cached(
        with_sql_columns(examples.rows, **columns).select("fold", *names)
    ) as features_df:
        quantiles = dict(
            zip(
                names,
                features_df.approxQuantile(
                    names, [step / _BINS for step in range(_BINS)], 0.25 / _BINS
                ),
            )
        )

        def find_thresholds(task: tuple[int, str]) -> np.ndarray:
            fold, name = task
            rank = " + ".join(
                f"int({name} > {literal(value)})"
                for value in sorted(set(quantiles[name]))
            )
            probe_df = with_sql_columns(
                features_df,
                features=f"array({name})",
                label=f"{rank} + pmod(xxhash64({name}), 65536) / 65536",
            )
            probe_examples = replace(
                examples, rows=probe_df, preparation=passthrough([name])
            )
            with semaphore:
                leaves = (
                    Tree(max_depth=30, bins=_BINS, seed=seed)
                    .fit(probe_examples, fold)
                    .leaves()
                )
            return np.unique(
                [threshold for leaf in leaves for *_, threshold in leaf.path]
            )

        thresholds = iter(
            map_concurrently(
                features_df.sparkSession, find_thresholds, product(folds, names)
            )
        )
    return {fold: [next(thresholds) for _ in names] for fold in folds}
