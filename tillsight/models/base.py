"""Base classes for supervised learning: training examples, learners and fitted models."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import product
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.features.matrix import Preprocessor
from tillsight.functions.numbers import constant_array, double_array
from tillsight.functions.sql_text import with_sql_columns, aliased_columns, quoted
from tillsight.operators.matrices import make_batch_udf
from tillsight.operators.metrics import with_prediction
from tillsight.operators.reshape import union_all
from tillsight.runtime import checkpoint, map_concurrently, compute_task_count
from tillsight.sources.tables import inline_table

MODELS_PER_PASS = 8


def with_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble the `features` array column used as model input, replacing nulls with 0."""
    return df.withColumn("features", double_array(feature_cols, missing="0D"))


@dataclass(frozen=True)
class Examples:
    """Labelled rows with a fixed schema: the `keys` columns, `label`, `fold` and `features`.

    Each of `folds` is held out in turn. Rows in fold 0 are always used for training.
    """

    rows: DataFrame
    keys: Sequence[str]
    preparation: Preprocessor
    is_binary: bool
    count: int
    folds: Sequence[int]

    @property
    def feature_names(self) -> Sequence[str]:
        """The source column name for each element of `features`."""
        return self.preparation.features

    def training(self, without: int | None) -> DataFrame:
        """Return the training rows, excluding fold `without` if given."""
        return (
            self.rows if without is None else self.rows.filter(f"fold != {without:d}")
        )

    def held_out(self) -> DataFrame:
        """Return the rows of all validation folds, with their fold copied to `held_out`."""
        return with_sql_columns(self.rows.filter("fold != 0"), held_out="fold")

    def holding_out(self, condition: Column) -> Examples:
        """Return a copy whose only validation fold contains the rows matching `condition`."""
        return replace(
            self, rows=self.rows.withColumn("fold", condition.cast("int")), folds=[1]
        )

    def relabelled(self, label_expr: str) -> Examples:
        """Return a copy with the label replaced by the SQL expression `label_expr`."""
        return replace(self, rows=with_sql_columns(self.rows, label=label_expr))


def make_examples(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    preprocessor: Preprocessor,
    is_binary: bool = True,
) -> Examples:
    """Preprocess the rows with a non-null label, taking fold assignments from the `fold` column if present.

    Rows are partitioned and sorted by key so that training does not depend on the input's partitioning or order.
    """
    labelled_df = preprocessor.projection.transform(
        df.filter(f"{quoted(label_col)} IS NOT NULL")
    )
    examples_df = with_features(labelled_df, preprocessor.features).select(
        *keys,
        *aliased_columns(
            label=f"double({quoted(label_col)})",
            fold="fold" if "fold" in df.columns else "0",
        ),
        "features",
    )
    fold_sizes = dict(examples_df.groupBy("fold").count().collect())
    row_count = sum(fold_sizes.values())
    num_partitions = compute_task_count(df.sparkSession, row_count, min_rows=10_000)
    examples_df = checkpoint(
        examples_df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )
    return Examples(
        examples_df,
        keys,
        preprocessor,
        is_binary,
        row_count,
        sorted(set(fold_sizes) - {0}),
    )


class Model(ABC):
    """A fitted model. Subclasses only need to be dataclasses to support persistence."""

    @abstractmethod
    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability of label 1, the margin or the predicted value to a DataFrame with `features`."""

    def importances(self) -> Sequence[float] | None:
        """Return the feature importances, or None if the model does not provide them."""
        return None


@dataclass(frozen=True)
class Learner(ABC):
    """An algorithm and its hyperparameters. Identically configured learners compare equal and are fitted only once."""

    threshold: ClassVar[float] = 0.5

    @abstractmethod
    def fit(self, examples: Examples, without: int | None = None) -> Model:
        """Fit a model on the examples, excluding fold `without` if given."""

    @classmethod
    def fold_scores(
        cls, examples: Examples, candidates: Mapping[int, Learner], with_training: bool
    ) -> DataFrame:
        """Compute out-of-fold scores for `candidates`, a mapping from candidate id to a learner of this type.

        The result has the key columns, `label`, `fold`, `held_out`, `candidate` and `score`. `with_training` also
        scores the training rows. Each pass over a fold scores up to `MODELS_PER_PASS` candidates. Subclasses that
        can share more work between candidates override this method.
        """
        spark = examples.rows.sparkSession
        all_candidate_ids = list(candidates)

        def fit_and_score(candidate_ids: Sequence[int]) -> DataFrame:
            tasks = list(product(candidate_ids, examples.folds))
            fitted = map_concurrently(
                spark, lambda task: candidates[task[0]].fit(examples, task[1]), tasks
            )
            models = dict(zip(tasks, fitted))

            def score_fold(fold: int) -> DataFrame:
                df = (
                    examples.rows
                    if with_training
                    else examples.rows.filter(f"fold = {fold}")
                )
                for candidate_id in candidate_ids:
                    df = models[candidate_id, fold].score(
                        df, f"_candidate_{candidate_id}"
                    )
                scores = F.array(
                    *(f"_candidate_{candidate_id}" for candidate_id in candidate_ids)
                )
                return explode_candidate_scores(
                    examples,
                    with_sql_columns(df, held_out=str(fold)),
                    scores,
                    candidate_ids,
                )

            return union_all(map_concurrently(spark, score_fold, examples.folds))

        batch_starts = range(0, len(all_candidate_ids), MODELS_PER_PASS)
        return union_all(
            [
                fit_and_score(all_candidate_ids[start : start + MODELS_PER_PASS])
                for start in batch_starts
            ]
        )

    def settings(self) -> str:
        """Return the hyperparameters as JSON for reporting."""
        return json.dumps(asdict(self))


class FitTask(NamedTuple):
    """A learner to fit and an optional fold to hold out."""

    learner: Learner
    without: int | None


class ArrayModel(Model):
    """A model that can also score a numpy matrix."""

    @abstractmethod
    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a feature matrix to scores and is small enough to serialize with a task."""

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        return df.withColumn(
            output_col, make_batch_udf(self.predictor(), "double")("features")
        )


@dataclass(frozen=True)
class SharedPassLearner(Learner):
    """A learner that trains, then scores, all candidates and folds in shared passes over the data."""

    @classmethod
    @abstractmethod
    def fit_many(cls, examples: Examples, tasks: Sequence[FitTask]) -> list[ArrayModel]:
        """Fit one model per task."""

    def fit(self, examples: Examples, without: int | None = None) -> ArrayModel:
        return self.fit_many(examples, [FitTask(self, without)])[0]

    @classmethod
    def fold_scores(
        cls, examples: Examples, candidates: Mapping[int, Learner], with_training: bool
    ) -> DataFrame:
        tasks = [
            FitTask(learner, fold)
            for fold in examples.folds
            for learner in candidates.values()
        ]
        predictors_by_fold = {fold: [] for fold in examples.folds}
        for task, model in zip(tasks, cls.fit_many(examples, tasks)):
            predictors_by_fold[task.without].append(model.predictor())
        num_candidates = len(candidates)

        def score_batch(features: np.ndarray, held_out: np.ndarray) -> np.ndarray:
            scores = np.empty((len(features), num_candidates))
            for fold, predictors in predictors_by_fold.items():
                fold_mask = held_out == fold
                scores[fold_mask] = np.column_stack(
                    [predict(features[fold_mask]) for predict in predictors]
                )
            return scores

        exploded_folds = F.explode(constant_array(list(examples.folds), "int"))
        df = (
            examples.rows.withColumn("held_out", exploded_folds)
            if with_training
            else examples.held_out()
        )
        scores = make_batch_udf(score_batch, "array<double>")("features", "held_out")
        return explode_candidate_scores(examples, df, scores, list(candidates))


def explode_candidate_scores(
    examples: Examples, df: DataFrame, scores: Column, candidate_ids: Sequence[int]
) -> DataFrame:
    """Explode the `scores` array to one row per candidate, in the `fold_scores` schema. `df` must have `held_out`."""
    scores_df = df.select(
        *examples.keys, "label", "fold", "held_out", scores.alias("scores")
    )
    scores_df = checkpoint(scores_df, free_shuffles=True)
    exploded_df = scores_df.selectExpr(
        "*", "posexplode(scores) AS (candidate, score)"
    ).drop("scores")
    return exploded_df.withColumn(
        "candidate", constant_array(candidate_ids, "int")[F.col("candidate")]
    )


@dataclass(frozen=True)
class Classifier:
    """A binary model bundled with its preprocessor so that it can score raw records."""

    preparation: Preprocessor
    model: Model
    threshold: float = 0.5

    def predict(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the score (as `output_col`) and `prediction`, leaving input columns unchanged. Nothing is refitted."""
        preprocessed_df = self.preparation.matrix(
            df.select("*", F.struct("*").alias("_raw")), ["_raw"]
        )
        scored_df = self.model.score(
            with_features(preprocessed_df, self.preparation.features).select(
                "_raw", "features"
            ),
            output_col,
        )
        return with_prediction(
            scored_df.select("_raw.*", output_col), output_col, self.threshold
        )


def fit_classifier(learner: Learner, examples: Examples) -> Classifier:
    """Fit a model on all examples and bundle it with their preprocessor."""
    return Classifier(examples.preparation, learner.fit(examples), learner.threshold)


def importance_report(examples: Examples, **models: Model) -> DataFrame:
    """Rank each named model's features by importance, skipping models that do not provide importances."""
    rows = []
    for name, model in models.items():
        ranked = sorted(
            zip(examples.feature_names, model.importances() or ()),
            key=lambda pair: (-pair[1], pair[0]),
        )
        rows += [
            (name, feature, importance, rank)
            for rank, (feature, importance) in enumerate(ranked, start=1)
        ]
    schema = "model string, feature string, importance double, rank_no int"
    return inline_table(examples.rows.sparkSession, rows, schema)
