"""Meta-learners: soft voting and regression on a log-transformed target."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillsight.functions.sql_text import with_sql_columns, quoted
from tillsight.models.base import Examples, Learner, Model
from tillsight.runtime import map_concurrently


@dataclass(frozen=True)
class VoteModel(Model):
    """An ensemble whose score is the unweighted mean of its members' scores."""

    members: Sequence[Model]

    def score(self, df: DataFrame, name: str = "score") -> DataFrame:
        vote_cols = [f"_{name}_{index}" for index in range(len(self.members))]
        for member, vote_col in zip(self.members, vote_cols):
            df = member.score(df, vote_col)
        return with_sql_columns(
            df, **{name: f"({' + '.join(map(quoted, vote_cols))}) / {len(vote_cols)}"}
        ).drop(*vote_cols)


@dataclass(frozen=True)
class SoftVote(Learner):
    """Fits its members concurrently and averages their probabilities."""

    members: tuple[Learner, ...]

    def fit(self, examples: Examples, without: int | None = None) -> VoteModel:
        spark = examples.rows.sparkSession
        return VoteModel(
            map_concurrently(
                spark, lambda member: member.fit(examples, without), self.members
            )
        )


@dataclass(frozen=True)
class LogTargetModel(Model):
    """Wraps a model of `ln(1 + label)` and converts its scores back to the original scale."""

    inner: Model

    def score(self, df: DataFrame, name: str = "score") -> DataFrame:
        return with_sql_columns(
            self.inner.score(df, name), **{name: f"expm1({quoted(name)})"}
        )

    def importances(self) -> Sequence[float] | None:
        return self.inner.importances()


@dataclass(frozen=True)
class LogTarget(Learner):
    """Fits a regressor on `ln(1 + label)` to penalise relative rather than absolute errors."""

    inner: Learner

    def fit(self, examples: Examples, without: int | None = None) -> LogTargetModel:
        return LogTargetModel(
            self.inner.fit(examples.relabelled("log1p(label)"), without)
        )
