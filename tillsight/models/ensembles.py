"""Standard classification workflow: compare baselines, tune hyperparameters and build a three-model voting ensemble."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillsight.functions.sql_text import with_sql_columns, aliased_columns
from tillsight.models.adaboost import AdaBoost
from tillsight.models.base import Examples, Learner
from tillsight.models.combined import SoftVote
from tillsight.models.linear import Logistic, SupportVectors
from tillsight.models.nearest import Neighbors
from tillsight.models.selection import Grid, Validation, cross_validate, grid_candidates
from tillsight.models.trees import Boosted, Forest, Tree
from tillsight.operators.metrics import binary_metrics, with_prediction
from tillsight.runtime import checkpoint
from tillsight.sources.tables import inline_table

BASE_CLASSIFIERS = {
    "logistic": Logistic(),
    "knn": Neighbors(),
    "svm": SupportVectors(),
    "tree": Tree(),
    "forest": Forest(),
    "adaboost": AdaBoost(),
    "boosted": Boosted(),
}
TUNING_GRIDS = {
    "knn": {"k": (5, 15, 25, 35, 49)},
    "tree": {"max_depth": (2, 3, 4, 5, 6, 8), "min_leaf_rows": (1, 30)},
    "forest": {"max_depth": (4, 6), "features_per_split": ("sqrt", "0.5")},
    "boosted": {"max_depth": (2, 3), "rounds": (5, 10, 15)},
}
VOTERS = {"p_knn": "knn", "p_forest": "forest", "p_boost": "boosted"}


@dataclass(frozen=True)
class TunedEnsemble:
    """The best candidate for each tuned classifier, with the ensemble members' out-of-fold scores in `votes`."""

    validation: Validation
    tuned: Mapping[str, Learner]
    votes: DataFrame

    @property
    def learner(self) -> SoftVote:
        """The ensemble, ready to be fitted on all examples."""
        return SoftVote(tuple(self.tuned[name] for name in VOTERS.values()))

    def reports(self, base_metric: str) -> dict[str, DataFrame]:
        """Report the baselines ranked by `base_metric`, AUC before and after tuning, and mean ensemble metrics."""
        auc = partial(self.validation.mean, metric="auc")
        tuning_rows = [
            (name, auc(BASE_CLASSIFIERS[name]), auc(best), best.settings())
            for name, best in self.tuned.items()
        ]
        schema = (
            "model string, auc_before double, auc_after double, best_settings string"
        )
        mean_metrics = aliased_columns(
            **{
                metric: f"avg({metric})"
                for metric in ("accuracy", "precision", "recall", "f1", "auc")
            }
        )
        return {
            "base_classifiers": self.validation.leaderboard(
                BASE_CLASSIFIERS, base_metric
            ),
            "tuning": inline_table(self.votes.sparkSession, tuning_rows, schema),
            "ensemble_quality": binary_metrics(
                with_sql_columns(self.votes, score="probability"), ["fold"]
            ).agg(*mean_metrics),
        }


def tune_ensemble(
    examples: Examples, grids: Mapping[str, Grid] = TUNING_GRIDS
) -> TunedEnsemble:
    """Cross-validate the base classifiers and all grid candidates together, and select the best by ROC AUC.

    `grids` overrides the default grid for each classifier it names.
    """
    grids = {**TUNING_GRIDS, **grids}
    candidates = {
        name: grid_candidates(BASE_CLASSIFIERS[name], grid)
        for name, grid in grids.items()
    }
    all_learners = [
        *BASE_CLASSIFIERS.values(),
        *(candidate for group in candidates.values() for candidate in group),
    ]
    validation = cross_validate(examples, all_learners)
    tuned = {name: validation.best(group, "auc") for name, group in candidates.items()}
    votes_df = validation.side_by_side(
        {column: tuned[name] for column, name in VOTERS.items()}
    )
    votes_df = with_sql_columns(
        votes_df, probability=f"({' + '.join(VOTERS)}) / {len(VOTERS)}"
    )
    return TunedEnsemble(
        validation, tuned, checkpoint(with_prediction(votes_df, "probability"))
    )
