"""Export a decision tree as portable SQL, so that any database can score rows without the model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillsight.functions.sql_text import with_sql_columns, case_when, quoted
from tillsight.models.trees import TreeModel


@dataclass(frozen=True)
class TreeRules:
    """One condition and one value per leaf. Every row without nulls matches exactly one condition."""

    conditions: list[str]
    values: list[float]

    @property
    def expression(self) -> str:
        """The whole tree as a single SQL CASE expression."""
        branches = (
            f"WHEN {condition} THEN {value!r}"
            for condition, value in zip(self.conditions, self.values)
        )
        return f"CASE {' '.join(branches)} END"

    def score(self, df: DataFrame, name: str = "score") -> DataFrame:
        """Add each row's one-based `leaf_no` and its score, using only the SQL rules."""
        leaf_no = case_when(
            (condition, number)
            for number, condition in enumerate(self.conditions, start=1)
        )
        return with_sql_columns(
            df, leaf_no=leaf_no, **{name: f"double({self.expression})"}
        )


def extract_tree_rules(tree: TreeModel, feature_names: Sequence[str]) -> TreeRules:
    """Extract a single tree's rules as SQL conditions on the named feature columns."""
    columns = [name if name.isidentifier() else quoted(name) for name in feature_names]
    leaves = tree.leaves()
    predicates = [
        [
            f"{columns[feature]} {op} {threshold!r}"
            for feature, op, threshold in leaf.path
        ]
        for leaf in leaves
    ]
    return TreeRules(
        [" AND ".join(path) or "TRUE" for path in predicates],
        [leaf.value for leaf in leaves],
    )
