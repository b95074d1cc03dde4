"""Helpers for building safely escaped Spark SQL fragments.

Fitted steps and wide generated projections use SQL strings because they are serialisable and readable, and
sending one string to the JVM is much faster than making hundreds of Column calls.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from numbers import Integral

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Scalar = str | float | int | bool | None

# The dollar sign is escaped because Spark substitutes ${...} even inside string literals.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. Floats become doubles with no loss of precision."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if not math.isfinite(value):
        return f"double('{value}')"
    number = str(value) if isinstance(value, Integral) else f"{float(value)!r}D"
    return f"({number})" if number.startswith("-") else number


def literal_list(values: Iterable[Scalar]) -> str:
    """Format values as comma-separated literals for IN lists and arrays."""
    return ", ".join(map(literal, values))


def case_when(rules: Iterable[tuple[str, Scalar]]) -> str:
    """Build a CASE expression returning the label of the first matching `(condition, label)` rule, or null."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for condition, label in rules
    )
    return f"CASE {branches} END" if branches else "NULL"


def bands(value: str, edges: Sequence[float], labels: Sequence[Scalar]) -> str:
    """Map `value` to the label of its right-closed bin `(edges[i], edges[i + 1]]`, or null if out of range."""
    return case_when(
        (f"{value} > {literal(low)} AND {value} <= {literal(high)}", label)
        for low, high, label in zip(edges[:-1], edges[1:], labels, strict=True)
    )


def polynomial(value: str, coefficients: Sequence[float]) -> str:
    """Build a polynomial in `value` using Horner's rule. Coefficients start with the constant term."""
    constant, *rest = coefficients
    return (
        f"({literal(constant)} + {value} * {polynomial(value, rest)})"
        if rest
        else literal(constant)
    )


def weighted_sum(values: Iterable[str], weights: Iterable[float]) -> str:
    """Build a weighted sum of the values. The result is null if any value is null."""
    terms = (
        f"{literal(weight)} * {value}"
        for value, weight in zip(values, weights, strict=True)
    )
    return f"({' + '.join(terms)})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for `select` and `agg`."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def with_sql_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})
