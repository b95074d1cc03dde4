"""Numeric helpers whose results are deterministic regardless of row order."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.sql_text import quoted


def round_for_comparison(expr: str) -> Column:
    """Return a sort and comparison key for a SQL expression, rounded so that floating-point noise becomes a tie."""
    return F.expr(f"rint(({expr}) * 1e9)")


def to_micros(amount: str) -> str:
    """Return SQL converting a monetary amount to whole micros, as a decimal so that sums are exact in any order."""
    return f"CAST(rint(({amount}) * 1e6) AS decimal(38, 0))"


def micros_to_amount(total_micros: str) -> str:
    """Return SQL converting a sum of `to_micros` values back to a monetary amount, rounded to cents."""
    return f"double(round(({total_micros}) / 1000000, 2))"


def double_array(columns: Sequence[str], missing: str = "double('NaN')") -> Column:
    """Combine the columns into an array of doubles, replacing nulls with the SQL expression `missing`."""
    return F.expr(
        f"array({', '.join(f'coalesce(double({quoted(c)}), {missing})' for c in columns)})"
    )


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a large array literal, sent to the JVM as one JSON string instead of element by element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
