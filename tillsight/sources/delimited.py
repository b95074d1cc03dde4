"""Schema validation for raw delimited lines, so that malformed records are flagged instead of coerced."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillsight.functions.sql_text import with_sql_columns, case_when, literal, quoted


class Field(NamedTuple):
    """A field's column name and data type, and the regular expression that its raw value must fully match."""

    name: str
    data_type: str
    pattern: str


def parse_lines(
    lines: DataFrame,
    text_column: str,
    record_type_column: str,
    schemas: Mapping[str, Sequence[Field]],
    separator: str = ";",
) -> DataFrame:
    """Add a `status` column (`header`, `ok` or `bad`) and parse the `ok` lines into typed columns.

    `record_type_column` selects each line's schema. Values are not trimmed or unquoted; fields of other schemas
    are null.
    """
    line = quoted(text_column)
    separator_pattern = re.escape(separator)
    header_pattern = "|".join(
        {re.escape(fields[0].name): None for fields in schemas.values()}
    )
    status_rules = [
        (
            f"{line} RLIKE "
            + literal(rf"\A(?:{header_pattern})(?:{separator_pattern}|\z)"),
            "header",
        )
    ]
    cases_by_column = {}
    for record_type, fields in schemas.items():
        is_record_type = f"{quoted(record_type_column)} = {literal(record_type)}"
        line_pattern = (
            r"\A"
            + separator_pattern.join(f"(?:{field.pattern})" for field in fields)
            + r"\z"
        )
        status_rules.append(
            (f"{is_record_type} AND {line} RLIKE {literal(line_pattern)}", "ok")
        )
        for position, field in enumerate(fields):
            cast_expr = f"CAST(_fields[{position}] AS {field.data_type})"
            cases_by_column.setdefault(field.name, []).append(
                f"WHEN status = 'ok' AND {is_record_type} THEN {cast_expr}"
            )
    status_expr = case_when([*status_rules, ("TRUE", "bad")])
    # Use a generator so that the status is evaluated once; as a plain column, downstream filters would re-evaluate it.
    parse_expr = f"inline(array(struct({status_expr} AS status, split({line}, {literal(separator_pattern)}) AS _fields)))"
    columns = {
        name: f"CASE {' '.join(cases)} END" for name, cases in cases_by_column.items()
    }
    return with_sql_columns(lines.selectExpr("*", parse_expr), **columns).drop(
        "_fields"
    )
