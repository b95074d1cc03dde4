"""Parse raw scouting files and pivot them to one row per player, position and label."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillsight.functions.sql_text import aliased_columns
from tillsight.sources.delimited import Field, parse_lines

GOALKEEPER = 1
ATTRIBUTES = {f"attr_{attribute_id}": attribute_id for attribute_id in range(101, 113)}

_REPORT_KEYS = ("task_response_id", "match_id", "evaluator_id", "player_id")


def _ids(*names: str) -> list[Field]:
    return [Field(name, "bigint", "[0-9]{1,18}") for name in names]


_SCORE_FIELD = Field("attribute_value", "double", r"[0-9]+(\.[0-9]+)?")
_LABEL_FIELD = Field("potential_label", "string", "below_average|average|highlighted")

LAYOUTS = {
    "attributes": [*_ids(*_REPORT_KEYS, "position_id", "attribute_id"), _SCORE_FIELD],
    "labels": [*_ids(*_REPORT_KEYS), _LABEL_FIELD],
}


def parse_scout_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed fields and add its parse `status`."""
    return parse_lines(lines, "line_text", "file_kind", LAYOUTS)


def extract_typed_table(parsed_df: DataFrame, file_kind: str) -> DataFrame:
    """Return the valid rows for `file_kind`, selecting `line_id` and the fields in its layout."""
    valid_df = parsed_df.filter(
        (parsed_df.status == "ok") & (parsed_df.file_kind == file_kind)
    )
    return valid_df.select("line_id", *(field.name for field in LAYOUTS[file_kind]))


def build_player_matrix(parsed_df: DataFrame) -> DataFrame:
    """Average attribute scores per player, position and label, excluding goalkeepers and below-average labels.

    Each score is weighted by the number of label rows in its report. Both sides are pre-aggregated per report,
    so duplicate rows become weights instead of causing join fan-out.
    """
    agg_exprs = {
        f"{name}_{agg_func}": f"{agg_func}(IF(attribute_id = {attribute_id}, attribute_value, NULL))"
        for name, attribute_id in ATTRIBUTES.items()
        for agg_func in ("sum", "count")
    }
    scores = extract_typed_table(parsed_df, "attributes").filter(
        f"position_id != {GOALKEEPER}"
    )
    scores = scores.groupBy(*_REPORT_KEYS, "position_id").agg(
        *aliased_columns(**agg_exprs)
    )
    labels = extract_typed_table(parsed_df, "labels").filter(
        "potential_label != 'below_average'"
    )
    labels = labels.groupBy(*_REPORT_KEYS, "potential_label").agg(
        *aliased_columns(lines="count(*)")
    )
    means = {
        name: f"try_divide(sum(lines * {name}_sum), sum(double(lines) * {name}_count))"
        for name in ATTRIBUTES
    }
    return (
        scores.join(labels, list(_REPORT_KEYS))
        .groupBy("player_id", "position_id", "potential_label")
        .agg(
            *aliased_columns(
                highlighted="int(potential_label = 'highlighted')", **means
            )
        )
    )
