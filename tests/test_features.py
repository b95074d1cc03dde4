"""Tests for preprocessing steps: edge cases, inverse transforms, and use as `pyspark.ml` stages."""

import pytest
from pyspark.ml import Pipeline, PipelineModel

from tests.support import collect_sorted_rows
from tillsight.features import encoding
from tillsight.features.cleaning import (
    CapOutliers,
    FillMissing,
    MarkZerosAsMissing,
    recode_patterns,
)
from tillsight.features.encoding import LabelEncoder, MergeRareLevels, OneHot
from tillsight.features.scaling import MinMaxScale, RobustScale, Standardize
from tillsight.features.scouting import parse_scout_lines, build_player_matrix
from tillsight.models.storage import load_model, save_model


@pytest.fixture
def column(table):
    return lambda values, value_type="double": table(
        [(value,) for value in values], f"x {value_type}"
    )


def collect_values(df) -> list:
    return [row.x for row in df.collect()]


def test_cap_outliers_applies_fitted_bounds_and_preserves_nulls(column):
    train_df = column([1, 2, 3, 4, 5])
    new_df = column([-9, 7, 9, None])
    assert collect_values(CapOutliers(["x"]).fit(train_df).transform(new_df)) == [
        -1,
        7,
        7,
        None,
    ]
    assert collect_values(
        CapOutliers(["x"], upper_only=True).fit(train_df).transform(new_df)
    ) == [-9, 7, 7, None]
    assert collect_values(CapOutliers(["x"]).fit(column([None])).transform(new_df)) == [
        -9,
        7,
        9,
        None,
    ]


def test_whole_number_caps_compare_exactly_and_round_half_even(column):
    model = CapOutliers(["x"], (0, 1), whole_numbers=True).fit(column([1, 20]))
    assert collect_values(model.transform(column([48.25, 49, -30]))) == [48.25, 48, -28]


@pytest.mark.parametrize(
    ("statistic", "fill"), [("mean", 8.0), ("median", 9.0), ("mode", 9.0)]
)
def test_fill_missing_imputes_nulls(column, statistic, fill):
    df = column([10, 10, 9, 9, 2, None])
    assert (
        collect_values(FillMissing(["x"], statistic).fit(df).transform(df))[-1] == fill
    )
    assert collect_values(
        FillMissing(["x"], statistic).fit(column([None])).transform(column([None]))
    ) == [None]


def test_zero_is_marked_missing_only_when_it_is_the_column_minimum(table):
    df = table([(0, 0), (5, -1)], "a int, b int")
    assert collect_sorted_rows(
        MarkZerosAsMissing(["a", "b"]).fit(df).transform(df)
    ) == [(5, -1), (None, 0)]


def test_merges_levels_with_share_of_all_rows_strictly_below_threshold(column):
    df = column(["it's"] * 7 + ["odd"] * 6 + [None] * 87, "string")
    merged_df = (
        MergeRareLevels(["x"], share=0.07)
        .fit(df)
        .transform(column(["it's", "odd", "new", None], "string"))
    )
    assert collect_values(merged_df) == ["it's", "Rare", "Rare", None]


def test_label_encoding_is_invertible(column):
    df = column(["b", "a", "B", None], "string")
    encoder = LabelEncoder(["x"]).fit(df)
    assert collect_values(encoder.transform(df)) == [2, 1, 0, None]
    assert collect_values(
        encoder.inverse().transform(encoder.transform(df))
    ) == collect_values(df)


def test_high_cardinality_label_encoder_works_after_save_and_load(spark, tmp_path):
    df = spark.range(30_000).selectExpr(
        "id", "lpad(string(id % 10000), 4, '0') AS `many.x`", "id % 2 + 5 AS few"
    )
    save_model(spark, LabelEncoder(["many.x", "few"]).fit(df), str(tmp_path))
    encoded_df = load_model(spark, str(tmp_path)).transform(df)
    assert encoded_df.columns == df.columns
    assert (
        encoded_df.filter("`many.x` = id % 10000 AND few = id % 2").count()
        == encoded_df.count()
        == 30_000
    )


def test_recode_patterns_applies_first_matching_pattern(column):
    step = recode_patterns(
        ["x"], [(r"^(\d)-(\d)$", "$2/$1"), (r"\d", "#"), ("#", "never")]
    )
    assert collect_values(
        step.transform(column(["1-2", "a12", "plain", None], "string"))
    ) == ["2/1", "a##", "plain", None]


def test_one_hot_avoids_case_insensitive_column_name_collisions(column, tmp_path):
    df = column(["Iron", "Wood", "wood", "w.`x`", None], "string")
    encoded_df = OneHot(["x"], flag_missing=True).fit(df).transform(df)
    assert encoded_df.columns == ["x", "x_Wood", "x_w.`x`", "x_wood_2", "x_nan"]
    assert [sum(row[1:]) for row in encoded_df.collect()] == [0, 1, 1, 1, 1]
    encoded_df.write.parquet(str(tmp_path / "wide"))


def test_one_hot_raises_above_max_levels_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="levels"):
        OneHot(["id"]).fit(spark.range(encoding.MAX_LEVELS + 1))
    assert len(OneHot(["id"], max_levels=600).fit(spark.range(600)).outputs) == 599


@pytest.mark.parametrize(
    ("scaler", "expected", "constant"),
    [
        (Standardize(["x"]), [-(1.5**0.5), 0, 1.5**0.5], 0),
        (RobustScale(["x"]), [-1, 0, 1], 0),
        (MinMaxScale(["x"], 1.0, 5.0), [1, 3, 5], 1),
    ],
)
def test_scalers_and_their_inverses(column, scaler, expected, constant):
    df = column([2, 4, 6, None])
    model = scaler.fit(df)
    assert collect_values(model.transform(df)) == pytest.approx([*expected, None])
    assert collect_values(
        model.inverse().transform(model.transform(df))
    ) == pytest.approx([2, 4, 6, None])
    constant_df = column([0.1] * 30).repartition(4)
    assert set(collect_values(scaler.fit(constant_df).transform(constant_df))) == {
        constant
    }


def test_ml_pipeline_output_is_unchanged_after_save_and_load(column, tmp_path):
    df = column([1, 2, None, 4, 100])
    model = Pipeline(
        stages=[
            CapOutliers(["x"]),
            FillMissing(["x"], "median"),
            Standardize(["x"], "_z"),
        ]
    ).fit(df)
    model.save(str(tmp_path / "steps"))
    assert collect_sorted_rows(
        PipelineModel.load(str(tmp_path / "steps")).transform(df)
    ) == collect_sorted_rows(model.transform(df))


def scout_lines(table, lines):
    return table(
        [(n, *line) for n, line in enumerate(lines)],
        "line_id bigint, file_kind string, line_text string",
    )


def test_parse_scout_lines_validates_strictly(table):
    # Synthetic input lines, most of them deliberately malformed.
    expected_statuses = {
        ("attributes", "1;2;3;999999999999999999;5;101;47.5"): "ok",
        ("labels", "1;2;3;4;average"): "ok",
        ("labels", "task_response_id"): "header",
        ("other", "task_response_id;x"): "header",
        ("labels", "task_response_id,match_id"): "bad",
        ("attributes", "1;2;3;9999999999999999999;5;101;47"): "bad",
        ("attributes", "1;2;3;4;5;101;47."): "bad",
        ("attributes", "1;2;3;4;5;101;47;"): "bad",
        ("attributes", "1;2;3;4;5;101;47\n"): "bad",
        ("attributes", "1;2;3;4;average"): "bad",
        ("labels", "1;2;3;٤;average"): "bad",
        ("labels", "1;2;3;4;Average"): "bad",
        ("labels", ""): "bad",
        ("labels", None): "bad",
    }
    parsed = (
        parse_scout_lines(scout_lines(table, expected_statuses))
        .orderBy("line_id")
        .collect()
    )
    assert [row.status for row in parsed] == list(expected_statuses.values())
    assert (
        parsed[0].player_id,
        parsed[0].attribute_value,
        parsed[0].potential_label,
    ) == (10**18 - 1, 47.5, None)
    assert all(row.match_id is None for row in parsed[2:])


def test_duplicate_labels_increase_weight_of_matching_scores(table):
    scores = [
        ("attributes", line)
        for line in ("1;1;1;7;2;101;10", "2;1;1;7;2;101;40", "3;1;1;8;2;999;5")
    ]
    labels = [
        ("labels", line)
        for line in ("1;1;1;7;average",) * 2
        + ("2;1;1;7;average", "3;1;1;8;highlighted")
    ]
    matrix_df = build_player_matrix(
        parse_scout_lines(scout_lines(table, scores + labels))
    )
    assert collect_sorted_rows(
        matrix_df.select("player_id", "highlighted", "attr_101")
    ) == [(7, 0, 20.0), (8, 1, None)]
