"""Tests for column expressions, checked against worked examples and the standard library."""

import datetime as dt
import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tillsight.functions import distributions, scores, text
from tillsight.functions.dates import calendar_features, elapsed_days, parse_strict_date
from tillsight.functions.numbers import micros_to_amount, to_micros
from tillsight.functions.sql_text import bands, literal, quoted


@pytest.fixture
def evaluate(table):
    """Return a helper that evaluates an expression with the given values as column `x`."""

    def evaluate_expression(expression, values, value_type="double"):
        column = F.expr(expression) if isinstance(expression, str) else expression
        return [
            row[0]
            for row in table([(value,) for value in values], f"x {value_type}")
            .select(column)
            .collect()
        ]

    return evaluate_expression


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash\\",
        "${java.home}",
        "two\nlines",
        "şü😀",
        "",
        0.1 + 0.2,
        -1e-300,
        -3,
        math.inf,
        True,
    ],
)
def test_literals_round_trip_through_sql_parser(evaluate, value):
    assert evaluate(literal(value), [0.0]) == [value]


def test_any_column_name_can_be_quoted(table):
    assert (
        table([(7,)], "x int").toDF("a.b `c`").selectExpr(quoted("a.b `c`")).first()[0]
        == 7
    )


def test_bands_are_right_closed(evaluate):
    labels = evaluate(
        bands("x", (0, 18, 23), ("minor", "adult")), [0, 0.1, 18, 18.1, 23, 24, None]
    )
    assert labels == [None, "minor", "minor", "adult", "adult", None, None]


def test_only_valid_iso_dates_are_parsed(evaluate):
    invalid_dates = [
        "2023-02-30",
        "2023-2-03",
        "17.03.2022",
        "2023-02-03 ",
        "2023-02-03\n",
        "0000-01-01",
        "",
        None,
    ]
    assert evaluate(
        parse_strict_date("x"), ["2024-02-29", *invalid_dates], "string"
    ) == [dt.date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_elapsed_days_are_floored_and_ignore_daylight_saving(evaluate):
    start = dt.datetime(2018, 11, 3, 0, 30)
    offsets = [
        dt.timedelta(hours=hours) for hours in (0, 23.9, 24, 36, 48, -12, -24, -24.1)
    ]
    days = elapsed_days(F.lit(start.isoformat()), F.col("x"))
    assert evaluate(days, [start + offset for offset in offsets], "timestamp_ntz") == [
        offset.days for offset in offsets
    ]


def test_calendar_differences_ignore_day_of_month(table):
    df = table(
        [(dt.datetime(2024, 3, 31, 23, 59),), (dt.datetime(2025, 2, 1),)],
        "x timestamp_ntz",
    )
    assert [
        tuple(row)
        for row in df.select(calendar_features("x", dt.date(2025, 1, 5))).collect()
    ] == [
        (2024, 3, "2024_3", "Sunday", 1, 10),
        (2025, 2, "2025_2", "Saturday", 0, -1),
    ]


def test_name_token_counts_and_title_extraction(evaluate):
    # The names are synthetic test data.
    names = ["Drax,  Dr. Ana\tDrew ", "Odr Mc.Dr"]
    assert evaluate(text.count_space_separated_tokens("x"), names, "string") == [5, 2]
    assert evaluate(text.count_words_starting_with("x", "Dr"), names, "string") == [
        3,
        0,
    ]
    assert evaluate(
        text.extract_first_group("x", r" ([A-Za-z]+)\."), [*names, "Plain"], "string"
    ) == ["Dr", "Mc", None]


def test_only_plain_decimal_numbers_are_parsed(evaluate):
    raw_values = [" 12.50 ", "-3", "1.204,50", "1e3", "NaN", "7d", " ", None]
    assert (
        evaluate(text.parse_decimal_number("x"), raw_values, "string")
        == [12.5, -3.0] + [None] * 6
    )


def test_tokenization_is_unicode_aware(evaluate):
    actual = evaluate(
        text.tokens("x", ["the"]), ["The ŞEMI, a brédroux_2 x-ray!", None], "string"
    )
    assert actual == [["şemi", "brédroux_2", "ray"], []]


def test_contains_any_matches_case_sensitive_substrings(evaluate):
    actual = evaluate(
        text.contains_any("x", ["COCUK", "A.B"]),
        ["[MINICOCUK]", "cocuk", "AxB", None],
        "string",
    )
    assert actual == [True, False, False, False]


def test_vote_scores(table):
    votes_df = table(
        [(600, 400), (5500, 4500), (2, 0), (100, 1), (0, 7), (0, 0)],
        "up bigint, down bigint",
    )
    formulas = (scores.wilson_lower_bound, scores.vote_ratio, scores.vote_difference)
    wilson, ratio, difference = zip(
        *votes_df.selectExpr(*(formula("up", "down") for formula in formulas)).collect()
    )
    assert wilson == pytest.approx(
        (0.569309, 0.540232, 0.342380, 0.946033, 0, 0), abs=1e-6
    )
    assert ratio == pytest.approx((0.6, 0.55, 1, 100 / 101, 0, 0))
    assert difference == (200, 1000, 2, 99, -7, 0)


def test_bayesian_rating_prefers_many_good_votes_to_few_perfect_ones(evaluate):
    votes = [[0, 0, 0, 0, 3], [5, 5, 40, 400, 550], [0] * 5, None]
    few_votes_score, many_votes_score, no_votes_score, null_score = evaluate(
        scores.bayesian_rating([f"x[{i}]" for i in range(5)]), votes, "array<bigint>"
    )
    assert few_votes_score == pytest.approx(
        3.75 - 1.959963984540054 * math.sqrt((16.25 - 3.75**2) / 9)
    )
    assert (few_votes_score < many_votes_score, no_votes_score, null_score) == (
        True,
        0,
        None,
    )


def test_weighted_blend_renormalizes_weights_when_skipping_nulls(evaluate):
    assert evaluate(scores.weighted_blend(["x", "4D"], [0.75, 0.25]), [2, None]) == [
        2.5,
        None,
    ]
    assert evaluate(
        scores.weighted_blend(["x", "4D"], [0.75, 0.25], skip_missing=True), [2, None]
    ) == [2.5, 4]


def test_summing_in_micros_avoids_floating_point_error(evaluate):
    assert evaluate(
        micros_to_amount(f"sum({to_micros('x')})"), [0.1] * 1000 + [-100.0]
    ) == [0]
    assert evaluate(
        micros_to_amount(f"sum({to_micros('x')})"), [1e14] + [0.01] * 1000 + [-1e14]
    ) == [10]


def test_student_critical_values_retain_precision_for_large_samples(evaluate):
    dofs = [1e5, 1e6, 2e6, 1e10, 1e12]
    z = NormalDist().inv_cdf(0.975)
    expected = [
        z + (z**3 + z) / (4 * n) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * n**2)
        for n in dofs
    ]
    assert evaluate(
        distributions.student_critical_value("x", 0.95), dofs
    ) == pytest.approx(expected, abs=1e-9)


def test_normal_quantile_has_full_precision(table):
    probabilities = [1e-15, 1e-9, 0.01, 0.075, 0.3, 0.5, 0.926, 1 - 1e-6]
    actual = distributions.with_normal_quantile(
        table([(p,) for p in probabilities], "x double"), "x", "z"
    ).collect()
    assert [row.z for row in actual] == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probabilities], rel=1e-14
    )


def test_tail_probabilities_match_closed_forms(evaluate):
    assert evaluate(
        distributions.normal_two_sided("x"), [-1.959963984540054, None]
    ) == [pytest.approx(0.05), None]
    assert evaluate(distributions.student_two_sided("x", "1"), [1, 0]) == pytest.approx(
        [0.5, 1]
    )
    assert evaluate(distributions.chi_square_tail("x", "2"), [3, 0]) == pytest.approx(
        [math.exp(-1.5), 1]
    )
    assert evaluate(distributions.f_tail("x", "2", "10"), [4]) == pytest.approx(
        [1.8**-5]
    )


def test_student_critical_values_match_published_tables(evaluate):
    actual = evaluate(
        distributions.student_critical_value("x", 0.95), [1, 2, 30, 1e8, 0]
    )
    assert actual[:4] == pytest.approx(
        [12.7062047362, 4.3026527297, 2.0422724563, 1.9599640083], rel=1e-8
    )
    assert actual[4] is None
    assert evaluate(
        distributions.student_critical_value("x", 0.9999), [1]
    ) == pytest.approx([6366.1976713])
