"""Two-sample tests per experiment. Differences are computed as the first level minus the second."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillsight.functions.distributions import (
    normal_two_sided,
    zero_tiny_p_value,
    student_critical_value,
    student_two_sided,
)
from tillsight.functions.sql_text import (
    Scalar,
    with_sql_columns,
    literal,
    aliased_columns,
    quoted,
)
from tillsight.inference.many_samples import with_levene
from tillsight.inference.samples import Samples

_POOLED_VARIANCE = "((a.n - 1) * a.variance + (b.n - 1) * b.variance) / (a.n + b.n - 2)"
_WELCH_VARIANCE = "(a.variance / a.n + b.variance / b.n)"
_T_STATISTICS = {
    "student": f"try_divide(a.mean - b.mean, sqrt({_POOLED_VARIANCE} * (1 / a.n + 1 / b.n)))",
    "welch": f"try_divide(a.mean - b.mean, sqrt({_WELCH_VARIANCE}))",
}
_DEGREES_OF_FREEDOM = {
    "student": f"IF({_WELCH_VARIANCE} > 0, double(a.n + b.n - 2), NULL)",
    "welch": f"""try_divide(
        pow({_WELCH_VARIANCE}, 2), pow(a.variance / a.n, 2) / (a.n - 1) + pow(b.variance / b.n, 2) / (b.n - 1))""",
}

# The variance of U is computed from centred mid-ranks, so it already includes the tie correction.
_U_STATISTIC = "a.rank_sum + double(a.n) * b.n / 2"
_U_VARIANCE = (
    "(a.rank_squares + b.rank_squares) * a.n / (a.n + b.n) * b.n / (a.n + b.n - 1)"
)
_U_Z_SCORE = f"try_divide(greatest(abs(a.rank_sum) - 0.5D, 0D), sqrt({_U_VARIANCE}))"


def _pair_samples(samples: Samples, stats_df: DataFrame) -> DataFrame:
    """Return the experiments that have both samples, with their statistics in the structs `a` and `b`."""
    if len(samples.levels) != 2:
        raise ValueError("A two-sample test needs exactly two levels.")
    return with_sql_columns(
        samples.side_by_side(stats_df).filter("size(samples) = 2"),
        a="samples[0]",
        b="samples[1]",
    )


def _name_columns_by_level(
    levels: Sequence[Scalar], prefix: str, first_expr: str, second_expr: str
) -> dict[str, str]:
    return {
        f"{prefix}_{level}": sql
        for level, sql in zip(levels, (first_expr, second_expr), strict=True)
    }


def _with_test_decision(tests_df: DataFrame, p_value: str, alpha: float) -> DataFrame:
    return with_sql_columns(
        with_sql_columns(tests_df, p_value=p_value),
        p_value=zero_tiny_p_value("p_value"),
        reject=f"p_value < {literal(alpha)}",
    )


def confidence_intervals(samples: Samples, confidence: float = 0.95) -> DataFrame:
    """Return each sample's mean with the `low` and `high` bounds of its Student's t confidence interval."""
    margin = f"{student_critical_value('n - 1', confidence)} * sqrt(variance / n)"
    return with_sql_columns(samples.moments(), margin=margin).select(
        *samples.keys,
        *aliased_columns(
            row_count="n",
            mean="mean",
            std="sqrt(variance)",
            low="mean - margin",
            high="mean + margin",
        ),
    )


def t_tests(samples: Samples, alpha: float = 0.05) -> DataFrame:
    """Run pooled (`student`) and unequal-variance (`welch`) t-tests where both samples have at least two values."""
    stack_args = ", ".join(
        f"'{method}', a.mean - b.mean, {_T_STATISTICS[method]}, {_DEGREES_OF_FREEDOM[method]}"
        for method in _T_STATISTICS
    )
    tests_df = _pair_samples(samples, samples.moments().filter("n >= 2")).selectExpr(
        *map(quoted, samples.by),
        f"stack(2, {stack_args}) AS (method, difference, t, degrees)",
    )
    return _with_test_decision(tests_df, student_two_sided("t", "degrees"), alpha)


def mann_whitney(samples: Samples, alpha: float = 0.05) -> DataFrame:
    """Compute the first sample's U from mid-ranks and test it using the continuity-corrected normal approximation."""
    tests_df = _pair_samples(samples, samples.rank_sums()).select(
        *samples.by,
        *aliased_columns(**_name_columns_by_level(samples.levels, "n", "a.n", "b.n")),
        *aliased_columns(
            **_name_columns_by_level(samples.levels, "mean", "a.mean", "b.mean"),
            u=_U_STATISTIC,
            z=_U_Z_SCORE,
        ),
    )
    return _with_test_decision(tests_df, normal_two_sided("z"), alpha)


def compare_two_samples(samples: Samples, alpha: float = 0.05) -> DataFrame:
    """Check normality and equality of variances, then run the appropriate two-sample test.

    Uses Mann-Whitney if either sample is not normal, Welch if Levene's test finds unequal variances, and
    Student otherwise. Both samples must be non-constant and have at least three values.
    """
    diagnostics_df = with_levene(
        _pair_samples(samples, samples.diagnostics().filter("w IS NOT NULL"))
    )
    method = f"""CASE
        WHEN least(a.p_normal, b.p_normal) < {literal(alpha)} THEN 'mann_whitney'
        WHEN p_levene < {literal(alpha)} THEN 'welch'
        ELSE 'student' END"""
    tests_df = with_sql_columns(diagnostics_df, method=method).select(
        *samples.by,
        *aliased_columns(
            **_name_columns_by_level(samples.levels, "mean", "a.mean", "b.mean"),
            **_name_columns_by_level(
                samples.levels,
                "p_normal",
                zero_tiny_p_value("a.p_normal"),
                zero_tiny_p_value("b.p_normal"),
            ),
            p_levene=zero_tiny_p_value("p_levene"),
            method="method",
            statistic=f"CASE method WHEN 'student' THEN {_T_STATISTICS['student']} WHEN 'welch' THEN {_T_STATISTICS['welch']} ELSE {_U_STATISTIC} END",
            _degrees=f"IF(method = 'welch', {_DEGREES_OF_FREEDOM['welch']}, {_DEGREES_OF_FREEDOM['student']})",
            _z=_U_Z_SCORE,
        ),
    )
    p_value = f"IF(method = 'mann_whitney', {normal_two_sided('_z')}, {student_two_sided('statistic', '_degrees')})"
    return _with_test_decision(tests_df, p_value, alpha).drop("_degrees", "_z")


def proportion_tests(
    df: DataFrame,
    successes: str,
    trials: str,
    group: str,
    levels: tuple[Scalar, Scalar],
    by: Sequence[str] = (),
    alpha: float = 0.05,
) -> DataFrame:
    """Run a pooled two-proportion z-test. `successes` and `trials` are SQL expressions; set `trials` to "1" for 0/1 rows."""
    sum_exprs = {
        f"{name}_{suffix}": f"sum(IF({quoted(group)} = {literal(level)}, {value}, 0))"
        for suffix, level in zip("ab", levels, strict=True)
        for name, value in (("hits", successes), ("trials", trials))
    }
    totals_df = (
        df.groupBy(*by)
        .agg(*aliased_columns(**sum_exprs))
        .filter("trials_a > 0 AND trials_b > 0")
    )
    pooled_rate = "((hits_a + hits_b) / (trials_a + trials_b))"
    std_error = (
        f"sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / trials_a + 1 / trials_b))"
    )
    tests_df = totals_df.select(
        *by,
        *aliased_columns(**_name_columns_by_level(levels, "n", "trials_a", "trials_b")),
        *aliased_columns(
            **_name_columns_by_level(
                levels, "rate", "hits_a / trials_a", "hits_b / trials_b"
            )
        ),
        *aliased_columns(
            z=f"try_divide(hits_a / trials_a - hits_b / trials_b, {std_error})"
        ),
    )
    return _with_test_decision(tests_df, normal_two_sided("z"), alpha)
