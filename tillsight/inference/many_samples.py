"""Multi-sample tests: one-way ANOVA, Levene, Kruskal-Wallis and Tukey's HSD."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from tillsight.functions.distributions import chi_square_tail, f_tail, zero_tiny_p_value
from tillsight.functions.sql_text import with_sql_columns, literal, quoted
from tillsight.inference.samples import Samples
from tillsight.sources.tables import inline_table


def _total(term: str) -> str:
    """Return a SQL expression that sums `term` over each element `s` of the `samples` array."""
    return f"aggregate(samples, 0D, (total, s) -> total + {term})"


_TOTAL_COUNT = _total("s.n")
_DOF_BETWEEN = "(size(samples) - 1)"
_DOF_WITHIN = f"({_TOTAL_COUNT} - size(samples))"


def _with_f_test(
    experiments: DataFrame, output_col: str, mean_field: str, variance_field: str
) -> DataFrame:
    grand_mean_df = with_sql_columns(
        experiments,
        _grand_mean=f"try_divide({_total(f's.n * s.{mean_field}')}, {_TOTAL_COUNT})",
    )
    ms_between = f"try_divide({_total(f's.n * pow(s.{mean_field} - _grand_mean, 2)')}, {_DOF_BETWEEN})"
    ms_within = f"try_divide({_total(f'(s.n - 1) * coalesce(s.{variance_field}, 0)')}, {_DOF_WITHIN})"
    f_stat_df = with_sql_columns(
        grand_mean_df, **{output_col: f"try_divide({ms_between}, {ms_within})"}
    ).drop("_grand_mean")
    return with_sql_columns(
        f_stat_df, **{f"p_{output_col}": f_tail(output_col, _DOF_BETWEEN, _DOF_WITHIN)}
    )


def with_levene(experiments: DataFrame) -> DataFrame:
    """Add `levene` and `p_levene` to `side_by_side` diagnostics, using an F-test on absolute deviations from the median."""
    return _with_f_test(experiments, "levene", "distance_mean", "distance_variance")


def compare_many_samples(
    samples: Samples, diagnostics: DataFrame, alpha: float = 0.05
) -> DataFrame:
    """Return one row per experiment and test (`anova`, `levene`, `kruskal`), computed from `diagnostics`.

    `chosen` flags ANOVA if all samples pass the normality and equal-variance checks, and Kruskal-Wallis otherwise.
    """
    f_tests_df = with_levene(
        _with_f_test(samples.side_by_side(diagnostics), "anova", "mean", "variance")
    )
    assumptions_met = f"p_levene >= {literal(alpha)} AND forall(samples, s -> s.p_normal >= {literal(alpha)})"
    kruskal_df = with_sql_columns(
        f_tests_df,
        kruskal=f"try_divide(({_TOTAL_COUNT} - 1) * {_total('s.rank_sum * s.rank_sum / s.n')}, {_total('s.rank_squares')})",
        parametric=f"coalesce({assumptions_met}, FALSE)",
    )
    results_df = with_sql_columns(
        kruskal_df, p_kruskal=chi_square_tail("kruskal", f"nullif({_DOF_BETWEEN}, 0)")
    ).selectExpr(
        "*",
        f"""stack(3, 'anova', anova, p_anova, parametric, 'levene', levene, p_levene, FALSE,
            'kruskal', IF({_DOF_BETWEEN} > 0, kruskal, NULL), p_kruskal, NOT parametric)
            AS (method, statistic, p_value, chosen)""",
    )
    return results_df.selectExpr(
        *map(quoted, samples.by),
        "method",
        f"bigint({_TOTAL_COUNT}) AS row_count",
        "size(samples) AS group_count",
        "statistic",
        f"{zero_tiny_p_value('p_value')} AS p_value",
        "chosen",
    )


def tukey_hsd(samples: Samples, alpha: float = 0.05) -> DataFrame:
    """Run Tukey's HSD on every pair of levels in one experiment. `difference` is `level_b`'s mean minus `level_a`'s."""
    if samples.by:
        raise ValueError(
            "Tukey's pairs compare the levels of one experiment at a time."
        )
    groups = sorted(samples.moments().collect())
    dof = sum(group.n - 1 for group in groups)
    ss_within = sum((group.n - 1) * (group.variance or 0.0) for group in groups)
    rows = []
    if ss_within > 0 and len(groups) > 1:
        tail_probability = studentized_range_tail(len(groups), dof)
        critical_value = _invert_tail_probability(tail_probability, alpha)
        for a, b in combinations(groups, 2):
            difference = b.mean - a.mean
            std_error = math.sqrt(ss_within / dof / 2 * (1 / a.n + 1 / b.n))
            low = difference - critical_value * std_error
            high = difference + critical_value * std_error
            rows.append(
                (
                    a[0],
                    b[0],
                    difference,
                    std_error,
                    tail_probability(abs(difference) / std_error),
                    low,
                    high,
                    low > 0 or high < 0,
                )
            )
    level_type = dict(samples.frame.dtypes)[samples.group]
    schema = f"""level_a {level_type}, level_b {level_type}, difference double, std_error double, p_adjusted double,
        low double, high double, reject boolean"""
    return inline_table(samples.frame.sparkSession, rows, schema)


def studentized_range_tail(n_groups: int, dof: int) -> Callable[[float], float]:
    """Return the survival function of the studentised range, integrated numerically to about five decimal places."""
    z, step = np.linspace(-8, 8, 1601, retstep=True)
    density = np.exp(-z * z / 2) * step / math.sqrt(2 * math.pi)
    normal_cdf = np.array([math.erfc(-value / math.sqrt(2)) / 2 for value in z])
    padded_cdf = np.concatenate([normal_cdf, np.ones(len(z))])
    range_cdf = [
        n_groups * density @ (padded_cdf[i : i + len(z)] - normal_cdf) ** (n_groups - 1)
        for i in range(len(z))
    ]

    half_width = 8 / math.sqrt(2 * dof)
    log_std = np.linspace(-max(half_width, 16 / dof), min(half_width, 3), 2001)
    weights = np.exp(dof * (log_std - np.expm1(2 * log_std) / 2))

    def tail_probability(statistic: float) -> float:
        conditional_cdf = np.interp(statistic * np.exp(log_std), z - z[0], range_cdf)
        return float(np.clip(1 - np.average(conditional_cdf, weights=weights), 0, 1))

    return tail_probability


def _invert_tail_probability(
    tail_probability: Callable[[float], float], alpha: float
) -> float:
    low, high = 0.0, 1e4
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if tail_probability(middle) > alpha else (low, middle)
        )
    return high
