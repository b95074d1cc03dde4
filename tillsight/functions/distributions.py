"""SQL expressions for the tail probabilities and quantiles used in p-values and confidence intervals.

Spark SQL has no special functions, but Spark ships with Commons Math, which `java_method` can call. This
keeps per-group p-value computation in the JVM regardless of the number of groups.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame

from tillsight.functions.sql_text import with_sql_columns, literal, polynomial

MIN_P_VALUE = 1e-9

# Numerator and denominator coefficients for the normal quantile (Wichura's AS 241, 1988), constant term first.
_CENTRAL_COEFFS = (
    (
        3.387132872796366608,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.1870074920579083,
        5394.1960214247511077,
        21213.794301586595867,
        39307.89580009271061,
        28729.085735721942674,
        5226.495278852854561,
    ),
)
_NEAR_TAIL_COEFFS = (
    (
        1.42343711074968357734,
        4.6303378461565452959,
        5.7694972214606914055,
        3.64784832476320460504,
        1.27045825245236838258,
        0.24178072517745061177,
        0.0227238449892691845833,
        7.7454501427834140764e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.6763848301838038494,
        0.68976733498510000455,
        0.14810397642748007459,
        0.0151986665636164571966,
        5.475938084995344946e-4,
        1.05075007164441684324e-9,
    ),
)
_FAR_TAIL_COEFFS = (
    (
        6.6579046435011037772,
        5.4637849111641143699,
        1.7848265399172913358,
        0.29656057182850489123,
        0.026532189526576123093,
        1.2426609473880784386e-3,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        0.59983220655588793769,
        0.13692988092273580531,
        0.0148753612908506148525,
        7.868691311456132591e-4,
        1.8463183175100546818e-5,
        1.4215117583164458887e-7,
        2.04426310338993978564e-15,
    ),
)


def _call_special_function(function: str, *arguments: str) -> str:
    class_name, method = function.split(".")
    args_sql = ", ".join(f"double({argument})" for argument in arguments)
    all_not_null = " AND ".join(f"({argument}) IS NOT NULL" for argument in arguments)
    call = f"java_method('org.apache.commons.math3.special.{class_name}', '{method}', {args_sql})"
    return f"IF({all_not_null}, double({call}), NULL)"


def zero_tiny_p_value(p_value: str) -> str:
    """Replace p-values below `MIN_P_VALUE` with 0, since their digits are not meaningful."""
    return f"IF({p_value} < {literal(MIN_P_VALUE)}, 0D, {p_value})"


def normal_tail(z: str) -> str:
    """Return the upper-tail probability of the standard normal distribution at `z`."""
    return f"({_call_special_function('Erf.erfc', f'({z}) / sqrt(2D)')} / 2)"


def normal_two_sided(z: str) -> str:
    """Return the two-sided p-value of `z` under the standard normal distribution."""
    return _call_special_function("Erf.erfc", f"abs({z}) / sqrt(2D)")


def f_tail(f: str, dof_between: str, dof_within: str) -> str:
    """Return the upper-tail probability of the F distribution.

    For very large `dof_within`, the beta function's argument is too close to 1 for double precision, so Bartlett's
    chi-square approximation is used instead. Its error decreases with the square of the degrees of freedom.
    """
    between = f"({dof_between})"
    within = f"({dof_within})"
    beta_arg = f"try_divide({within}, {within} + {between} * ({f}))"
    exact = _call_special_function(
        "Beta.regularizedBeta", beta_arg, f"{within} / 2", f"{between} / 2"
    )
    chi_square = f"({within} + {between} / 2 - 1) * log1p(try_divide({between} * ({f}), {within}))"
    return f"IF({within} > 1e6 * greatest({between}, 1), {chi_square_tail(chi_square, between)}, {exact})"


def student_two_sided(t: str, dof: str) -> str:
    """Return the two-sided p-value of `t` under Student's t-distribution."""
    return f_tail(f"pow({t}, 2)", "1", dof)


def chi_square_tail(statistic: str, dof: str) -> str:
    """Return the upper-tail probability of the chi-square distribution."""
    return _call_special_function(
        "Gamma.regularizedGammaQ", f"({dof}) / 2", f"({statistic}) / 2"
    )


def student_critical_value(dof: str, confidence: float) -> str:
    """Return the two-sided critical value of Student's t-distribution at the given `confidence` level.

    Uses Newton's method on the logarithms of the tail probability and t, which are nearly proportional even for
    one degree of freedom. Starting from the normal quantile, it converges to full precision within eight iterations.
    """
    log_beta = _call_special_function("Beta.logBeta", f"({dof}) / 2", "0.5D")
    density = (
        f"exp(-(({dof}) + 1) / 2 * log1p(_t * _t / ({dof})) - {log_beta}) / sqrt({dof})"
    )
    tail = student_two_sided("_t", dof)
    newton_step = f"_t * exp(ln({tail} / {literal(1 - confidence)}) * {tail} / (2 * _t * {density}))"
    initial_guess = literal(NormalDist().inv_cdf((1 + confidence) / 2))
    return f"IF(({dof}) > 0, aggregate(sequence(1, 8), {initial_guess}, (_t, _step) -> {newton_step}), NULL)"


def with_normal_quantile(df: DataFrame, p: str, output_column: str) -> DataFrame:
    """Add the standard normal quantile of probability `p`. Uses only arithmetic, so it is cheap to run per row."""

    def build_rational(
        coefficients: tuple[tuple[float, ...], tuple[float, ...]],
    ) -> str:
        return " / ".join(polynomial("_x", part) for part in coefficients)

    def build_piecewise(central: str, near_tail: str, far_tail: str) -> str:
        return f"IF(abs(_offset) <= 0.425D, {central}, IF(_depth <= 5, {near_tail}, {far_tail}))"

    staged_df = with_sql_columns(
        df, _offset=f"({p}) - 0.5D", _depth=f"sqrt(-ln(least({p}, 1 - ({p}))))"
    )
    staged_df = with_sql_columns(
        staged_df,
        _x=build_piecewise(
            "0.180625D - _offset * _offset", "_depth - 1.6D", "_depth - 5D"
        ),
    )
    magnitude = build_piecewise(
        f"abs(_offset) * {build_rational(_CENTRAL_COEFFS)}",
        build_rational(_NEAR_TAIL_COEFFS),
        build_rational(_FAR_TAIL_COEFFS),
    )
    return with_sql_columns(
        staged_df, **{output_column: f"sign(_offset) * {magnitude}"}
    ).drop("_offset", "_depth", "_x")
