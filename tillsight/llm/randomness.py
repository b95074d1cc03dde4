"""A battery of tests for whether a token could be a uniformly random string, in built-in functions only."""

from __future__ import annotations

import math
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.llm.spans import let, total

# The alphabets in which keys are written, narrowest first, each as its classes of symbols.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
    "base64url": (digits + "-_", ascii_uppercase, ascii_lowercase),
}
TESTS = ("symbols", "classes", "runs", "serial")

# The scale and the polynomial of formula 7.1.26 for erfc in Abramowitz and Stegun's handbook.
_ERFC_P = 0.3275911
_ERFC_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def infer_encoding(token: Column) -> Column:
    """The narrowest encoding that can spell `token`. Null if none can, and for a number or a word in one case."""
    variety = reduce(
        add, (token.rlike(kind).cast("int") for kind in ("[0-9]", "[A-Z]", "[a-z]"))
    )
    fits = [
        F.when(token.rlike("^[" + "".join(classes).replace("-", r"\-") + "]+$"), name)
        for name, classes in ENCODINGS.items()
    ]
    return F.when(variety > 1, F.coalesce(*fits))


def randomness_tests(token: Column, encoding: Column) -> Column:
    """A struct of p-values for the hypothesis that `token` was drawn uniformly from the alphabet of `encoding`.

    - `symbols`: chi-squared test that all symbols are equally frequent.
    - `classes`: chi-squared test that digits, capitals and small letters have their shares of the alphabet.
    - `runs`: whether the class changes as often as chance has it.
    - `serial`: whether each symbol's value is uncorrelated with the next one's.
    """
    alphabet = F.create_map(
        *(
            F.lit(part)
            for name, classes in ENCODINGS.items()
            for part in (name, "".join(classes))
        )
    )

    def run_all(alphabet: Column) -> Column:
        return F.struct(
            _symbol_test(token, alphabet).alias("symbols"),
            let(
                _char_class_proportions(alphabet),
                lambda shares: _class_test(token, shares),
            ).alias("classes"),
            let(
                _char_class_proportions(alphabet),
                lambda shares: _runs_test(token, shares),
            ).alias("runs"),
            _serial_test(token, alphabet).alias("serial"),
        )

    return let(alphabet[encoding], run_all)


def combined_p_value(token: Column, encoding: Column) -> Column:
    """Fisher's combination of the battery: about uniform for random strings, and near 0 for written ones."""
    surprise = let(
        randomness_tests(token, encoding),
        lambda tests: -reduce(
            add, (F.log(F.greatest(tests[name], F.lit(1e-300))) for name in TESTS)
        ),
    )
    return let(
        surprise,
        lambda x: F.exp(-x)
        * reduce(add, (x**n / math.factorial(n) for n in range(len(TESTS)))),
    )


def _char_class_proportions(symbols: Column) -> Column:
    """The shares of capitals, small letters and other symbols."""
    counts = (
        F.length(F.regexp_replace(symbols, others, ""))
        for others in ("[^A-Z]+", "[^a-z]+", "[A-Za-z]+")
    )
    return F.array(*(count / F.length(symbols) for count in counts))


def _symbol_test(token: Column, alphabet: Column) -> Column:
    n = F.octet_length(token).cast("double")
    k = F.octet_length(alphabet)
    squares = F.transform(
        F.split(alphabet, ""),
        lambda symbol: (n - F.octet_length(F.replace(token, symbol))) ** 2,
    )
    deviations = (k / n * total(squares) - n - (k - 1)) / F.sqrt(
        2 * (k - 1) * (n - 1) / n
    )
    # With fewer letters than symbols the statistic is more skewed than chi-squared; these degrees match its skew.
    degrees = 4 * (k - 1) * (n - 1) * n / (2 * n + k - 6) ** 2
    return let(
        degrees,
        lambda matched: _chi_squared_p_value(
            matched + deviations * F.sqrt(2 * matched), matched
        ),
    )


def _class_test(token: Column, shares: Column) -> Column:
    terms = F.zip_with(
        _char_class_proportions(token),
        shares,
        lambda seen, due: F.when(due > 0, (seen - due) ** 2 / due),
    )
    n = F.length(token)
    return let(
        F.array_compact(terms),
        lambda cells: _chi_squared_p_value(n * total(cells), F.size(cells) - 1),
    )


def _runs_test(token: Column, shares: Column) -> Column:
    n = F.length(token)
    changes = F.regexp_count(token, F.lit("[A-Z]+|[a-z]+|[^A-Za-z]+")) - 1
    triple = total(F.transform(shares, lambda share: share**3))

    def deviations(pair: Column) -> Column:
        variance = (n - 1) * pair * (1 - pair) + 2 * (n - 2) * (triple - pair**2)
        return (changes - (n - 1) * (1 - pair)) / F.sqrt(variance)

    return _two_sided_p_value(
        let(total(F.transform(shares, lambda share: share**2)), deviations)
    )


def _serial_test(token: Column, alphabet: Column) -> Column:
    n = F.octet_length(token)
    k = F.octet_length(alphabet)
    centred = F.transform(
        F.split(token, ""), lambda symbol: F.instr(alphabet, symbol) - (k + 1) / 2
    )
    products = let(
        centred,
        lambda x: F.zip_with(
            F.slice(x, 1, n - 1), F.slice(x, 2, n - 1), lambda a, b: a * b
        ),
    )
    return _two_sided_p_value(total(products) / ((k * k - 1) / 12 * F.sqrt(n - 1)))


def _chi_squared_p_value(statistic: Column, degrees: Column) -> Column:
    """By the cube root approximation of Wilson and Hilferty."""
    deviations = (F.cbrt(statistic / degrees) - 1 + 2 / (9 * degrees)) / F.sqrt(
        2 / (9 * degrees)
    )
    return let(
        deviations,
        lambda z: let(
            _two_sided_p_value(z) / 2,
            lambda tail: F.when(z > 0, tail).otherwise(1 - tail),
        ),
    )


def _two_sided_p_value(deviations: Column) -> Column:
    """The probability that a standard normal variable lies further from 0."""

    def polynomial(t: Column) -> Column:
        return reduce(
            lambda inner, term: (inner + term) * t,
            reversed(_ERFC_COEFFICIENTS),
            F.lit(0.0),
        )

    return let(
        F.abs(deviations) / math.sqrt(2),
        lambda x: let(1 / (1 + _ERFC_P * x), polynomial) * F.exp(-x * x),
    )
