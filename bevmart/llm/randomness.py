"""Randomness tests for short strings, implemented with built-in Spark SQL functions.

A string's encoding is inferred as the smallest alphabet that contains all its symbols. Three
statistics are computed: chi-squared for symbol uniformity, the number of character class runs, and
the serial correlation of symbol values (Knuth, TAOCP vol. 2, 3.3.2). Each is tested against two
hypotheses: uniformly random and natural text. The random hypothesis must not be rejected, but short
words pass that check too, so the main evidence is how strongly natural text is rejected.
"""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from bevmart.llm.rows import let

_BASE62 = digits + ascii_uppercase + ascii_lowercase

# Alphabets ordered from smallest to largest.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "lower_letters": ascii_lowercase,
    "upper_letters": ascii_uppercase,
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "letters": ascii_uppercase + ascii_lowercase,
    "base58": re.sub("[0OIl]", "", _BASE62),
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "_-",
    "mixed": _BASE62 + "+/_-",
}

RUN_CLASSES = ("[0-4]", "[5-9]", "[a-z]", "[A-Z]", "[+/_-]")

# Single-case letters would always form one run, so split them into vowels and consonants instead.
ONE_CASE_RUN_CLASSES = ("[aeiouAEIOU]", "[^aeiouAEIOU]")

# Model of natural text such as words, names and paths: the index of coincidence (at least that of
# English letters, and at least twice that of random symbols), the character class transition rate
# relative to random strings, and the serial correlation.
WRITTEN_COINCIDENCE = 0.065
WRITTEN_CHANGES = 0.65
WRITTEN_CORRELATION = 0.15

# Vowels are 40% of letters in natural text, so even ignoring syllable structure, about half of
# adjacent pairs change class.
WRITTEN_VOWEL_CHANGE = 0.5

# Uneven letter frequencies add this much per symbol to the relative variance of coincidences.
WRITTEN_DISPERSION = 0.04

# Reject randomness if any statistic is this many standard deviations from its expected value.
REJECTION_Z_SCORE = 4.0


def run_randomness_tests(token: Column) -> Column:
    """Test a string of at least three symbols, all from the largest alphabet in `ENCODINGS`.

    Returns a struct with `encoding`, `chi_squared`, `runs`, `serial_correlation`, `looks_random`
    (true if no test rejects randomness) and `evidence` (a z-score against natural text).
    """
    return let(
        _detect_encoding(token),
        lambda encoding: let(
            _compute_statistics(token, encoding), _evaluate_randomness(token, encoding)
        ),
    )


def normal_survival_function(z: Column) -> Column:
    """Approximate the standard normal P(Z > z) for z >= 0, within 0.3% (Borjesson and Sundberg)."""
    return (
        F.exp(-z * z / 2)
        / F.sqrt(2 * F.pi())
        / (0.661 * z + 0.339 * F.sqrt(z * z + 5.51))
    )


def _detect_encoding(token: Column) -> Column:
    def match_encoding(name: str, alphabet: str) -> Column:
        is_single_case = alphabet in (ascii_lowercase, ascii_uppercase)
        classes = ONE_CASE_RUN_CLASSES if is_single_case else RUN_CLASSES
        class_probs = [
            len(re.findall(pattern, alphabet)) / len(alphabet) for pattern in classes
        ]
        p_same_pair, p_same_triple = (
            sum(p**power for p in class_probs) for power in (2, 3)
        )
        variance = p_same_pair * (1 - p_same_pair) + 2 * (
            p_same_triple - p_same_pair**2
        )
        fields = dict(
            label=name,
            alphabet=alphabet,
            run="|".join(f"{pattern}+" for pattern in classes),
            change=1 - p_same_pair,
            written_change=(
                WRITTEN_VOWEL_CHANGE
                if is_single_case
                else WRITTEN_CHANGES * (1 - p_same_pair)
            ),
            variance=variance,
        )
        is_match = token.rlike(f"^[{re.escape(alphabet)}]*+$")
        return F.when(
            is_match,
            F.struct(*(F.lit(value).alias(key) for key, value in fields.items())),
        )

    return F.coalesce(
        *(match_encoding(name, alphabet) for name, alphabet in ENCODINGS.items())
    )


def _compute_statistics(token: Column, encoding: Column) -> Column:
    n = F.length(token).cast("double")
    k = F.length(encoding.alphabet)

    def serial_correlation(values: Column) -> Column:
        rotated = F.concat(F.slice(values, 2, F.size(values)), F.slice(values, 1, 1))
        lag_product_sum = _array_sum(F.zip_with(values, rotated, lambda a, b: a * b))
        sum_of_squares = _array_sum(F.transform(values, lambda value: value * value))
        squared_sum = F.pow(_array_sum(values), 2)
        return F.ifnull(
            F.try_divide(
                n * lag_product_sum - squared_sum, n * sum_of_squares - squared_sum
            ),
            F.lit(1.0),
        )

    squared_counts = F.transform(
        F.split(encoding.alphabet, ""),
        lambda symbol: F.pow(n - F.length(F.replace(token, symbol)), 2),
    )
    values = F.transform(
        F.split(token, ""), lambda symbol: F.instr(encoding.alphabet, symbol)
    )
    return F.struct(
        (k * _array_sum(squared_counts) / n - n).alias("chi_squared"),
        F.regexp_count(token, encoding.run).alias("runs"),
        let(values, serial_correlation).alias("serial_correlation"),
    )


def _evaluate_randomness(token: Column, encoding: Column):
    n = F.length(token).cast("double")
    k = F.length(encoding.alphabet)

    def evaluate(stats: Column) -> Column:
        observed = (stats.chi_squared, stats.runs, stats.serial_correlation)
        # Stouffer's method, weighting each test by the z-score expected for a random string.
        weights = _z_scores_vs_natural_text(
            n, k, encoding, k - 1, 1 + (n - 1) * encoding.change, -1 / (n - 1)
        )
        scores = _z_scores_vs_natural_text(n, k, encoding, *observed)
        weighted_sum = sum(weight * score for weight, score in zip(weights, scores))
        max_z_score = F.greatest(*_z_scores_vs_random(n, k, encoding, *observed))
        return F.struct(
            encoding.label.alias("encoding"),
            *(
                stats[name].alias(name)
                for name in ("chi_squared", "runs", "serial_correlation")
            ),
            (max_z_score < REJECTION_Z_SCORE).alias("looks_random"),
            (weighted_sum / F.sqrt(sum(F.pow(weight, 2) for weight in weights))).alias(
                "evidence"
            ),
        )

    return evaluate


def _z_scores_vs_random(
    n: Column,
    k: Column,
    encoding: Column,
    chi_squared: Column,
    runs: Column,
    correlation: Column,
) -> Sequence[Column]:
    """Return z-scores against a random string, using Wilson-Hilferty for chi-squared."""
    variance = 2 / (9 * (k - 1))
    return (
        (F.cbrt(chi_squared / (k - 1)) - 1 + variance) / F.sqrt(variance),
        F.abs(runs - 1 - (n - 1) * encoding.change)
        / F.sqrt((n - 1) * encoding.variance),
        F.abs(correlation + 1 / (n - 1)) * F.sqrt(n),
    )


def _z_scores_vs_natural_text(
    n: Column,
    k: Column,
    encoding: Column,
    chi_squared: Column,
    runs: Column,
    correlation: Column,
) -> Sequence[Column]:
    """Return z-scores against natural text, where higher values indicate randomness.

    Chi-squared is converted to the number of equal pairs, whose square root has a stable variance.
    """
    equal_pairs = F.greatest(n * (chi_squared + n - k) / (2 * k), F.lit(0.0))
    expected_pairs = n * (n - 1) / 2 * F.greatest(F.lit(WRITTEN_COINCIDENCE), 2 / k)
    p_change = encoding.written_change
    return (
        2
        * (F.sqrt(expected_pairs) - F.sqrt(equal_pairs))
        / F.sqrt(1 + WRITTEN_DISPERSION * n),
        (runs - 1 - (n - 1) * p_change) / F.sqrt((n - 1) * p_change * (1 - p_change)),
        (WRITTEN_CORRELATION - correlation - 1 / (n - 1)) * F.sqrt(n),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
