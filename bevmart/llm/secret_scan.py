"""Secret detection with regex patterns and randomness tests, using native Spark functions.

Three patterns match known secret formats. In addition, every long token is tested for randomness.
A corpus contains so many long words that any fixed threshold would produce many false positives,
so thresholds are fitted with the Benjamini-Hochberg procedure (1995), separately for each encoding
and length bucket. They are strict where nearly all tokens are words and lenient where most are keys.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bevmart.llm.randomness import run_randomness_tests, normal_survival_function
from bevmart.llm.rows import let

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE_LENGTH = 8
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
HEX_STRING_PATTERN = r"[0-9a-f]{32,}"

# Matches maximal runs of token characters. Shorter runs are too short to test reliably.
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}"

# Ordinary words are common below this length. Separate strata stop them from masking longer keys.
_LONG_TOKEN_LENGTH = 20

BASE_SECRET_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*BASE_SECRET_KINDS, "random")

# Evidence scores are capped and rounded down to fixed steps to bound each stratum's histogram size.
_STEPS_PER_UNIT, _MOST_EVIDENCE = 20, 12.0


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Add a `secrets` column from `find_secret_spans`, with thresholds fitted on all of `docs`.

    The texts are scanned twice. Only their distinct candidate tokens are shuffled.
    """
    thresholds = fit_thresholds(docs, false_discovery_rate)
    return docs.withColumn("secrets", find_secret_spans(F.col("text"), thresholds))


def fit_thresholds(
    docs: DataFrame, false_discovery_rate: float = 0.01
) -> dict[str, float]:
    """Return the minimum significant evidence score for each stratum that has a discovery.

    Tokens are deduplicated, then stratified by encoding and power-of-two length bucket, with short
    tokens in separate strata. The result has at most a few hundred entries.
    """
    if not 0 < false_discovery_rate < 0.5:
        raise ValueError("The false discovery rate must be above 0 and below 0.5")
    token = F.explode(F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)).alias(
        "token"
    )
    scores_df = (
        docs.select(token)
        .distinct()
        .select(F.inline(F.array(_score_token(F.col("token")))))
    )
    histogram_df = scores_df.groupBy("stratum", "evidence").agg(
        F.count("*").alias("tokens")
    )
    stratum_window = Window.partitionBy("stratum")
    cumulative_count = F.sum("tokens").over(stratum_window.orderBy(F.desc("evidence")))
    critical_value = (
        false_discovery_rate * cumulative_count / F.sum("tokens").over(stratum_window)
    )
    significant_df = histogram_df.withColumn("allowed", critical_value)
    significant_df = significant_df.where(
        normal_survival_function(F.col("evidence")) <= F.col("allowed")
    )
    return dict(significant_df.groupBy("stratum").agg(F.min("evidence")).collect())


def find_secret_spans(text: Column, thresholds: Mapping[str, float]) -> Column:
    """Return each secret's `kind`, `start` and `end`, sorted by start, then `SECRET_KINDS` order.

    Offsets are zero-based, end-exclusive and measured in code points. Spans of the same kind never
    overlap, but spans of different kinds may. Null or empty text yields an empty array.
    """
    text = F.coalesce(text, F.lit(""))
    threshold_map = F.map_from_arrays(
        F.lit(list(thresholds)), F.lit(list(thresholds.values()))
    )
    threshold_map = threshold_map.cast("map<string,double>")

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.text, ASSIGNMENT_PATTERN, 2))
            >= MIN_VALUE_LENGTH
        )

    def is_significant(match: Column) -> Column:
        return let(
            _score_token(match.text),
            lambda score: score.evidence
            >= F.try_element_at(threshold_map, score.stratum),
        )

    def with_kind_rank(rank: int, matches: Column) -> Column:
        rank_col = F.lit(rank).alias("rank")
        return F.transform(
            matches,
            lambda span: F.struct(
                span.start.alias("start"), rank_col, span.end.alias("end")
            ),
        )

    def with_kind_name(span: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[span.rank]
        return F.struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    matches_by_kind = (
        F.filter(_find_matches(text, ASSIGNMENT_PATTERN), has_long_value),
        _find_matches(text, ACCESS_KEY_PATTERN),
        _find_matches(text, HEX_STRING_PATTERN),
        F.filter(_find_matches(text, CANDIDATE_PATTERN), is_significant),
    )
    spans = F.concat(
        *(with_kind_rank(rank, matches) for rank, matches in enumerate(matches_by_kind))
    )
    return F.transform(F.sort_array(spans), with_kind_name)


def _score_token(token: Column) -> Column:
    """Return a token's `stratum` and quantized `evidence`, which is 0 for non-random tokens."""

    def summarize(result: Column) -> Column:
        evidence = F.when(
            result.looks_random, F.least(result.evidence, F.lit(_MOST_EVIDENCE))
        )
        steps = F.greatest(F.floor(evidence * _STEPS_PER_UNIT), F.lit(0))
        short_label = F.when(F.length(token) < _LONG_TOKEN_LENGTH, "short")
        stratum = F.concat_ws(
            "/", result.encoding, F.length(F.bin(F.length(token))), short_label
        )
        return F.struct(
            stratum.alias("stratum"), (steps / _STEPS_PER_UNIT).alias("evidence")
        )

    return let(run_randomness_tests(token), summarize)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's `text`, `start` and `end`, deriving offsets from match and gap lengths."""

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        return F.struct(match.alias("text"), start.alias("start"), end.alias("end"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, let(strides, _prefix_sums), build_span)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums in O(n log n) by doubling the offset on each pass.

    Appending to an array one element at a time would be O(n^2).
    """

    def add_shifted(sums: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return F.transform(
            sums, lambda value, i: value + F.zeroifnull(F.get(sums, i - offset))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(values)))), values, add_shifted
    )
