"""Quality filtering based on tokenizer fertility.

Public vocabularies were trained on ordinary prose, so they encode it with few, varied tokens.
Low-quality text needs more tokens per character, falls back to raw bytes, or repeats the same
tokens. Typical values vary by language, so each language or script has its own acceptance bands.
"""

import os
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bevmart.llm.arrays import (
    offsets_to_group_ids,
    sum_per_group,
    count_unique,
    window_hashes,
)
from bevmart.llm.batches import WorkerCachedBroadcast, Strings, make_text_udf
from bevmart.llm.rows import (
    checkpoint_and_cleanup,
    pack_columns,
    unpack_columns,
    valid_utf8_text,
    with_struct_fields,
)
from bevmart.llm.text_statistics import (
    compute_base_statistics,
    detect_dominant_scripts,
    build_script_table,
)
from bevmart.llm.vocabularies import (
    build_shared_word_cache,
    resolve_vocabulary_file,
    load_word_encoder,
)
from bevmart.operators.sizes import broadcast_if_few_rows

# Maps each vocabulary's short name, used as its column prefix, to its file.
Vocabularies = Mapping[str, str | os.PathLike]
DEFAULT_VOCABULARIES = {
    "piece": "piece_bpe_32k.model",
    "multi": "byte_bpe_multi_50k.tiktoken",
}

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
FERTILITY_METRICS = ("chars_per_token", "fallback_share", "entropy")

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Number of spreads a band extends below and above its central interval. Low-quality text scores
# low on every metric except byte fallback, while prose that encodes efficiently is rarely bad.
SPREADS_BELOW, SPREADS_ABOVE = 2.0, 8.0

# Lower bounds on the spread (the central interval's width): relative to the median, and absolute.
LEAST_RELATIVE_SPREAD, LEAST_SPREAD = 0.03, 0.01

# Relative tolerance for sampling noise: SAMPLING_SLACK / sqrt(n) for a text of n tokens.
SAMPLING_SLACK = 1.2

# Maximum weight of one near-duplicate cluster when fitting bands, as a share of its language.
MAX_CLUSTER_SHARE = 0.01

# MinHash signature length and shingle size. Texts that share any MinHash are near-duplicates.
_MIN_HASHES, _WINDOW_TOKENS = 3, 12

# Integer weights keep sums independent of aggregation order.
_FULL_WEIGHT = 10_000

# Values are rounded to bound the histogram size. Quartiles are exact for the rounded values.
_DECIMALS = 3


def compute_quality_metrics(
    docs: DataFrame, vocabularies: Vocabularies = DEFAULT_VOCABULARIES
) -> DataFrame:
    """Add text statistics and fertility metrics in a single pass with no shuffle.

    Words are separated by ASCII whitespace. The added columns are `n_words`; `word_chars` (code
    points in words); `n_symbols` (occurrences of `#*$%&|<>`); `n_dup_lines` (non-blank lines that
    duplicate an earlier line); `n_repeat_words` (words in trigrams that occur more than once);
    `base_failed` (too few words or too many repeated words); `script`; and `min_hashes` (for
    near-duplicate detection). Each vocabulary adds `<name>_tokens`, `_chars_per_token`,
    `_fallback_share` (share of tokens that encode partial characters) and `_entropy` (in bits,
    bias-corrected for short texts). Null or empty texts get zeros and fail the base rules.
    """
    paths = {name: resolve_vocabulary_file(file) for name, file in vocabularies.items()}
    files = {name: (path.name, path.read_bytes()) for name, path in paths.items()}

    def load_resources() -> tuple:
        encoders = {name: load_word_encoder(*file) for name, file in files.items()}
        return build_script_table(), encoders, build_shared_word_cache(encoders)

    resources = WorkerCachedBroadcast(docs.sparkSession, load_resources)

    def compute_metrics(texts: Strings) -> dict[str, np.ndarray]:
        script_table, encoders, encode = resources.get()
        words = texts.words()
        word_indices, unique_words = words.numbered()
        metrics = compute_base_statistics(texts, words, word_indices, unique_words)
        is_repetitive = (
            100 * metrics["n_repeat_words"] > MAX_REPEATED_PERCENT * metrics["n_words"]
        )
        metrics["base_failed"] = (metrics["n_words"] < MIN_WORDS) | is_repetitive
        metrics["script"] = detect_dominant_scripts(
            words, word_indices, unique_words, script_table
        )
        encoded = encode(unique_words)
        for name, encoder in encoders.items():
            token_ids = encoded.field(name).take(word_indices)
            fertility = _compute_fertility(
                token_ids, words.bounds, metrics["word_chars"], encoder.is_fallback
            )
            metrics |= {f"{name}_{key}": values for key, values in fertility.items()}
            if "min_hashes" not in metrics:
                metrics["min_hashes"] = _compute_minhashes(token_ids, words.bounds)
        return metrics

    fields = [f"{name} long" for name in BASE_COUNT_COLUMNS]
    fields += ["base_failed boolean", "script string", "min_hashes array<long>"]
    for name in vocabularies:
        fields += [
            f"{name}_tokens long",
            *(f"{name}_{key} double" for key in FERTILITY_METRICS),
        ]
    return with_struct_fields(
        docs,
        make_text_udf(compute_metrics, ", ".join(fields), slice_bytes=2**21)(
            valid_utf8_text()
        ),
    )


def fit_quality_bands(
    metrics_df: DataFrame, vocabularies: Vocabularies = DEFAULT_VOCABULARIES
) -> DataFrame:
    """Return one row per `band_group` with the `low` and `high` bounds for each metric.

    The group is `lang`, or the script if `lang` is null or missing. Bands are fitted around the
    median of the group's texts that pass the base rules, so most of those must be ordinary prose.
    Exact duplicates count once and near-duplicate clusters are downweighted to `MAX_CLUSTER_SHARE`,
    so that no single template dominates the fit.
    """
    metric_names = _metric_names(vocabularies)
    passing_df = metrics_df.where(~F.col("base_failed"))
    deduped_df = checkpoint_and_cleanup(
        passing_df.select(
            _band_group(metrics_df), "min_hashes", *metric_names
        ).distinct()
    )
    histograms = checkpoint_and_cleanup(
        _downweight_near_duplicates(deduped_df)
        .unpivot(["band_group", "weight"], metric_names, "measure", "value")
        .groupBy("band_group", "measure", F.round("value", _DECIMALS).alias("value"))
        .agg(F.sum("weight").alias("weight"))
    )

    # Outliers still bias the median, so refit each band on the values inside the initial band.
    initial_fit = histograms.join(
        broadcast_if_few_rows(_compute_bands(histograms)), ["band_group", "measure"]
    )
    inliers = initial_fit.where(
        F.col("value").between(F.col("band.low"), F.col("band.high"))
    )

    def pivot_band(name: str) -> Column:
        return F.max(F.when(F.col("measure") == name, F.col("band"))).alias(name)

    return (
        _compute_bands(inliers)
        .groupBy("band_group")
        .agg(*map(pivot_band, metric_names))
    )


def apply_quality_rules(
    metrics_df: DataFrame,
    bands: DataFrame | None = None,
    vocabularies: Vocabularies = DEFAULT_VOCABULARIES,
) -> DataFrame:
    """Add `band_group`, `out_of_band` (failing metric names) and `kept` to rows with metrics.

    A text is kept if it passes the base rules and every metric is within its band. Bands are
    widened for short texts, and groups with no bands are subject only to the base rules. Unless
    `bands` from another corpus are given, the input is checkpointed and bands are fitted on it, so
    drop `text` first if it is not needed.
    """
    if bands is None:
        metrics_df = checkpoint_and_cleanup(metrics_df)
        bands = fit_quality_bands(metrics_df, vocabularies)
    metric_names = _metric_names(vocabularies)
    bands = checkpoint_and_cleanup(bands)
    bands = broadcast_if_few_rows(bands, bands.count() * 2 * len(metric_names))
    rows = pack_columns(metrics_df, band_group=_band_group(metrics_df)).join(
        bands, "band_group", "left"
    )

    def check_band(vocabulary: str, metric: str) -> Column:
        name = f"{vocabulary}_{metric}"
        num_tokens = F.greatest(F.col("doc")[f"{vocabulary}_tokens"], F.lit(1))
        value = F.col("doc")[name]
        band = F.col(name)
        tolerance = 1 + SAMPLING_SLACK / F.sqrt(num_tokens)
        return F.when(
            (value < band["low"] / tolerance) | (value > band["high"] * tolerance), name
        )

    violations = F.array_compact(
        F.array(*(check_band(v, m) for v in vocabularies for m in FERTILITY_METRICS))
    )
    passes_rules = ~F.col("doc.base_failed") & (F.size(violations) == 0)
    return unpack_columns(
        rows, band_group=F.col("band_group"), out_of_band=violations, kept=passes_rules
    )


def drop_low_quality(
    docs: DataFrame,
    bands: DataFrame | None = None,
    vocabularies: Vocabularies = DEFAULT_VOCABULARIES,
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, unchanged. The texts are never shuffled."""
    aliases = [
        name if name in ("text", "lang") else f"own_{i}"
        for i, name in enumerate(docs.columns)
    ]
    flagged_df = apply_quality_rules(
        compute_quality_metrics(docs.toDF(*aliases), vocabularies), bands, vocabularies
    )
    return flagged_df.where("kept").select(*aliases).toDF(*docs.columns)


def _metric_names(vocabularies: Vocabularies) -> Sequence[str]:
    return [f"{name}_{metric}" for name in vocabularies for metric in FERTILITY_METRICS]


def _band_group(metrics_df: DataFrame) -> Column:
    group = (
        F.coalesce("lang", "script")
        if "lang" in metrics_df.columns
        else F.col("script")
    )
    return group.alias("band_group")


def _compute_bands(histograms: DataFrame) -> DataFrame:
    """Compute the `band` for each group and metric.

    The central interval is the median plus or minus the distance to the nearer quartile. Outliers
    that make up less than half of a group can contaminate one quartile, but never both.
    """
    quartiles = F.percentile("value", [0.25, 0.5, 0.75], F.col("weight"))
    q1, median, q3 = (quartiles[i] for i in range(3))
    half_width = F.least(median - q1, q3 - median)
    spread = F.greatest(
        2 * half_width, median * LEAST_RELATIVE_SPREAD, F.lit(LEAST_SPREAD)
    )
    low = median - half_width - SPREADS_BELOW * spread
    high = median + half_width + SPREADS_ABOVE * spread
    band = F.struct(low.alias("low"), high.alias("high")).alias("band")
    return histograms.groupBy("band_group", "measure").agg(band)


def _downweight_near_duplicates(metrics_df: DataFrame) -> DataFrame:
    """Add a `weight` column, reduced for rows that have a frequent MinHash."""
    keys = ["band_group", "hash"]
    cluster_size = F.col("count")
    limit = F.col("limit")
    max_cluster_size = F.greatest(F.count("*") * MAX_CLUSTER_SHARE, F.lit(1)).alias(
        "limit"
    )
    limits = broadcast_if_few_rows(
        metrics_df.groupBy("band_group").agg(max_cluster_size)
    )
    hash_counts = (
        metrics_df.withColumn("hash", F.explode("min_hashes")).groupBy(keys).count()
    )
    large_clusters = (
        hash_counts.where(cluster_size > 1)
        .join(limits, "band_group")
        .where(cluster_size > limit)
    )
    reduced_weight = F.ceil(_FULL_WEIGHT * limit / cluster_size).alias("reduced")
    large_clusters = broadcast_if_few_rows(large_clusters.select(*keys, reduced_weight))

    rows = metrics_df.withColumn("weight", F.lit(_FULL_WEIGHT))
    for i in range(_MIN_HASHES):
        rows = rows.withColumn("hash", F.col("min_hashes")[i]).join(
            large_clusters, keys, "left"
        )
        rows = rows.withColumn("weight", F.least("weight", "reduced")).drop("reduced")
    return rows


def _compute_minhashes(
    token_ids: pa.ListArray, word_bounds: np.ndarray
) -> pa.ListArray:
    """Compute each text's MinHash signature over token shingles, or zeros if it is too short."""
    bounds = token_ids.offsets.to_numpy()[word_bounds]
    has_shingle = np.diff(bounds) >= _WINDOW_TOKENS
    # Every second range covers shingles that cross into the next text, and is discarded below.
    ranges = np.column_stack([bounds[:-1], bounds[1:] - _WINDOW_TOKENS + 1])[
        has_shingle
    ].ravel()
    hashes = np.append(
        window_hashes(token_ids.values.to_numpy(), _WINDOW_TOKENS), np.uint64(0)
    )
    signatures = np.zeros((len(has_shingle), _MIN_HASHES), np.uint64)
    for i in range(_MIN_HASHES):
        hashes = window_hashes(hashes, 1)
        signatures[has_shingle, i] = np.minimum.reduceat(hashes, ranges)[::2]
    offsets = np.arange(len(bounds)) * _MIN_HASHES
    return pa.ListArray.from_arrays(offsets, signatures.view(np.int64).ravel())


def _compute_fertility(
    token_ids: pa.ListArray,
    word_bounds: np.ndarray,
    char_counts: np.ndarray,
    is_fallback: np.ndarray,
) -> dict[str, np.ndarray]:
    bounds = token_ids.offsets.to_numpy()[word_bounds]
    token_counts = np.diff(bounds)
    divisor = np.maximum(token_counts, 1)

    vocab_size = len(is_fallback)
    key_dtype = np.uint32 if len(token_counts) * vocab_size < 2**32 else np.int64
    keys, counts = count_unique(
        offsets_to_group_ids(bounds, key_dtype) * vocab_size
        + token_ids.values.to_numpy()
    )
    key_offsets = np.searchsorted(keys, np.arange(len(bounds)) * vocab_size)
    entropy = (
        np.log2(divisor)
        - sum_per_group(counts * np.log2(counts), key_offsets) / divisor
    )
    # Miller-Madow bias correction for tokens that go unobserved in short texts.
    entropy += np.maximum(np.diff(key_offsets) - 1, 0) / (2 * np.log(2) * divisor)
    return {
        "tokens": token_counts,
        "chars_per_token": char_counts / divisor,
        "fallback_share": sum_per_group(
            counts * is_fallback[keys % vocab_size], key_offsets
        )
        / divisor,
        "entropy": entropy,
    }
