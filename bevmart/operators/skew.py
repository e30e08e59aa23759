"""Hot key detection, so that only skewed inputs incur the cost of skew-handling plans."""

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.operators.sizes import get_conf_bytes, estimate_size_bytes

# Partition size above which adaptive query execution splits a skewed join partition.
SKEW_THRESHOLD_CONF = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"

# Deliberately high estimate of a shuffled row's size, so that any key that could reach the skew
# threshold is detected.
WIDE_ROW_BYTES = 400

# Inputs smaller than this many bytes times the hot key row threshold are not worth sampling.
BYTES_PER_ROW = 100

_SAMPLED_HOT_ROWS = 100

# Per-session results, keyed by input and size, so that a source is sampled only once across joins.
_hot_key_cache: WeakKeyDictionary[SparkSession, dict[tuple, set[bool]]] = (
    WeakKeyDictionary()
)


def has_hot_key(df: DataFrame, key: str, min_rows: int | None = None) -> bool:
    """Estimate from a small sample whether any value of `key` occurs in at least `min_rows` rows.

    `min_rows` defaults to the row count that could trigger skew join splitting. Nulls are ignored,
    since joins drop them before the shuffle. The result only selects between equivalent plans, so
    it need not be exact.
    """
    return False in _hot_key_null_flags(df, key, min_rows)


def has_null_skew(df: DataFrame, key: str) -> bool:
    """Return whether null is a hot key, which matters on the preserved side of an outer join."""
    return True in _hot_key_null_flags(df, key, None)


def _hot_key_null_flags(df: DataFrame, key: str, min_rows: int | None) -> set[bool]:
    min_rows = max(
        min_rows or get_conf_bytes(df, SKEW_THRESHOLD_CONF) // WIDE_ROW_BYTES,
        _SAMPLED_HOT_ROWS,
    )
    size_bytes = estimate_size_bytes(df)
    if size_bytes < min_rows * BYTES_PER_ROW:
        return set()
    keys = df.select(key)
    session_cache = _hot_key_cache.setdefault(df.sparkSession, {})
    cache_key = (keys.semanticHash(), key, size_bytes, min_rows)
    if cache_key not in session_cache:
        sample_counts = (
            keys.sample(_SAMPLED_HOT_ROWS / min_rows, seed=0).groupBy(key).count()
        )
        hot_keys = sample_counts.where(F.col("count") >= _SAMPLED_HOT_ROWS)
        session_cache[cache_key] = set(
            hot_keys.agg(F.collect_set(F.isnull(key))).first()[0]
        )
    return session_cache[cache_key]


def prepare_skewed_join_for_grouping(
    joined: DataFrame, key: str, *inputs: DataFrame
) -> DataFrame:
    """Prepare a join of `inputs` on an integer key for a subsequent aggregation on the same key.

    Spark would reuse the join's partitioning for the aggregation, and so would not split a skewed
    partition. If an input has a hot key, a no-op rewrite of the key hides the partitioning from the
    optimizer, so that partial aggregates are shuffled instead.
    """
    if any(has_hot_key(df, key) for df in inputs):
        return joined.withColumn(key, F.col(key).bitwiseOR(0))
    return joined
