"""Size-based query plan optimizations. None of them changes query results."""

from contextlib import AbstractContextManager, nullcontext
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bevmart.operators.frames import filter_not_null
from bevmart.session import temporary_settings
from bevmart.storage.scratch import materialize

# Maximum file size of a small lookup table, such as a catalogue or a price list.
CODE_TABLE_BYTES = 2 * 2**20

# Broadcast size of a narrow row (two or three numeric columns).
NARROW_ROW_BYTES = 24

# Up to this many narrow rows are broadcast regardless of the session's broadcast threshold.
ALWAYS_FEW_ROWS = 1_000

# Number of narrow rows a task can sort or aggregate in about 100 MB.
ROWS_PER_TASK = 1_000_000

# Compressed size of a narrow row in a file or a shuffle.
PACKED_ROW_BYTES = 8

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TASK_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (the file size, for a scan) without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_conf_bytes(df: DataFrame, conf_key: str) -> int:
    """Return a session size setting in bytes, or 0 if it is negative (disabled)."""
    spark = df.sparkSession
    size = spark.conf.get(conf_key)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return 0 if size.startswith("-") else parse_bytes(size)


def repartition_small_scan(df: DataFrame, megabytes_per_core: int = 2) -> DataFrame:
    """Repartition across all cores a scan that is too small to split but expensive to process."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) < cores * megabytes_per_core * 2**20
    return df.repartition(cores) if is_small else df


def repartition_by_keys(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition for a join or aggregation on non-skewed keys, sized for `row_count` rows.

    Spark coalesces the session's shuffle partitions but never increases their number, so by default
    task size grows with the input.
    """
    if row_count <= ROWS_PER_TASK:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * ceil(row_count / ROWS_PER_TASK / cores), *keys)


def limit_task_size(largest_input: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that caps task size by scaling the task count with the input.

    Spark sizes tasks by compressed bytes, but narrow rows take ten times as much space in a sort or
    hash table. Unlike `repartition_by_keys`, this preserves partial aggregation and skew join
    splitting.
    """
    spark = largest_input.sparkSession
    num_tasks = ceil(largest_input.count() / ROWS_PER_TASK)
    if num_tasks <= 1:
        return nullcontext()
    max_task_bytes = ROWS_PER_TASK * PACKED_ROW_BYTES
    settings = {
        key: min(get_conf_bytes(largest_input, key), max_task_bytes)
        for key in _TASK_SIZE_CONFS
    }
    num_partitions = spark.conf.get(_INITIAL_PARTITIONS_CONF, None) or spark.conf.get(
        _SHUFFLE_PARTITIONS_CONF
    )
    settings |= dict.fromkeys(
        (_SHUFFLE_PARTITIONS_CONF, _INITIAL_PARTITIONS_CONF),
        max(int(num_partitions), num_tasks),
    )
    return temporary_settings(spark, settings)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast a lookup table if its files are small, even when auto-broadcast is disabled.

    Otherwise the large side is shuffled on the lookup key, which always has a few hot values.
    """
    return (
        F.broadcast(table) if estimate_size_bytes(table) <= CODE_TABLE_BYTES else table
    )


def broadcast_if_few_rows(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Broadcast a derived table of narrow rows if it fits the session's broadcast threshold.

    Spark estimates an aggregate's size from its input, so it would detect a tiny result only after
    shuffling the other side. If `row_count` is not given, the table is materialized and counted.
    """
    if row_count is None:
        df = materialize(df)
        row_count = df.count()
    return F.broadcast(df) if can_broadcast(df, row_count) else df


def prefilter_by_join_key(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table, without a shuffle, to rows whose join key may occur in `other_df`.

    If keys increase over time, the range filter alone lets Parquet statistics skip most files.
    """
    min_key, max_key, key_count = other_df.agg(
        F.min(key), F.max(key), F.count(key)
    ).first()
    in_range = df.where(F.col(key).between(F.lit(min_key), F.lit(max_key)))
    if not can_broadcast(other_df, key_count):
        return in_range
    keys = F.broadcast(filter_not_null(other_df, key).select(key))
    return in_range.join(keys, key, "left_semi").select(*df.columns)


def can_broadcast(df: DataFrame, row_count: int) -> bool:
    """Return whether `row_count` narrow rows are few enough to broadcast in this session."""
    threshold = get_conf_bytes(df, "spark.sql.autoBroadcastJoinThreshold")
    return row_count <= max(threshold // NARROW_ROW_BYTES, ALWAYS_FEW_ROWS)
