"""Joins structured so that adaptive query execution (AQE) can handle skew on either side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bevmart.operators.frames import (
    filter_not_null,
    move_to_front,
    quoted,
    union_by_name,
)
from bevmart.operators.sizes import broadcast_if_small
from bevmart.operators.skew import has_hot_key, has_null_skew

# As-of joins split histories into chunks of about CHAPTER rows once a key has LONG_HISTORY rows.
LONG_HISTORY, CHAPTER = 200, 32


def build_lookup(
    df: DataFrame, keys: str | Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per non-null key, for joining to a potentially skewed DataFrame.

    AQE splits a skewed partition only if both join sides come directly from a shuffle, and Spark
    does not shuffle a side that is already grouped by the join key. Returning the first key, which
    must be numeric, as an aggregate forces a separate shuffle of this smaller, aggregated side.
    """
    first_key, *other_keys = [keys] if isinstance(keys, str) else keys
    grouped = filter_not_null(df, first_key, *other_keys).groupBy(
        F.col(first_key).alias("_group"), *other_keys
    )
    return grouped.agg(F.min(first_key).alias(first_key), *aggregates).drop("_group")


def join_dimension(
    df: DataFrame, dimension: DataFrame, key: str, prefix: str = "other_"
) -> DataFrame:
    """Inner join a dimension and append its columns, adding `prefix` to conflicting names."""
    existing_cols = set(df.columns) - {key}
    dimension = dimension.toDF(
        *(
            prefix + name if name in existing_cols else name
            for name in dimension.columns
        )
    )
    dimension_cols = [name for name in dimension.columns if name != key]
    return df.join(dimension, key).select(*map(quoted, df.columns + dimension_cols))


def nest_dimension(
    df: DataFrame, dimension: DataFrame, key: str, array_col: str
) -> DataFrame:
    """Add an array column of each row's matching dimension rows, or null if there are none."""
    attributes = F.struct(
        *(quoted(column) for column in dimension.columns if column != key)
    )
    lookup = build_lookup(dimension, key, F.collect_list(attributes).alias(array_col))
    return df.join(lookup, key, "left").select(*map(quoted, df.columns), array_col)


def explode_dimension(
    df: DataFrame, array_col: str, prefix: str = "other_"
) -> DataFrame:
    """Explode a `nest_dimension` array to get the `join_dimension` result without a shuffle."""
    base_cols = [column for column in df.columns if column != array_col]
    dimension_cols = [
        F.col(array_col)[field].alias(prefix + field if field in base_cols else field)
        for field in df.schema[array_col].dataType.elementType.names
    ]
    return df.withColumn(array_col, F.explode(array_col)).select(
        *map(quoted, base_cols), *dimension_cols
    )


def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of `left` whose numeric key is null or absent from `right`."""
    return left.join(build_lookup(right, key), key, "left_anti").select(*left.columns)


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of `left` whose numeric key occurs in `right`, without duplicating them."""
    return left.join(build_lookup(right, key), key, "left_semi").select(*left.columns)


def skew_safe_left_join(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left outer join parents to children that may be heavily skewed on the join key.

    AQE never splits the right side of a left outer join, but can split both sides of an inner join.
    If there is a hot key, this unions an inner join with an anti join against the distinct keys.
    """
    if not has_hot_key(children, key):
        return move_to_front(parents.join(children, key, "left"), parents.columns)
    return union_by_name(
        [join_dimension(parents, children, key), anti_join(parents, children, key)]
    )


def join_child_aggregates(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    *aggregates: Column,
    how: str = "inner",
) -> DataFrame:
    """Join parents to aggregates of their children, which are pre-aggregated before the shuffle.

    The join reuses the aggregation's partitioning unless the parents are skewed on the join key.
    """
    if has_hot_key(parents, key) or (how != "inner" and has_null_skew(parents, key)):
        return parents.join(build_lookup(children, key, *aggregates), key, how)
    return parents.join(children.groupBy(key).agg(*aggregates), key, how)


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    key: str,
    at: str,
    since: str,
    how: str = "inner",
) -> DataFrame:
    """Join each event to the latest history row for its key where `since` <= `at`.

    `history` must be unique on `key` and `since`. It is converted to disjoint validity intervals,
    so events are neither sorted by time nor duplicated, and not shuffled if the history is small.
    Each event is compared with every interval for its key. Long histories are split into chunks:
    an event is first matched to a chunk, then compared only with that chunk's intervals.
    """
    if not has_hot_key(history, key, LONG_HISTORY):
        return _join_validity_intervals(events, history, [key], at, since, how)
    chunk_id = F.floor(
        F.row_number().over(Window.partitionBy(key).orderBy(since)) / CHAPTER
    )
    history = history.withColumn("_chapter", chunk_id)
    chunk_starts = history.groupBy(key, "_chapter").agg(F.min(since).alias("_opens"))
    chunked_events = _join_validity_intervals(
        events, chunk_starts, [key], at, "_opens", how
    ).drop("_opens")
    return _join_validity_intervals(
        chunked_events, history, [key, "_chapter"], at, since, how
    ).drop("_chapter")


def _join_validity_intervals(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    how: str,
) -> DataFrame:
    valid_to = F.lead(since).over(Window.partitionBy(*keys).orderBy(since))
    key_aliases = {key: f"_period_{key}" for key in keys}
    intervals = history.withColumn("_until", valid_to).withColumnsRenamed(key_aliases)
    conditions = [
        *(
            F.col(event_key) == F.col(interval_key)
            for event_key, interval_key in key_aliases.items()
        ),
        F.col(at) >= F.col(since),
        F.isnull("_until") | (F.col(at) < F.col("_until")),
    ]
    joined = events.join(broadcast_if_small(intervals), conditions, how)
    return joined.drop("_until", *key_aliases.values())
