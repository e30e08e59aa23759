"""Grouped sums, row selection and profiling. Each task reduces its rows before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bevmart.functions import ColumnOrName
from bevmart.functions.measures import total
from bevmart.operators.frames import filter_not_null


def sum_by(frame: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum the measures per group. Rows with a null key are dropped; an all-null group sums to 0."""
    return (
        filter_not_null(frame, *keys)
        .groupBy(*keys)
        .agg(*(total(name).alias(name) for name in measures))
    )


def get_latest_records(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by non-null key, keeping the row with the greatest `order_by` values.

    Ties are broken by the greatest values in the remaining columns, with nulls lowest, so the
    result does not depend on input order.
    """
    other_cols = [name for name in frame.columns if name not in (*keys, *order_by)]
    latest = (
        filter_not_null(frame, *keys)
        .groupBy(*keys)
        .agg(F.max(F.struct(*order_by, *other_cols)).alias("row"))
    )
    return latest.select(*keys, "row.*").select(*frame.columns)


def top_n_per_group(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `position`.

    Spark applies the limit in each task before the shuffle, so large groups are never shuffled in
    full.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return frame.withColumn("position", position).where(F.col("position") <= n)


def first_n_rows(frame: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows in ascending key order, with a 1-based `position`."""
    other_cols = [name for name in frame.columns if name not in keys]
    sorted_rows = F.sort_array(F.collect_list(F.struct(*keys, *other_cols)))
    return (
        frame.orderBy(*keys)
        .limit(n)
        .select(F.posexplode(sorted_rows).alias("index", "row"))
        .select((F.col("index") + 1).alias("position"), "row.*")
    )


def profile_columns(
    frame: DataFrame, stages: Mapping[str, Sequence[ColumnOrName]]
) -> DataFrame:
    """Compute the type, row count and non-null count of each projection's columns in one pass."""
    projected = frame.select(
        *(F.struct(*stages[stage]).alias(stage) for stage in stages)
    )
    column_stats = [
        F.struct(
            F.lit(stage.name).alias("stage"),
            F.lit(column.name).alias("column_name"),
            F.lit(column.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(F.col(stage.name)[column.name]).alias("non_null"),
        )
        for stage in projected.schema
        for column in stage.dataType
    ]
    return projected.agg(F.array(*column_stats).alias("entries")).select(
        F.inline("entries")
    )
