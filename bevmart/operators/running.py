"""Running sums, minimums and maximums over groups that are too large for one task.

A window function sorts each group in a single task. This module instead range-partitions the rows
into evenly sized slices. Running aggregates are computed within each slice, then merged with the
same group's aggregates from the preceding or following slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bevmart.functions import ColumnOrName, as_column
from bevmart.storage.scratch import materialize

_SLICE_COLUMN = "_slice"
_GLOBAL_GROUP_COLUMN = "_only_group"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following the current row."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]
    inclusive: bool = False
    looks_ahead: bool = False


def cumulative_sum(value: ColumnOrName) -> RunningAggregate:
    """Sum a non-null value over the current row, its ties and all preceding rows."""
    return RunningAggregate(
        value,
        F.sum,
        lambda local, offset: local + F.coalesce(offset, F.lit(0)),
        inclusive=True,
    )


def sum_preceding(value: ColumnOrName) -> RunningAggregate:
    """Sum a value over the preceding rows; 0 for the first row. Ties are ordered arbitrarily."""
    return RunningAggregate(
        value, F.sum, lambda local, offset: F.zeroifnull(local) + F.zeroifnull(offset)
    )


def max_preceding(value: ColumnOrName) -> RunningAggregate:
    """Take the maximum over the preceding rows; null for the first row."""
    return RunningAggregate(value, F.max, F.greatest)


def min_following(value: ColumnOrName) -> RunningAggregate:
    """Take the minimum over the following rows; null for the last row."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


@dataclass(frozen=True)
class Ordered:
    """Rows split into slices in ascending order within each group. Created by `range_partition`."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column]

    def where(self, condition: Column) -> "Ordered":
        """Filter rows by the condition, preserving their order."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_running(self, **measures: RunningAggregate) -> "Ordered":
        """Add one running aggregate column per measure."""
        df = self.sliced.withColumns(
            {name: self._within_slice(measure) for name, measure in measures.items()}
        )
        # Safe to broadcast: only a slice's first and last groups can span slices, so there are at
        # most two rows per slice.
        offsets = F.broadcast(self._from_other_slices(measures))
        merged_cols = {
            name: measure.merge(F.col(name), F.col("_far")[name])
            for name, measure in measures.items()
        }
        df = df.join(offsets, [_SLICE_COLUMN, *self.keys], "left").withColumns(
            merged_cols
        )
        return replace(self, sliced=df.drop("_far"))

    def rows(self) -> DataFrame:
        """Return the underlying DataFrame without the internal helper columns."""
        return self.sliced.drop(_SLICE_COLUMN, _GLOBAL_GROUP_COLUMN)

    def _within_slice(self, measure: RunningAggregate) -> Column:
        order_cols = [
            column.desc() if measure.looks_ahead else column for column in self.order
        ]
        window = Window.partitionBy(_SLICE_COLUMN, *self.keys).orderBy(*order_cols)
        if not measure.inclusive:
            window = window.rowsBetween(Window.unboundedPreceding, -1)
        return measure.aggregate(measure.value).over(window)

    def _from_other_slices(self, measures: dict[str, RunningAggregate]) -> DataFrame:
        slice_totals = self.sliced.groupBy(_SLICE_COLUMN, *self.keys).agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
        group_window = Window.partitionBy(*self.keys)
        offset_cols = [
            measure.aggregate(name)
            .over(
                group_window.orderBy(
                    F.desc(_SLICE_COLUMN) if measure.looks_ahead else _SLICE_COLUMN
                ).rowsBetween(Window.unboundedPreceding, -1)
            )
            .alias(name)
            for name, measure in measures.items()
        ]
        return (
            slice_totals.withColumns(
                {
                    "_far": F.struct(*offset_cols),
                    "_slices": F.count("*").over(group_window),
                }
            )
            .where(F.col("_slices") > 1)
            .select(_SLICE_COLUMN, *self.keys, "_far")
        )


def range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> Ordered:
    """Range-partition by the non-null `keys`, which may be empty, and then by `order_by`.

    Partition boundaries are sampled, so the result is checkpointed to ensure that all downstream
    steps and retried tasks see the same slices.
    """
    if not keys:
        df = df.withColumn(_GLOBAL_GROUP_COLUMN, F.lit(0))
        keys = [_GLOBAL_GROUP_COLUMN]
    order_cols = [as_column(column) for column in order_by]
    partitioned = df.repartitionByRange(*keys, *order_cols).withColumn(
        _SLICE_COLUMN, F.spark_partition_id()
    )
    return Ordered(materialize(partitioned), keys, order_cols)


def numbered(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a 1-based row number, `position`, ascending by `order_by`, which must have no ties."""
    return (
        range_partition(df, [], order_by)
        .with_running(position=cumulative_sum(F.lit(1)))
        .rows()
    )
