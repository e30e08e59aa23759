"""Partitioned reads from a relational database over parallel JDBC connections."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.operators.frames import quoted

# Split ranges that exceed this multiple of the mean partition size, up to a per-connection limit.
UNEVENNESS, SPLITS_PER_CONNECTION = 1.5, 4


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties, such as user and password.

    Both are supplied by the caller and are never persisted or logged. Spark opens one connection
    per task and closes it when the task ends, whether it succeeded or not.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def query(
        self,
        spark: SparkSession,
        sql: str,
        split_by: str | None = None,
        bounds: tuple[int, int] | None = None,
        split_table: str | None = None,
    ) -> DataFrame:
        """Return the result of a query, with the column names and types reported by the database.

        `split_by` is the integer result column to partition on, quoted in the database's dialect.
        `split_table` is a table with that column, ideally indexed, whose row counts are used to
        balance the partitions. If `bounds` are given, they are split into equal-width ranges
        instead; if neither is given, the query runs an extra time to find the bounds. These options
        only affect load balancing: rows outside the bounds or with a null value are still read.
        """
        properties = {"fetchsize": "10000", **self.properties}
        relation = f"({sql.strip().rstrip(';')}\n) extracted"
        if not split_by:
            boundaries = []
        elif split_table and not bounds:
            boundaries = self._cuts_by_count(spark, split_table, split_by)
        else:
            boundaries = self._cuts_by_width(
                *(bounds or self._extent(spark, relation, split_by)[1:])
            )
        predicates = (
            _build_partition_predicates(split_by, boundaries) if boundaries else None
        )
        df = spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )
        return _to_timestamp_ntz(df)

    def _cuts_by_width(self, lower_bound: int, upper_bound: int) -> list[int]:
        width = upper_bound - lower_bound + 1
        num_partitions = self.connections
        return sorted(
            {
                lower_bound + width * index // num_partitions
                for index in range(1, num_partitions)
            }
        )

    def _cuts_by_count(self, spark: SparkSession, table: str, column: str) -> list[int]:
        """Find partition boundaries by repeatedly bisecting the range with the most rows.

        Each half is narrowed to its actual min and max, so an outlier id costs only one split.
        """
        ranges = [self._extent(spark, table, column)]
        max_rows = UNEVENNESS * ranges[0].rows / self.connections
        for _ in range(SPLITS_PER_CONNECTION * self.connections):
            largest = max(
                (extent for extent in ranges if extent.lowest < extent.highest),
                default=None,
            )
            if largest is None or largest.rows <= max_rows:
                break
            ranges.remove(largest)
            midpoint = (largest.lowest + largest.highest) // 2
            for start, end in (
                (largest.lowest, midpoint),
                (midpoint + 1, largest.highest),
            ):
                relation = f"{table} WHERE {column} BETWEEN {start} AND {end}"
                ranges.append(self._extent(spark, relation, column))
        ranges.sort(key=lambda extent: extent.lowest)
        while len(ranges) > self.connections:
            merged_sizes = [left.rows + right.rows for left, right in pairwise(ranges)]
            index = merged_sizes.index(min(merged_sizes))
            ranges[index : index + 2] = [
                _Extent(
                    merged_sizes[index], ranges[index].lowest, ranges[index + 1].highest
                )
            ]
        return [extent.lowest for extent in ranges[1:]]

    def _extent(self, spark: SparkSession, relation: str, column: str) -> "_Extent":
        aggregates = f"COUNT({column}) AS filled, MIN({column}) AS lowest, MAX({column}) AS highest"
        stats = self.query(spark, f"SELECT {aggregates} FROM {relation}").first()
        return _Extent(*(int(value or 0) for value in stats))


class _Extent(NamedTuple):
    rows: int
    lowest: int
    highest: int


def _to_timestamp_ntz(df: DataFrame) -> DataFrame:
    """Convert timestamp columns to `timestamp_ntz`, restoring the stored wall-clock times.

    JDBC interprets them in the JVM's time zone, which must be the same on the driver and executors.
    Spark's `preferTimestampNTZ` option is not enough: for most databases it leaves the offset in.
    """
    jvm_time_zone = F.lit(df.sparkSession._jvm.java.time.ZoneId.systemDefault().getId())
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")

    def to_local_time(name: str) -> Column:
        utc_time = epoch + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(
            quoted(name)
        )
        return F.convert_timezone(F.lit("UTC"), jvm_time_zone, utc_time)

    timestamp_columns = [
        name for name, data_type in df.dtypes if data_type == "timestamp"
    ]
    return df.withColumns({name: to_local_time(name) for name in timestamp_columns})


def _build_partition_predicates(column: str, boundaries: Sequence[int]) -> list[str]:
    """Build one predicate per partition, such that every row matches exactly one."""
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *(
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(boundaries)
        ),
        f"{column} >= {boundaries[-1]}",
    ]
