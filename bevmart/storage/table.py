"""Versioned Parquet tables with atomic writes.

An in-place overwrite deletes the old rows before the new ones are complete, and a job cannot
overwrite its own input. Each write therefore goes to a new subdirectory and is committed by
publishing a small manifest file that lists the subdirectories in the new table version.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection
from contextlib import AbstractContextManager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bevmart.functions.dates import month_start, year_month
from bevmart.session import temporary_settings
from bevmart.storage.filesystem import HadoopFolder

UNKNOWN_PARTITION = "unknown"

# Tiered compaction: once a partition has this many directories in one tier, they are merged into
# one in the next tier. After n appends it has O(log n) directories, and each row has been rewritten
# O(log n) times.
FOLDERS_PER_TIER = 8

# Under `unsorted_writes`, a task that reaches this many partitions sorts its remaining rows.
MAX_OPEN_FILES_PER_TASK = 32
_MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class Partitioning:
    """A partition column's name and expression. `value` must be non-null and low-cardinality."""

    name: str
    value: Column

    def values_in(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in `df`."""
        return {row[0] for row in df.select(self.value).distinct().collect()}


def partition_by_month(date_col: str) -> Partitioning:
    """Partition by month, with a separate partition for null dates."""
    return Partitioning(
        "year_month", F.coalesce(year_month(date_col), F.lit(UNKNOWN_PARTITION))
    )


def cluster_by_month(df: DataFrame, date_col: str) -> DataFrame:
    """Rebalance each month into as few tasks as its size allows, before joins widen the rows."""
    return (
        df.withColumn("_month", month_start(date_col))
        .hint("rebalance", "_month")
        .drop("_month")
    )


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers, respecting the session's limit if it is set.

    Spark cannot tell that rows are already clustered and would otherwise sort and spill full rows.
    """
    max_writers = int(spark.conf.get(_MAX_WRITERS_CONF_KEY)) or MAX_OPEN_FILES_PER_TASK
    return temporary_settings(spark, {_MAX_WRITERS_CONF_KEY: max_writers})


def partition_by_year(date_col: str) -> Partitioning:
    """Partition by year, with a separate partition for null dates."""
    return Partitioning(
        "year", F.coalesce(F.year(date_col).cast("string"), F.lit(UNKNOWN_PARTITION))
    )


def partition_by_id_range(
    key: str, range_bits: int = 24, num_partitions: int = 1024
) -> Partitioning:
    """Assign id ranges round-robin to `num_partitions`, so that nearby ids span few partitions."""
    partition_id = F.pmod(F.shiftright(key, range_bits), F.lit(num_partitions))
    return Partitioning(
        "id_range", F.coalesce(partition_id.cast("string"), F.lit(UNKNOWN_PARTITION))
    )


class Transaction:
    """An atomic group of writes to multiple tables under the same parent directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.id = uuid4().hex
        self._commits = _commits(spark, folder)

    def commit(self) -> None:
        """Make all writes in the transaction visible to readers."""
        self._commits.publish_text(self.id, "")


class Table:
    """A versioned Parquet table that supports a single writer and concurrent readers.

    A write may include a `tag` as an idempotency key. The write is skipped if the latest commit has
    the same tag, so a job can safely retry its last step after an interruption.

    `schema` defines the empty result read before the first write; without it, that read raises.
    `rows_per_file` caps the number of rows per file; 0 means no limit. `clustered` skips the
    shuffle before a partitioned write, for callers whose tasks each hold only a few partitions.
    `bulky` selects Parquet options tuned for large tables with repetitive strings.

    With `combine`, appended rows are partial results, such as sums or candidates for the latest
    record. The function must reduce any subset of them and is applied on read and on compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        schema: StructType | str | None = None,
        rows_per_file: int = 0,
        clustered: bool = False,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        transaction: Transaction | None = None,
        bulky: bool = False,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partitioning = partitioning
        self._schema = schema
        self._rows_per_file = rows_per_file
        self._clustered = clustered
        self._bulky = bulky
        self._combine = combine
        self._transaction = transaction and transaction.id
        self._versions = HadoopFolder(spark, f"{self.path}/_versions")
        self._written_here: set[str] = set()

    def version(self) -> int:
        """Return the version number, which increases with each commit and is 0 before the first."""
        return self._latest()["number"]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def tag(self) -> str | None:
        """Return the tag of the latest commit."""
        return self._latest()["tag"]

    def has(self, tag: str) -> bool:
        """Return whether the latest commit has this tag."""
        return self.tag() == tag

    def folders(self) -> list[str]:
        """Return the data directories of the current version, relative to the table path."""
        return self._latest()["folders"]

    def leftovers(self) -> list[str]:
        """Return unreferenced directories, which are safe to delete once no job uses the table."""
        active_dirs, orphaned_dirs = set(self.folders()), []
        for name in set(HadoopFolder(self.spark, self.path).names()) - active_dirs:
            if any(folder.startswith(f"{name}/") for folder in active_dirs):
                partitions = HadoopFolder(self.spark, f"{self.path}/{name}").names()
                orphaned_dirs += {
                    f"{name}/{partition}" for partition in partitions
                } - active_dirs
            else:
                orphaned_dirs.append(name)
        return sorted(f"{self.path}/{folder}" for folder in orphaned_dirs)

    def changed_since(self, version: int) -> set[str]:
        """Return the partitions written or dropped since the given version."""
        return set(
            map(
                _parse_partition_value,
                set(self._version(version)["folders"]) ^ set(self.folders()),
            )
        )

    def changed_since_tag(self, tag: str | None) -> set[str] | None:
        """Return the partitions changed since the last commit with this tag.

        Return None, meaning all partitions, if `tag` is None or no commit has it.
        """
        if tag is None:
            return None
        manifest = self._latest()
        while manifest["number"] and manifest["tag"] != tag:
            manifest = self._version(manifest["previous"])
        return self.changed_since(manifest["number"]) if manifest["number"] else None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the given partitions."""
        manifest = self._latest()
        return self._read(manifest, _list_partition_folders(manifest, partitions))

    def write(self, df: DataFrame, tag: str | None = None) -> "Table":
        """Overwrite the table with `df`."""
        return self.rewrite(None, df, tag)

    def append(self, df: DataFrame, tag: str | None = None) -> "Table":
        """Append `df` to the table."""
        return self.rewrite((), df, tag)

    def rewrite(
        self, partitions: Collection[str] | None, df: DataFrame, tag: str | None = None
    ) -> "Table":
        """Atomically drop the given partitions (all if None) and append `df`, keeping other rows."""
        base_manifest = self._latest()
        if tag is None or tag != base_manifest["tag"]:
            self._merge_full_tiers(
                self._commit(
                    base_manifest,
                    _list_partition_folders(base_manifest, partitions),
                    df,
                    tag,
                )
            )
        return self

    def compact(self) -> "Table":
        """Compact all data directories into a single write, preserving the tag."""
        base_manifest = self._latest()
        self._commit(
            base_manifest, base_manifest["folders"], self.read(), base_manifest["tag"]
        )
        return self

    def _version(self, version: int) -> dict:
        if version == 0:
            return {"number": 0, "tag": None, "folders": []}
        return json.loads(self._versions.read_text(f"{version:012d}.json"))

    def _last_number(self) -> int:
        return int((self._versions.last_name() or "0").removesuffix(".json"))

    def _latest(self) -> dict:
        manifest = self._version(self._last_number())
        while (transaction_id := manifest.get("transaction")) not in (
            None,
            self._transaction,
        ):
            if _commits(self.spark, self.path.rpartition("/")[0]).has(transaction_id):
                break
            manifest = self._version(manifest["previous"])
        return manifest

    def _read(self, manifest: dict, folders: Collection[str]) -> DataFrame:
        schema = (
            StructType.fromJson(manifest["schema"])
            if manifest["number"]
            else self._schema
        )
        if schema is None:
            raise FileNotFoundError(f"No finished table at {self.path}")
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )
        return self._combine(df) if self._combine else df

    def _commit(
        self,
        base_manifest: dict,
        dropped_dirs: list[str],
        df: DataFrame,
        tag: str | None,
        tier: int = 0,
    ) -> dict:
        version = self._last_number() + 1
        added_dirs = self._write_files(
            df, f"write-{version:06d}-{uuid4().hex[:8]}-tier{tier}"
        )
        manifest = {
            "number": version,
            "previous": base_manifest["number"],
            "transaction": self._transaction,
            "tag": tag,
            "schema": df.schema.jsonValue(),
            "folders": sorted(set(base_manifest["folders"]) - set(dropped_dirs))
            + added_dirs,
        }
        self._versions.publish_text(f"{version:012d}.json", json.dumps(manifest))

        # Delete this instance's obsolete writes so that long runs do not accumulate them. Retain
        # the previous version, which readers may still be using.
        for folder in self._written_here - set(base_manifest["folders"]):
            HadoopFolder(self.spark, self.path).remove(folder)
        self._written_here = self._written_here & set(base_manifest["folders"]) | set(
            added_dirs
        )
        return manifest

    def _merge_full_tiers(self, manifest: dict) -> None:
        tiers = defaultdict(list)
        for folder in manifest["folders"]:
            tiers[_parse_tier(folder), _parse_partition_value(folder)].append(folder)
        candidate_dirs = [
            name
            for tier in tiers.values()
            if len(tier) >= FOLDERS_PER_TIER
            for name in tier
        ]
        if candidate_dirs:
            lowest_tier = min(map(_parse_tier, candidate_dirs))
            dirs_to_merge = [
                folder
                for folder in candidate_dirs
                if _parse_tier(folder) == lowest_tier
            ]
            df = self._read(manifest, dirs_to_merge)
            self._merge_full_tiers(
                self._commit(
                    manifest, dirs_to_merge, df, manifest["tag"], lowest_tier + 1
                )
            )

    def _write_files(self, df: DataFrame, folder: str) -> list[str]:
        path = f"{self.path}/{folder}"
        options = {"maxRecordsPerFile": self._rows_per_file}
        if self._bulky:
            options |= _get_bulk_write_options(df)
        if self.partitioning is None:
            df.write.options(**options).parquet(path)
            return [folder]
        partition_col = self.partitioning.name
        df = df.withColumn(partition_col, self.partitioning.value)
        if not self._clustered:
            # Unlike a repartition, a rebalance splits a skewed partition across multiple tasks.
            df = df.hint("rebalance", partition_col)
        df.write.options(**options).partitionBy(partition_col).parquet(path)
        return [
            f"{folder}/{partition}"
            for partition in HadoopFolder(self.spark, path).names()
        ]


def _get_bulk_write_options(df: DataFrame) -> dict[str, object]:
    """Return Parquet options for large writes.

    Min/max statistics are disabled for string columns: they cost two comparisons per value and
    enable no data skipping on unsorted data.
    """
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return {
        "compression": "zstd",
        # Each open file buffers one row group in memory.
        "parquet.block.size": 32 * 2**20,
        "parquet.size.statistics.enabled": False,
        **{f"parquet.column.statistics.enabled#{name}": False for name in string_cols},
    }


def _commits(spark: SparkSession, folder: str) -> HadoopFolder:
    return HadoopFolder(spark, f"{folder}/_commits")


def _list_partition_folders(
    manifest: dict, partitions: Collection[str] | None
) -> list[str]:
    folders = manifest["folders"]
    return [
        folder
        for folder in folders
        if partitions is None or _parse_partition_value(folder) in partitions
    ]


def _parse_partition_value(folder: str) -> str:
    return folder.partition("=")[2]


def _parse_tier(folder: str) -> int:
    return int(folder.partition("/")[0].partition("-tier")[2] or 0)
