"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from bevmart.storage.filesystem import HadoopFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`.

    Only a local session may go without one. It gets a temporary folder that lasts until it exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="bevmart-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return `output` if given, otherwise a new path under the checkpoint directory."""
    return (
        str(output).rstrip("/")
        if output
        else f"{get_checkpoint_dir(spark)}/output-{uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that it is computed only once when reused."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class Workspace:
    """Temporary Parquet storage for the intermediate results of iterative jobs.

    A checkpoint inherits its plan's size estimate, which grows without bound across iterative
    joins. A written table has an accurate size, which Spark uses to decide whether to broadcast it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._current: dict[str, str] = {}
        self._tables: list[str] = []

    def keep(
        self, name: str, df: DataFrame, compression: str | None = None
    ) -> DataFrame:
        """Write `df` to Parquet and read it back, deleting the previous copy with this name."""
        dir_name = f"{name}-{uuid4().hex}"
        df.write.parquet(f"{self._path}/{dir_name}", compression=compression)
        if name in self._current:
            HadoopFolder(self._spark, self._path).remove(self._current[name])
        self._current[name] = dir_name
        return self._spark.read.schema(df.schema).parquet(f"{self._path}/{dir_name}")

    def keep_in_buckets(self, df: DataFrame, *keys: str) -> DataFrame:
        """Save `df` as a bucketed table so that repeated joins on `keys` do not shuffle it again.

        Buckets cannot be split, so the keys must not be skewed. Spark reads bucketing metadata only
        from the catalog, so the table stays registered for the lifetime of the workspace.
        """
        table_name = f"scratch_{uuid4().hex}"
        self._tables.append(table_name)
        num_buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        writer = (
            df.repartition(num_buckets, *keys)
            .write.bucketBy(num_buckets, *keys)
            .sortBy(*keys)
        )
        writer.saveAsTable(
            table_name, format="parquet", path=f"{self._path}/{table_name}"
        )
        return self._spark.table(table_name)

    def unlist_tables(self) -> None:
        """Drop this workspace's tables from the catalog."""
        while self._tables:
            self._spark.sql(f"DROP TABLE IF EXISTS {self._tables.pop()}")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace that is deleted on exit; `materialize` any result that must outlive it."""
    checkpoint_dir = get_checkpoint_dir(spark)
    dir_name = f"workspace-{uuid4().hex}"
    scratch = Workspace(spark, f"{checkpoint_dir}/{dir_name}")
    try:
        yield scratch
    finally:
        scratch.unlist_tables()
        HadoopFolder(spark, checkpoint_dir).remove(dir_name)
