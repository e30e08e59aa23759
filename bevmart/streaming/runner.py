"""Read input tables as streams and process them in micro-batches."""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.sources.schemas import SCHEMAS
from bevmart.sources.tables import (
    Source,
    SourceError,
    is_parquet,
    get_table_location,
    read_table,
)
from bevmart.storage.filesystem import HadoopFolder
from bevmart.storage.scratch import resolve_output_dir
from bevmart.storage.table import Partitioning, Table

_PARAMETERS_FILE = "parameters.json"


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch sizing and trigger settings for a streaming job.

    Without an `interval`, such as `"5 minutes"`, the job stops after processing all available data.
    """

    batches: int = 3
    max_files_per_batch: int = 2_000
    interval: str | None = None


class StreamJob:
    """A streaming job whose tables and checkpoint are stored under one directory.

    `parameters` are the settings that affect stored state. They must not change when a job resumes.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output: str | None,
        trigger_config: TriggerConfig,
        **parameters: object,
    ):
        self._spark = spark
        self._folder = f"{resolve_output_dir(spark, output)}/{name}"
        self._pace = trigger_config
        job_dir = HadoopFolder(spark, self._folder)
        requested_params = json.dumps(parameters, sort_keys=True)
        if _PARAMETERS_FILE not in job_dir.names():
            job_dir.publish_text(_PARAMETERS_FILE, requested_params)
        elif (stored_params := job_dir.read_text(_PARAMETERS_FILE)) != requested_params:
            raise ValueError(
                f"{self._folder} was started with {stored_params}, not with {requested_params}"
            )

    def table(
        self,
        name: str,
        schema: str,
        partitioning: Partitioning | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Table:
        """Return a table in the job directory, which reads as empty until its first write."""
        return Table(
            self._spark, f"{self._folder}/{name}", partitioning, schema, combine=combine
        )

    def arrivals(self, source: Source, table_name: str) -> DataFrame:
        """Read an input table as a stream with its declared schema.

        A streaming DataFrame is returned unchanged, and a Parquet directory is watched for new
        files. Any other source is treated as a static export: it is staged as Parquet files once
        and then streamed. A later run raises `SourceError` if the export's rows have changed.
        """
        location = get_table_location(source, table_name)
        df = read_table(self._spark, source, table_name)
        if df.isStreaming:
            return df
        if not (is_parquet(location) and HadoopFolder(self._spark, location).exists()):
            location = self._cut_into_files(df, table_name)
        files_per_batch = math.ceil(
            HadoopFolder(self._spark, location).count() / self._pace.batches
        )
        max_files = self._pace.max_files_per_batch
        # By default, Spark skips late files that are more than a week older than the newest file.
        reader = self._spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFileAge", "36500d"
        )
        return reader.option(
            "maxFilesPerTrigger", min(files_per_batch or max_files, max_files)
        ).parquet(location)

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, str], None]
    ) -> None:
        """Call `process_batch` with each micro-batch and the idempotency tag its writes must use."""
        interval = self._pace.interval
        query = (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
            )
            .option("checkpointLocation", f"{self._folder}/progress")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _cut_into_files(self, df: DataFrame, table_name: str) -> str:
        row_count, checksum = df.agg(
            F.count("*"), F.sum(_row_hash().cast("decimal(28,0)"))
        ).first()
        path = f"{self._folder}/arrived_{table_name}"
        fingerprint = f"{row_count} rows, digest {checksum}"
        staging_table = Table(
            self._spark, path, rows_per_file=math.ceil(row_count / self._pace.batches)
        )
        if not staging_table.exists():
            staging_table.write(df, fingerprint)
            HadoopFolder(
                self._spark, f"{path}/{staging_table.folders()[0]}"
            ).date_in_name_order()
        elif not staging_table.has(fingerprint):
            raise SourceError(
                f"{table_name} has changed since {self._folder} took it in. Use a new output folder, "
                "or deliver it as a Parquet folder to which files are added"
            )
        return f"{path}/{staging_table.folders()[0]}"


def _row_hash() -> Column:
    """Hash the row as a string, since hashing the columns directly ignores the position of nulls."""
    return F.xxhash64(F.struct("*").cast("string"))
