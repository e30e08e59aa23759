"""Shared helpers for the whole-file readers.

A reader takes a DataFrame with one row per file and the file's data in `content`, and passes the
other columns through to every record. Malformed input is never silently dropped: it is returned
with an error in `problem` and the original input in `raw`, so the caller can quarantine it or fail.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the `path` and binary `content` of every file matching a path or glob pattern."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def get_metadata_columns(files: DataFrame) -> list[str]:
    """Return the names of all columns except `content`."""
    return [name for name in files.columns if name != "content"]


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records that parsed successfully."""
    return parsed_df.where(F.col("problem").isNull()).drop("problem", "raw")


def require_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return all records, failing the job on the first parse error. Requires a `path` column."""
    parse_error = F.raise_error(F.concat_ws(": ", "path", "problem")).cast("boolean")
    validated_df = parsed_df.where(
        F.when(F.col("problem").isNull(), True).otherwise(parse_error)
    )
    return validated_df.drop("path", "problem", "raw")
