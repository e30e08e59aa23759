"""Bucketing of bill headers and lines, so that jobs on the same snapshot share one shuffle.

With both tables bucketed identically on bill id, they can be joined and grouped by bill without a
shuffle. Buckets cannot be split, so hot keys must be kept out of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.operators.frames import filter_not_null
from bevmart.operators.skew import has_hot_key, has_null_skew
from bevmart.sources.tables import Source, read_table, override_tables

BUCKETED_TABLES = ("billing", "billing_detail")


def bucket_by_bill(
    spark: SparkSession, source: Source, namespace: str, buckets: int
) -> Source:
    """Write headers and lines to new bucketed tables in `namespace`; return a source using them.

    Choose `buckets` so that a bucket of lines is a few hundred megabytes. If many rows have a null
    id, they are written to `<table>_without_id`, which joins skip. A table with a hot key is
    written unbucketed, so that joins can still split the skewed partition.
    """
    for name in BUCKETED_TABLES:
        df = read_table(spark, source, name)
        table = f"{namespace}.{name}"
        if has_hot_key(df, "billing_id"):
            df.write.saveAsTable(table, format="parquet")
            continue
        if has_null_skew(df, "billing_id"):
            null_id_rows = df.where(F.isnull("billing_id")).drop("billing_id")
            null_id_rows.write.saveAsTable(f"{table}_without_id", format="parquet")
            df = filter_not_null(df, "billing_id")
        writer = df.repartition(buckets, "billing_id").write.bucketBy(
            buckets, "billing_id"
        )
        writer.sortBy("billing_id").saveAsTable(table, format="parquet")
    return get_bucketed_source(spark, source, namespace)


def get_bucketed_source(spark: SparkSession, source: Source, namespace: str) -> Source:
    """Return a source that reads the headers and lines previously written by `bucket_by_bill`."""
    bucketed_tables = {
        name: _read_all_rows(spark, f"{namespace}.{name}") for name in BUCKETED_TABLES
    }
    return override_tables(source, **bucketed_tables)


def _read_all_rows(spark: SparkSession, table: str) -> DataFrame:
    df = spark.table(table)
    null_id_table = f"{table}_without_id"
    if not spark.catalog.tableExists(null_id_table):
        return df
    return df.unionByName(spark.table(null_id_table), allowMissingColumns=True)
