"""DataFrame helpers that avoid name collisions with the caller's columns."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bevmart.storage.scratch import materialize

SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def valid_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8("text")


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def document_key() -> dict[str, Column]:
    """Return a non-null composite key that identifies documents despite null or duplicate ids."""
    return {
        "key_id": F.coalesce(
            F.col("doc_id").cast("long"), F.xxhash64(F.lit(1), "text")
        ),
        "key_text": F.xxhash64("text"),
    }


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column, evaluating the struct only once."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def pack_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a `doc` struct and add the given working columns alongside it."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return df.select(F.struct("*").alias("doc"), *aliased_columns)


def unpack_columns(packed_df: DataFrame, **columns: Column) -> DataFrame:
    """Restore the columns nested by `pack_columns` and add the given columns."""
    temp_col = temp_column_name()
    new_fields = F.struct(*(column.alias(field) for field, column in columns.items()))
    df = packed_df.select("doc.*", new_fields.alias(temp_col))
    return df.withColumns({field: F.col(temp_col)[field] for field in columns}).drop(
        temp_col
    )


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage and delete its upstream shuffle files.

    Spark would otherwise keep those files until its next full garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame captures this setting at creation, so only this one is affected.
        df = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return materialize(df)


def let(value: Column, body) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark may otherwise recompute it in lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def remove_spans(content: Column, spans: Column) -> Column:
    """Remove byte ranges from `content`. `spans` must be sorted, disjoint and of `SPANS_TYPE`."""

    def extract_gaps(inputs: Column) -> Column:
        starts = F.array_prepend(inputs.spans["end"], F.lit(0).cast("long"))
        stops = F.array_append(
            inputs.spans["start"], F.length(inputs.content).cast("long")
        )
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substring(
                inputs.content, start + 1, stop - start
            ).cast("string"),
        )

    kept_chunks = let(
        F.struct(content.alias("content"), spans.alias("spans")), extract_gaps
    )
    return F.array_join(kept_chunks, "").cast("binary")
