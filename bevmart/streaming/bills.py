"""Streaming ingestion of bill headers and lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.operators.frames import filter_not_null, union_by_name, union_with_tag
from bevmart.operators.joins import join_dimension, skew_safe_left_join, anti_join
from bevmart.operators.sizes import prefilter_by_join_key
from bevmart.plans.corrections import stored_near
from bevmart.sources.schemas import SCHEMAS, get_column_names
from bevmart.sources.tables import Source
from bevmart.storage.table import (
    Partitioning,
    partition_by_id_range,
    partition_by_month,
)
from bevmart.streaming.runner import TriggerConfig, StreamJob


def stream_distinct_bills(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deduplicate a stream of bill headers, regardless of how late a duplicate arrives.

    Duplicates share the original's date and id, so the lookup is limited to the batch's month
    partitions and ids. Headers with a null id or date are written to the `quarantined` table.
    """
    job = StreamJob(spark, "stream_distinct_bills", output, pace)
    bills_table = job.table("bills", SCHEMAS["billing"], partition_by_month("date"))
    quarantine_table = job.table("quarantined", SCHEMAS["billing"])
    is_valid = F.isnotnull("billing_id") & F.isnotnull("date")

    def append_distinct_bills(batch_df: DataFrame, tag: str) -> None:
        valid_df = batch_df.where(is_valid)
        stored_df = bills_table.read(bills_table.partitioning.values_in(valid_df))
        candidates_df = prefilter_by_join_key(stored_df, valid_df, "billing_id")
        # Packing each row into a struct makes the comparison null-safe and needs only one shuffle.
        incoming_df, existing_df = (
            df.select(F.struct("*").alias("row")) for df in (valid_df, candidates_df)
        )
        bills_table.append(
            incoming_df.distinct()
            .join(existing_df, "row", "left_anti")
            .select("row.*"),
            tag,
        )
        quarantine_table.append(batch_df.where(~is_valid), tag)

    job.run(job.arrivals(source, "billing"), append_distinct_bills)
    return bills_table.read()


def stream_bill_line_join(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Left join a stream of bill headers to a stream of lines, regardless of arrival order or delay.

    Headers, lines and the result are partitioned by bill id range, and each batch reads only the
    ranges that contain its ids. Matched rows are append-only. Each range's unmatched bills are kept
    in a small separate partition that is overwritten in the same commit, so the table is a correct
    left join after every batch.
    """
    job = StreamJob(spark, "stream_bill_line_join", output, pace)
    id_partitioning = partition_by_id_range("billing_id")
    input_names = ("billing", "billing_detail")
    input_tables = {
        name: job.table(name, SCHEMAS[name], id_partitioning) for name in input_names
    }
    state_prefix = F.when(F.col("waiting"), "waiting-").otherwise("final-")
    joined_table = job.table(
        "bill_lines",
        f"{SCHEMAS['billing']}, product_id bigint, quantity bigint, waiting boolean",
        Partitioning("state", F.concat(state_prefix, id_partitioning.value)),
    )

    def join_batch(batch_df: DataFrame, tag: str) -> None:
        new_dfs = [
            batch_df.where(F.col("table") == name).select(*get_column_names(name))
            for name in input_tables
        ]
        new_bills_df, new_lines_df = new_dfs
        affected_ranges = id_partitioning.values_in(
            filter_not_null(new_lines_df, "billing_id")
        )
        pending_partitions = [f"waiting-{range_id}" for range_id in affected_ranges]
        stored_bills_df = prefilter_by_join_key(
            input_tables["billing"].read(affected_ranges), new_lines_df, "billing_id"
        )
        stored_lines_df = stored_near(input_tables["billing_detail"], new_bills_df)
        lines_df = union_by_name([stored_lines_df, new_lines_df]).withColumn(
            "waiting", F.lit(False)
        )
        is_pending = F.coalesce("waiting", F.isnotnull("billing_id"))
        result_dfs = [
            skew_safe_left_join(new_bills_df, lines_df, "billing_id").withColumn(
                "waiting", is_pending
            ),
            join_dimension(stored_bills_df, new_lines_df, "billing_id"),
            anti_join(
                joined_table.read(pending_partitions), new_lines_df, "billing_id"
            ),
        ]
        # Commit the result before the inputs so that a replayed batch cannot join its own rows.
        joined_table.rewrite(pending_partitions, union_by_name(result_dfs), tag)
        for table, new_df in zip(input_tables.values(), new_dfs):
            table.append(filter_not_null(new_df, "billing_id"), tag)

    job.run(
        union_with_tag(
            {name: job.arrivals(source, name) for name in input_tables}, "table"
        ),
        join_batch,
    )
    return joined_table.read().drop("waiting")
