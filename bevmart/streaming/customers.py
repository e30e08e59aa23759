"""Streaming jobs that upsert customer records and sessionize customer visits."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bevmart.operators.aggregates import get_latest_records
from bevmart.operators.frames import filter_not_null
from bevmart.operators.sizes import repartition_small_scan
from bevmart.plans.deliveries import (
    CUSTOMER_ATTRIBUTES,
    DELIVERY_ORDER,
    parse_customer_files,
    get_rejected_rows,
)
from bevmart.sources.files import filter_valid_records
from bevmart.sources.tables import Source
from bevmart.storage.scratch import materialize
from bevmart.streaming.runner import TriggerConfig, StreamJob

_SESSION_KEYS = ("customer_id", "branch_id")


def stream_customer_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the latest record for each feed and customer as XML files arrive.

    Records are ordered by export time, so a late-arriving file never overwrites newer data.
    Each batch appends its latest records; superseded ones are dropped on read and on compaction.
    Malformed files and records without an id are written to the `quarantined` table.
    """
    job = StreamJob(spark, "stream_customer_files", output, pace)
    attributes_ddl = ", ".join(f"{name} string" for name in CUSTOMER_ATTRIBUTES)

    def get_latest_customers(records_df: DataFrame) -> DataFrame:
        projected_df = records_df.select(
            "feed", "customer_id", *CUSTOMER_ATTRIBUTES, "file_id", "exported_at"
        )
        return get_latest_records(projected_df, ["feed", "customer_id"], DELIVERY_ORDER)

    customers_table = job.table(
        "customers",
        f"feed string, customer_id bigint, {attributes_ddl}, file_id bigint, exported_at timestamp_ntz",
        combine=get_latest_customers,
    )
    quarantine_table = job.table(
        "quarantined", "file_id bigint, problem string, raw string"
    )

    def upsert_files(files_df: DataFrame, tag: str) -> None:
        parsed_df = materialize(parse_customer_files(repartition_small_scan(files_df)))
        customers_table.append(
            get_latest_customers(filter_valid_records(parsed_df)), tag
        )
        quarantine_table.append(get_rejected_rows(parsed_df), tag)

    job.run(job.arrivals(source, "customer_files"), upsert_files)
    return customers_table.read()


def stream_customer_visits(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    gap_minutes: int = 30,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Sessionize bills into visits per customer and branch, splitting on gaps over `gap_minutes`.

    Each batch appends the visits computed from its own bills. A late bill can extend an earlier
    visit or bridge two visits; these are merged on read and on compaction.
    """
    merge_visits = partial(
        _merge_intervals, gap=F.make_dt_interval(mins=F.lit(gap_minutes))
    )
    job = StreamJob(
        spark, "stream_customer_visits", output, pace, gap_minutes=gap_minutes
    )
    visits_table = job.table(
        "visits",
        "customer_id bigint, branch_id bigint, visit_start timestamp_ntz, "
        "visit_end timestamp_ntz, bills bigint",
        combine=merge_visits,
    )

    def append_visits(batch_df: DataFrame, tag: str) -> None:
        bills_df = filter_not_null(batch_df, *_SESSION_KEYS, "date")
        # Bills in a tumbling window no longer than the gap always share a visit. Pre-aggregating
        # leaves at most one row per window to sort, even for a hot key like the counter account.
        intervals_df = bills_df.groupBy(
            *_SESSION_KEYS, F.window("date", f"{gap_minutes} minutes")
        ).agg(
            F.min("date").alias("visit_start"),
            F.max("date").alias("visit_end"),
            F.count("*").alias("bills"),
        )
        visits_table.append(merge_visits(intervals_df), tag)

    job.run(job.arrivals(source, "billing"), append_visits)
    return visits_table.read()


def _merge_intervals(spans: DataFrame, gap: Column) -> DataFrame:
    """Merge time intervals that overlap or are at most `gap` apart, per customer and branch."""
    window_spec = Window.partitionBy(*_SESSION_KEYS).orderBy("visit_start")
    max_previous_end = F.max("visit_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("starts_anew", F.col("visit_start") > max_previous_end + gap)
        .withColumn("visit", F.count_if("starts_anew").over(window_spec))
        .groupBy(*_SESSION_KEYS, "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("bills").alias("bills"),
        )
        .drop("visit")
    )
