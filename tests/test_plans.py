"""Tests that physical plans have the properties needed to scale to large inputs."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from bevmart.definitions import get_sql_definition
from bevmart.jobs import JOBS
from bevmart.operators import sizes, skew
from bevmart.operators.joins import (
    skew_safe_left_join,
    build_lookup,
    join_child_aggregates,
)
from bevmart.plans.bucketing import bucket_by_bill
from bevmart.plans.sales import join_bill_lines
from bevmart.sources.tables import read_table, override_tables
from tests.support import assert_same_rows, to_multiset, get_final_plan, run_sql

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def no_broadcasts(configure, monkeypatch):
    """Disable broadcast joins by setting the size thresholds below any table's size."""
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(sizes, "ALWAYS_FEW_ROWS", 0)
    monkeypatch.setattr(sizes, "CODE_TABLE_BYTES", 0)


@pytest.fixture
def tiny_limits(configure):
    """Disable auto-broadcast and lower AQE thresholds so a few thousand rows count as skew."""
    configure(NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF)


def make_skewed_df(spark, payload_col):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(60_000, numPartitions=8)
    return df.select(key.alias("key"), F.hash("id").alias(payload_col))


def make_skewed_lines(spark, hot_id):
    df = make_skewed_df(spark, "quantity")
    key = F.col("key")
    billing_id = F.when(key > 0, key + 5_000_000_000).otherwise(hot_id)
    return df.select(
        billing_id.alias("billing_id"), key.alias("product_id"), "quantity"
    )


def test_region_report_prunes_columns_and_pushes_down_filter(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(JOBS["quantity_by_region"](spark, sample))
    assert "PushedFilters: [IsNotNull(region)]" in plan
    assert "ReadSchema: struct<billing_id:bigint,region:string>" in plan


@pytest.mark.parametrize(
    ("parents", "children", "split_joins"),
    [("hot", "even", 1), ("even", "hot", 1), ("hot elsewhere", "hot", 2)],
)
def test_left_join_handles_skew_on_either_side(
    spark, tiny_limits, parents, children, split_joins
):
    input_dfs = {
        "even": spark.range(70_000).select(F.abs("id").alias("key")),
        "hot": make_skewed_df(spark, "payload"),
        "hot elsewhere": make_skewed_df(spark, "other").withColumn(
            "key", F.col("key") + 1
        ),
    }
    joined_df = skew_safe_left_join(input_dfs[parents], input_dfs[children], "key")
    assert get_final_plan(joined_df).count("skew=true") == split_joins


def test_lookup_allows_skew_join_optimization_unlike_plain_aggregate(
    spark, tiny_limits
):
    df = make_skewed_df(spark, "payload")
    other_df = make_skewed_df(spark, "other")
    assert "skew=true" in get_final_plan(
        df.join(build_lookup(other_df, "key", F.count("*")), "key")
    )
    assert "skew=true" not in get_final_plan(
        df.join(other_df.groupBy("key").count(), "key")
    )


def test_skew_detection_distinguishes_hot_keys_from_null_skew(spark, tiny_limits):
    df = make_skewed_df(spark, "payload").withColumn(
        "often_null", F.nullif("key", F.lit(0))
    )
    assert [skew.has_hot_key(df, column) for column in df.columns] == [
        True,
        False,
        False,
    ]
    assert [skew.has_null_skew(df, column) for column in df.columns] == [
        False,
        False,
        True,
    ]


def test_null_join_keys_add_no_scan_and_are_sampled_once(
    spark, sample, tiny_limits, tmp_path
):
    make_skewed_lines(spark, None).write.parquet(f"{tmp_path}/lines")
    source = override_tables(sample, billing_detail=tmp_path / "lines")
    with patch.object(
        DataFrame, "sample", autospec=True, side_effect=DataFrame.sample
    ) as spy:
        plans = [get_final_plan(join_bill_lines(spark, source)) for _ in range(2)]
    assert [plan.count("FileScan") for plan in plans] == [2, 2]
    assert spy.call_count == 1


def test_skew_join_is_optimized_with_aggregation_on_join_key(spark, tiny_limits):
    skewed_df = make_skewed_df(spark, "payload")
    uniform_df = spark.range(70_000).select(F.abs("id").alias("key"))
    assert "skew=true" in get_final_plan(
        join_child_aggregates(skewed_df, uniform_df, "key", F.count("*"))
    )
    joined_df = skew.prepare_skewed_join_for_grouping(
        skewed_df.join(uniform_df, "key"), "key", skewed_df, uniform_df
    )
    assert "skew=true" in get_final_plan(joined_df.groupBy("key").sum("payload"))


@pytest.mark.parametrize(
    "name",
    ["customer_identity_clusters", "frequent_product_sets", "late_bills_by_branch"],
)
def test_result_survives_loss_of_shuffle_output_and_cached_blocks(spark, sample, name):
    result_df = JOBS[name](spark, sample)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(result_df, run_sql(sample, get_sql_definition(JOBS[name])))


@pytest.mark.parametrize(("hot_id", "shuffles"), [(None, 0), (5_000_000_001, 1)])
def test_bucketing_keeps_hot_key_out_of_buckets(
    spark, sample, tiny_limits, tmp_path, hot_id, shuffles
):
    source = override_tables(sample, billing_detail=make_skewed_lines(spark, hot_id))
    spark.sql(f"CREATE NAMESPACE hot_{hot_id} LOCATION '{tmp_path}'")
    bucketed_source = bucket_by_bill(spark, source, f"hot_{hot_id}", buckets=8)
    before_df, after_df = (
        read_table(spark, tables, "billing_detail")
        for tables in (source, bucketed_source)
    )
    assert to_multiset(after_df) == to_multiset(before_df)
    joined_df = read_table(spark, bucketed_source, "billing").join(
        after_df, "billing_id"
    )
    assert get_final_plan(joined_df).count("Exchange hashpartitioning") == shuffles


def test_top_customers_applies_window_group_limit_before_shuffle(spark, sample):
    plan = get_final_plan(JOBS["top_customers_by_region"](spark, sample))
    assert re.search("WindowGroupLimit .* Partial", plan)
