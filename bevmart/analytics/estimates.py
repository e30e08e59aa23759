"""Approximate aggregations that use sketches and sampling to keep shuffles small at scale."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.functions.dates import year_month
from bevmart.functions.measures import total
from bevmart.operators.aggregates import sum_by
from bevmart.operators.frames import cast_decimals_to_double, filter_not_null
from bevmart.operators.joins import join_dimension
from bevmart.operators.running import numbered
from bevmart.plans.pricing import load_priced_lines
from bevmart.plans.sales import read_dated_bills, mitigate_bill_skew, read_purchases
from bevmart.sources.tables import Source, read_table, read_tables
from bevmart.storage.scratch import resolve_output_dir
from bevmart.storage.table import Table

# Distinct-count sketches keep 2 ** 14 entries, for a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def approx_active_customers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count bills and estimate distinct customers per region by month, by year and overall.

    Writes one HyperLogLog sketch per region and month to `customer_sketches`, then computes all
    periods from that table alone.
    """
    sketches = (
        filter_not_null(read_dated_bills(spark, source), "region", "customer_id")
        .groupBy("region", "month")
        .agg(
            F.count("*").alias("bills"),
            F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    table = Table(spark, f"{resolve_output_dir(spark, output)}/customer_sketches")
    return active_customers_from_sketches(table.write(sketches).read())


def active_customers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge stored monthly sketches into monthly, yearly and overall (`all`) estimates."""
    periods = F.array(year_month("month"), F.date_format("month", "yyyy"), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("region", "period")
        .agg(
            F.sum("bills").alias("bills"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
    )


def approx_bill_value_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of bill value per region and year.

    Each result is an actual bill value, with a relative rank error of at most about 1 / `accuracy`.
    """
    lines = mitigate_bill_skew(spark, source, load_priced_lines(spark, source))
    bill_totals = sum_by(lines, ["region", "year", "billing_id"], ["revenue"])
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx("revenue", list(probabilities.values()), accuracy)
    quantile_cols = (
        quantiles[index].alias(name) for index, name in enumerate(probabilities)
    )
    return (
        cast_decimals_to_double(bill_totals)
        .groupBy("region", "year")
        .agg(F.count("*").alias("bills"), *quantile_cols)
    )


def approx_heavy_customers_by_branch(
    spark: SparkSession, source: Source, share: float = 0.02
) -> DataFrame:
    """Find all customers with at least `share` of a branch's bills, and none below `share` / 2.

    Uses one frequent-items sketch per branch instead of exact per-customer counts. With m counters,
    the error is at most 3.5 / m of the branch's bills; m is chosen to keep it within `share` / 4.
    """
    max_items_tracked = math.ceil(14 / share)
    top_k = math.ceil(2 / share)
    frequent_customers = F.call_function(
        "approx_top_k", F.col("customer_id"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        filter_not_null(
            read_table(spark, source, "billing"), "branch_id", "customer_id"
        )
        .groupBy("branch_id")
        .agg(frequent_customers.alias("frequent"), F.count("*").alias("branch_bills"))
        .select(
            "branch_id",
            F.inline("frequent").alias("customer_id", "bills"),
            "branch_bills",
        )
        .where(F.col("bills") >= 0.75 * share * F.col("branch_bills"))
    )


def approx_beverage_buyer_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how many customers bought either or both of each pair of beverage types.

    Customers are aggregated into one theta sketch per beverage, so only sketches are self-joined.
    """
    sketches = (
        filter_not_null(read_purchases(spark, source), "detail")
        .groupBy("detail")
        .agg(F.theta_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("sketch"))
    )
    indexed_sketches = numbered(sketches, ["detail"]).select(
        "position", "detail", "sketch"
    )
    right_sketches = indexed_sketches.where(F.col("position") > 1)
    right_sketches = right_sketches.withColumn(
        "position", F.explode(F.sequence(F.lit(1), F.col("position") - 1))
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", HLL_LG_CONFIG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return (
        indexed_sketches.toDF("position", "detail_a", "sketch_a")
        .join(right_sketches.toDF("position", "detail_b", "sketch_b"), "position")
        .select(
            "detail_a",
            "detail_b",
            union_size.alias("either_buyers"),
            F.least(intersection_size, union_size).alias("shared_buyers"),
        )
    )


def sampled_region_quantity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    fraction: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Write a sample of complete bills to `sampled_bills` and extrapolate units per region.

    Bills are sampled by a hash of the billing id and seed, so the sample is deterministic and both
    headers and lines can be filtered before the join.
    """
    bills, lines = read_tables(spark, source, "billing", "billing_detail")
    is_sampled = _hash_to_uniform("billing_id", seed) < fraction
    sample = join_dimension(
        bills.where(is_sampled), lines.where(is_sampled), "billing_id"
    )
    table = Table(spark, f"{resolve_output_dir(spark, output)}/sampled_bills").write(
        sample
    )
    estimates = (
        table.read()
        .groupBy("region")
        .agg(
            F.count_distinct("billing_id").alias("sampled_bills"),
            (total("quantity") / fraction).alias("quantity_estimate"),
        )
    )
    return (
        filter_not_null(bills, "region")
        .select("region", "billing_id")
        .distinct()
        .join(lines.select("billing_id").distinct(), "billing_id")
        .groupBy("region")
        .agg(F.count("*").alias("bills"))
        .join(estimates, "region", "left")
        .fillna(0, ["sampled_bills", "quantity_estimate"])
    )


def _hash_to_uniform(key: str, seed: int) -> Column:
    """Hash the key column and seed to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)
