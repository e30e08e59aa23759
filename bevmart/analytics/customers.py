"""Customer purchase volume, frequency and retention.

Bills are pre-aggregated to one row per customer and period before any join or window keyed on the
customer. This avoids skew from the walk-in account, which holds a large share of all bills.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bevmart.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    month_index,
    year_month,
)
from bevmart.functions.measures import safe_divide, total, has_multiple_values
from bevmart.operators.aggregates import sum_by, top_n_per_group
from bevmart.operators.frames import cast_decimals_to_double, filter_not_null
from bevmart.operators.running import range_partition, cumulative_sum
from bevmart.plans.dimensions import union_customer_feeds
from bevmart.plans.pricing import load_priced_lines
from bevmart.plans.sales import (
    read_dated_bills,
    convert_to_liters,
    aggregate_sales_by_bill,
)
from bevmart.sources.tables import Source


def weekly_sales_by_customer_type(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate weekly customer counts, units and liters by customer type.

    The types are `Retail`, `Wholesale`, `Both` and `Unknown`. Each sale is counted once, even if
    its customer has multiple feed rows.
    """
    customer_type = F.when(has_multiple_values("customer_type"), "Both").otherwise(
        F.min("customer_type")
    )
    customer_types = (
        union_customer_feeds(spark, source)
        .groupBy("customer_id")
        .agg(customer_type.alias("customer_type"))
    )
    sum_exprs = [
        total("quantity").alias("quantity"),
        total("cm3_sold").alias("cm3_sold"),
    ]
    return convert_to_liters(
        aggregate_sales_by_bill(spark, source, read_dated_bills(spark, source))
        .groupBy("week", "customer_id")
        .agg(*sum_exprs)
        .join(customer_types, "customer_id", "left")
        .fillna({"customer_type": "Unknown"})
        .groupBy("week", "customer_type")
        .agg(F.count("customer_id").alias("customers"), *sum_exprs)
    )


def top_customers_by_region(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the top `count` customers by liters per region and year, breaking ties by lower id."""
    group_keys = ["region", "year"]
    bill_sales = aggregate_sales_by_bill(spark, source, read_dated_bills(spark, source))
    customer_sales = sum_by(bill_sales, [*group_keys, "customer_id"], ["cm3_sold"])
    top_customers = top_n_per_group(
        customer_sales, group_keys, [F.desc("cm3_sold"), F.asc("customer_id")], count
    )
    return convert_to_liters(
        top_customers.select(*group_keys, "position", "customer_id", "cm3_sold")
    )


def customer_revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank customers with positive revenue, highest first, and add the cumulative revenue share."""
    customer_revenue = sum_by(
        load_priced_lines(spark, source), ["customer_id"], ["revenue"]
    )
    partitioned = range_partition(
        customer_revenue.where(F.col("revenue") > 0),
        [],
        [-F.col("revenue"), "customer_id"],
    )
    total_revenue = partitioned.rows().agg(F.sum("revenue")).scalar()
    running_totals = partitioned.with_running(
        position=cumulative_sum(F.lit(1)), so_far=cumulative_sum("revenue")
    )
    cumulative_share = safe_divide("so_far", total_revenue).alias("cumulative_share")
    return cast_decimals_to_double(
        running_totals.rows().select(
            "customer_id", "revenue", "position", cumulative_share
        )
    )


def customer_purchase_profile(
    spark: SparkSession, source: Source, as_of: date = CALENDAR_END
) -> DataFrame:
    """Compute each customer's recency, frequency, units and longest gap between purchases."""
    bills = read_dated_bills(spark, source).where(F.col("day") <= as_of)
    daily_sales = sum_by(
        aggregate_sales_by_bill(spark, source, bills),
        ["customer_id", "day"],
        ["quantity"],
    )
    previous_purchase_day = F.lag("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    return (
        daily_sales.withColumn("gap", F.datediff("day", previous_purchase_day))
        .groupBy("customer_id")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("buying_days"),
            F.datediff(F.lit(as_of), F.max("day")).alias("recency_days"),
            F.max("gap").alias("longest_gap_days"),
            total("quantity").alias("quantity"),
        )
    )


def customer_cohort_retention(
    spark: SparkSession,
    source: Source,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by their first billed month."""
    bills = filter_not_null(read_dated_bills(spark, source), "customer_id").where(
        F.col("day").between(start, end)
    )
    # The size of each customer's collect_set is bounded by the number of months in the date range.
    cohort_activity = (
        bills.groupBy("customer_id")
        .agg(F.collect_set("month").alias("months"))
        .select(
            F.array_min("months").alias("cohort"), F.explode("months").alias("month")
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("customers"))
        .withColumn(
            "cohort_size", F.max("customers").over(Window.partitionBy("cohort"))
        )
    )
    return cohort_activity.select(
        year_month("cohort").alias("cohort"),
        (month_index("month") - month_index("cohort")).alias("months_since"),
        "customers",
        "cohort_size",
        safe_divide("customers", "cohort_size").alias("retention"),
    )
