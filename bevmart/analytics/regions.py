"""Sales aggregated over the calendar and geography dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bevmart.functions.dates import CALENDAR_END, CALENDAR_START
from bevmart.functions.measures import total
from bevmart.operators.aggregates import sum_by
from bevmart.operators.frames import filter_not_null
from bevmart.plans.dimensions import union_customer_feeds, dim_date, dim_region
from bevmart.plans.sales import (
    read_dated_bills,
    convert_to_liters,
    aggregate_sales_by_bill,
)
from bevmart.sources.tables import Source

LOCATION_COLUMNS = ("region", "state", "city")


def sales_calendar(
    spark: SparkSession,
    source: Source,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Join daily bill counts, units and liters to the date dimension, zero-filling missing days."""
    bills = read_dated_bills(spark, source).where(F.col("day").between(start, end))
    bill_sales = aggregate_sales_by_bill(spark, source, bills).withColumn(
        "bills", F.lit(1)
    )
    measures = ["bills", "quantity", "cm3_sold"]
    daily_sales = sum_by(bill_sales, ["day"], measures).withColumnRenamed("day", "date")
    return convert_to_liters(
        dim_date(spark, start, end)
        .join(daily_sales, "date", "left")
        .fillna(0, measures)
    )


def calendar_region_series(
    spark: SparkSession,
    source: Source,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Build a dense daily series of units per region, with rolling 28-day and YTD totals."""
    bills = read_dated_bills(spark, source).where(F.col("day").between(start, end))
    daily_sales = sum_by(
        aggregate_sales_by_bill(spark, source, bills), ["region", "day"], ["quantity"]
    )

    # Fill date gaps by exploding each sales day up to the next; the first also extends to `start`.
    region_window = Window.partitionBy("region").orderBy("day")
    fill_start = F.when(
        F.row_number().over(region_window) == 1, F.lit(start)
    ).otherwise(F.col("day"))
    fill_end = F.coalesce(F.date_sub(F.lead("day").over(region_window), 1), F.lit(end))
    quantity = F.when(F.col("date") == F.col("day"), F.col("quantity")).otherwise(0)
    series = (
        daily_sales.withColumn("days", F.sequence(fill_start, fill_end))
        .withColumn("date", F.explode("days"))
        .select("region", "date", quantity.alias("quantity"))
    )
    rolling_window = Window.partitionBy("region").orderBy("date").rowsBetween(-27, 0)
    ytd_window = Window.partitionBy("region", F.year("date")).orderBy("date")
    return series.withColumns(
        {
            "quantity_28_days": F.sum("quantity").over(rolling_window),
            "quantity_year_to_date": F.sum("quantity").over(ytd_window),
        }
    )


def sales_by_customer_geography(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up customer counts and units by the customer's city, state and region.

    Customers are deduplicated to one location id, and location ids to one (region, state, city), by
    taking the minimum, so every level sums to total sales. Unmatched sales count as `unknown`.
    """
    sales_by_customer = aggregate_sales_by_bill(spark, source).groupBy("customer_id")
    min_location_id = F.min("location_id").alias("id")
    customer_locations = (
        union_customer_feeds(spark, source).groupBy("customer_id").agg(min_location_id)
    )
    location_lookup = (
        filter_not_null(dim_region(spark, source), "id", *LOCATION_COLUMNS)
        .groupBy("id")
        .agg(F.min(F.struct(*LOCATION_COLUMNS)).alias("place"))
        .select("id", "place.*")
    )
    sum_exprs = [
        total("customers").alias("customers"),
        total("quantity").alias("quantity"),
    ]
    level = (
        F.when(F.isnull("state"), "region")
        .when(F.isnull("city"), "state")
        .otherwise("city")
    )
    return (
        sales_by_customer.agg(F.sum("quantity").alias("quantity"))
        .join(customer_locations, "customer_id", "left")
        .groupBy("id")
        .agg(
            F.count("customer_id").alias("customers"),
            F.sum("quantity").alias("quantity"),
        )
        .join(location_lookup, "id", "left")
        .fillna("unknown", list(LOCATION_COLUMNS))
        .groupingSets(
            [LOCATION_COLUMNS, LOCATION_COLUMNS[:2], LOCATION_COLUMNS[:1]],
            *LOCATION_COLUMNS
        )
        .agg(*sum_exprs)
        .select(level.alias("level"), "*")
    )
