"""Revenue at the price effective at sale time, and the impact of price changes on sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.functions.dates import truncate_to_day, year_month
from bevmart.functions.measures import safe_divide, multiply_by_quantity, total
from bevmart.operators.aggregates import sum_by
from bevmart.operators.frames import cast_decimals_to_double, filter_not_null
from bevmart.operators.sizes import broadcast_if_small
from bevmart.plans.dimensions import load_catalogue
from bevmart.plans.pricing import price_validity_periods, load_priced_lines
from bevmart.plans.reports import ENERGY_DRINK, filter_lines_by_beverage
from bevmart.sources.tables import Source, read_table, read_tables

SEPTEMBER = 9


def monthly_revenue_price_in_force(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly units, revenue and average price per beverage, pricing each line once."""
    measures = ["quantity", "revenue"]
    units_by_price = sum_by(
        load_priced_lines(spark, source), ["product_id", "month", "price"], ["quantity"]
    )
    product_sales = units_by_price.join(load_catalogue(spark, source), "product_id")
    product_sales = product_sales.withColumn("revenue", multiply_by_quantity("price"))
    return cast_decimals_to_double(
        sum_by(product_sales, ["detail", "month"], measures).select(
            "detail",
            year_month("month").alias("year_month"),
            *measures,
            safe_divide("revenue", "quantity").alias("average_price"),
        )
    )


def september_peak_check(
    spark: SparkSession, source: Source, beverage: str = ENERGY_DRINK
) -> DataFrame:
    """Compute September's share and rank in a beverage's annual revenue, and the actual peak month.

    Marketing plans its promotions on the assumption that September is the peak. Months without
    sales are ranked with a revenue of 0, and ties for the peak resolve to the earliest month.
    """
    lines = read_table(spark, source, "billing_detail")
    lines = filter_lines_by_beverage(lines, load_catalogue(spark, source), beverage)
    monthly_revenue = sum_by(
        load_priced_lines(spark, source, lines=lines), ["month"], ["revenue"]
    )
    month_sum_exprs = [
        total(F.when(F.month("month") == month, F.col("revenue")))
        for month in range(1, 13)
    ]
    yearly_revenue = monthly_revenue.groupBy(F.year("month").alias("year")).agg(
        total("revenue").alias("year_revenue"),
        month_sum_exprs[SEPTEMBER - 1].alias("september_revenue"),
        F.array(*month_sum_exprs).alias("months"),
        F.count("*").cast("int").alias("months_with_sales"),
    )
    months_above_september = F.filter(
        "months", lambda revenue: revenue > F.col("september_revenue")
    )
    return cast_decimals_to_double(
        yearly_revenue.select(
            "year",
            "year_revenue",
            "september_revenue",
            safe_divide("september_revenue", "year_revenue").alias("september_share"),
            (F.size(months_above_september) + 1).alias("september_rank"),
            F.array_position("months", F.array_max("months"))
            .cast("int")
            .alias("peak_month"),
            "months_with_sales",
        )
    )


def price_change_impact(
    spark: SparkSession, source: Source, days: int = 28
) -> DataFrame:
    """Compare units sold in the `days` before and after each product price change."""
    price_changes = filter_not_null(
        price_validity_periods(spark, source), "previous_price"
    ).select(
        "product_id",
        F.col("valid_from").alias("changed_at"),
        F.col("previous_price").alias("old_price"),
        F.col("price").alias("new_price"),
    )
    bills, lines = read_tables(spark, source, "billing", "billing_detail")
    interval = F.make_dt_interval(F.lit(days))
    sold_at = F.col("date")
    change_windows = price_changes.withColumns(
        {
            "opens": F.col("changed_at") - interval,
            "closes": F.col("changed_at") + interval,
        }
    )

    def time_bucket(timestamp_col: str) -> Column:
        """Bucket a timestamp into `days`-day bins, so lines join only to nearby price changes."""
        return F.floor(F.unix_date(truncate_to_day(timestamp_col)) / days)

    change_windows = change_windows.withColumn(
        "slot", F.explode(F.sequence(time_bucket("opens"), time_bucket("closes")))
    )
    is_before = sold_at < F.col("changed_at")
    units_by_change = (
        bills.join(lines, "billing_id")
        .withColumn("slot", time_bucket("date"))
        .join(broadcast_if_small(change_windows), ["product_id", "slot"])
        .where((sold_at >= F.col("opens")) & (sold_at < F.col("closes")))
        .groupBy("product_id", "changed_at")
        .agg(
            F.sum(F.when(is_before, F.col("quantity"))).alias("quantity_before"),
            F.sum(F.when(~is_before, F.col("quantity"))).alias("quantity_after"),
        )
    )
    return (
        price_changes.join(units_by_change, ["product_id", "changed_at"], "left")
        .fillna(0, ["quantity_before", "quantity_after"])
        .withColumn("quantity_ratio", safe_divide("quantity_after", "quantity_before"))
    )
