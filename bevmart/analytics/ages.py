"""Beverage sales analysis by customer age."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bevmart.functions.measures import clamp, safe_divide, total
from bevmart.operators.aggregates import sum_by
from bevmart.operators.frames import filter_not_null
from bevmart.plans.dimensions import union_customer_feeds
from bevmart.plans.reports import liters_by_beverage_age
from bevmart.plans.sales import (
    join_bills_with_customer_age,
    convert_to_liters,
    aggregate_sales_by_product,
    parse_birth_dates,
)
from bevmart.sources.tables import Source

# Ages above this are assumed to come from placeholder birth dates.
MAX_AGE = 99


def liters_at_known_ages(spark: SparkSession, source: Source) -> DataFrame:
    """Filter the age report to positive volumes at ages 1 to 99. Age 0 means unknown there."""
    report = liters_by_beverage_age(spark, source)
    return report.where(F.col("age").between(1, MAX_AGE) & (F.col("liters_sold") > 0))


def beverage_mix_by_age_band(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each beverage type's `share` of the liters sold in each ten-year age band.

    `affinity` is that share divided by the beverage's overall share; above 1, the band favours it.
    Missing and implausible ages are grouped into a separate `unknown` band.
    """
    bills = join_bills_with_customer_age(
        spark, source, parse_birth_dates(union_customer_feeds(spark, source))
    )
    age = F.col("age")
    bills = bills.withColumn("decade", F.when(age.between(0, MAX_AGE), age - age % 10))
    band_label = F.concat(F.col("decade"), F.lit("-"), F.col("decade") + 9)
    sales = aggregate_sales_by_product(spark, source, ["decade"], bills)
    sales = sales.withColumn("age_band", F.coalesce(band_label, F.lit("unknown")))

    # A null age band is the total over all customers, so one window also yields the overall shares.
    band_sales = (
        sum_by(sales, ["age_band", "detail"], ["cm3_sold"])
        .groupingSets([["age_band", "detail"], ["detail"]], "age_band", "detail")
        .agg(F.sum("cm3_sold").alias("cm3_sold"))
    )
    band_total = F.sum("cm3_sold").over(Window.partitionBy("age_band"))
    overall_share = F.max(F.when(F.isnull("age_band"), F.col("share"))).over(
        Window.partitionBy("detail")
    )
    band_sales = band_sales.withColumn("share", safe_divide("cm3_sold", band_total))
    return convert_to_liters(
        filter_not_null(
            band_sales.withColumn("affinity", safe_divide("share", overall_share)),
            "age_band",
        )
    )


def age_beverage_association(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row measuring the association between beverage type and age, from 0 to 1.

    `cramers_v` relates beverage type to ten-year age band, and `eta_squared` is the share of age
    variance explained by beverage type. Both are weighted by liters, and are null if the data has
    no variation to measure.
    """
    liters, age = F.col("liters_sold"), F.col("age")
    beverage_window = Window.partitionBy("detail")
    decade_window = Window.partitionBy("decade")
    contingency_table = (
        liters_at_known_ages(spark, source)
        .groupBy("detail", F.floor(age / 10).alias("decade"))
        .agg(
            F.sum(liters).alias("liters_sold"),
            F.sum(liters * age).alias("age_sum"),
            F.sum(liters * age * age).alias("age_squares"),
            F.min(age).alias("youngest"),
            F.max(age).alias("oldest"),
        )
        .withColumn("beverage_liters", F.sum(liters).over(beverage_window))
        .withColumn(
            "beverage_age",
            F.sum("age_sum").over(beverage_window) / F.col("beverage_liters"),
        )
        .withColumn("decade_liters", F.sum(liters).over(decade_window))
    )
    beverage_count = F.count_distinct("detail")
    band_count = F.count_distinct("decade")
    phi_squared = (
        F.sum(liters * liters / F.col("beverage_liters") / F.col("decade_liters")) - 1
    )
    mean_correction = F.sum("age_sum") ** 2 / F.sum(liters)
    ss_between = F.sum(F.col("age_sum") * F.col("beverage_age")) - mean_correction
    eta_squared = F.when(
        F.min("youngest") < F.max("oldest"),
        safe_divide(ss_between, F.sum("age_squares") - mean_correction),
    )
    return contingency_table.agg(
        total(liters).alias("liters_sold"),
        beverage_count.cast("int").alias("beverages"),
        band_count.cast("int").alias("age_bands"),
        F.sqrt(
            clamp(
                safe_divide(phi_squared, F.least(beverage_count, band_count) - 1), 0, 1
            )
        ).alias("cramers_v"),
        clamp(eta_squared, 0, 1).alias("eta_squared"),
    )
