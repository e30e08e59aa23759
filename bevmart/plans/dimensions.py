"""Dimension tables of the mart. Rows are cleaned, but never dropped or deduplicated."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    completed_years,
    month_start,
    parse_year_first,
    week_start,
)
from bevmart.functions.measures import package_kind, package_liters
from bevmart.functions.text import parse_id, strip_trailing
from bevmart.operators.frames import union_with_tag
from bevmart.sources.tables import Source, read_raw_table, read_table
from bevmart.storage.scratch import resolve_output_dir
from bevmart.storage.table import Table

# Maps each customer type to its source table.
CUSTOMER_FEEDS = {"Wholesale": "customer_wholesale", "Retail": "customer_retail"}


def union_customer_feeds(spark: SparkSession, source: Source) -> DataFrame:
    """Union the declared columns of both customer feeds, tagging rows with `customer_type`."""
    feeds = {
        customer_type: read_table(spark, source, table)
        for customer_type, table in CUSTOMER_FEEDS.items()
    }
    return union_with_tag(feeds, "customer_type")


def clean_products(products: DataFrame) -> DataFrame:
    """Parse the numeric id, beverage type, package type (can or bottle) and liters of products."""
    return products.withColumns(
        {
            "product_id": parse_id(F.col("product_id").cast("string")),
            "detail": strip_trailing("detail"),
            "package": package_kind("package"),
            "liters": package_liters("package"),
        }
    )


def clean_employees(employees: DataFrame, age_on: date = CALENDAR_END) -> DataFrame:
    """Parse `birth_date` and add `age` as of `age_on`; both are null if the date is invalid."""
    return with_age_on(
        employees.withColumn("birth_date", parse_year_first("birth_date")), age_on
    )


def with_age_on(df: DataFrame, as_of_date: date) -> DataFrame:
    """Add `age` as of the given date. `birth_date` must already be parsed."""
    return df.withColumn("age", completed_years("birth_date", F.lit(as_of_date)))


def load_catalogue(spark: SparkSession, source: Source) -> DataFrame:
    """Load the cleaned product catalogue that sales are joined to."""
    return clean_products(read_table(spark, source, "products"))


def dim_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the id, name and customer type of every row in the wholesale and retail feeds."""
    return union_customer_feeds(spark, source).select(
        "customer_id", "full_name", "customer_type"
    )


def dim_customer_full(spark: SparkSession, source: Source) -> DataFrame:
    """Return all rows and columns of both customer feeds, including undeclared columns."""
    numeric_id = F.col("customer_id").cast("bigint")
    feeds = {
        customer_type: read_raw_table(spark, source, table).withColumn(
            "customer_id", numeric_id
        )
        for customer_type, table in CUSTOMER_FEEDS.items()
    }
    return union_with_tag(feeds, "customer_type")


def dim_product(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the cleaned catalogue: numeric id, beverage type, package type and liters per unit.

    Rows with an invalid id are kept with a null id, and are also written unmodified to the
    `unreadable_product_ids` table.
    """
    products = read_table(spark, source, "products")
    invalid_id_rows = products.where(parse_id("product_id").isNull())
    Table(spark, f"{resolve_output_dir(spark, output)}/unreadable_product_ids").write(
        invalid_id_rows
    )
    return clean_products(products)


def dim_employee(
    spark: SparkSession, source: Source, age_on: date = CALENDAR_END
) -> DataFrame:
    """Return employees with a parsed `birth_date` and `age` as of `age_on`, or nulls if invalid."""
    return clean_employees(read_table(spark, source, "employees"), age_on)


def dim_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return the regions table unmodified. `region` is not unique, so never use it as a join key."""
    return read_table(spark, source, "regions")


def dim_date(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Return one row per day, `start` to `end` inclusive. `week_num` is the weekday (Monday = 0)."""
    days = spark.range((end - start).days + 1, numPartitions=1)
    return days.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")
    ).select(
        "date",
        week_start("date").alias("week"),
        month_start("date").alias("month"),
        F.year("date").alias("year"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.weekday("date").alias("week_num"),
        F.month("date").alias("month_num"),
        F.date_format("date", "dd-MMM").alias("day_month"),
    )
