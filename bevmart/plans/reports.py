"""The mart's seven standard reports, each sorted by its keys in ascending order.

Rows with a null key are excluded, credit notes are included, and all-null measures sum to 0.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.functions.dates import (
    BIRTH_DATE_FORMATS,
    CALENDAR_END,
    truncate_to_day,
    month_start,
    year_month,
)
from bevmart.functions.measures import multiply_by_quantity
from bevmart.operators.aggregates import first_n_rows, sum_by
from bevmart.operators.frames import cast_decimals_to_double
from bevmart.operators.joins import build_lookup, join_child_aggregates
from bevmart.operators.sizes import broadcast_if_small
from bevmart.plans.dimensions import load_catalogue, union_customer_feeds, dim_employee
from bevmart.plans.pricing import aggregate_prices
from bevmart.plans.sales import (
    join_bills_with_customer_age,
    convert_to_liters,
    aggregate_sales_by_bill,
    aggregate_sales_by_product,
    parse_birth_dates,
)
from bevmart.sources.tables import Source, read_table, read_tables

ENERGY_DRINK = "Energy drink"


def build_report(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum `measures` by `keys`, convert volumes to liters and decimals to doubles, and sort."""
    return cast_decimals_to_double(
        convert_to_liters(sum_by(df, keys, measures))
    ).orderBy(*keys)


def daily_customer_report(sales: DataFrame) -> DataFrame:
    """Aggregate sales at any grain to units and liters per day and customer."""
    sales_with_day = sales.withColumn("date", truncate_to_day("date"))
    return build_report(
        sales_with_day, ["date", "customer_id"], ["quantity", "cm3_sold"]
    )


def monthly_revenue_report(revenue_df: DataFrame) -> DataFrame:
    """Aggregate dated revenue at any grain to monthly totals."""
    monthly_totals = sum_by(
        revenue_df.withColumn("month", month_start("date")), ["month"], ["revenue"]
    )
    report = monthly_totals.select(year_month("month").alias("year_month"), "revenue")
    return cast_decimals_to_double(report).orderBy("year_month")


def employee_profile_report(revenue_df: DataFrame, employees: DataFrame) -> DataFrame:
    """Aggregate employee revenue at any grain to totals per gender and age."""
    employee_revenue = build_lookup(
        revenue_df, "employee_id", F.sum("revenue").alias("revenue")
    )
    return build_report(
        employees.join(employee_revenue, "employee_id"), ["gender", "age"], ["revenue"]
    )


def age_report(
    spark: SparkSession,
    source: Source,
    customers: DataFrame,
    birth_layouts: Sequence[str] = BIRTH_DATE_FORMATS,
) -> DataFrame:
    """Return liters per beverage type and age, counting a sale once per matching customer row."""
    bills = join_bills_with_customer_age(
        spark, source, parse_birth_dates(customers, birth_layouts)
    )
    sales = aggregate_sales_by_product(spark, source, ["age"], bills.fillna({"age": 0}))
    return build_report(sales, ["detail", "age"], ["cm3_sold"])


def add_revenue_across_prices(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Add `revenue` summed over all of a product's price rows, dropping lines that have none."""
    priced_lines = lines.join(
        broadcast_if_small(aggregate_prices(prices)), "product_id"
    )
    return priced_lines.withColumn("revenue", multiply_by_quantity("price_sum"))


def filter_lines_by_beverage(
    lines: DataFrame, products: DataFrame, beverage: str
) -> DataFrame:
    """Return the lines of one beverage type, once per matching catalogue row."""
    product_ids = products.where(F.col("detail") == beverage).select("product_id")
    return lines.join(broadcast_if_small(product_ids), "product_id")


def daily_customer_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return units and liters sold per day and customer."""
    return daily_customer_report(aggregate_sales_by_bill(spark, source))


def quantity_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return units sold per region, using the raw `region` value on the bill."""
    return build_report(
        aggregate_sales_by_bill(spark, source), ["region"], ["quantity"]
    )


def liters_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return liters sold per region, using the raw `region` value on the bill."""
    return build_report(
        aggregate_sales_by_bill(spark, source), ["region"], ["cm3_sold"]
    )


def quantity_by_beverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return units sold per beverage type."""
    return build_report(
        aggregate_sales_by_product(spark, source, []), ["detail"], ["quantity"]
    )


def liters_by_beverage_age(
    spark: SparkSession,
    source: Source,
    birth_layouts: Sequence[str] = BIRTH_DATE_FORMATS,
) -> DataFrame:
    """Return liters per beverage type and customer age. Unknown ages are reported as age 0."""
    return age_report(spark, source, union_customer_feeds(spark, source), birth_layouts)


def monthly_beverage_revenue(
    spark: SparkSession, source: Source, beverage: str = ENERGY_DRINK
) -> DataFrame:
    """Return classic monthly revenue for one beverage type, summing each line over all prices.

    This overstates revenue; `monthly_revenue_price_in_force` prices each line once.
    """
    lines = read_table(spark, source, "billing_detail")
    lines = filter_lines_by_beverage(lines, load_catalogue(spark, source), beverage)
    return monthly_revenue_report(_bill_revenue_across_prices(spark, source, lines))


def revenue_by_employee_profile(
    spark: SparkSession, source: Source, age_on: date = CALENDAR_END
) -> DataFrame:
    """Return classic revenue per employee gender and age, summing each line over all prices.

    Products missing from the catalogue are included; employees of unknown age are excluded. This
    overstates revenue; `employee_sales_correlation` prices each line once.
    """
    bill_revenue = _bill_revenue_across_prices(
        spark, source, read_table(spark, source, "billing_detail")
    )
    return employee_profile_report(bill_revenue, dim_employee(spark, source, age_on))


def report_first_rows(
    spark: SparkSession, source: Source, count: int = 20
) -> DataFrame:
    """Return the first `count` rows of `daily_customer_sales`, numbered, without a full sort."""
    return first_n_rows(
        daily_customer_sales(spark, source), ["date", "customer_id"], count
    )


def _bill_revenue_across_prices(
    spark: SparkSession, source: Source, lines: DataFrame
) -> DataFrame:
    bills, prices = read_tables(spark, source, "billing", "prices")
    revenue = F.sum("revenue").alias("revenue")
    return join_child_aggregates(
        bills, add_revenue_across_prices(lines, prices), "billing_id", revenue
    )
