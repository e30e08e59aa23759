"""Shared definition of a sale, at the grains that jobs need.

A sale is a bill header joined to one of its lines and to a catalogue row for that line's product.
Lines without a product, and bills without lines, map to the placeholder product and are included
only if it is in the catalogue. Duplicate rows fan out in joins, and null ids never match.

Joining lines to headers is the only large shuffle in most jobs, so each job uses the coarsest grain
it can.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.functions.dates import (
    BIRTH_DATE_FORMATS,
    completed_years,
    truncate_to_day,
    month_start,
    parse_date,
    week_start,
)
from bevmart.functions.measures import CM3_PER_LITER, liters_to_cm3
from bevmart.operators.frames import filter_not_null
from bevmart.operators.joins import (
    join_dimension,
    skew_safe_left_join,
    join_child_aggregates,
)
from bevmart.operators.sizes import broadcast_if_small, repartition_by_keys
from bevmart.operators.skew import (
    prepare_skewed_join_for_grouping,
    has_hot_key,
    has_null_skew,
)
from bevmart.plans.dimensions import load_catalogue
from bevmart.sources.tables import Source, read_table, read_tables

PLACEHOLDER_PRODUCT_ID = -1

# Lines are not collected into one array per bill if any bill has at least this many.
LARGE_BILL_THRESHOLD = 5_000


def read_dated_bills(spark: SparkSession, source: Source) -> DataFrame:
    """Read the headers with a non-null date, adding `day`, `week`, `month` and `year`."""
    return add_date_periods(
        filter_not_null(read_table(spark, source, "billing"), "date")
    )


def add_date_periods(df: DataFrame) -> DataFrame:
    """Add `day`, `week` (start date), `month` (start date) and `year`, derived from `date`."""
    return df.withColumns(
        {
            "day": truncate_to_day("date"),
            "week": week_start("date"),
            "month": month_start("date"),
            "year": F.year("date"),
        }
    )


def join_bill_lines(
    spark: SparkSession, source: Source, bills: DataFrame | None = None
) -> DataFrame:
    """Left join bill headers to their lines.

    Here and in the functions below, `bills` overrides the source's headers, for example with a
    filtered or enriched version or a streaming micro-batch.
    """
    bills = read_table(spark, source, "billing") if bills is None else bills
    return skew_safe_left_join(
        bills, read_table(spark, source, "billing_detail"), "billing_id"
    )


def join_nested_bill_lines(
    spark: SparkSession, source: Source, bills: DataFrame
) -> DataFrame:
    """Like `join_bill_lines`, but return each header once, with a `lines` array or null.

    If bill ids are skewed, each header is repeated per line instead, so that the join can be split.
    """
    lines = filter_not_null(read_table(spark, source, "billing_detail"), "billing_id")
    key = "billing_id"
    line_struct = F.struct("product_id", "quantity")
    headers = read_table(spark, source, "billing")
    is_skewed = has_hot_key(headers, key) or has_null_skew(headers, key)
    if is_skewed or has_hot_key(lines, key, LARGE_BILL_THRESHOLD):
        return join_bill_lines(spark, source, bills).select(
            *bills.columns, F.array(line_struct).alias("lines")
        )
    line_count = lines.count()
    nested_lines = (
        repartition_by_keys(lines, line_count, key)
        .groupBy(key)
        .agg(F.collect_list(line_struct).alias("lines"))
    )
    return repartition_by_keys(bills, line_count, key).join(nested_lines, key, "left")


def fill_missing_product_id(lines: DataFrame) -> DataFrame:
    """Replace a null `product_id` with the placeholder product id."""
    return lines.fillna({"product_id": PLACEHOLDER_PRODUCT_ID})


def join_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join lines to the product catalogue and add `cm3_sold`."""
    joined = join_dimension(lines, broadcast_if_small(products), "product_id")
    return joined.withColumn("cm3_sold", liters_to_cm3("liters") * F.col("quantity"))


def convert_to_liters(totals: DataFrame) -> DataFrame:
    """Replace the `cm3_sold` column, if present, with `liters_sold`."""
    liters = (F.col("cm3_sold") / CM3_PER_LITER).alias("liters_sold")
    return totals.select(
        *(liters if name == "cm3_sold" else name for name in totals.columns)
    )


def parse_birth_dates(
    customers: DataFrame, formats: Sequence[str] = BIRTH_DATE_FORMATS
) -> DataFrame:
    """Parse `birth_date` as a date, or null if it matches none of the formats."""
    return customers.withColumn("birth_date", parse_date("birth_date", formats))


def add_customer_age(df: DataFrame) -> DataFrame:
    """Add the customer's `age` at the time of sale, from `birth_date` and `date`; 0 if unknown."""
    return df.withColumn(
        "age", F.coalesce(completed_years("birth_date", "date"), F.lit(0))
    )


def join_bills_with_customer_age(
    spark: SparkSession, source: Source, customers: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join headers to customers from `parse_birth_dates` and add `age`, which is null if unknown.

    Customer rows with the same id, birth date and `extra_cols` are collapsed into one row with a
    `copies` count, so that they do not fan out the bills.
    """
    customer_counts = customers.groupBy("customer_id", "birth_date", *extra_cols).agg(
        F.count("*").alias("copies")
    )
    bills = read_table(spark, source, "billing").join(customer_counts, "customer_id")
    return bills.withColumn("age", completed_years("birth_date", "date"))


def mitigate_bill_skew(
    spark: SparkSession, source: Source, bill_lines: DataFrame
) -> DataFrame:
    """Make the source's joined headers and lines safe to group by bill when an id is a hot key."""
    join_inputs = read_tables(spark, source, "billing", "billing_detail")
    return prepare_skewed_join_for_grouping(bill_lines, "billing_id", *join_inputs)


def read_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Read sales with a customer id and a positive quantity (no credit notes or empty bills)."""
    bills, lines = read_tables(spark, source, "billing", "billing_detail")
    purchases = join_dimension(
        filter_not_null(bills, "customer_id"),
        lines.where(F.col("quantity") > 0),
        "billing_id",
    )
    return join_products(
        fill_missing_product_id(purchases), load_catalogue(spark, source)
    )


def aggregate_sales_by_product(
    spark: SparkSession,
    source: Source,
    keys: Sequence[str],
    bills: DataFrame | None = None,
) -> DataFrame:
    """Sum sales by the header columns `keys` and product, with one row per matching catalogue row.

    Intended for low-cardinality keys. The catalogue is joined after the aggregation, when a best
    seller is no longer a hot key and decimal arithmetic is cheap. If the headers have a `copies`
    column, quantities are weighted by it.
    """
    lines = fill_missing_product_id(join_bill_lines(spark, source, bills))
    quantity = F.col("quantity") * (F.col("copies") if "copies" in lines.columns else 1)
    product_totals = lines.groupBy(*keys, "product_id").agg(
        F.sum(quantity).alias("quantity")
    )
    return join_products(product_totals, load_catalogue(spark, source))


def aggregate_sales_by_bill(
    spark: SparkSession, source: Source, bills: DataFrame | None = None
) -> DataFrame:
    """Return the headers that have sales, each with its total `quantity` and `cm3_sold`.

    Intended for jobs that need no product columns. Lines are summed per bill before the shuffle.
    """
    bills = read_table(spark, source, "billing") if bills is None else bills
    cm3 = liters_to_cm3("liters")
    products = load_catalogue(spark, source).withColumns(
        {"listed": F.lit(True), "cm3": cm3}
    )
    lines = fill_missing_product_id(read_table(spark, source, "billing_detail"))
    joined = join_child_aggregates(
        bills,
        lines.join(broadcast_if_small(products), "product_id", "left"),
        "billing_id",
        F.sum(F.when(F.col("listed"), F.col("quantity"))).alias("quantity"),
        F.sum(F.col("cm3") * F.col("quantity")).alias("cm3_sold"),
        (F.count("listed") > 0).alias("has_sales"),
        how="left",
    )
    placeholder_in_catalogue = products.where(
        F.col("product_id") == PLACEHOLDER_PRODUCT_ID
    ).exists()
    return joined.where(F.coalesce("has_sales", placeholder_in_catalogue)).drop(
        "has_sales"
    )
