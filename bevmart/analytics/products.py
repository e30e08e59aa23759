"""Product sales analysis by region and period."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bevmart.functions.dates import month_index, year_month
from bevmart.functions.measures import CM3_PER_LITER, safe_divide, total
from bevmart.operators.aggregates import sum_by
from bevmart.operators.frames import filter_not_null, union_by_name
from bevmart.operators.sizes import broadcast_if_small
from bevmart.plans.dimensions import load_catalogue
from bevmart.plans.sales import (
    PLACEHOLDER_PRODUCT_ID,
    read_dated_bills,
    fill_missing_product_id,
    convert_to_liters,
    aggregate_sales_by_product,
)
from bevmart.sources.tables import Source, read_table
from bevmart.storage.scratch import resolve_output_dir
from bevmart.storage.table import Table


def product_rank_by_region_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's dense rank per region and month, by units and by liters."""
    bills = filter_not_null(read_dated_bills(spark, source), "region")
    sales = aggregate_sales_by_product(spark, source, ["region", "month"], bills)
    totals = sum_by(sales, ["region", "month", "product_id"], ["quantity", "cm3_sold"])
    region_month_window = Window.partitionBy("region", "month")
    return convert_to_liters(
        totals.select(
            "region",
            year_month("month").alias("year_month"),
            "product_id",
            "quantity",
            "cm3_sold",
            F.dense_rank()
            .over(region_month_window.orderBy(F.desc("quantity")))
            .alias("quantity_rank"),
            F.dense_rank()
            .over(region_month_window.orderBy(F.desc("cm3_sold")))
            .alias("liters_rank"),
        )
    )


def beverage_year_over_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each beverage type's monthly liters with the same month of the prior year."""
    sales = aggregate_sales_by_product(
        spark, source, ["month"], read_dated_bills(spark, source)
    )
    prior_year_window = (
        Window.partitionBy("detail")
        .orderBy(month_index("month"))
        .rangeBetween(-12, -12)
    )
    monthly_sales = sum_by(sales, ["detail", "month"], ["cm3_sold"]).select(
        "detail",
        year_month("month").alias("year_month"),
        "cm3_sold",
        (F.max("cm3_sold").over(prior_year_window) / CM3_PER_LITER).alias(
            "liters_year_before"
        ),
    )
    growth = safe_divide("liters_sold", "liters_year_before")
    return convert_to_liters(monthly_sales).withColumn("growth_factor", growth)


def package_mix_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Sum units by package type (can, bottle, unknown) per region and year, with the can share."""

    def sum_units(package: str | None) -> Column:
        return total(F.when(F.col("package").eqNullSafe(package), F.col("quantity")))

    bills = filter_not_null(read_dated_bills(spark, source), "region")
    return (
        aggregate_sales_by_product(spark, source, ["region", "year"], bills)
        .groupBy("region", "year")
        .agg(
            sum_units("Can").alias("can_quantity"),
            sum_units("Bottle").alias("bottle_quantity"),
            sum_units(None).alias("unknown_quantity"),
            safe_divide(sum_units("Can"), sum_units("Can") + sum_units("Bottle")).alias(
                "can_share"
            ),
        )
    )


def credit_note_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute units sold, units credited and the credit rate per beverage type and year.

    All other reports use net quantities, which hide beverages with high return rates.
    """
    lines = fill_missing_product_id(read_table(spark, source, "billing_detail")).where(
        F.col("quantity") != 0
    )
    product_totals = (
        lines.join(read_dated_bills(spark, source), "billing_id")
        .groupBy("product_id", "year")
        .agg(
            F.sum(F.greatest("quantity", F.lit(0))).alias("sold"),
            F.sum(F.greatest(-F.col("quantity"), F.lit(0))).alias("credited"),
        )
        .join(load_catalogue(spark, source), "product_id")
    )
    beverage_totals = sum_by(product_totals, ["detail", "year"], ["sold", "credited"])
    return beverage_totals.withColumn("credit_rate", safe_divide("credited", "sold"))


def sales_cube(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write bill counts, units and liters by region, beverage and year to the `sales_cube` table.

    Includes all subtotals. Rolled-up dimensions are null, and `level` is a bitmask identifying them
    (region = 4, beverage = 2, year = 1). Bill counts are exact.
    """
    dimensions = ("region", "detail", "year")
    bills = filter_not_null(read_dated_bills(spark, source), "region")
    sales = aggregate_sales_by_product(spark, source, ["region", "year"], bills)
    sum_exprs = [total(name).alias(name) for name in ("bills", "quantity", "cm3_sold")]
    volumes = (
        sum_by(sales, dimensions, ["quantity", "cm3_sold"])
        .cube(*dimensions)
        .agg(*sum_exprs[1:])
    )
    bill_counts = _count_bills_per_cell(_aggregate_by_bill(spark, source, bills))
    level = sum(
        F.isnull(name).cast("int") * bit for name, bit in zip(dimensions, (4, 2, 1))
    )
    cube = union_by_name([volumes, bill_counts]).groupBy(
        level.alias("level"), *dimensions
    )
    table = Table(spark, f"{resolve_output_dir(spark, output)}/sales_cube")
    return table.write(convert_to_liters(cube.agg(*sum_exprs))).read()


def _aggregate_by_bill(
    spark: SparkSession, source: Source, bills: DataFrame
) -> DataFrame:
    """Collect each billing id's (region, year) pairs as `places` and its beverages as `details`."""
    products = load_catalogue(spark, source)
    beverage_set = F.collect_set("detail").alias("details")
    lines = fill_missing_product_id(read_table(spark, source, "billing_detail"))
    enriched_lines = lines.join(broadcast_if_small(products), "product_id", "left")
    bill_beverages = enriched_lines.groupBy("billing_id").agg(beverage_set)
    default_beverages = (
        products.where(F.col("product_id") == PLACEHOLDER_PRODUCT_ID)
        .agg(beverage_set)
        .scalar()
    )
    return (
        filter_not_null(bills, "billing_id")
        .groupBy("billing_id")
        .agg(F.sort_array(F.collect_set(F.struct("region", "year"))).alias("places"))
        .join(bill_beverages, "billing_id", "left")
        .select("places", F.coalesce("details", default_beverages).alias("details"))
        .where(F.size("details") > 0)
    )


def _count_bills_per_cell(bills: DataFrame) -> DataFrame:
    """Return partial counts that sum to the distinct bill count of each cube cell.

    A distinct count inside a cube would shuffle every sale eight times. Since each of a bill's
    headers joins to all its lines, its cells can instead be derived from its `places` and `details`
    sets, both of which are bounded by the cube's size. Bills with identical `places` are
    pre-aggregated before being exploded into subtotals.
    """

    def expand_subtotals(region_year: Column) -> Column:
        return F.array(
            *(
                F.struct(
                    region.cast("string").alias("region"),
                    year.cast("int").alias("year"),
                )
                for region in (region_year["region"], F.lit(None))
                for year in (region_year["year"], F.lit(None))
            )
        )

    cells = F.array_distinct(F.flatten(F.transform("places", expand_subtotals)))
    return (
        bills.select(
            "places", F.explode(F.array_append("details", None)).alias("detail")
        )
        .groupBy("places", "detail")
        .agg(F.count("*").alias("bills"))
        .select("detail", "bills", F.inline(cells))
    )
