"""Data quality audits for dropped rows, join fan-out, overstated revenue and anomalous records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bevmart.functions.dates import seconds_between
from bevmart.functions.measures import safe_divide, multiply_by_quantity, total
from bevmart.functions.text import parse_id
from bevmart.operators.frames import (
    cast_decimals_to_double,
    filter_not_null,
    union_by_name,
    union_with_tag,
)
from bevmart.operators.joins import join_dimension, build_lookup
from bevmart.operators.running import range_partition, max_preceding
from bevmart.operators.sizes import broadcast_if_few_rows, broadcast_if_small
from bevmart.plans.dimensions import load_catalogue, union_customer_feeds
from bevmart.plans.pricing import aggregate_prices, load_priced_lines
from bevmart.plans.sales import fill_missing_product_id
from bevmart.sources.tables import Source, read_table, read_tables

# Join key -> relationship name -> (referencing table, referenced table).
KEY_RELATIONSHIPS = {
    "billing_id": {
        "line_to_bill": ("billing_detail", "billing"),
        "bill_to_line": ("billing", "billing_detail"),
    },
    "product_id": {
        "line_to_product": ("billing_detail", "products"),
        "line_to_price": ("billing_detail", "prices"),
        "product_to_line": ("products", "billing_detail"),
    },
    "customer_id": {"bill_to_customer": ("billing", "customers")},
    "employee_id": {"bill_to_employee": ("billing", "employees")},
    "region": {"bill_to_region": ("billing", "regions")},
}


def orphan_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows and keys that an inner join would drop for each table relationship."""
    table_names = ("billing", "billing_detail", "prices", "employees", "regions")
    tables = {name: read_table(spark, source, name) for name in table_names}
    tables |= {
        "products": load_catalogue(spark, source),
        "customers": union_customer_feeds(spark, source),
    }
    return union_by_name(
        _audit_relationships(tables, key, relationships)
        for key, relationships in KEY_RELATIONSHIPS.items()
    )


def repeated_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate ids with total and distinct row counts; one variant means exact duplicates."""
    bills, employees, products = read_tables(
        spark, source, "billing", "employees", "products"
    )
    tables = {
        "billing": bills.withColumnRenamed("billing_id", "id"),
        "employees": employees.withColumnRenamed("employee_id", "id"),
        "products": products.withColumn("id", parse_id("product_id")).drop(
            "product_id"
        ),
        "customers": union_customer_feeds(spark, source).withColumnRenamed(
            "customer_id", "id"
        ),
    }
    key_counts = {
        name: filter_not_null(df, "id")
        .groupBy(*df.columns)
        .count()
        .groupBy("id")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
        for name, df in tables.items()
    }
    duplicates = union_with_tag(key_counts, "source").where(F.col("row_count") > 1)
    return duplicates.select("source", "id", "row_count", "variants")


def sales_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the raw bill lines with the rows they produce in `fact_sales_customer`.

    Each line is dropped (no matching bill, product or customer), counted once, or duplicated by
    join fan-out. Only pre-aggregated match counts are joined, so the audit itself has no fan-out.
    """
    bills, lines = read_tables(spark, source, "billing", "billing_detail")
    customer_counts = build_lookup(
        union_customer_feeds(spark, source), "customer_id", F.count("*").alias("buyers")
    )
    product_counts = build_lookup(
        load_catalogue(spark, source), "product_id", F.count("*").alias("listings")
    )
    buyers_per_bill = build_lookup(
        bills.join(customer_counts, "customer_id", "left"),
        "billing_id",
        total("buyers").alias("buyers"),
    )
    line_totals = (
        fill_missing_product_id(lines)
        .join(broadcast_if_small(product_counts), "product_id", "left")
        .groupBy("billing_id", "listings")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"))
    )
    fan_out = F.coalesce(F.col("buyers") * F.col("listings"), F.lit(0))
    outcome = (
        F.when(F.isnull("buyers"), "no_bill")
        .when(F.isnull("listings"), "no_product")
        .when(fan_out == 0, "no_customer")
        .when(fan_out == 1, "counted_once")
        .otherwise("multiplied")
    )
    return (
        line_totals.join(buyers_per_bill, "billing_id", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            total("lines").alias("lines"),
            total("quantity").alias("quantity"),
            total(fan_out * F.col("lines")).alias("mart_rows"),
            total(fan_out * F.col("quantity")).alias("mart_quantity"),
        )
    )


def revenue_overstatement_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each product's revenue over all price rows with revenue at the effective price."""
    product_sales = (
        load_priced_lines(spark, source, "left")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.isnull("price")).alias("unpriced_lines"),
            F.sum("quantity").alias("quantity"),
            total("revenue").alias("in_force_revenue"),
        )
    )
    all_prices_revenue = F.coalesce(multiply_by_quantity("price_sum"), F.lit(0))
    return cast_decimals_to_double(
        product_sales.join(
            aggregate_prices(read_table(spark, source, "prices")), "product_id"
        ).select(
            "product_id",
            "lines",
            "price_rows",
            "unpriced_lines",
            all_prices_revenue.alias("all_prices_revenue"),
            "in_force_revenue",
            safe_divide(all_prices_revenue, "in_force_revenue").alias("ratio"),
        )
    )


def late_bills_by_branch(
    spark: SparkSession, source: Source, threshold_seconds: int = 86_400
) -> DataFrame:
    """Count late-arriving bills and report the maximum delay for each branch.

    Bills are booked in id order, and delay is measured against the latest sale date booked before
    them. The maximum delay is the lookback window that an incremental refresh needs.
    """
    columns = ("branch_id", "billing_id", "date")
    bills = (
        filter_not_null(read_table(spark, source, "billing"), *columns)
        .select(*columns)
        .distinct()
    )
    # Break ties by date so that bills sharing an id do not make each other look late.
    ordered_bills = range_partition(bills, ["branch_id"], ["billing_id", "date"])
    delay = F.greatest(seconds_between("date", "latest_booked"), F.lit(0))
    return (
        ordered_bills.with_running(latest_booked=max_preceding("date"))
        .rows()
        .groupBy("branch_id")
        .agg(
            F.count("*").alias("bills"),
            F.count_if(delay > threshold_seconds).alias("late_bills"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def unusual_quantities(
    spark: SparkSession, source: Source, spreads: float = 3.0
) -> DataFrame:
    """Find likely entry errors: lines with a quantity above their product's Q3 + `spreads` * IQR.

    The quartiles are exact. They are computed from a histogram to avoid sorting the lines.
    """
    lines = filter_not_null(read_table(spark, source, "billing_detail"), "product_id")
    lines = lines.where(F.col("quantity") > 0)
    product_window = Window.partitionBy("product_id")
    histogram = (
        lines.groupBy("product_id", "quantity")
        .count()
        .withColumn(
            "up_to_here", F.sum("count").over(product_window.orderBy("quantity"))
        )
        .withColumn("size", F.sum("count").over(product_window))
    )
    q1 = _histogram_quantile(0.25)
    q3 = _histogram_quantile(0.75)
    upper_limit = (q3 + spreads * (q3 - q1)).alias("upper_limit")
    product_limits = broadcast_if_few_rows(
        histogram.groupBy("product_id").agg(upper_limit)
    )
    return join_dimension(lines, product_limits, "product_id").where(
        F.col("quantity") > F.col("upper_limit")
    )


def _histogram_quantile(fraction: float) -> Column:
    def quantity_at(index: Column) -> Column:
        return F.min(F.when(F.col("up_to_here") > index, F.col("quantity")))

    position = (F.col("size") - 1) * fraction
    lower = quantity_at(F.floor(position))
    upper = quantity_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def _audit_relationships(
    tables: Mapping[str, DataFrame],
    key: str,
    relationships: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Audit all relationships on one join key with a single group-by and no joins."""
    table_names = sorted(
        {name for table_pair in relationships.values() for name in table_pair}
    )
    keys = union_by_name(
        tables[name].select(key, F.lit(1).alias(name)) for name in table_names
    )
    rows_per_key = keys.groupBy(key).agg(
        *(F.count(name).alias(name) for name in table_names)
    )

    def build_metrics(relationship: str, from_table: str, to_table: str) -> Column:
        is_orphan = F.isnotnull(key) & (F.col(from_table) > 0) & (F.col(to_table) == 0)
        return F.struct(
            F.lit(relationship).alias("link"),
            total(from_table).alias("row_count"),
            total(F.when(F.isnull(key), F.col(from_table))).alias("null_keys"),
            total(F.when(is_orphan, F.col(from_table))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )

    metrics = F.array(
        *(
            build_metrics(name, *table_pair)
            for name, table_pair in relationships.items()
        )
    )
    return rows_per_key.agg(metrics.alias("links")).select(F.inline("links"))
