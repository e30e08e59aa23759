"""Reports of errors that can be detected or repaired from the data alone. Sources are unchanged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bevmart.functions.dates import (
    DAY_FIRST,
    YEAR_FIRST,
    truncate_to_day,
    parse_date,
    parse_day_first,
    parse_year_first,
)
from bevmart.functions.measures import CM3_PER_LITER
from bevmart.functions.text import normalize, strip
from bevmart.operators.frames import filter_not_null
from bevmart.operators.joins import build_lookup
from bevmart.plans.dimensions import union_customer_feeds
from bevmart.plans.reports import build_report
from bevmart.plans.sales import join_bills_with_customer_age, aggregate_sales_by_product
from bevmart.sources.tables import Source, read_table, read_tables

# Sentinel value that clerks enter when a birth date is required but unknown.
PLACEHOLDER_BIRTH_DATE = "1900-01-01"

# Fallbacks, tried in order after the feeds' format, so month-first applies only if day-first fails.
REPAIR_DATE_FORMATS = (YEAR_FIRST, "d-M-yyyy", "d.M.yyyy", "M/d/yyyy")

_FINDING_BY_FORMAT_PREFIX = {
    "y": "year_first",
    "M": "month_first",
    "d": "other_separator",
}


def birth_date_repairs(
    spark: SparkSession, source: Source, layouts: Sequence[str] = REPAIR_DATE_FORMATS
) -> DataFrame:
    """List non-empty but invalid customer birth dates, with the corrected date where recoverable.

    `finding` is `padded`, `year_first`, `month_first` or `other_separator` for rows with a
    `repaired_date`, and `placeholder` or `unreadable` otherwise. The age report counts most of
    these customers as aged 0; `age_report_with_repairs` does not.
    """
    customers = union_customer_feeds(spark, source).select(
        "customer_type", "customer_id", "birth_date"
    )
    return filter_not_null(
        customers.withColumns(_build_birth_date_repair_columns(layouts)), "finding"
    )


def age_report_with_repairs(
    spark: SparkSession, source: Source, layouts: Sequence[str] = REPAIR_DATE_FORMATS
) -> DataFrame:
    """Report liters by beverage type and customer age, using the dates from `birth_date_repairs`.

    `liters_repaired` is the portion of `liters_sold` from customers with a repaired birth date.
    """
    repaired_date = _build_birth_date_repair_columns(layouts)["repaired_date"]
    birth_date = F.coalesce("repaired_date", parse_day_first("birth_date"))
    customers = union_customer_feeds(spark, source).withColumn(
        "repaired_date", repaired_date
    )
    customers = customers.withColumns(
        {"birth_date": birth_date, "repaired": F.isnotnull("repaired_date")}
    )
    bills = join_bills_with_customer_age(spark, source, customers, "repaired").fillna(
        {"age": 0}
    )
    sales = aggregate_sales_by_product(spark, source, ["age", "repaired"], bills)
    sales = sales.withColumn(
        "cm3_repaired", F.when(F.col("repaired"), F.col("cm3_sold"))
    )
    totals = build_report(sales, ["detail", "age"], ["cm3_sold", "cm3_repaired"])
    liters = F.col("cm3_repaired") / CM3_PER_LITER
    return totals.withColumn("liters_repaired", liters).drop("cm3_repaired")


def region_label_repairs(spark: SparkSession, source: Source) -> DataFrame:
    """List the region labels on each branch's bills that differ from its most frequent label.

    `finding` is `missing`, `misspelt` (only case or spaces differ) or `other_region`. The regional
    reports drop bills without a region, and treat each misspelling as a separate region.
    """
    bills = filter_not_null(read_table(spark, source, "billing"), "branch_id")
    normalized_region = normalize("region")
    sort_key = F.when(
        normalized_region.isNotNull(), F.struct(-F.col("bills"), "region")
    )
    finding = (
        F.when(normalized_region.isNull(), "missing")
        .when(normalized_region == normalize("usual_region"), "misspelt")
        .otherwise("other_region")
    )
    return (
        bills.groupBy("branch_id", "region")
        .agg(F.count("*").alias("bills"))
        .withColumn(
            "usual_region", F.min(sort_key).over(Window.partitionBy("branch_id")).region
        )
        .where(
            F.isnull("usual_region")
            | ~F.col("region").eqNullSafe(F.col("usual_region"))
        )
        .withColumn("finding", finding)
    )


def impossible_sale_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Find bills dated before the customer's birth date or the seller's first hire date.

    For duplicate ids the earliest date is used, so a reported bill predates all rows for that id.
    """
    bills, employees = read_tables(spark, source, "billing", "employees")
    min_birth_date = F.min(parse_day_first("birth_date")).alias("customer_born")
    min_hire_date = F.min(parse_year_first("employment_date")).alias("seller_hired")
    return (
        filter_not_null(bills, "date")
        .join(
            build_lookup(
                union_customer_feeds(spark, source), "customer_id", min_birth_date
            ),
            "customer_id",
            "left",
        )
        .join(
            build_lookup(employees, "employee_id", min_hire_date), "employee_id", "left"
        )
        .where(truncate_to_day("date") < F.greatest("customer_born", "seller_hired"))
        .select(
            "billing_id",
            "date",
            "customer_id",
            "customer_born",
            "employee_id",
            "seller_hired",
        )
    )


def _build_birth_date_repair_columns(layouts: Sequence[str]) -> dict[str, Column]:
    """Build `finding` and `repaired_date`; both are null for a valid or missing birth date."""
    trimmed = strip("birth_date")
    parsed_date = parse_date(trimmed, [DAY_FIRST, *layouts])
    is_placeholder = parsed_date == F.lit(PLACEHOLDER_BIRTH_DATE).cast("date")
    is_malformed = (trimmed != "") & parse_day_first("birth_date").isNull()
    cause = F.when(parse_day_first(trimmed).isNotNull(), "padded")
    for date_format in layouts:
        finding = _FINDING_BY_FORMAT_PREFIX[
            next(char for char in date_format if char in _FINDING_BY_FORMAT_PREFIX)
        ]
        cause = cause.when(parse_date(trimmed, [date_format]).isNotNull(), finding)
    cause = cause.otherwise("unreadable")
    return {
        "finding": F.when(is_placeholder, "placeholder").when(is_malformed, cause),
        "repaired_date": F.when(is_malformed & ~is_placeholder, parsed_date),
    }
