"""Employee revenue analysis. Each line item is priced once, at the price effective at sale time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.functions.dates import CALENDAR_END, completed_years, parse_year_first
from bevmart.functions.measures import safe_divide, total, has_multiple_values
from bevmart.operators.aggregates import get_latest_records, sum_by
from bevmart.operators.frames import cast_decimals_to_double, filter_not_null
from bevmart.operators.joins import as_of_join, build_lookup
from bevmart.operators.running import range_partition, cumulative_sum
from bevmart.plans.dimensions import dim_employee
from bevmart.plans.pricing import load_priced_lines
from bevmart.plans.sales import mitigate_bill_skew
from bevmart.sources.tables import Source, read_table


def revenue_per_employee(
    spark: SparkSession, source: Source, age_on: date
) -> DataFrame:
    """Return revenue for each employee with a known gender and age, or 0 if they have no sales."""
    profile_cols = ("employee_id", "gender", "age")
    employees = (
        filter_not_null(dim_employee(spark, source, age_on), *profile_cols)
        .select(*profile_cols)
        .distinct()
    )
    employee_revenue = cast_decimals_to_double(
        sum_by(load_priced_lines(spark, source), ["employee_id"], ["revenue"])
    )
    return employees.join(employee_revenue, "employee_id", "left").fillna(
        {"revenue": 0.0}
    )


def employee_sales_correlation(
    spark: SparkSession, source: Source, age_on: date = CALENDAR_END
) -> DataFrame:
    """Compute the mean, standard deviation and age correlation of employee revenue by gender.

    Uses per-employee statistics because group totals mostly reflect headcount.
    """
    stddev_product = F.stddev_pop("age") * F.stddev_pop("revenue")
    correlation = safe_divide(F.covar_pop("age", "revenue"), stddev_product)
    return (
        revenue_per_employee(spark, source, age_on)
        .groupBy("gender")
        .agg(
            F.count("*").alias("employees"),
            F.avg("revenue").alias("mean_revenue"),
            F.stddev_samp("revenue").alias("stddev_revenue"),
            F.when(
                has_multiple_values("age") & has_multiple_values("revenue"), correlation
            ).alias("age_correlation"),
        )
    )


def revenue_by_employee_tenure(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate seller counts and revenue by job category, education and full years of tenure.

    Each sale is matched to the employee's latest hire date on or before the sale date, so a rehire
    resets tenure to 0 and sales before the first hire date are excluded.
    """
    job_cols = ["category", "education_level"]
    hire_records = read_table(spark, source, "employees").select(
        "employee_id", parse_year_first("employment_date").alias("hired"), *job_cols
    )
    hire_records = get_latest_records(hire_records, ["employee_id", "hired"], job_cols)
    daily_revenue = sum_by(
        load_priced_lines(spark, source), ["employee_id", "day"], ["revenue"]
    )
    revenue_with_hire_date = as_of_join(
        daily_revenue, hire_records, "employee_id", at="day", since="hired"
    )
    return cast_decimals_to_double(
        filter_not_null(revenue_with_hire_date, *job_cols)
        .groupBy(*job_cols, completed_years("hired", "day").alias("tenure"))
        .agg(
            F.count_distinct("employee_id").alias("employees"),
            total("revenue").alias("revenue"),
        )
    )


def employee_rank_in_branch(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each employee's bill count, revenue, rank and revenue share per branch and year."""
    group_keys = ["branch_id", "year"]
    lines = mitigate_bill_skew(spark, source, load_priced_lines(spark, source))
    employee_sales = (
        filter_not_null(lines, "branch_id", "employee_id")
        .groupBy(*group_keys, "employee_id")
        .agg(
            F.count_distinct("billing_id").alias("bills"),
            total("revenue").alias("revenue"),
        )
    )
    partitioned = range_partition(employee_sales, group_keys, ["revenue"])
    branch_totals = build_lookup(
        partitioned.rows(),
        group_keys,
        F.count("*").alias("size"),
        F.sum("revenue").alias("team_revenue"),
    )
    running_counts = partitioned.with_running(not_above=cumulative_sum(F.lit(1))).rows()
    return cast_decimals_to_double(
        running_counts.join(branch_totals, group_keys).select(
            *group_keys,
            "employee_id",
            "bills",
            "revenue",
            (F.col("size") - F.col("not_above") + 1).cast("int").alias("revenue_rank"),
            safe_divide("revenue", "team_revenue").alias("branch_share"),
        )
    )
