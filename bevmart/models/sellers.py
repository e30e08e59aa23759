"""Regression models of employee effects and demographics on sales."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.analytics.employees import revenue_per_employee
from bevmart.functions.dates import CALENDAR_END
from bevmart.functions.measures import safe_divide, has_multiple_values
from bevmart.operators.effects import fit_crossed_effects
from bevmart.operators.frames import filter_not_null
from bevmart.operators.joins import build_lookup
from bevmart.sources.tables import Source, read_tables


def employee_effect_net_of_customers(
    spark: SparkSession, source: Source, penalty: float = 10.0
) -> DataFrame:
    """Estimate each employee's multiplicative effect on units per bill, controlling for customer.

    Log units are modelled as an employee effect plus a customer effect, so serving wholesalers does
    not inflate an employee's estimate. `penalty` is the L2 regularization strength: it shrinks each
    effect towards zero as much as that many average bills would.
    """
    bills, lines = read_tables(spark, source, "billing", "billing_detail")
    id_cols = ("billing_id", "customer_id", "employee_id")
    bill_units = build_lookup(
        lines, "billing_id", F.sum("quantity").alias("units")
    ).where(F.col("units") > 0)
    observations = (
        filter_not_null(bills, *id_cols)
        .select(*id_cols)
        .distinct()
        .join(bill_units, "billing_id")
    )
    observations = observations.withColumn("size", F.log("units"))
    return fit_crossed_effects(
        observations, "employee_id", "customer_id", "size", penalty
    ).select(
        "employee_id",
        F.col("observations").alias("bills"),
        F.exp("effect").alias("multiplier"),
    )


def employee_sales_regression(
    spark: SparkSession, source: Source, age_on: date = CALENDAR_END
) -> DataFrame:
    """Fit an OLS regression of revenue per employee on age and a female indicator.

    With one binary predictor the model is two parallel lines, solved in closed form from per-gender
    moments. Coefficients and standard errors are null when the model is not identifiable.
    """
    employees = revenue_per_employee(spark, source, age_on).where(
        F.col("gender").isin("F", "M")
    )
    gender_stats = employees.groupBy("gender").agg(
        F.count("*").alias("n"),
        F.avg("age").alias("age"),
        F.avg("revenue").alias("revenue"),
        F.regr_sxx("revenue", "age").alias("sxx"),
        F.regr_sxy("revenue", "age").alias("sxy"),
        F.regr_syy("revenue", "age").alias("syy"),
        has_multiple_values("age").alias("ages_differ"),
    )

    def get_stat(gender: str, stat: str) -> Column:
        return F.max(F.when(F.col("gender") == gender, F.col(stat)))

    employee_count = F.coalesce(F.sum("n"), F.lit(0))
    one = F.lit(1)
    slope = safe_divide(F.sum("sxy"), F.sum("sxx"))
    residual_variance = safe_divide(
        F.greatest(F.sum("syy") - slope * F.sum("sxy"), F.lit(0)), employee_count - 3
    )
    is_identifiable = (
        (employee_count >= 4) & (F.count("*") == 2) & F.bool_or("ages_differ")
    )

    def estimate_contrast(
        revenue: Column, age: Column, weight: Column
    ) -> tuple[Column, Column]:
        """Return an age-adjusted contrast of means and its unscaled variance."""
        return revenue - slope * age, weight + safe_divide(age * age, F.sum("sxx"))

    terms = {
        "intercept": estimate_contrast(
            get_stat("M", "revenue"),
            get_stat("M", "age"),
            safe_divide(one, get_stat("M", "n")),
        ),
        "age": (slope, safe_divide(one, F.sum("sxx"))),
        "female": estimate_contrast(
            get_stat("F", "revenue") - get_stat("M", "revenue"),
            get_stat("F", "age") - get_stat("M", "age"),
            F.sum(safe_divide(one, "n")),
        ),
    }
    term_structs = [
        F.struct(
            F.lit(term).alias("term"),
            F.when(is_identifiable, coefficient).alias("coefficient"),
            F.when(
                is_identifiable, F.sqrt(residual_variance * unscaled_variance)
            ).alias("std_error"),
            employee_count.alias("employees"),
        )
        for term, (coefficient, unscaled_variance) in terms.items()
    ]
    return gender_stats.agg(F.array(*term_structs).alias("terms")).select(
        F.inline("terms")
    )
