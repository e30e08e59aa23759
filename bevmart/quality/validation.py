"""Row-level validation of the source tables before a load."""

from collections.abc import Iterable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    truncate_to_day,
    parse_day_first,
    parse_year_first,
)
from bevmart.functions.measures import package_liters
from bevmart.functions.text import parse_id
from bevmart.operators.aggregates import sum_by
from bevmart.operators.frames import union_by_name
from bevmart.sources.tables import Source, validate_sources, read_table, override_tables
from bevmart.storage.concurrent import run_together
from bevmart.storage.scratch import resolve_output_dir
from bevmart.storage.table import Table


def build_validation_rules() -> dict[str, dict[str, Column]]:
    """Return each table's rules as a mapping from rule name to failure condition."""

    def any_null(*columns: str) -> Column:
        return reduce(or_, map(F.isnull, columns))

    customer_rules = {
        "customer_id_missing": any_null("customer_id"),
        "customer_birth_unreadable": parse_day_first("birth_date").isNull(),
    }
    return {
        "billing": {
            "bill_id_missing": any_null("billing_id"),
            "bill_date_missing": any_null("date"),
            "bill_date_outside_calendar": (
                F.isnotnull("date")
                & ~truncate_to_day("date").between(CALENDAR_START, CALENDAR_END)
            ),
        },
        "billing_detail": {
            "line_id_missing": any_null("billing_id", "product_id"),
            "line_quantity_missing": any_null("quantity"),
        },
        "prices": {"price_incomplete": any_null("product_id", "date", "price")},
        "products": {
            "product_id_unreadable": parse_id("product_id").isNull(),
            "product_liters_unknown": package_liters("package").isNull(),
        },
        "customer_retail": customer_rules,
        "customer_wholesale": customer_rules,
        "employees": {
            "employee_id_missing": any_null("employee_id"),
            "employee_birth_unreadable": parse_year_first("birth_date").isNull(),
        },
    }


def source_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each source row to `passed` or `quarantined`, and return the failure counts per rule.

    A schema mismatch fails the job before anything is written. Quarantined rows list the rules
    they failed in `broken_rules`. The counts are computed from the written tables.
    """
    rules_by_table = build_validation_rules()
    validate_sources(spark, source, rules_by_table)
    output_dir = resolve_output_dir(spark, output)
    writes, output_tables = [], {}
    for name, rules in rules_by_table.items():
        df = read_table(spark, source, name)
        is_invalid = reduce(or_, rules.values())
        failed_rules = F.array_compact(
            F.array(*(F.when(condition, rule) for rule, condition in rules.items()))
        )
        passed = Table(spark, f"{output_dir}/passed/{name}")
        quarantined = Table(spark, f"{output_dir}/quarantined/{name}")
        writes += [
            partial(passed.write, df.where(~is_invalid)),
            partial(
                quarantined.write,
                df.where(is_invalid).withColumn("broken_rules", failed_rules),
            ),
        ]
        output_tables[name] = (passed, quarantined)
    run_together(spark, writes)

    counts = union_by_name(
        _count_failures(
            union_by_name(table.read() for table in output_tables[name]), rules
        )
        for name, rules in rules_by_table.items()
    )
    return sum_by(counts, ["rule"], ["rows_checked", "rows_failed"])


def get_validated_source(spark: SparkSession, source: Source, output: str) -> Source:
    """Return the source restricted to the valid rows that `source_validation` wrote to `output`."""
    passed = {
        name: Table(spark, f"{output}/passed/{name}").read()
        for name in build_validation_rules()
    }
    return override_tables(source, **passed)


def _count_failures(df: DataFrame, rule_names: Iterable[str]) -> DataFrame:
    counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count("*").alias("rows_checked"),
            F.count_if(F.array_contains("broken_rules", rule)).alias("rows_failed"),
        )
        for rule in rule_names
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
