"""Tests that approximate results stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from itertools import combinations

from pyspark.sql import functions as F

from bevmart.analytics import estimates
from bevmart.storage.table import Table
from tests.support import to_multiset, select, collect_tuples, write_source


def generate_bills(spark, num_bills, customer_id_col):
    """Generate bills for one branch and region, to test sketches at sizes where they are inexact."""
    return spark.range(num_bills).select(
        F.col("id").alias("billing_id"),
        F.lit("North").alias("region"),
        F.lit(1).alias("branch_id"),
        F.make_date(F.lit(2009), (F.col("id") % 7 + 1).cast("int"), F.lit(1)).alias(
            "date"
        ),
        customer_id_col.alias("customer_id"),
        F.lit(1).alias("employee_id"),
    )


def test_approx_active_customers(spark, source):
    expected = select(
        source,
        """SELECT region, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
              FROM billing)
        WHERE region IS NOT NULL AND date IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY ALL""",
    )
    actual = collect_tuples(estimates.approx_active_customers(spark, source))
    for estimate, exact in zip(sorted(actual), sorted(expected), strict=True):
        assert estimate[:3] == exact[:3]
        assert abs(estimate[3] - exact[3]) <= max(2, 0.05 * exact[3])


def test_large_sketches_deduplicate_customers_across_months(spark):
    bills_df = generate_bills(spark, 700_000, F.col("id") % 100_000)
    periods = estimates.approx_active_customers(spark, {"billing": bills_df}).collect()
    assert len(periods) == 9
    assert all(abs(period.customers - 100_000) < 3_000 for period in periods)


def test_approx_bill_value_quantiles(spark, source):
    groups = select(
        source,
        """SELECT region, year, list(value ORDER BY value)
        FROM (SELECT region, year(date) AS year, billing_id,
                     coalesce(sum(revenue), 0)::DOUBLE AS value
              FROM priced WHERE region IS NOT NULL GROUP BY ALL)
        GROUP BY ALL""",
    )
    actual = collect_tuples(estimates.approx_bill_value_quantiles(spark, source))
    for row, (region, year, values) in zip(sorted(actual), sorted(groups), strict=True):
        assert row[:3] == (region, year, len(values))
        for value, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - 2 <= quantile * len(values) <= max_rank + 2
            )


def test_approx_heavy_customers_by_branch(spark, source):
    exact_counts = select(
        source,
        """SELECT branch_id, customer_id, count(*),
                  (sum(count(*)) OVER (PARTITION BY branch_id))::BIGINT
        FROM billing WHERE branch_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2""",
    )
    result = estimates.approx_heavy_customers_by_branch(spark, source)
    actual = {row[:2]: row[2:] for row in collect_tuples(result)}
    for branch, customer, bill_count, branch_total in exact_counts:
        if (branch, customer) in actual:
            estimate, branch_bills = actual[branch, customer]
            assert branch_bills == branch_total
            assert abs(estimate - bill_count) <= 0.01 * branch_total <= bill_count
        else:
            assert bill_count < 0.02 * branch_total


def test_heavy_customers_are_detected_in_long_tailed_data(spark):
    bucket = F.col("id") % 1000
    customer_id = F.when(bucket < 300, -1).when(bucket < 320, -2).when(bucket < 329, -3)
    bills_df = generate_bills(spark, 200_000, customer_id.otherwise(F.col("id")))
    actual = estimates.approx_heavy_customers_by_branch(
        spark, {"billing": bills_df}
    ).collect()
    assert {row.customer_id for row in actual} == {-1, -2}
    assert all(
        abs(row.bills - {-1: 60_000, -2: 4_000}[row.customer_id]) <= 1_000
        for row in actual
    )


def test_approx_beverage_buyer_overlap(spark, source):
    buyers = select(
        source,
        """SELECT detail, list(DISTINCT customer_id) FROM sales
        WHERE quantity > 0 AND detail IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL""",
    )
    actual = sorted(
        collect_tuples(estimates.approx_beverage_buyer_overlap(spark, source))
    )
    for row, ((a, buyers_a), (b, buyers_b)) in zip(
        actual, combinations(sorted(buyers), 2), strict=True
    ):
        union_size = len({*buyers_a, *buyers_b})
        intersection_size = len(set(buyers_a) & set(buyers_b))
        assert row[:2] == (a, b) and 0 <= row[3] <= row[2]
        assert (
            max(abs(row[2] - union_size), abs(row[3] - intersection_size))
            <= 0.03 * union_size
        )


def test_sample_keeps_complete_bills_and_extrapolates_within_error_bounds(
    spark, larger_sample, tmp_path
):
    actual = collect_tuples(
        estimates.sampled_region_quantity(spark, larger_sample, tmp_path)
    )
    expected = select(
        larger_sample,
        """SELECT region, count(*), sum(units)::BIGINT, sum(units * units)::BIGINT
        FROM (SELECT region, billing_id, coalesce(sum(quantity), 0) AS units
              FROM billed GROUP BY ALL)
        WHERE region IS NOT NULL GROUP BY ALL""",
    )
    for row, (region, bill_count, units, sum_squares) in zip(
        sorted(actual), sorted(expected), strict=True
    ):
        assert row[:2] == (region, bill_count)
        assert abs(row[2] - 0.1 * bill_count) <= 1.8 * math.sqrt(bill_count) + 1
        assert abs(row[3] - units) <= 18 * math.sqrt(sum_squares)

    stored = to_multiset(Table(spark, tmp_path / "sampled_bills").read())
    sampled_ids = {line[0] for line in stored}
    assert stored == to_multiset(
        line for line in select(larger_sample, "FROM billed") if line[0] in sampled_ids
    )


def test_sample_depends_on_seed_not_row_order(spark, awkward, tmp_path):
    def run_sampling(source, seed):
        return to_multiset(
            estimates.sampled_region_quantity(spark, source, fraction=0.5, seed=seed)
        )

    tables = {
        name: select(awkward, f"FROM {name}")[::-1]
        for name in ("billing", "billing_detail")
    }
    assert (
        run_sampling(write_source(tmp_path, **tables), 1)
        == run_sampling(awkward, 1)
        != run_sampling(awkward, 2)
    )
