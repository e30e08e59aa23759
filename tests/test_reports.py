"""Tests of the standard reports against hand-computed results, including row order."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from bevmart.jobs import JOBS
from bevmart.plans import reports
from bevmart.sources.tables import SourceError, override_tables
from tests.support import collect_tuples, write_source
from tests.worked_example import TABLES

EXPECTED = {
    "daily_customer_sales": [
        (date(2008, 4, 2), 10, 16, 7.3),
        (date(2009, 2, 28), 11, 100, 33.0),
        (date(2009, 4, 3), 10, 7, 0.0),
        (date(2009, 9, 10), 12, 5, 5.0),
        (date(2009, 9, 30), 99, 4, 6.33),
    ],
    "quantity_by_region": [("North", 16), ("South", 104), ("West", 7)],
    "liters_by_region": [("North", 7.3), ("South", 39.33), ("West", 0.0)],
    "monthly_beverage_revenue": [
        ("2008-04", 70.0),
        ("2009-02", 700.0),
        ("2009-09", 7.0),
    ],
    "quantity_by_beverage": [
        ("Cola", 11),
        ("Energy drink", 111),
        ("Juice", 7),
        ("energy drink", 3),
    ],
    "liters_by_beverage_age": [
        ("Cola", 0, 5.0),
        ("Cola", 27, 4.0),
        ("Energy drink", 18, 33.0),
        ("Energy drink", 27, 3.3),
        ("Energy drink", 28, 33.0),
        ("Juice", 29, 0.0),
    ],
    "revenue_by_employee_profile": [("F", 39, 774.0), ("M", 24, 40.5)],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("shop"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_results(spark, shop, name):
    assert collect_tuples(JOBS[name](spark, shop)) == EXPECTED[name]


def test_bill_without_lines_is_included_when_placeholder_product_exists(
    spark, tmp_path
):
    tables = TABLES | {
        "products": [*TABLES["products"], ("-1", "Unassigned", "none")],
        "billing": [*TABLES["billing"], (8, "Only unlisted", 1, None, None, None)],
        "billing_detail": [*TABLES["billing_detail"], (8, 9, 1)],
    }
    region_totals = collect_tuples(
        reports.quantity_by_region(spark, write_source(tmp_path, **tables))
    )
    assert region_totals == [("East", 0), *EXPECTED["quantity_by_region"]]


def test_beverage_and_age_reference_date_are_configurable(spark, shop):
    cola_df = reports.monthly_beverage_revenue(spark, shop, beverage="Cola")
    assert collect_tuples(cola_df) == [("2008-04", 4.0), ("2009-09", 10.0)]
    midyear_df = reports.revenue_by_employee_profile(
        spark, shop, age_on=date(2009, 6, 30)
    )
    assert collect_tuples(midyear_df) == [("F", 38, 774.0), ("M", 24, 40.5)]


def test_preview_returns_first_rows_with_row_numbers(spark, shop):
    first, second = EXPECTED["daily_customer_sales"][:2]
    assert collect_tuples(reports.report_first_rows(spark, shop, count=2)) == [
        (1, *first),
        (2, *second),
    ]


def test_extreme_volumes_do_not_lose_precision(spark, tmp_path):
    source = write_source(
        tmp_path,
        products=[("1", "Lake", "1000000000 Liter"), ("2", "Mist", "0.0000004 cm3")],
        billing=[(1, "North", 1, None, 1, 1), (2, "South", 1, None, 1, 1)],
        billing_detail=[(1, 1, 3), (2, 2, 5)],
    )
    liters = dict(collect_tuples(reports.liters_by_region(spark, source)))
    assert liters == pytest.approx({"North": 3e9, "South": 2e-9}, rel=1e-12, abs=0)


def test_age_reports_handle_alternate_birth_date_format(spark, tmp_path):
    dashed_date_tables = {
        table: [(*row[:2], row[2].replace("/", "-"), *row[3:]) for row in TABLES[table]]
        for table in ("customer_retail", "customer_wholesale")
    }
    source = write_source(tmp_path, **TABLES | dashed_date_tables)
    expected = EXPECTED["liters_by_beverage_age"]
    assert {
        row.age for row in reports.liters_by_beverage_age(spark, source).collect()
    } == {0}
    assert (
        collect_tuples(reports.liters_by_beverage_age(spark, source, ["d-M-yyyy"]))
        == expected
    )
    expected_repaired = [
        (beverage, age, liters, liters if age else 0.0)
        for beverage, age, liters in expected
    ]
    assert (
        collect_tuples(JOBS["age_report_with_repairs"](spark, source))
        == expected_repaired
    )


@pytest.mark.parametrize("as_dataframe", [False, True])
def test_renamed_column_raises_instead_of_reporting_zero(spark, tmp_path, as_dataframe):
    source = write_source(tmp_path / "with space", **TABLES)
    path = f"{source}/billing_detail.parquet"
    pq.write_table(pq.read_table(path).rename_columns({"quantity": "units"}), path)
    if as_dataframe:
        source = override_tables(source, billing_detail=spark.read.parquet(path))
    with pytest.raises(SourceError, match="billing_detail has no column quantity"):
        reports.quantity_by_region(spark, source)
