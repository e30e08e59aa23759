"""Tests that compare the file ingestion jobs with reference parsers run on the same files."""

import re
from collections import defaultdict
from itertools import groupby

import pytest
from bevmart.plans import deliveries
from bevmart.storage.table import Table
from tests import by_hand
from tests.support import (
    to_multiset,
    select,
    write_source,
)


def get_quarantined_file_ids(spark, table_path):
    return to_multiset(row.file_id for row in Table(spark, table_path).read().collect())


def write_source_with_sales(source, directory, **tables):
    for name in ("billing", "billing_detail", "prices"):
        tables[name] = select(source, f"FROM {name}")
    return write_source(directory, **tables)


def get_latest_products(source):
    latest_rows = by_hand.get_latest_records(by_hand.parse_products(source), 1).values()
    return [(str(row[2]), *row[3:]) for row in latest_rows]


def get_latest_employees(source):
    return [
        row[2:]
        for row in by_hand.get_latest_records(
            by_hand.parse_employees(source)[0], 1
        ).values()
    ]


def reference_upsert(target, updates, key_width=1):
    update_keys = {row[:key_width] for row in updates}
    rows = [(*row, "kept") for row in target if row[:key_width] not in update_keys]
    for row in updates:
        matches = [
            existing for existing in target if existing[:key_width] == row[:key_width]
        ]
        rows.append(
            (
                *row,
                (
                    "inserted"
                    if not matches
                    else "unchanged" if matches == [row] else "updated"
                ),
            )
        )
    return rows


def test_read_customer_xml(spark, source, tmp_path):
    records = by_hand.customers(source)
    result = deliveries.read_customer_xml(spark, source, tmp_path)
    assert to_multiset(result) == to_multiset(row[1:] for row in records)
    rejected_ids = by_hand.parse_xml_records(source)[1] + [
        row[1] for row in records if row[3] is None
    ]
    assert get_quarantined_file_ids(
        spark, tmp_path / "quarantined_customers"
    ) == to_multiset(rejected_ids)


def test_read_product_and_region_files(spark, source, tmp_path):
    products_df = deliveries.read_product_files(spark, source)
    assert to_multiset(products_df) == to_multiset(
        row[1:] for row in by_hand.parse_products(source)
    )
    expected_regions = to_multiset(
        row[1:] for row in by_hand.parse_feed_lines(source, "regions", 4)
    )
    assert (
        to_multiset(deliveries.read_region_files(spark, source, tmp_path))
        == expected_regions
    )
    assert to_multiset(Table(spark, tmp_path / "dim_region").read()) == expected_regions


def test_quarantine_records_rejection_reason(spark, tmp_path):
    file = (7, "products", "2010-01-04", "1|Cola\n2|Cola|1 Liter|extra\nx|Tonic")
    result = deliveries.read_product_files(
        spark, write_source(tmp_path / "in", delimited_files=[file]), tmp_path
    )
    assert to_multiset(result) == to_multiset(
        [(7, 1, "Cola", None), (7, None, "Tonic", None)]
    )
    assert set(to_multiset(Table(spark, tmp_path / "quarantined_products").read())) == {
        (7, "too many fields", "2|Cola|1 Liter|extra"),
        (7, "unreadable id", '{"product_id":"x","detail":"Tonic"}'),
    }


def test_read_employee_workbooks(spark, source, tmp_path):
    rows, corrupt_file_ids = by_hand.parse_employees(source)
    result = deliveries.read_employee_workbooks(spark, source, tmp_path)
    assert to_multiset(result) == to_multiset(row[1:] for row in rows)
    rejected_ids = corrupt_file_ids + [row[1] for row in rows if row[2] is None]
    assert get_quarantined_file_ids(
        spark, tmp_path / "quarantined_employees"
    ) == to_multiset(rejected_ids)


def test_discover_xml_fields(spark, source):
    occurrences_by_field = defaultdict(list)
    for _, file_id, feed, fields in by_hand.parse_xml_records(source)[0]:
        for name, value in fields.items():
            occurrences_by_field[feed, name].append((file_id, value))
    expected = []
    for key, occurrences in occurrences_by_field.items():
        non_empty = [value for _, value in occurrences if value]
        all_integers = non_empty and all(
            re.fullmatch("[+-]?[0-9]{1,18}", value) for value in non_empty
        )
        data_type = "bigint" if all_integers else "string"
        expected.append(
            (*key, len(occurrences), len(non_empty), len(dict(occurrences)), data_type)
        )
    assert to_multiset(deliveries.discover_xml_fields(spark, source)) == to_multiset(
        expected
    )
