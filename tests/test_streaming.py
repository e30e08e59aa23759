"""Tests that streaming results do not depend on micro-batch boundaries or restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bevmart.definitions import get_sql_definition
from bevmart.jobs import JOBS
from bevmart.sources.tables import SourceError, override_tables
from bevmart.storage.table import Table
from bevmart.streaming.bills import stream_distinct_bills
from bevmart.streaming.customers import stream_customer_files, stream_customer_visits
from tests import by_hand
from tests.documents import build_customer_xml
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    to_multiset,
    run_sql,
    select,
    stopping_at,
    list_parquet_files,
    write_source,
)

# Job name -> (streaming input tables, last table written in each micro-batch).
STREAMS = {
    "stream_daily_customer_sales": (["billing"], "totals"),
    "stream_bill_line_join": (["billing", "billing_detail"], "billing_detail"),
    "stream_beverage_revenue": (["billing_detail"], "totals"),
    "stream_distinct_bills": (["billing"], "quarantined"),
    "stream_region_totals_with_changes": (["billing_changes"], "changes_seen"),
    "stream_top_products_by_region": (["billing"], "rankings"),
    "stream_customer_visits": (["billing"], "visits"),
}


def write_input_files(input_dir: Path, table: str, *batches: list[tuple]) -> Path:
    """Write one Parquet file per batch of rows to a stream's input directory."""
    input_dir.mkdir(exist_ok=True)
    for rows in batches:
        pq.write_table(
            build_arrow_table(table, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
    return input_dir


def split_into_random_thirds(source: str, table: str) -> list[list[tuple]]:
    rows = select(source, f"FROM {table}")
    random.Random(table).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def test_customer_files_stream_resumes_and_keeps_latest_records(
    spark, source, tmp_path
):
    with stopping_at("quarantined", version=2), pytest.raises(StreamingQueryException):
        stream_customer_files(spark, source, tmp_path)
    records = by_hand.customers(source)
    expected = [
        (*row[2:], row[1], row[0])
        for row in by_hand.get_latest_records(records, 2).values()
    ]
    assert to_multiset(stream_customer_files(spark, source, tmp_path)) == to_multiset(
        expected
    )
    rejected_count = len(by_hand.parse_xml_records(source)[1]) + sum(
        row[3] is None for row in records
    )
    assert (
        Table(spark, tmp_path / "stream_customer_files/quarantined").read().count()
        == rejected_count
    )


def test_redelivered_rows_are_deduplicated_across_runs(spark, awkward, tmp_path):
    expected = run_sql(awkward, get_sql_definition(stream_distinct_bills))
    for _ in range(2):
        source = {
            "billing": write_input_files(
                tmp_path / "in", "billing", select(awkward, "FROM billing")
            )
        }
        assert_same_rows(stream_distinct_bills(spark, source, tmp_path), expected)


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    input_dir = write_input_files(
        tmp_path / "in", "billing", [(1, "North", 2, "2009-01-01", 3, 4)]
    )
    assert stream_distinct_bills(spark, {"billing": input_dir}, tmp_path).count() == 1
    write_input_files(input_dir, "billing", [(2, "North", 2, "2005-01-01", 3, 4)])
    os.utime(input_dir / "1.parquet", (1, 1))
    assert stream_distinct_bills(spark, {"billing": input_dir}, tmp_path).count() == 2


def test_resuming_with_different_parameters_raises(spark, empty, tmp_path):
    stream_customer_visits(spark, empty, tmp_path)
    with pytest.raises(ValueError, match="gap_minutes"):
        stream_customer_visits(spark, empty, tmp_path, gap_minutes=5)


def test_late_bill_merges_visits_across_month_boundary(spark, tmp_path):
    def ingest_and_count_bills_per_visit(*timestamps):
        input_dir = write_input_files(
            tmp_path / "in", "billing", [(1, "North", 2, ts, 3, 4) for ts in timestamps]
        )
        visits_df = stream_customer_visits(spark, {"billing": input_dir}, tmp_path)
        return sorted(visit.bills for visit in visits_df.collect())

    assert ingest_and_count_bills_per_visit(
        "2009-01-31 23:10", "2009-01-31 23:40", "2009-02-01 00:40"
    ) == [1, 2]
    assert ingest_and_count_bills_per_visit("2009-02-01 00:10") == [4]


def test_modified_source_file_raises(spark, tmp_path):
    bills = [(billing_id, "North", 2, "2009-01-01", 3, 4) for billing_id in (1, 2)]
    for _ in range(2):
        source = write_source(tmp_path / "in", billing=bills[:1])
        assert stream_distinct_bills(spark, source, tmp_path).count() == 1
    with pytest.raises(SourceError, match="billing has changed"):
        stream_distinct_bills(
            spark, write_source(tmp_path / "in", billing=bills), tmp_path
        )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_daily_customer_sales", "billing"),
        ("stream_customer_visits", "billing"),
        ("stream_distinct_bills", "billing"),
        ("stream_bill_line_join", "billing"),
        ("stream_customer_files", "customer_files"),
    ],
)
def test_late_row_has_bounded_write_amplification(spark, sample, tmp_path, name, table):
    late_row = {
        "billing": (5_000_000_001, "North", 1, "2007-07-07 07:00", 1, 1),
        "customer_files": (
            10**6,
            "Retail",
            "2010-02-02",
            build_customer_xml({"customer_id": 1}),
        ),
    }[table]
    input_dir = write_input_files(
        tmp_path / "in", table, select(sample, f"FROM {table}")
    )
    source = override_tables(sample, **{table: input_dir})
    JOBS[name](spark, source, tmp_path / "out")
    existing_files = list_parquet_files(tmp_path / "out")
    write_input_files(input_dir, table, [late_row])
    JOBS[name](spark, source, tmp_path / "out")
    new_files = list_parquet_files(tmp_path / "out") - existing_files
    assert 0 < sum(pq.read_metadata(file).num_rows for file in new_files) <= 12
