"""Tests for JDBC reads, using the in-memory Derby bundled with Spark (no port is opened)."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from bevmart.sources.database import Database
from bevmart.sources.tables import read_table
from tests.support import create_sales_database

MAX_BIGINT = 2**63 - 1
NOON = datetime(2009, 3, 8, 12, 0, 0, 123456)
BILLS = [
    (1, "East ", 1, NOON, 7, 8),
    (1, "", 1, None, None, None),
    (None, None, 2, NOON, 7, 8),
    (MAX_BIGINT, "North", MAX_BIGINT, NOON, 7, 8),
    (-MAX_BIGINT, "West", 3, NOON, 7, 8),
]
LINES = [(1, 5, 2), (1, 5, 2), (MAX_BIGINT, None, -1), (None, 5, 1), (99, 5, 1)]
EXPECTED_JOINED_ROWS = [
    *[(*BILLS[0], 5, 2), (*BILLS[1], 5, 2)] * 2,
    (*BILLS[2], None, None),
    (*BILLS[3], None, -1),
    (*BILLS[4], None, None),
]


@pytest.fixture(scope="module")
def database(spark):
    return create_sales_database(spark, billing=BILLS, billing_detail=LINES)


def test_outlier_ids_do_not_skew_partitions(spark):
    bills = [
        (bill_id, None, 1, None, 1, 1)
        for bill_id in [*range(90), MAX_BIGINT, -MAX_BIGINT]
    ]
    df = read_table(
        spark, {"billing": create_sales_database(spark, billing=bills)}, "billing"
    )
    row_counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(row_counts) == 3 and sum(row_counts) == 92 and max(row_counts) <= 50


def test_repr_hides_credentials():
    # The URL and password are dummy values.
    assert "made-up" not in repr(
        Database("jdbc:x://u:made-up@host", {"password": "made-up"})
    )
