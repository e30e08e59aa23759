"""Tests that validation preserves every row and reports all rules that a row violates."""

import pytest

from bevmart.quality.validation import (
    build_validation_rules,
    source_validation,
    get_validated_source,
)
from bevmart.sources.tables import SourceError, read_table, override_tables
from bevmart.storage.table import Table
from tests.support import to_multiset, select


def test_valid_and_quarantined_rows_reconcile_with_source(spark, awkward, tmp_path):
    source_validation(spark, awkward, tmp_path)
    validated_source = get_validated_source(spark, awkward, tmp_path)
    for name in build_validation_rules():
        quarantined_df = (
            Table(spark, tmp_path / "quarantined" / name).read().drop("broken_rules")
        )
        all_rows = to_multiset(read_table(spark, validated_source, name)) + to_multiset(
            quarantined_df
        )
        assert all_rows == to_multiset(select(awkward, f"FROM {name}"))

    for line in (
        Table(spark, tmp_path / "quarantined" / "billing_detail").read().collect()
    ):
        expected = ["line_id_missing"] * (None in (line.billing_id, line.product_id))
        assert line.broken_rules == expected + ["line_quantity_missing"] * (
            line.quantity is None
        )


def test_column_type_mismatch_raises_before_any_write(spark, awkward, tmp_path):
    lines_df = spark.createDataFrame(
        [], "billing_id bigint, product_id bigint, quantity double"
    )
    with pytest.raises(SourceError, match="quantity is double, not bigint"):
        source_validation(
            spark, override_tables(awkward, billing_detail=lines_df), tmp_path
        )
    assert not list(tmp_path.iterdir())
