"""Tests for the mart build: output tables, preflight checks, and resuming an interrupted run."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from bevmart.plans.dimensions import dim_customer, dim_customer_full, dim_product
from bevmart.sources.tables import read_table, override_tables
from bevmart.storage.table import Table
from tests.documents import build_customer_xml
from tests.support import (
    build_arrow_table,
    to_multiset,
    write_source,
)
from tests.worked_example import TABLES


def test_malformed_source_file_fails_job_instead_of_dropping_rows(spark, tmp_path):
    (tmp_path / "products.txt").write_text("1|Cola|1 Liter\n2|Cola|1 Liter|extra")
    with pytest.raises(PySparkException, match="products.txt: too many fields"):
        read_table(spark, {"products": tmp_path / "products.txt"}, "products").count()


def test_feeds_tolerate_extra_columns_and_different_column_case_and_order(
    spark, tmp_path
):
    source = write_source(tmp_path, **TABLES)
    retail = build_arrow_table("customer_retail", TABLES["customer_retail"])
    retail = retail.append_column("Phone.No", [["1", "2"]]).select([5, 4, 3, 2, 1, 0])
    uppercased = retail.rename_columns([name.upper() for name in retail.column_names])
    pq.write_table(uppercased, tmp_path / "customer_retail.parquet")

    assert (11, "Beta Shop", "Retail") in to_multiset(dim_customer(spark, source))
    full_df = dim_customer_full(spark, source)
    assert full_df.columns[-4:] == ["company", "phone.no", "email", "customer_type"]
    assert (
        11,
        "Beta Shop",
        "15/06/1990",
        "02001",
        None,
        "1",
        None,
        "Retail",
    ) in to_multiset(full_df)


def test_dim_customer_full_includes_undeclared_xml_fields(spark, empty, tmp_path):
    (tmp_path / "retail.xml").write_text(
        build_customer_xml({"customer_id": " 07", "tier": "gold"})
    )
    source = override_tables(empty, customer_retail=tmp_path / "retail.xml")
    customer = dim_customer_full(spark, source).first()
    assert (customer.customer_id, customer.tier, customer.email) == (7, "gold", None)


def test_invalid_product_ids_are_reported(spark, tmp_path):
    invalid_rows = [("17b", "Cola", None), (None, "Tonic", "")]
    source = write_source(
        tmp_path / "in", products=[("01", "Cola", None), *invalid_rows]
    )
    assert dim_product(spark, source, tmp_path).count() == 3
    assert to_multiset(
        Table(spark, tmp_path / "unreadable_product_ids").read()
    ) == to_multiset(invalid_rows)
