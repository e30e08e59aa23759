"""Tests for atomic table writes and for scratch storage in the checkpoint directory."""

from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bevmart.operators.aggregates import sum_by
from bevmart.storage.scratch import resolve_output_dir, get_checkpoint_dir, workspace
from bevmart.storage.table import Table, Transaction, partition_by_month
from tests.support import to_multiset

JANUARY = date(2009, 1, 5)
FEBRUARY = date(2009, 2, 5)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "with space", partition_by_month("day"))


def rows(spark, *values):
    return spark.createDataFrame(values, "day date, n int")


def test_partitions_are_overwritten_cleared_and_appended_independently(spark, table):
    table.write(rows(spark, (JANUARY, 1), (FEBRUARY, 2), (None, 3)))
    null_date_dirs = [
        folder for folder in table.folders() if folder.endswith("=unknown")
    ]
    table.rewrite(["2009-01", "2009-02"], rows(spark, (JANUARY, 10)))
    table.append(rows(spark, (JANUARY, 11)))
    assert to_multiset(table.read()) == to_multiset(
        [(JANUARY, 10), (JANUARY, 11), (None, 3)]
    )
    assert to_multiset(table.read(["unknown"])) == to_multiset([(None, 3)])
    assert null_date_dirs[0] in table.folders()


def test_failed_write_preserves_existing_rows(spark, table):
    table.write(rows(spark, (JANUARY, 1)))
    failing_df = rows(spark, (JANUARY, 2), (FEBRUARY, 0)).withColumn(
        "n", 2 % F.col("n")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        Table(spark, table.path, table.partitioning, clustered=True).write(failing_df)
    assert to_multiset(table.read()) == to_multiset([(JANUARY, 1)])


def test_append_with_same_tag_is_idempotent(spark, table):
    for tag in ("first", "first", "second"):
        table.append(rows(spark, (JANUARY, 1)), tag)
    assert table.read().count() == 2


def test_compaction_preserves_rows_and_tag(spark, table):
    for tag in ("first", "second"):
        table.append(rows(spark, (JANUARY, 1)), tag)
    assert len(table.compact().folders()) == 1
    assert table.has("second") and table.read().count() == 2


def test_tiered_compaction_merges_and_aggregates_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("bevmart.storage.table.FOLDERS_PER_TIER", 2)
    sum_by_day = partial(sum_by, keys=["day"], measures=["n"])
    table = Table(spark, tmp_path, partition_by_month("day"), combine=sum_by_day)
    (february_dir,) = table.append(rows(spark, (FEBRUARY, 1))).folders()
    for batch_id in range(1, 7):
        table.append(rows(spark, (JANUARY, 1)), f"batch-{batch_id}")
        assert len(table.folders()) == 1 + batch_id.bit_count() and table.has(
            f"batch-{batch_id}"
        )
    assert to_multiset(table.read()) == to_multiset([(JANUARY, 6), (FEBRUARY, 1)])
    assert february_dir in table.folders()


def test_transaction_commits_writes_atomically(spark, tmp_path):
    def read_values() -> list[int]:
        return [Table(spark, tmp_path / name).read().first().n for name in "ab"]

    def write_value(
        value: int, table_names: str, transaction: Transaction | None
    ) -> None:
        for name in table_names:
            table = Table(spark, tmp_path / name, transaction=transaction)
            assert table.write(rows(spark, (JANUARY, value))).read().first().n == value

    write_value(1, "ab", None)
    write_value(2, "ab", Transaction(spark, tmp_path))
    write_value(3, "a", second_transaction := Transaction(spark, tmp_path))
    assert read_values() == [1, 1]
    second_transaction.commit()
    assert read_values() == [3, 1]


def test_orphaned_directories_are_listed_but_not_deleted(spark, table):
    table.write(rows(spark, (JANUARY, 1), (FEBRUARY, 2)))
    january_dir, _ = table.folders()
    Table(spark, table.path, table.partitioning).rewrite(
        ["2009-01"], rows(spark, (JANUARY, 3))
    )
    assert table.leftovers() == [f"{table.path}/{january_dir}"]
    assert Path(table.path, january_dir).exists()


def test_read_raises_for_missing_table_but_not_for_empty_table(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.write(rows(spark)).read().columns == ["day", "n"]


def test_cleanup_deletes_only_superseded_files_from_current_run(spark, tmp_path):
    previous_run_dirs = (
        Table(spark, tmp_path).write(rows(spark, (JANUARY, 0))).folders()
    )
    table = Table(spark, tmp_path)
    current_run_dirs = [
        table.write(rows(spark, (JANUARY, n))).folders()[0] for n in (1, 2, 3)
    ]
    assert (
        sorted(path.name for path in tmp_path.glob("write-*"))
        == previous_run_dirs + current_run_dirs[1:]
    )


def test_workspace_is_created_in_checkpoint_dir_and_cleaned_up(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    assert resolve_output_dir(spark, None).startswith(get_checkpoint_dir(spark))
    with workspace(spark) as scratch:
        data_file = Path(
            scratch.keep("numbers", spark.range(3))
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert data_file.exists() and data_file.is_relative_to(checkpoint_dir)
    assert not data_file.exists() and checkpoint_dir.exists()


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
