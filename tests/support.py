"""Test helpers for building small input tables and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from numbers import Number
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bevmart.definitions import with_shared_ctes
from bevmart.sources.database import Database
from bevmart.sources.schemas import SCHEMAS
from bevmart.storage.filesystem import HadoopFolder

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "date": pa.date32(),
    "decimal(4,2)": pa.decimal128(4, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def build_arrow_table(table: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the declared schema. Timestamps and decimals may be strings."""
    rows = list(rows)
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows]).cast(ARROW_TYPES[dtype])
            for index, (name, dtype) in enumerate(columns)
        }
    )


def write_source(source_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every source table as Parquet and return the directory. Omitted tables are empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            build_arrow_table(table, tables.get(table, [])),
            source_dir / f"{table}.parquet",
        )
    return str(source_dir)


def create_sales_database(spark: SparkSession, **tables: Iterable[tuple]) -> Database:
    """Create an in-memory Derby database in the Spark JVM and load the given tables."""
    url = f"jdbc:derby:memory:test{uuid4().hex}"
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    with closing(
        java.sql.DriverManager.getConnection(f"{url};create=true")
    ) as connection:
        execute = connection.createStatement().execute
        for table, rows in tables.items():
            columns = (
                SCHEMAS[table].replace("string", "varchar(99)").replace("_ntz", "")
            )
            execute(f"CREATE TABLE {table} ({columns})")
            for row in collect_tuples(build_arrow_table(table, rows)):
                execute(
                    f"INSERT INTO {table} VALUES ({', '.join(map(_sql_literal, row))})"
                )
    return Database(url, connections=3)


def _sql_literal(value: object) -> str:
    return (
        "NULL"
        if value is None
        else str(value) if isinstance(value, Number) else f"'{value}'"
    )


def run_sql(source_dir: str | Path, query: str) -> pa.Table:
    """Run a self-contained DuckDB query against the tables in a source directory."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def select(source_dir: str | Path, query: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared CTEs and return its rows."""
    return collect_tuples(run_sql(source_dir, with_shared_ctes(query)))


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(result: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, for order-independent comparisons."""
    return Counter(collect_tuples(result) if isinstance(result, DataFrame) else result)


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles use a small tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    types = {field.name: field.type for field in expected.schema}
    assert [(field.name, field.type) for field in actual.schema] == list(types.items())
    assert actual.num_rows == expected.num_rows
    columns_doubles_last = sorted(types, key=lambda name: types[name] == pa.float64())
    sort_keys = [(name, "ascending") for name in columns_doubles_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, dtype in types.items():
        if dtype == pa.float64():
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rpartition("== Initial Plan ==")[0] or plan


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each stage run inside the block."""
    sc, stages = spark.sparkContext, []

    def get_executed_stages() -> dict:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        no_quantiles = sc._gateway.new_array(spark._jvm.double, 0)
        scala_stages = (
            sc._jsc.sc().statusStore().stageList(None, False, False, no_quantiles, None)
        )
        java_stages = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            scala_stages
        )
        return {
            stage.stageId(): stage for stage in java_stages if stage.numCompleteTasks()
        }

    last_stage_id = max(get_executed_stages(), default=-1)
    yield stages
    stages += [
        stage
        for stage_id, stage in get_executed_stages().items()
        if stage_id > last_stage_id
    ]


def list_parquet_files(directory: Path) -> set[Path]:
    """List all Parquet files under a directory, recursively."""
    return set(directory.rglob("*.parquet"))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(table: str, version: int = 1) -> Iterator[None]:
    """Simulate a crash after a table's files are written but before the version is committed."""
    original_publish = HadoopFolder.publish_text

    def publish_or_crash(folder: HadoopFolder, name: str, text: str) -> None:
        if (
            folder.path.endswith(f"/{table}/_versions")
            and json.loads(text)["number"] == version
        ):
            raise SimulatedCrash(table)
        original_publish(folder, name, text)

    with patch.object(HadoopFolder, "publish_text", publish_or_crash):
        yield
