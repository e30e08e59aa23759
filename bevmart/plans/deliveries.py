"""Ingestion jobs for customer XML, delimited product and region files, and employee workbooks.

Each job parses its files once and writes invalid input to a quarantine table with `file_id`,
`problem` and `raw` columns. Later runs append rejected rows from files not yet in that table.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.functions.dates import CALENDAR_END
from bevmart.functions.text import parse_id
from bevmart.operators.aggregates import get_latest_records
from bevmart.operators.joins import anti_join
from bevmart.operators.sizes import repartition_small_scan
from bevmart.plans import reports
from bevmart.sources.delimited import NULL_TOKENS, parse_delimited
from bevmart.sources.files import filter_valid_records
from bevmart.sources.schemas import get_column_names
from bevmart.sources.tables import Source, read_table, override_tables
from bevmart.sources.workbooks import parse_workbooks
from bevmart.sources.xml import parse_xml, parse_xml_records
from bevmart.storage.scratch import materialize, resolve_output_dir
from bevmart.storage.table import Table

CUSTOMER_ATTRIBUTES = ("full_name", "birth_date", "location_id", "email", "company")

# Files can arrive late, so order by the sender's export time and break ties by arrival order.
DELIVERY_ORDER = ("exported_at", "file_id")

INVALID_ID_REASON = "unreadable id"


def parse_customer_files(files: DataFrame) -> DataFrame:
    """Parse XML files from either customer feed into records with a numeric id."""
    columns = ("customer_id", *CUSTOMER_ATTRIBUTES)
    return _with_numeric_id(parse_xml(files, columns, tag="CUSTOMER"), columns)


def ingest_customers(spark: SparkSession, source: Source, output_dir: str) -> DataFrame:
    """Ingest the records of all well-formed customer files, with their file metadata columns."""
    parsed = parse_customer_files(_files(spark, source, "customer_files"))
    return _quarantine_invalid_records(
        parsed, Table(spark, f"{output_dir}/quarantined_customers")
    )


def ingest_products(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    delimiter: str = "|",
    columns: Sequence[str] = get_column_names("products"),
    null_words: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Ingest the well-formed lines of all product files. The first column must be the id."""
    files = _files(spark, source, "delimited_files").where(F.col("feed") == "products")
    parsed = parse_delimited(files.drop("feed"), columns, delimiter, null_words)
    quarantine = Table(spark, f"{output_dir}/quarantined_products")
    return _quarantine_invalid_records(_with_numeric_id(parsed, columns), quarantine)


def ingest_employees(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    columns: Sequence[str] = get_column_names("employees"),
) -> DataFrame:
    """Ingest the rows of all readable employee workbooks. The first column must be the id."""
    parsed = parse_workbooks(_files(spark, source, "employee_workbooks"), columns)
    quarantine = Table(spark, f"{output_dir}/quarantined_employees")
    return _quarantine_invalid_records(_with_numeric_id(parsed, columns), quarantine)


def read_customer_xml(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return one typed row per record in the delivered customer files.

    Malformed files and records with an invalid id are written to `quarantined_customers`. Records
    with an invalid id are also returned, with a null id.
    """
    return ingest_customers(spark, source, resolve_output_dir(spark, output)).drop(
        "exported_at"
    )


def read_product_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    delimiter: str = "|",
    columns: Sequence[str] = get_column_names("products"),
    null_words: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Return one row per line in the delivered product files, parsing the padded id as a number.

    Malformed lines and lines with an invalid id are written to `quarantined_products`. Lines with
    an invalid id are also returned, with a null id.
    """
    output_dir = resolve_output_dir(spark, output)
    products = ingest_products(
        spark, source, output_dir, delimiter, columns, null_words
    )
    return products.drop("exported_at")


def read_region_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    delimiter: str = "|",
    columns: Sequence[str] = get_column_names("regions"),
    null_words: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Load the delivered region files into `dim_region`, keeping all fields as strings.

    Malformed lines are written to `quarantined_regions`.
    """
    output_dir = resolve_output_dir(spark, output)
    files = _files(spark, source, "delimited_files").where(F.col("feed") == "regions")
    parsed = parse_delimited(
        files.select("file_id", "content"), columns, delimiter, null_words
    )
    regions = _quarantine_invalid_records(
        parsed, Table(spark, f"{output_dir}/quarantined_regions")
    )
    return Table(spark, f"{output_dir}/dim_region").write(regions).read()


def read_employee_workbooks(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    columns: Sequence[str] = get_column_names("employees"),
) -> DataFrame:
    """Return the employee rows in the delivered workbooks (.xlsx or binary .xls).

    Unreadable workbooks and rows with an invalid id are written to `quarantined_employees`. Rows
    with an invalid id are also returned, with a null id.
    """
    employees = ingest_employees(
        spark, source, resolve_output_dir(spark, output), columns
    )
    return employees.drop("exported_at")


def discover_xml_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the fields in each XML feed: record, non-null and file counts, and inferred type.

    Run this on a new sender's files before declaring a schema for them.
    """
    files = _files(spark, source, "customer_files")
    field_values = filter_valid_records(parse_xml_records(files)).select(
        "feed", "file_id", F.explode("fields").alias("field", "value")
    )
    all_integers = F.bool_and(F.col("value").rlike(r"\A[+-]?[0-9]{1,18}\z"))
    return field_values.groupBy("feed", "field").agg(
        F.count("*").alias("records"),
        F.count("value").alias("filled"),
        F.count_distinct("file_id").alias("files"),
        F.when(all_integers, "bigint").otherwise("string").alias("inferred_type"),
    )


def age_report_from_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build `liters_by_beverage_age` from the latest delivered record per customer and product."""
    output_dir = resolve_output_dir(spark, output)
    products = get_latest_records(
        ingest_products(spark, source, output_dir), ["product_id"], DELIVERY_ORDER
    )
    customer_records = ingest_customers(spark, source, output_dir)
    customers = get_latest_records(
        customer_records, ["feed", "customer_id"], DELIVERY_ORDER
    )
    return reports.age_report(
        spark, override_tables(source, products=products), customers
    )


def employee_report_from_workbooks(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    age_on: date = CALENDAR_END,
) -> DataFrame:
    """Build `revenue_by_employee_profile` from the latest delivered record per employee."""
    records = ingest_employees(spark, source, resolve_output_dir(spark, output))
    updated_source = override_tables(
        source, employees=get_latest_records(records, ["employee_id"], DELIVERY_ORDER)
    )
    return reports.revenue_by_employee_profile(spark, updated_source, age_on)


def get_rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the rows that failed parsing, in the quarantine table's schema."""
    return parsed.where(F.col("problem").isNotNull()).select(
        "file_id", "problem", "raw"
    )


def _files(spark: SparkSession, source: Source, table: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, source, table), megabytes_per_core=32
    )


def _with_numeric_id(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the first column as a numeric id and flag the records where parsing fails."""
    numeric_id = parse_id(columns[0])
    has_invalid_id = F.col("problem").isNull() & numeric_id.isNull()
    raw_record = F.to_json(F.struct(*columns)).cast(parsed.schema["raw"].dataType)
    return parsed.withColumns(
        {
            columns[0]: numeric_id,
            "problem": F.when(has_invalid_id, INVALID_ID_REASON).otherwise(
                F.col("problem")
            ),
            "raw": F.when(has_invalid_id, raw_record).otherwise(F.col("raw")),
        }
    )


def _quarantine_invalid_records(parsed: DataFrame, quarantine: Table) -> DataFrame:
    """Quarantine rejected rows and return parsed records, including those with an invalid id."""
    parsed = materialize(parsed)
    if not quarantine.exists():
        quarantine.write(get_rejected_rows(parsed))
    elif not (
        new_rejects := anti_join(
            get_rejected_rows(parsed), quarantine.read(), "file_id"
        )
    ).isEmpty():
        quarantine.append(new_rejects)
    is_well_formed = F.col("problem").isNull() | (F.col("problem") == INVALID_ID_REASON)
    return parsed.where(is_well_formed).drop("problem", "raw")
