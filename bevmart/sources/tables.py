"""Read input tables by name, regardless of their location or format.

Every job takes a `source`: either a directory containing `<table>.parquet` for each table, or a
mapping from table names to any of:

- a Parquet file or directory;
- a file path or glob pattern ending in `.xml`, `.txt` (pipe-delimited), `.xls` or `.xlsx`;
- a `Database` that has a table of that name;
- a DataFrame.
"""

import os
from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, LongType, StructType

from bevmart.functions.text import parse_id
from bevmart.operators.frames import lowercase_columns
from bevmart.sources.database import Database
from bevmart.sources.delimited import parse_delimited, text_lines
from bevmart.sources.files import require_valid_records, whole_files
from bevmart.sources.schemas import SCHEMAS, get_column_names
from bevmart.sources.workbooks import parse_workbooks
from bevmart.sources.xml import parse_xml, collect_xml_field_names

Location = str | Database | DataFrame
Source = str | os.PathLike | Mapping[str, Location | os.PathLike]

# File extension -> (reader, parser).
_FILE_READERS = {
    ".xml": (whole_files, parse_xml),
    ".txt": (text_lines, parse_delimited),
    ".xls": (whole_files, parse_workbooks),
    ".xlsx": (whole_files, parse_workbooks),
}

_FOOTER_CLASSES = (
    "org.apache.parquet.hadoop.ParquetFileReader",
    "org.apache.hadoop.fs.Path",
    "java.net.URI",
)


class SourceError(ValueError):
    """An input table is missing or does not match its declared schema."""


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a table with its declared schema, regardless of the stored column order and case.

    Raises `SourceError` if a column is missing. In a Parquet directory, only one file is checked.
    """
    location = get_table_location(source, table)
    if is_parquet(location):
        df = spark.read.schema(SCHEMAS[table]).parquet(location)
        if set(get_column_names(table)) <= _read_footer_columns(df):
            return df
    schema = StructType.fromDDL(SCHEMAS[table])
    raw_df = _load_table(spark, location, table, get_column_names(table))
    if missing := [name for name in schema.names if name not in raw_df.columns]:
        raise SourceError(f"{table} has no column {', '.join(missing)}")
    return raw_df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def read_tables(spark: SparkSession, source: Source, *tables: str) -> list[DataFrame]:
    """Read several tables with `read_table`."""
    return [read_table(spark, source, table) for table in tables]


def read_raw_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read all columns of a table, including undeclared ones, with lowercase names."""
    location, columns = get_table_location(source, table), get_column_names(table)
    if isinstance(location, str) and _get_extension(location) == ".xml":
        xml_fields = collect_xml_field_names(whole_files(spark, location))
        columns += tuple(name for name in xml_fields if name not in columns)
    return _load_table(spark, location, table, columns)


def validate_sources(
    spark: SparkSession, source: Source, tables: Iterable[str]
) -> None:
    """Raise one `SourceError` listing every missing table, missing column and type mismatch."""
    errors = []
    for table in tables:
        try:
            actual_schema = _load_table(
                spark, get_table_location(source, table), table, get_column_names(table)
            ).schema
        except (AnalysisException, SourceError) as error:
            errors.append(f"{table} cannot be read: {str(error).splitlines()[0]}")
            continue
        for field in StructType.fromDDL(SCHEMAS[table]):
            if field.name not in actual_schema.names:
                errors.append(f"{table} has no column {field.name}")
            elif not _is_lossless_cast(
                actual_type := actual_schema[field.name].dataType, field.dataType
            ):
                expected_type = field.dataType.simpleString()
                errors.append(
                    f"{table}.{field.name} is {actual_type.simpleString()}, not {expected_type}"
                )
    if errors:
        raise SourceError("; ".join(errors))


def override_tables(source: Source, **overrides: Location) -> Source:
    """Return a copy of the source with the given table locations overridden."""
    if not isinstance(source, Mapping):
        source = {table: get_table_location(source, table) for table in SCHEMAS}
    return {**source, **overrides}


def get_table_location(source: Source, table: str) -> Location:
    """Resolve the location of a table in a source."""
    if not isinstance(source, Mapping):
        return f"{os.fspath(source).rstrip('/')}/{table}.parquet"
    if table not in source:
        raise SourceError(f"No location is given for {table}")
    location = source[table]
    return os.fspath(location) if isinstance(location, os.PathLike) else location


def is_parquet(location: Location) -> bool:
    """Return whether a location is a path without the extension of another supported format."""
    return isinstance(location, str) and _get_extension(location) not in _FILE_READERS


def _load_table(
    spark: SparkSession, location: Location, table: str, columns: Sequence[str]
) -> DataFrame:
    """Load a table from a location. `columns` provides the field names for schemaless formats."""
    if isinstance(location, DataFrame):
        df = location
    elif isinstance(location, Database):
        partition_column = next(iter(_get_id_columns(table)), None)
        df = location.query(
            spark, f"SELECT * FROM {table}", partition_column, split_table=table
        )
    elif is_parquet(location):
        df = spark.read.parquet(location)
    else:
        read_files, parse = _FILE_READERS[_get_extension(location)]
        df = require_valid_records(parse(read_files(spark, location), columns))
        df = df.withColumns({name: parse_id(name) for name in _get_id_columns(table)})
    return lowercase_columns(df)


def _read_footer_columns(df: DataFrame) -> set[str]:
    """Read lowercase column names from one Parquet footer, avoiding a schema inference job."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return set(df.columns)
    reader_class, path_class, uri_class = (
        getattr(spark._jvm, name) for name in _FOOTER_CLASSES
    )
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    footer = reader_class.readFooter(hadoop_conf, path_class(uri_class(files[0])))
    fields = footer.getFileMetaData().getSchema().getFields()
    return {fields.get(index).getName().lower() for index in range(fields.size())}


def _get_extension(path: str) -> str:
    return os.path.splitext(path)[1].lower()


def _get_id_columns(table: str) -> list[str]:
    schema = StructType.fromDDL(SCHEMAS[table])
    return [field.name for field in schema if field.dataType == LongType()]


def _is_lossless_cast(from_type: DataType, to_type: DataType) -> bool:
    """Return whether every value of `from_type` can be cast to `to_type` without loss."""
    if isinstance(from_type, DecimalType) and isinstance(to_type, DecimalType):
        integer_digits = to_type.precision - to_type.scale
        return (
            from_type.scale <= to_type.scale
            and from_type.precision - from_type.scale <= integer_digits
        )
    return from_type == to_type or (
        isinstance(from_type, IntegralType) and to_type == LongType()
    )
