"""Parse XML documents into records, one per child of the root element.

Documents are parsed in a Python UDF because `from_xml` can neither discover fields that are not
declared in a schema nor detect content after the root element, as when two exports have been
concatenated into one file.
"""

import sys
from collections.abc import Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from bevmart.functions.text import WHITESPACE
from bevmart.sources.files import get_metadata_columns

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RECORDS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("tag", pa.string()),
            ("fields", pa.map_(pa.string(), pa.string())),
            ("problem", pa.string()),
        ]
    )
)


def parse_xml_records(files: DataFrame) -> DataFrame:
    """Return one row per record with its `tag` and a `fields` map, without requiring a schema.

    Fields are the record's attributes and child elements, keyed by lowercase name; an element takes
    precedence over an attribute of the same name. Values are trimmed, and blanks become null. A
    malformed document produces a single row with `problem` set and none of its records.
    """
    parse_udf = F.arrow_udf(_parse_documents, from_arrow_type(_RECORDS_ARROW_TYPE))
    raw_content = F.when(F.col("problem").isNotNull(), F.col("content"))
    records_df = files.select("*", F.inline(parse_udf("content")))
    return records_df.select(
        *get_metadata_columns(files),
        "tag",
        "fields",
        "problem",
        raw_content.alias("raw"),
    )


def parse_xml(
    files: DataFrame, columns: Sequence[str], tag: str | None = None
) -> DataFrame:
    """Extract the given fields as string columns, optionally filtering records by `tag`."""
    records_df = parse_xml_records(files)
    if tag is not None:
        records_df = records_df.where(
            (F.col("tag") == tag) | F.col("problem").isNotNull()
        )
    field_cols = [F.col("fields")[name].alias(name) for name in columns]
    return records_df.select(
        *get_metadata_columns(files), *field_cols, "problem", "raw"
    )


def collect_xml_field_names(files: DataFrame, limit: int = 10_000) -> list[str]:
    """Return the sorted, distinct field names of all records. Raise if there are over `limit`."""
    names_df = (
        parse_xml_records(files)
        .select(F.explode(F.map_keys("fields")).alias("name"))
        .distinct()
    )
    if len(rows := names_df.take(limit + 1)) > limit:
        raise ValueError(
            f"The files hold over {limit} different fields; name the columns to read"
        )
    return sorted(row.name for row in rows)


def _parse_documents(documents: pa.Array) -> pa.Array:
    return pa.array(
        [_parse_document(document.as_py()) for document in documents],
        _RECORDS_ARROW_TYPE,
    )


def _parse_document(document: str | bytes | None) -> list[tuple]:
    try:
        root = ElementTree.fromstring(document or "")
    except (ElementTree.ParseError, LookupError, ValueError) as error:
        return [(None, None, f"malformed XML: {error}")]
    return [(_local_name(record.tag), _extract_fields(record), None) for record in root]


def _extract_fields(record: ElementTree.Element) -> dict[str, str | None]:
    elements = [(child.tag, "".join(child.itertext())) for child in record]
    return {
        _local_name(name).lower(): text.strip(WHITESPACE) or None
        for name, text in (*record.items(), *elements)
    }


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]
