"""Plain Python reference parsers for raw input files, independent of the library's parsers."""

import csv
import io
import re
from collections.abc import Iterable
from datetime import date, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zipfile import BadZipFile, ZipFile

from tests.support import select

NULL_TOKENS = {"", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None"}
CUSTOMER_FIELDS = ("full_name", "birth_date", "location_id", "email", "company")


def parse_id(text: str | None) -> int | None:
    number = int(text) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", text or "") else None
    return number if number is not None and -(2**63) <= number < 2**63 else None


def text_of(node) -> str:
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(text_of, node.childNodes))


def elements(node) -> list:
    return [child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE]


def parse_xml_records(source: str) -> tuple[list[tuple], list[int]]:
    """Return (exported_at, file_id, feed, fields) per record, and the ids of malformed files."""
    records, malformed_ids = [], []
    for file_id, feed, exported_at, content in select(source, "FROM customer_files"):
        try:
            root = minidom.parseString(content).documentElement
        except ExpatError:
            malformed_ids.append(file_id)
            continue
        for record in elements(root):
            pairs = record.attributes.items() + [
                (e.tagName, text_of(e)) for e in elements(record)
            ]
            fields = {name.lower(): value.strip() or None for name, value in pairs}
            records.append((exported_at, file_id, feed, fields))
    return records, malformed_ids


def customers(source: str) -> list[tuple]:
    """Return (exported_at, file_id, feed, customer_id, *CUSTOMER_FIELDS) per record."""
    return [
        (
            *file_metadata,
            parse_id(fields.get("customer_id")),
            *map(fields.get, CUSTOMER_FIELDS),
        )
        for *file_metadata, fields in parse_xml_records(source)[0]
    ]


def parse_feed_lines(source: str, feed: str, num_fields: int) -> list[tuple]:
    """Return (exported_at, file_id, *fields) for each valid line of a feed."""
    return [
        (
            exported_at,
            file_id,
            *(
                None if f in NULL_TOKENS else f
                for f in (fields + [""] * num_fields)[:num_fields]
            ),
        )
        for file_id, _, exported_at, content in select(
            source, f"FROM delimited_files WHERE feed = '{feed}'"
        )
        for fields in csv.reader(re.split("\r?\n", content), delimiter="|")
        if "|".join(fields).strip(" \t") and len(fields) <= num_fields
    ]


def parse_products(source: str) -> list[tuple]:
    return [
        (*row[:2], parse_id(row[2]), *row[3:])
        for row in parse_feed_lines(source, "products", 3)
    ]


def parse_employees(source: str) -> tuple[list[tuple], list[int]]:
    """Return (exported_at, file_id, seven fields) per employee row, and the ids of malformed files."""
    rows, malformed_ids = [], []
    for file_id, exported_at, content in select(source, "FROM employee_workbooks"):
        try:
            sheet = read_first_sheet(ZipFile(io.BytesIO(content)))
        except BadZipFile:
            malformed_ids.append(file_id)
            continue
        rows += [
            (exported_at, file_id, parse_id(row[0]), *row[1:])
            for row in sheet[1:]
            if any(row)
        ]
    return rows, malformed_ids


def read_first_sheet(archive: ZipFile) -> list[list]:
    def find_elements(part: str, tag: str) -> list:
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheet_path = targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")]
    shared_strings = [
        text_of(item) for item in find_elements("sharedStrings.xml", "si")
    ]
    sheet = []
    for row in find_elements(sheet_path.removeprefix("/xl/"), "row"):
        values = dict.fromkeys("ABCDEFG")
        for column_letter, cell in zip("ABCDEFG", elements(row)):
            text = text_of(cell)
            if cell.getAttribute("t") == "s":
                text = shared_strings[int(text)]
            elif cell.getAttribute("s") == "1":
                text = str(date(1899, 12, 30) + timedelta(int(text)))
            values[cell.getAttribute("r")[:1] or column_letter] = text or None
        sheet.append(list(values.values()))
    return sheet


def nulls_lowest(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def get_latest_records(
    rows: Iterable[tuple], num_key_fields: int
) -> dict[tuple, tuple]:
    """Return the latest row per non-null key, breaking ties on the remaining fields.

    Rows must start with exported_at and file_id, followed by the key fields.
    """
    keyed_rows = (
        (row[2 : 2 + num_key_fields], row) for row in sorted(rows, key=nulls_lowest)
    )
    return {key: row for key, row in keyed_rows if None not in key}
