"""Read cells from the first sheet of an .xlsx workbook (ECMA-376)."""

import io
import posixpath
import re
from collections.abc import Iterator
from xml.etree import ElementTree
from zipfile import ZipFile

from bevmart.sources.cells import Cell, format_numeric_cell, is_date_format


def first_sheet_cells(content: bytes) -> Iterator[Cell]:
    """Yield the cells of the first sheet in tab order, whatever its file name in the archive."""
    with ZipFile(io.BytesIO(content)) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        part_paths = _get_part_paths(archive)
        first_sheet = workbook.find("{*}sheets/{*}sheet")
        (relationship_id,) = (
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        properties = workbook.find("{*}workbookPr")
        is_date1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        strings = [
            _extract_text(item)
            for item in _read_optional_part(archive, part_paths, "sharedStrings")
        ]
        date_styles = _find_date_styles(
            _read_optional_part(archive, part_paths, "styles")
        )

        with archive.open(part_paths[relationship_id]) as sheet_file:
            row = -1
            for _, element in ElementTree.iterparse(sheet_file):
                if element.tag.rpartition("}")[2] != "row":
                    continue
                row, column = int(element.get("r", row + 2)) - 1, -1
                for cell in element.iterfind("{*}c"):
                    column = (
                        _parse_column_index(cell.get("r"))
                        if cell.get("r")
                        else column + 1
                    )
                    yield row, column, _parse_cell_value(
                        cell, strings, date_styles, is_date1904
                    )
                element.clear()


def _get_part_paths(archive: ZipFile) -> dict[str, str]:
    """Return the paths of the workbook's parts, keyed by both relationship id and type."""
    part_paths = {}
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        path = posixpath.normpath(
            posixpath.join("/xl", relationship.get("Target"))
        ).lstrip("/")
        part_paths[relationship.get("Id")] = part_paths[
            posixpath.basename(relationship.get("Type"))
        ] = path
    return part_paths


def _read_optional_part(
    archive: ZipFile, part_paths: dict[str, str], kind: str
) -> ElementTree.Element:
    path = part_paths.get(kind, f"xl/{kind}.xml")
    return ElementTree.fromstring(
        archive.read(path) if path in archive.namelist() else "<none/>"
    )


def _find_date_styles(styles: ElementTree.Element) -> set[int]:
    formats = styles.iterfind("{*}numFmts/{*}numFmt")
    custom_formats = {
        int(entry.get("numFmtId")): entry.get("formatCode", "") for entry in formats
    }
    return {
        index
        for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if is_date_format(int(style.get("numFmtId", 0)), custom_formats)
    }


def _parse_column_index(cell_ref: str) -> int:
    column_number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1


def _extract_text(item: ElementTree.Element) -> str:
    runs = item.findall("{*}t") + item.findall("{*}r/{*}t")
    text = "".join(run.text or "" for run in runs)
    return re.sub("_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)


def _parse_cell_value(
    cell: ElementTree.Element,
    strings: list[str],
    date_styles: set[int],
    is_date1904: bool,
) -> str | None:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(_extract_text(item) for item in cell.iterfind("{*}is"))
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "s":
        return strings[int(raw_value)]
    if cell_type == "n":
        return format_numeric_cell(
            raw_value, int(cell.get("s", 0)) in date_styles, is_date1904
        )
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    return raw_value[:10] if cell_type == "d" else raw_value
