"""Builders for the XML files and Excel workbooks used as test inputs."""

import io
from collections.abc import Iterable, Mapping, Sequence
from struct import pack
from xml.sax.saxutils import escape
from zipfile import ZipFile

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_FREE, _END = 0xFFFFFFFF, 0xFFFFFFFE


def build_customer_xml(*records: Mapping[str, object]) -> str:
    """Build a customer XML file with one child element per non-null field of each record."""
    elements = (
        "".join(
            f"<{name.upper()}>{escape(str(value))}</{name.upper()}>"
            for name, value in record.items()
            if value is not None
        )
        for record in records
    )
    return f"<CUSTOMERS>{''.join(f'<CUSTOMER>{text}</CUSTOMER>' for text in elements)}</CUSTOMERS>"


def build_xlsx_from_rows(rows: Iterable[Sequence[int | str | None]]) -> bytes:
    """Build an .xlsx workbook with a header row followed by the given rows."""

    def build_cell(value: int | str | None) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return build_xlsx(
        "".join(
            f"<row>{''.join(map(build_cell, row))}</row>" for row in [["header"], *rows]
        )
    )


def build_xlsx(
    rows: str, shared_strings: str = "", styles: str = "", options: str = ""
) -> bytes:
    """Build an .xlsx workbook from XML fragments.

    The second sheet is a dummy stored as sheet1.xml, to catch readers that ignore sheet order.
    """
    dummy_row = '<row r="2"><c r="A2"><v>999</v></c></row>'
    relationships = {
        "decoy": ("worksheet", "worksheets/sheet1.xml"),
        "staff": ("worksheet", "/xl/worksheets/sheet2.xml"),
        "strings": ("sharedStrings", "sharedStrings.xml"),
        "styles": ("styles", "styles.xml"),
    }
    parts = {
        "workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{options}<sheets>'
        '<sheet name="Staff" sheetId="2" r:id="staff"/><sheet name="Old" sheetId="1" r:id="decoy"/>'
        "</sheets></workbook>",
        "_rels/workbook.xml.rels": "<Relationships>"
        + "".join(
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in relationships.items()
        )
        + "</Relationships>",
        "worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{dummy_row}</sheetData></worksheet>",
        "worksheets/sheet2.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows}</sheetData></worksheet>",
        "sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings}</sst>",
        "styles.xml": f"<styleSheet {_SPREADSHEET_XMLNS}>{styles}</styleSheet>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return buffer.getvalue()


def build_biff_record(record_type: int, body: bytes = b"") -> bytes:
    """Build one BIFF record of an .xls workbook."""
    return pack("<HH", record_type, len(body)) + body


def build_biff_substream(substream_type: int, records: bytes) -> bytes:
    """Build a BIFF substream by wrapping the records in BOF and EOF records."""
    return (
        build_biff_record(0x809, pack("<HH12x", 0x600, substream_type))
        + records
        + build_biff_record(0x0A)
    )


def build_xls(global_records: bytes, cell_records: bytes) -> bytes:
    """Build an .xls workbook whose BIFF stream must be under 4 KB.

    The second sheet is a dummy stored before the first, to catch readers that ignore sheet order.
    """
    dummy_sheet = build_biff_substream(
        0x10, build_biff_record(0x203, pack("<3Hd", 1, 0, 0, 999))
    )

    def build_globals(start: int) -> bytes:
        sheets = (
            pack("<IHBBc", offset, 0, 1, 0, b"S")
            for offset in (start + len(dummy_sheet), start)
        )
        return build_biff_substream(
            0x05,
            global_records
            + b"".join(build_biff_record(0x85, sheet) for sheet in sheets),
        )

    stream = (
        build_globals(len(build_globals(0)))
        + dummy_sheet
        + build_biff_substream(0x10, cell_records)
    )

    def build_fat_sector(*sector_ids: int) -> bytes:
        return pack(f"<{len(sector_ids)}I", *sector_ids).ljust(512, b"\xff")

    def build_dir_entry(
        name: str, entry_type: int, child_id: int, start_sector: int, size: int
    ) -> bytes:
        encoded_name = f"{name}\0".encode("utf-16-le")
        return pack(
            "<64sHBB3I36xIQ",
            encoded_name,
            len(encoded_name),
            entry_type,
            1,
            _FREE,
            _FREE,
            child_id,
            start_sector,
            size,
        )

    header = bytes.fromhex("d0cf11e0a1b11ae1") + pack("<16x5H6x", 0x3E, 3, 0xFFFE, 9, 6)
    header += pack("<10I", 0, 1, 1, 0, 4096, 2, 1, _END, 0, 0)
    directory = build_dir_entry("Root Entry", 5, 1, 3, 4096) + build_dir_entry(
        "Workbook", 2, _FREE, 0, len(stream)
    )
    return b"".join(
        [
            header.ljust(512, b"\xff"),
            build_fat_sector(0xFFFFFFFD, _END, _END, *range(4, 11), _END),
            directory.ljust(512, b"\0"),
            build_fat_sector(*range(1, -(-len(stream) // 64)), _END),
            stream.ljust(4096, b"\0"),
        ]
    )
