"""Read cells from the first sheet of a binary .xls workbook (Excel 97-2003).

The container format is specified in [MS-CFB] and its records in [MS-XLS]. Only stored values are
read; encrypted workbooks and older format versions are rejected.
"""

from collections.abc import Iterator, Sequence
from struct import iter_unpack, pack, unpack, unpack_from

from bevmart.sources.cells import Cell, format_numeric_cell, is_date_format

SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")

# Record types, named as in the specification.
FORMULA = 0x06
EOF = 0x0A
DATE1904 = 0x22
FILEPASS = 0x2F
CONTINUE = 0x3C
BOUNDSHEET = 0x85
MULRK = 0xBD
XF = 0xE0
SST = 0xFC
LABELSST = 0xFD
NUMBER = 0x203
LABEL = 0x204
BOOLERR = 0x205
STRING = 0x207
RK = 0x27E
FORMAT = 0x41E
BOF = 0x809

# Markers for non-numeric and boolean values in a formula's cached result.
_NOT_A_NUMBER, _TRUTH_VALUE = b"\xff\xff", 1

# String flags: two bytes per character, trailing phonetic data, and trailing rich-text formatting.
_WIDE, _HAS_PHONETICS, _HAS_FORMATTING = 1, 4, 8

# Higher sector numbers are sentinels, such as "unused" or "end of chain".
_MAX_REGULAR_SECTOR = 0xFFFFFFFA


def first_sheet_cells(content: bytes) -> Iterator[Cell]:
    """Yield the cells of the first worksheet in tab order."""
    stream = _read_workbook_stream(content)
    sheet_offsets = []
    format_ids = []
    custom_formats = {}
    strings = []
    is_date1904 = False
    for record_type, (body, *continuations) in _iter_records(stream, 0):
        if record_type == FILEPASS:
            raise ValueError("the workbook is encrypted")
        if record_type == BOUNDSHEET and body[5] == 0:
            sheet_offsets.append(unpack_from("<I", body)[0])
        elif record_type == XF:
            format_ids.append(unpack_from("<H", body, 2)[0])
        elif record_type == FORMAT:
            custom_formats[unpack_from("<H", body)[0]] = next(_iter_strings([body[2:]]))
        elif record_type == SST:
            strings = list(_iter_strings([body[8:], *continuations]))
        elif record_type == DATE1904:
            is_date1904 = body[0] == 1
    date_styles = {
        index
        for index, format_id in enumerate(format_ids)
        if is_date_format(format_id, custom_formats)
    }
    for row, column, style, value in _iter_cell_values(
        stream, sheet_offsets[0], strings
    ):
        if isinstance(value, float):
            value = format_numeric_cell(repr(value), style in date_styles, is_date1904)
        yield row, column, value


def _iter_cell_values(stream: bytes, start: int, strings: list[str]) -> Iterator[tuple]:
    """Yield (row, column, style, value) for each cell, using the cached result for formulas."""
    for record_type, (body, *continuations) in _iter_records(stream, start):
        if record_type in (LABELSST, LABEL, NUMBER, RK, MULRK, BOOLERR, FORMULA):
            cell, value = unpack_from("<3H", body), body[6:]
        if record_type == LABELSST:
            yield *cell, strings[unpack_from("<I", value)[0]]
        elif record_type == LABEL:
            yield *cell, next(_iter_strings([value, *continuations]))
        elif record_type == STRING:
            # A STRING record holds the cached text result of the preceding FORMULA record.
            yield *cell, next(_iter_strings([body, *continuations]))
        elif record_type == NUMBER or (
            record_type == FORMULA and value[6:8] != _NOT_A_NUMBER
        ):
            yield *cell, unpack_from("<d", value)[0]
        elif record_type == FORMULA and value[0] == _TRUTH_VALUE:
            yield *cell, "TRUE" if value[2] else "FALSE"
        elif record_type == BOOLERR:
            bool_value, is_error = value[:2]
            yield *cell, None if is_error else "TRUE" if bool_value else "FALSE"
        elif record_type in (RK, MULRK):
            row, first_column, _ = cell
            rk_entries = iter_unpack(
                "<Hi", body[4:] if record_type == RK else body[4:-2]
            )
            for column, (style, rk_value) in enumerate(rk_entries, first_column):
                yield row, column, style, _decode_rk_number(rk_value)


def _decode_rk_number(rk_value: int) -> float:
    """Decode an RK number: a 30-bit integer or truncated double, with a divide-by-100 flag."""
    value = (
        rk_value >> 2
        if rk_value & 2
        else unpack("<d", pack("<ii", 0, rk_value & ~3))[0]
    )
    return value / (100 if rk_value & 1 else 1)


def _iter_records(stream: bytes, position: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield each record of one substream with its CONTINUE records, skipping embedded charts."""
    depth, record_type, fragments = 0, None, []
    while True:
        next_type, size = unpack_from("<HH", stream, position)
        body = stream[position + 4 : position + 4 + size]
        position = position + 4 + size
        if next_type == CONTINUE:
            fragments.append(body)
            continue
        if depth == 1:
            yield record_type, fragments
        depth += (next_type == BOF) - (next_type == EOF)
        if depth <= 0:
            return
        record_type, fragments = next_type, [body]


def _iter_strings(fragments: Sequence[bytes]) -> Iterator[str]:
    """Decode consecutive strings. A split string has a new width flag in each later fragment."""
    fragment_iter = iter(fragments)
    fragment, position = next(fragment_iter), 0
    while True:
        while position >= len(fragment):
            position = position - len(fragment)
            fragment = next(fragment_iter, None)
            if fragment is None:
                return
        length, flags = unpack_from("<HB", fragment, position)
        position = position + 3
        trailer_size = 0
        utf16_bytes = b""
        if flags & _HAS_FORMATTING:
            position, trailer_size = (
                position + 2,
                4 * unpack_from("<H", fragment, position)[0],
            )
        if flags & _HAS_PHONETICS:
            position, trailer_size = (
                position + 4,
                trailer_size + unpack_from("<I", fragment, position)[0],
            )
        while True:
            remaining_chars = length - len(utf16_bytes) // 2
            char_width = 2 if flags & _WIDE else 1
            chunk = fragment[position : position + remaining_chars * char_width]
            utf16_bytes += (
                chunk if flags & _WIDE else chunk.decode("latin-1").encode("utf-16-le")
            )
            position += len(chunk)
            if len(utf16_bytes) == 2 * length:
                break
            fragment = next(fragment_iter, b"")
            flags, position = fragment[0], 1
        position += trailer_size
        yield utf16_bytes.decode("utf-16-le", "replace")


def _read_workbook_stream(content: bytes) -> bytes:
    """Reassemble the Workbook stream from the sectors of the compound file."""
    sector_size = 1 << unpack_from("<H", content, 30)[0]
    directory_start, _, mini_cutoff, mini_fat_start, _, difat_sector = unpack_from(
        "<6I", content, 48
    )
    sectors = _split_into_chunks(content[sector_size:], sector_size)
    difat = _words(content[76:512])
    for _ in sectors:
        if difat_sector > _MAX_REGULAR_SECTOR:
            break
        *fat_sector_ids, difat_sector = _words(sectors[difat_sector])
        difat += fat_sector_ids
    fat = _words(
        b"".join(
            sectors[sector_id]
            for sector_id in difat
            if sector_id <= _MAX_REGULAR_SECTOR
        )
    )

    entries = _split_into_chunks(_read_sector_chain(sectors, fat, directory_start), 128)
    stream_name = "workbook\0".encode("utf-16-le")
    matches = [entry for entry in entries if entry.lower().startswith(stream_name)]
    if not matches:
        raise ValueError("no Excel 97-2003 workbook inside")
    start, length = unpack_from("<II", matches[0], 116)
    if length < mini_cutoff:
        mini_stream = _read_sector_chain(
            sectors, fat, unpack_from("<I", entries[0], 116)[0]
        )
        sectors, fat = _split_into_chunks(mini_stream, 64), _words(
            _read_sector_chain(sectors, fat, mini_fat_start)
        )
    stream = _read_sector_chain(sectors, fat, start)
    if len(stream) < length:
        raise ValueError("the workbook is cut off")
    return stream[:length]


def _read_sector_chain(sectors: list[bytes], fat: list[int], at: int) -> bytes:
    chain = []
    while at <= _MAX_REGULAR_SECTOR:
        if len(chain) == len(sectors):
            raise ValueError("the sectors form a loop")
        chain.append(sectors[at])
        at = fat[at]
    return b"".join(chain)


def _split_into_chunks(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def _words(data: bytes) -> list[int]:
    return [word for (word,) in iter_unpack("<I", data)]
