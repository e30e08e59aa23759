"""Reader for Excel workbooks. They are not splittable, so parsing is parallelized across files."""

import sys
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from bevmart.sources import cells, xls, xlsx
from bevmart.sources.files import get_metadata_columns

# Pickle the parsing modules by value so that executors do not need the package installed.
for _module in (sys.modules[__name__], cells, xls, xlsx):
    cloudpickle.register_pickle_by_value(_module)

_ROWS_ARROW_TYPE = pa.list_(
    pa.struct([("cells", pa.list_(pa.string())), ("problem", pa.string())])
)


def parse_workbooks(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each workbook's first sheet, mapping its leftmost cells to `columns` as strings.

    Both .xlsx and binary .xls are supported and detected from the content. The header row is
    always skipped, as are empty rows. Date cells are formatted as `yyyy-MM-dd`. A workbook that
    cannot be fully parsed yields a single row with the error in `problem` and no data rows.
    """
    num_columns = len(columns)

    @F.arrow_udf(from_arrow_type(_ROWS_ARROW_TYPE))
    def decode(workbooks: pa.Array) -> pa.Array:
        return pa.array(
            [
                _parse_sheet_rows(workbook.as_py(), num_columns)
                for workbook in workbooks
            ],
            _ROWS_ARROW_TYPE,
        )

    return files.select("*", F.inline(decode("content"))).select(
        *get_metadata_columns(files),
        *(F.get("cells", index).alias(name) for index, name in enumerate(columns)),
        "problem",
        F.when(F.col("problem").isNotNull(), F.col("content")).alias("raw"),
    )


def _parse_sheet_rows(content: bytes, num_columns: int) -> list[tuple]:
    rows = defaultdict(lambda: [None] * num_columns)
    try:
        reader = xls if content.startswith(xls.SIGNATURE) else xlsx
        for row_index, column_index, text in reader.first_sheet_cells(content):
            if row_index > 0 and column_index < num_columns and text:
                rows[row_index][column_index] = text
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can raise almost any exception from the zip, XML or struct modules.
        return [(None, f"unreadable workbook: {type(error).__name__}: {error}")]
    return [(values, None) for values in rows.values()]
