"""String cleaning for whitespace-padded IDs, labels and names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bevmart.functions import ColumnOrName

# Characters with the Unicode White_Space property. Spark's default trim removes only U+0020.
WHITESPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
    )
    + (0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def strip_trailing(text: ColumnOrName) -> Column:
    """Remove trailing whitespace."""
    return F.regexp_replace(text, r"(?U)(?<!\s)\s++\z", "")


def parse_id(text: ColumnOrName) -> Column:
    """Parse a whitespace-padded integer as a bigint; null for anything else, including `1.0`."""
    return F.regexp_extract(strip(text), r"\A[+-]?[0-9]+\z", 0).try_cast("bigint")


def normalize(text: ColumnOrName) -> Column:
    """Lowercase, trim and collapse spaces for name and address matching; null if empty."""
    return F.nullif(F.regexp_replace(F.trim(F.lower(text)), " {2,}", " "), F.lit(""))
