"""Date parsing, truncation and age calculation, all independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from bevmart.functions import ColumnOrName, as_column

# First and last day of the mart's calendar.
CALENDAR_START = date(2000, 1, 1)
CALENDAR_END = date(2009, 12, 31)

# Date formats used by the customer feeds and the employee spreadsheet.
DAY_FIRST, YEAR_FIRST = "d/M/yyyy", "yyyy-M-d"
BIRTH_DATE_FORMATS = (DAY_FIRST,)

_DATE_FIELD_PATTERNS = {"yyyy": r"((?!0000)\d{4})", "M": r"(\d\d?)", "d": r"(\d\d?)"}


def parse_date(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse with the first format that fully matches and gives a valid date; null if none does.

    In a format, `d` and `M` match one or two digits and `yyyy` matches four, as in `d.M.yyyy`.
    """

    def parse_with_format(date_format: str) -> Column:
        parts = re.split("(yyyy|M|d)", date_format)
        fields = parts[1::2]
        if sorted(fields) != sorted(_DATE_FIELD_PATTERNS):
            raise ValueError(
                f"The layout {date_format} must hold yyyy, M and d once each"
            )
        pattern = "".join(
            _DATE_FIELD_PATTERNS.get(part, re.escape(part)) for part in parts
        )
        replacement = "-".join(
            f"${fields.index(field) + 1}" for field in _DATE_FIELD_PATTERNS
        )
        matched = F.regexp_extract(text, rf"\A{pattern}\z", 0)
        return F.regexp_replace(matched, pattern, replacement).try_cast("date")

    return F.coalesce(*map(parse_with_format, formats), F.lit(None).cast("date"))


def parse_year_first(text: ColumnOrName) -> Column:
    """Parse a date such as `1970-03-09` or `1970-3-9`; null for other formats and invalid dates."""
    return parse_date(text, [YEAR_FIRST])


def parse_day_first(text: ColumnOrName) -> Column:
    """Parse a date such as `09/03/1970` or `9/3/1970`, with no fallback to month-first."""
    return parse_date(text, [DAY_FIRST])


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp."""
    return F.trunc(truncate_to_day(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month. Cheaper to group by than `year_month`."""
    return F.trunc(truncate_to_day(timestamp), "month")


def year_month(timestamp: ColumnOrName) -> Column:
    """Format the month as a label such as `2009-04`."""
    return F.date_format(truncate_to_day(timestamp), "yyyy-MM")


def month_index(timestamp: ColumnOrName) -> Column:
    """Return a sequential month number, so that months can be subtracted across years."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds between two TIMESTAMP_NTZ values, truncated towards zero."""
    return (as_column(end) - as_column(start)).cast("bigint")


def completed_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of full years from `start` to `end`; negative if `start` is later.

    A 29 February anniversary falls on 1 March in non-leap years, which `months_between` gets wrong.
    """

    def month_day_key(col: ColumnOrName) -> Column:
        return F.month(col) * 100 + F.dayofmonth(col)

    return (
        F.year(end)
        - F.year(start)
        - (month_day_key(end) < month_day_key(start)).cast("int")
    )
