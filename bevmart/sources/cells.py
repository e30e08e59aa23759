"""Numeric cell formatting shared by the .xls and .xlsx readers."""

import math
import re
from collections.abc import Mapping
from datetime import date, timedelta
from decimal import Decimal

# (row index, column index, text), with zero-based indexes.
Cell = tuple[int, int, str | None]

# Ids of the built-in date formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {14, 15, 16, 17, 22, *range(27, 32), 36, *range(50, 59)}

# Quoted text, escaped characters and bracketed colours or locales inside a format code.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')


def is_date_format(format_id: int, custom_formats: Mapping[int, str]) -> bool:
    """Return whether a number format displays its value as a date."""
    if format_id in custom_formats:
        format_code = _FORMAT_LITERALS.sub("", custom_formats[format_id])
        return re.search("[dy]|mmm", format_code, re.IGNORECASE) is not None
    return format_id in _DATE_FORMAT_IDS


def format_numeric_cell(raw_value: str, is_date: bool, uses_1904_epoch: bool) -> str:
    """Format dates as `yyyy-MM-dd` and whole numbers as integers; leave other numbers unchanged."""
    number = Decimal(raw_value)
    if not math.isfinite(number):
        return raw_value
    if is_date:
        epoch = date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30)
        # Excel treats 1900 as a leap year, so dates before March 1900 are off by one day.
        leap_day_offset = 1 if not uses_1904_epoch and 0 < number < 60 else 0
        try:
            return (epoch + timedelta(days=float(number) + leap_day_offset)).isoformat()
        except OverflowError:
            pass
    return str(int(number)) if number == number.to_integral_value() else raw_value
