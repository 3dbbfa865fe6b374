"""Column expressions for ``TIMESTAMP_NTZ`` arithmetic and parsing manually entered timestamps.

All functions are independent of the session time zone.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline.functions.columns import ColumnLike, as_column, quoted

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROSECOND = "INTERVAL '0.000001' SECOND"

# English month abbreviations in calendar order.
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Supported date formats, each followed by a space and HH:mm or HH:mm:ss. When the year comes
# last, slashes indicate day-first order and dashes month-first, unless the month is a name.
DATE_FORMATS = {
    "iso": "yyyy-MM-dd",
    "day_first": "dd/MM/yyyy",
    "month_first": "MM-dd-yyyy",
    "year_slash": "yyyy/MM/dd",
    "month_name": "dd-MMM-yyyy",
}
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": f"(?i:{'|'.join(MONTHS)})",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
}
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"


def epoch_micros(timestamp: ColumnLike) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to Unix epoch microseconds. Avoids ``timestampdiff``, which applies a time zone."""
    return F.call_function(
        "div", as_column(timestamp) - F.expr(EPOCH), F.expr(MICROSECOND)
    )


def from_epoch_micros(micros: ColumnLike) -> Column:
    """Convert Unix epoch microseconds to a ``TIMESTAMP_NTZ``. Inverse of :func:`epoch_micros`."""
    return F.expr(EPOCH) + F.expr(MICROSECOND) * as_column(micros)


def date_form(text_col: str) -> Column:
    """Return the :data:`DATE_FORMATS` key that matches a trimmed string column, or null if none does.

    The 'iso' format also accepts a T separator before the time, or a date alone, meaning midnight.
    """
    branches = []
    for name, fmt in DATE_FORMATS.items():
        date_pattern = re.sub("y+|M+|d+", lambda match: _FIELD_PATTERNS[match[0]], fmt)
        time_pattern = (
            f"(?:[ T]{_TIME_PATTERN})?" if name == "iso" else f" {_TIME_PATTERN}"
        )
        branches.append(
            rf"WHEN {quoted(text_col)} RLIKE r'\A{date_pattern}{time_pattern}\z' THEN '{name}'"
        )
    return F.expr(f"CASE {' '.join(branches)} END")


def parse_time(text_col: str, format_col: str) -> Column:
    """Parse trimmed text as ``TIMESTAMP_NTZ`` using the format named in ``format_col``. Invalid dates return null.

    The fields are rearranged into ISO order and cast, because ``try_to_timestamp`` would interpret
    them in the session time zone.
    """
    branches = (
        f"WHEN '{name}' THEN {_build_iso_string_sql(quoted(text_col), fmt)}"
        for name, fmt in DATE_FORMATS.items()
    )
    return F.expr(
        f"try_cast(CASE {quoted(format_col)} {' '.join(branches)} END AS timestamp_ntz)"
    )


def _build_iso_string_sql(text_sql: str, fmt: str) -> str:
    year, month, day = (
        f"substr({text_sql}, {fmt.index(letter) + 1}, {fmt.count(letter)})"
        for letter in "yMd"
    )
    if "MMM" in fmt:
        lowercase_month = f"translate({month}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
        month = f"string(find_in_set({lowercase_month}, '{','.join(MONTHS)}'))"
    return (
        f"concat({year}, '-', {month}, '-', {day}, substr({text_sql}, {len(fmt) + 1}))"
    )
