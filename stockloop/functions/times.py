"""Wall-clock timestamp arithmetic that is independent of the session time zone.

``date_format``, ``unix_micros`` and ``timestamp_diff`` are avoided because they use the session
time zone and shift times around daylight-saving transitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"
_WHOLE_SECONDS_WIDTH = len("YYYY-MM-DDTHH:MM:SS")
_MICROSECONDS_WIDTH = len("YYYY-MM-DDTHH:MM:SS.ffffff")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a literal without a time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def day_literal(day: date | None) -> Column:
    """Return a date literal. ``lit`` fails on years below 1000, which reset till clocks produce."""
    return F.lit(day and day.isoformat()).cast("date")


def days_literal(days: Sequence[date]) -> Column:
    """Return ``days`` as a date array literal."""
    return F.array(*map(day_literal, days)).cast("array<date>")


def day_of(col_name: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(col_name).cast("date")


def week_of(col_name: str) -> Column:
    """Truncate a timestamp or date column to the Monday of its week."""
    return F.trunc(day_of(col_name), "week")


def minute_of_day(col_name: str) -> Column:
    """Return the number of whole minutes since midnight."""
    return F.hour(col_name) * 60 + F.minute(col_name)


def end_of_day(day: Column | str) -> Column:
    """Return midnight at the start of the day after ``day``."""
    return F.date_add(day, 1).cast("timestamp_ntz")


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the microseconds elapsed between two timestamp columns."""
    seconds = (F.col(end_col) - F.col(start_col)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def hours_between(start_col: str, end_col: str) -> Column:
    """Return the fractional hours elapsed between two timestamp columns."""
    return micros_between(start_col, end_col) / 3.6e9


def parse_iso(text: Column) -> Column:
    """Parse a ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` timestamp; null if malformed or out of range."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_iso(col_name: str) -> Column:
    """Format a timestamp for ``parse_iso``: six fractional digits, or none for whole seconds."""
    text = F.translate(F.col(col_name).cast("string"), " ", "T")
    has_fraction = F.length(text) > _WHOLE_SECONDS_WIDTH
    return F.when(has_fraction, F.rpad(text, _MICROSECONDS_WIDTH, "0")).otherwise(text)
