"""Date parsing, and date/time arithmetic that is independent of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    expr,
    floor,
    hour,
    least,
    lit,
    make_dt_interval,
    substring_index,
    try_to_timestamp,
    unix_date,
    weekday,
    when,
)

from insiderlens.functions.text import full_match, strip_text

_YEAR = "[1-9][0-9]{3}"

# Supported date formats, as (full-match regex, Spark datetime pattern) pairs.
DATE_FORMS = (
    (rf"{_YEAR}-\d\d-\d\d", "yyyy-MM-dd"),
    (rf"{_YEAR}\d\d\d\d", "yyyyMMdd"),
    (rf"\d\d?/\d\d?/{_YEAR}", "M/d/yyyy"),
    (rf"[A-Za-z]{{3}} \d\d?, {_YEAR}", "MMM d, yyyy"),
    (rf"[A-Za-z]{{4,9}} \d\d?, {_YEAR}", "MMMM d, yyyy"),
    (rf"\d\d?-[A-Za-z]{{3}}-{_YEAR}", "d-MMM-yyyy"),
)


def to_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-mm-dd date; return null for anything else."""
    return when(full_match(text, r"(?!0000)\d{4}-\d\d-\d\d"), text.try_cast("date"))


def parse_date(text: Column) -> Column:
    """Parse a date in any of `DATE_FORMS`; return null for other formats or invalid dates."""
    stripped = strip_text(text)
    candidates = [
        when(full_match(stripped, regex), try_to_timestamp(stripped, lit(pattern)))
        for regex, pattern in DATE_FORMS
    ]
    return coalesce(*candidates).cast("date")


def reformat_date(text: Column, out_format: str = "yyyy-MM-dd") -> Column:
    """Convert a date in any of `DATE_FORMS` to `out_format`; return null if parsing fails."""
    return date_format(parse_date(text), out_format)


def weekdays_between(start: Column, end: Column) -> Column:
    """Count the weekdays (Monday to Friday) from `start` (exclusive) to `end` (inclusive)."""

    def weekdays_since_epoch(day: Column) -> Column:
        # 1 January 1970 was a Thursday, so adding three days makes the weeks begin on Monday.
        weeks = floor((unix_date(day) + 3) / 7)
        return weeks * 5 + least(weekday(day), lit(4))

    return weekdays_since_epoch(end) - weekdays_since_epoch(start)


def strip_time_suffix(text: Column) -> Column:
    """Drop the time from a listing date by keeping the text before the first space."""
    return substring_index(text, " ", 1)


def to_calendar_date(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(timestamp_col).cast("date")


def is_in_dates(date_col: str, iso_dates: Collection[str]) -> Column:
    """Check whether a date column is in `iso_dates`. Avoids the per-value JVM calls of `isin`."""
    literals = ", ".join(f"DATE '{day}'" for day in sorted(iso_dates))
    return expr(f"`{date_col}` IN ({literals})") if iso_dates else lit(False)


def format_year_month(date_col: str) -> Column:
    """Format a date or timestamp column as yyyy-mm."""
    return date_format(to_calendar_date(date_col), "yyyy-MM")


def month_start(day: date, months_back: int = 0) -> date:
    """Return the first day of the month `months_back` months before `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 - months_back, 12)
    return date(year, month + 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. Plain `lit` would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to microseconds since the Unix epoch."""
    elapsed = col(timestamp_col) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("long")


def next_full_hour(timestamp_col: str) -> Column:
    """Return the first hour boundary strictly after a TIMESTAMP_NTZ value."""
    midnight = to_calendar_date(timestamp_col).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp_col) + 1)
