"""Date parsing and calendar arithmetic as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date text formats the feeds carry.
YMD = "yyyy-M-d"  # ISO year-month-day; month and day may be unpadded
ISO = "yyyy-MM-dd"
US_SLASH = "MM/dd/yyyy"

# A quarter label such as 2010Q1.
QUARTER_PATTERN = r"^([0-9]{4})Q([1-4])$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: Column | str, *formats: str) -> Column:
    """First format that reads the whole text wins; NULL when none does.

    Text is not trimmed, so surrounding blanks make it unreadable.
    """
    text = _col(text)
    formats = formats or (YMD,)
    parsed = [F.try_to_date(text, fmt) for fmt in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def month_start(date: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(date), "month")


def is_quarter_label(text: Column | str) -> Column:
    return _col(text).rlike(QUARTER_PATTERN)


def quarter_end(text: Column | str, fallback_formats: tuple[str, ...] = (YMD,)) -> Column:
    """``YYYYQn`` becomes the last day of month 3n; other text is read as a date."""
    text = _col(text)
    year = F.regexp_extract(text, QUARTER_PATTERN, 1)
    quarter = F.regexp_extract(text, QUARTER_PATTERN, 2)
    as_quarter = F.last_day(
        F.make_date(year.cast("int"), quarter.cast("int") * 3, F.lit(1))
    )
    return F.when(is_quarter_label(text), as_quarter).otherwise(
        parse_date(text, *fallback_formats)
    )


def months_before(date: Column | str, months: int) -> Column:
    """Same day ``months`` earlier, clamped to the month's end."""
    return F.add_months(_col(date), -months)


def month_calendar(first: Column | str, last: Column | str) -> Column:
    """Array of month starts from ``first``'s month to ``last``'s, inclusive."""
    return F.sequence(
        month_start(first), month_start(last), F.expr("INTERVAL 1 MONTH")
    )


def day_calendar(first: Column | str, last: Column | str) -> Column:
    """Array of every day from ``first`` to ``last``, inclusive."""
    return F.sequence(_col(first), _col(last), F.expr("INTERVAL 1 DAY"))


def format_date(date: Column | str) -> Column:
    return F.date_format(_col(date), "yyyy-MM-dd")
