"""Date and time column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The incident export writes wall-clock times on a 12-hour clock with AM/PM.
INCIDENT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
MILLIS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, fmt: str = INCIDENT_TIME_FORMAT) -> Column:
    """Text to timestamp in the session time zone; bad, empty or NULL text gives NULL."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def shift_years(c: Column | str, years: int | Column = 3) -> Column:
    """The same time of day ``years`` calendar years later.

    29 February becomes 28 February when the target year has none; the time is
    kept to the microsecond and NULL stays NULL.
    """
    n = years if isinstance(years, Column) else F.lit(years)
    return _col(c) + F.make_ym_interval(n, F.lit(0))


def year_start(year: int) -> Column:
    """Midnight of 1 January as a timestamp literal, for range filters on stored columns."""
    return F.make_timestamp(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def in_years(c: Column | str, first: int, last: int) -> Column:
    """Inclusive calendar-year range as a half-open timestamp range.

    A plain range on the stored column reaches the Parquet scan as pushed
    filters, unlike a test on ``year(c)``.
    """
    ts = _col(c)
    return (ts >= year_start(first)) & (ts < year_start(last + 1))


def in_hours(c: Column | str, start: int = 22, end: int = 4) -> Column:
    """Hour band; both hours count. A band with start > end wraps midnight."""
    h = F.hour(_col(c))
    if start > end:
        return (h >= start) | (h <= end)
    return (h >= start) & (h <= end)


def calendar_parts(c: Column | str) -> Column:
    """Struct of year, month and hour (24-hour clock) of a timestamp."""
    ts = _col(c)
    return F.struct(F.year(ts).alias("year"), F.month(ts).alias("month"), F.hour(ts).alias("hour"))


def utc_day(ms: Column | str) -> Column:
    """Epoch milliseconds to the UTC calendar date, rounding down."""
    return F.date_from_unix_date(F.floor(_col(ms) / MILLIS_PER_DAY).cast("int"))
