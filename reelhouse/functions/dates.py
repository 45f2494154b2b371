"""Calendar expressions built from Spark's own date functions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_key(col: Column | str) -> Column:
    """``yyyymmdd`` as an int for a date or timestamp (time of day ignored); NULL stays NULL."""
    d = F.to_date(_c(col))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(col: Column | str) -> Column:
    """``yyyymm`` as an int for a date or timestamp."""
    d = F.to_date(_c(col))
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_of_day_key(col: Column | str) -> Column:
    """``yyyymm`` of a ``yyyymmdd`` day key, by integer arithmetic."""
    return F.floor(_c(col) / 100).cast("int")


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole calendar days from the day of ``start`` to the day of ``end``; time ignored."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


def english_day_name(col: Column | str) -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return F.date_format(_c(col), "EEEE")


def english_month_name(col: Column | str) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(_c(col), "MMMM")


def is_weekend(col: Column | str) -> Column:
    """True on Saturday and Sunday (``dayofweek`` numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(_c(col)).isin(1, 7)


def wall_clock_micros_utc(col: Column | str) -> Column:
    """Microseconds since the epoch of a wall-clock timestamp read as UTC.

    Independent of the session time zone: the difference is taken between two zone-less values.
    """
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            _c(col))


def wall_clock_literal(value) -> Column:
    """A zone-less timestamp literal for a ``datetime`` or ``date``, independent of time zones."""
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else f"{value.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")
