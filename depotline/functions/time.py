"""Time helpers for naive (timestamp_ntz) columns, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = datetime(2024, 12, 20, 12, 0, 0)


def ts_lit(value: datetime | date | str) -> Column:
    """A timestamp_ntz literal; the text form avoids any time-zone conversion."""
    if isinstance(value, datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: date | datetime | str) -> Column:
    if isinstance(value, datetime):
        value = value.date()
    text = value.isoformat() if isinstance(value, date) else value
    return F.lit(text).cast("date")


def as_datetime(value: datetime | date | str) -> datetime:
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(value)


def month_start(as_of: datetime | date | str) -> datetime:
    """First day of as_of's month at midnight."""
    d = as_datetime(as_of)
    return datetime(d.year, d.month, 1)


def add_months(d: datetime, months: int) -> datetime:
    """Calendar month shift that keeps the time of day, clamping the day to the month's end."""
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    last = (datetime(year + (month == 12), month % 12 + 1, 1) - timedelta(days=1)).day
    return d.replace(year=year, month=month, day=min(d.day, last))


def since(c: Column, start: datetime | date | str) -> Column:
    """Rows on or after ``start``; no upper bound, so later rows count too."""
    return c >= ts_lit(start)


def tod_micros(c: Column) -> Column:
    """Microseconds since midnight of a naive timestamp, from its fields (no time-zone casts)."""
    seconds = F.date_part(F.lit("SECOND"), c)
    return (F.hour(c) * F.lit(3600) + F.minute(c) * F.lit(60)).cast("long") * F.lit(1_000_000) + (
        seconds * F.lit(1_000_000)
    ).cast("long")


def micros_since_epoch(c: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a naive timestamp, read as UTC."""
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    return days * F.lit(86_400_000_000) + tod_micros(c)


def epoch_millis(c: Column) -> Column:
    """Milliseconds since 1970-01-01 for a naive timestamp, sub-millisecond parts floored."""
    micros = micros_since_epoch(c)
    return ((micros - F.pmod(micros, F.lit(1000))) / F.lit(1000)).cast("long")


def rolling_since(c: Column, as_of: datetime, days: int = 0, months: int = 0) -> Column:
    """Rows within the last ``months`` and ``days`` before ``as_of``, time of day kept; no upper
    bound, so rows after ``as_of`` pass too."""
    start = add_months(as_of, -months) - timedelta(days=days)
    return c >= ts_lit(start)
