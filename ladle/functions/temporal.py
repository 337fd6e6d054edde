"""Date and time expressions, all on zoneless values so that results do not
depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F


def wall_micros(ts: Column) -> Column:
    """Microseconds on the wall clock since 1970 began, for a zoneless time.

    Built from the time's fields, as Spark's own difference of two times goes
    through the session time zone and its changes of clocks.
    """
    seconds = (F.unix_date(ts.cast("date")).cast("long") * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60)
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, both zoneless; negative when ``end`` is earlier."""
    return (end - start).cast("interval second").cast("long")


def week_start(day: Column, anchor: str | dt.date = "2021-01-01", days: int = 7,
               floor: bool = False) -> Column:
    """Start of the ``days``-long period holding ``day``, counted from ``anchor``.

    With ``floor=False`` the remainder keeps the sign of the day offset, so
    dates before the anchor move forward (2020-12-30 -> 2021-01-01). With
    ``floor=True`` every date maps to the latest period start on or before it.
    """
    offset = F.datediff(day, F.lit(str(anchor)).cast("date"))
    remainder = F.pmod(offset, F.lit(days)) if floor else offset % F.lit(days)
    return F.date_sub(day, remainder.cast("int"))


def weekday_name(ts: Column, padded: bool = False) -> Column:
    """English weekday name; padded to nine characters like a fixed-width report."""
    name = F.date_format(ts, "EEEE")
    return F.rpad(name, 9, " ") if padded else name


def month_start(day: Column) -> Column:
    """First day of the calendar month of ``day``."""
    return F.trunc(day, "month")


def month_index(day: Column) -> Column:
    """Months since year 0, so that differences count calendar months."""
    return F.year(day) * 12 + F.month(day)


_EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_as_instant(ts: Column) -> Column:
    """A zoneless time as the instant with the same UTC wall clock.

    Event-time watermarks need instants; this keeps hour boundaries on the
    wall clock whatever the session time zone is.
    """
    return F.timestamp_micros(wall_micros(ts))


def from_wall_micros(micros: Column) -> Column:
    """Inverse of ``wall_micros``."""
    return F.timestamp_add("MICROSECOND", micros, F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def instant_as_ntz(ts: Column) -> Column:
    """Inverse of ``ntz_as_instant``."""
    return from_wall_micros(F.unix_micros(ts))
