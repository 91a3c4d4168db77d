"""UTC calendar parts and epoch-aligned windows, independent of the session time zone.

Everything is arithmetic on ``unix_micros``, so a date or an hour never depends
on ``spark.sql.session.timeZone``.  ``pmod`` gives floor semantics, so times
before 1970 land in the right unit too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def floor_div(us: Column, unit: int) -> Column:
    """Floor of ``us / unit`` as BIGINT; the numerator is made an exact multiple first."""
    u = F.lit(unit).cast("long")
    return ((us - F.pmod(us, u)) / u).cast("long")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.pmod(floor_div(F.unix_micros(ts), MICROS_PER_HOUR), F.lit(24).cast("long")).cast("int")


def utc_minute(ts: Column) -> Column:
    """Minute of hour 0-59 in UTC."""
    return F.pmod(floor_div(F.unix_micros(ts), MICROS_PER_MINUTE), F.lit(60).cast("long")).cast("int")


def calendar_parts(ts: Column) -> Column:
    """STRUCT<year, month, day, hour, minute> (all INT) of a timestamp in UTC."""
    d = utc_date(ts)
    return F.struct(
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        utc_hour(ts).alias("hour"),
        utc_minute(ts).alias("minute"),
    )


def window_start(ts: Column, width_us: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``width_us`` that holds ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us).cast("long")))


def window_end(start: Column, width_us: int) -> Column:
    """End (exclusive) of the window starting at ``start``."""
    return F.timestamp_micros(F.unix_micros(start) + F.lit(width_us).cast("long"))
