"""UTC calendar parts of a timestamp, independent of the session time zone.

Spark's ``to_date`` and ``hour`` follow ``spark.sql.session.timeZone``; these
expressions work on microseconds since the epoch instead, so a report's days
and hours are UTC wherever it runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _ts(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_ts(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0..23 in UTC."""
    return F.pmod(F.floor(F.unix_micros(_ts(ts)) / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    hours = F.floor(F.unix_micros(_ts(ts)) / _MICROS_PER_HOUR)
    return F.timestamp_micros(hours * _MICROS_PER_HOUR)


def month_start(ts: Column | str) -> Column:
    """First day of the UTC month, as a date."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: Column | str) -> Column:
    """UTC calendar year."""
    return F.year(utc_date(ts))


def iso_weekday(ts: Column | str) -> Column:
    """ISO day of week in UTC: 1 Monday .. 7 Sunday."""
    return (F.pmod(F.dayofweek(utc_date(ts)) + 5, F.lit(7)) + 1).cast("int")
