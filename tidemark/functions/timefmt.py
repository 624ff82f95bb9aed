"""Time helpers that do not depend on the session time zone.

Change times travel as text; the stream and the tables speak UTC. Every helper
here works on epoch microseconds so that results are the same whatever
``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant: date, 'T', time with optional fraction, and a UTC offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"


def iso_instant(text: Column) -> Column:
    """Parse ISO-8601 instant text to TIMESTAMP; anything else becomes null."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a TIMESTAMP."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_floor(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long UTC-aligned bucket holding ``ts``."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def wall_clock_as_utc(ts_ntz: Column) -> Column:
    """Read a TIMESTAMP_NTZ wall-clock value as a UTC instant."""
    return F.try_to_timestamp(F.concat(F.date_format(ts_ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("Z")))


def commit_day(stamp: Column) -> Column:
    """The 'yyyyMMdd' day of a 'yyyyMMddHHmmssSSS' commit stamp."""
    return F.substring(stamp, 1, 8)


def day_stamp(day: str) -> str:
    """'yyyy-MM-dd' to 'yyyyMMdd', after checking that it is a real date."""
    import datetime as dt

    return dt.datetime.strptime(day, "%Y-%m-%d").strftime("%Y%m%d")
