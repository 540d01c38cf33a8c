"""UTC calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_monday(ts: Column) -> Column:
    """The Monday (UTC) of the ISO week holding the timestamp.

    Day 0 of the Unix calendar is a Thursday, so Monday is ``days - (days + 3) mod 7``.
    """
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days - F.pmod(days + F.lit(3), F.lit(7)))


def delay_micros(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def is_late(ingested: Column, played: Column) -> Column:
    """True when ingestion happened 24 hours or more after play."""
    return delay_micros(ingested, played) >= F.lit(MICROS_PER_DAY)
