"""Epoch-aligned UTC time buckets that do not depend on the session time zone.

Days, hours and seconds are counted from 1970-01-01 00:00 UTC; a "period" is
a span of 30 days counted the same way, not a calendar month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
PERIOD_DAYS = 30


def _col(ts) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def utc_day(ts="ts") -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_second(ts="ts") -> Column:
    """Start of the epoch-aligned second holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_micros(_col(ts)) / 1_000_000))


def utc_hour(ts="ts") -> Column:
    """Start of the epoch-aligned UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def period_index(ts="ts", days: int = PERIOD_DAYS) -> Column:
    """Number of the ``days``-long span since the epoch that holds an instant."""
    return F.floor(F.unix_seconds(_col(ts)) / (days * SECONDS_PER_DAY)).cast("int")


def period_label(index: Column, days: int = PERIOD_DAYS) -> Column:
    """``from <first date> to <exclusive end date>`` for a span number."""
    start = F.date_from_unix_date(index * days)
    end = F.date_from_unix_date((index + 1) * days)
    return F.concat(F.lit("from "), start.cast("string"), F.lit(" to "), end.cast("string"))


def period_of(ts="ts", days: int = PERIOD_DAYS) -> Column:
    return period_label(period_index(ts, days), days)


def day_start(day: Column) -> Column:
    """Midnight UTC at the start of a date, as an instant."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)
