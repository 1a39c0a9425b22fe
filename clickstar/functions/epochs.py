"""Event time: ``time_stamp`` is epoch seconds, unchecked at the source.

Values are only turned into dates and instants when they fall in years 1 to
9999; everything is computed with integer arithmetic on UTC, so results never
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_S = -62135596800
MAX_EPOCH_S = 253402300799

SECONDS_PER_DAY = 86400


def in_range(ts: Column) -> Column:
    """True when the epoch value is a usable instant, NULL when it is NULL."""
    return ts.between(F.lit(MIN_EPOCH_S), F.lit(MAX_EPOCH_S))


def usable(ts: Column) -> Column:
    """Like :func:`in_range` but FALSE instead of NULL, for filters and counts."""
    return F.coalesce(in_range(ts), F.lit(False))


def instant(ts: Column) -> Column:
    """The instant as a TIMESTAMP, NULL outside the usable range."""
    return F.when(in_range(ts), F.timestamp_seconds(ts))


def utc_day_number(ts: Column) -> Column:
    return ((ts - F.pmod(ts, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of the instant, NULL outside the usable range."""
    return F.when(in_range(ts), F.date_from_unix_date(utc_day_number(ts)))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day 0..23, NULL outside the usable range."""
    return F.when(in_range(ts), (F.pmod(ts, F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int"))


def weekday(date: Column) -> Column:
    """English three-letter weekday of a DATE: Mon, Tue, ..., Sun."""
    return F.date_format(date, "E")


def delay_seconds(ts: Column, broker_time: Column) -> Column:
    """Whole seconds from the event instant to the broker time, rounded down;
    NULL outside the usable range (so the arithmetic cannot overflow)."""
    micros = F.unix_micros(broker_time) - ts * F.lit(1_000_000)
    return F.when(in_range(ts), F.floor(micros / F.lit(1_000_000)).cast("long"))
