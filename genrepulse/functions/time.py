"""Conversions between wall-clock timestamps and instants.

The tables hold ``timestamp_ntz`` wall-clock values.  Structured Streaming
watermarks and time windows need ``timestamp`` instants, so the wall clock is
read as UTC for them and window bounds are turned back into wall-clock
values.  Only the fields of a wall-clock value and the microseconds of an
instant are used, so neither direction depends on the session time zone or
its clock changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _seconds(ts: Column) -> Column:
    """Seconds of the minute with their fraction."""
    return F.extract(F.lit("SECOND"), ts)


def wall_clock_as_utc(ts: Column) -> Column:
    """The instant whose UTC reading equals the wall-clock value ``ts``."""
    minutes = (F.unix_date(ts.cast("date")).cast("bigint") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return F.timestamp_micros(minutes * 60_000_000 + (_seconds(ts) * 1_000_000).cast("bigint"))


def utc_as_wall_clock(ts: Column) -> Column:
    """The wall-clock value equal to the UTC reading of the instant ``ts``."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.expr(_EPOCH) + F.make_dt_interval(secs=seconds)


def wall_clock_hour(ts: Column) -> Column:
    """The wall-clock value ``ts`` cut to its hour."""
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=_seconds(ts))
