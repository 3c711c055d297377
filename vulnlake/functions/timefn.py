"""Time helpers. Stored instants are UTC; reports add a local wall-clock twin."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2027-01-01 00:00:00"
DEFAULT_TZ = "Asia/Seoul"
DEFAULT_DAYS = 30


def as_of_literal(as_of: str | dt.datetime = DEFAULT_AS_OF) -> Column:
    """The report instant as a timestamp literal (UTC)."""
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(str(as_of)))


def days_before(as_of: str | dt.datetime, days: int) -> Column:
    """``as_of`` minus a whole number of days, as a timestamp."""
    return F.timestamp_add("DAY", F.lit(-int(days)), as_of_literal(as_of))


def hours_before(as_of: str | dt.datetime, hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(-int(hours)), as_of_literal(as_of))


def wall_clock(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """The wall-clock time of a UTC instant in ``tz``."""
    return F.from_utc_timestamp(ts, tz)
