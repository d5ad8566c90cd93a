"""Time arithmetic on columns.

All window bounds are computed from epoch microseconds, so they are aligned to
the Unix epoch and do not depend on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest millisecond count that still fits a microsecond timestamp.
_MAX_MILLIS = 9_223_372_036_854_775


def duration_micros(value: str | int | float) -> int:
    """Parse a duration such as ``'4 seconds'``, ``'1 hour'``, ``'250 ms'`` or a number of seconds."""
    if isinstance(value, (int, float)):
        return int(round(value * 1_000_000))
    match = re.fullmatch(r"\s*(-?\d+(?:\.\d+)?)\s*([a-zA-Z]*)\s*", value)
    if not match:
        raise ValueError(f"cannot read duration {value!r}")
    amount, unit = float(match.group(1)), match.group(2).lower()
    scale = {
        "": 1_000_000, "s": 1_000_000, "sec": 1_000_000, "secs": 1_000_000,
        "second": 1_000_000, "seconds": 1_000_000,
        "ms": 1_000, "millisecond": 1_000, "milliseconds": 1_000,
        "us": 1, "microsecond": 1, "microseconds": 1,
        "m": 60_000_000, "min": 60_000_000, "mins": 60_000_000,
        "minute": 60_000_000, "minutes": 60_000_000,
        "h": 3_600_000_000, "hour": 3_600_000_000, "hours": 3_600_000_000,
        "d": 86_400_000_000, "day": 86_400_000_000, "days": 86_400_000_000,
    }.get(unit)
    if scale is None:
        raise ValueError(f"unknown duration unit in {value!r}")
    return int(round(amount * scale))


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (a double) to a timestamp, truncated toward zero to whole milliseconds.

    Values that are not finite or fall outside the timestamp range give null.
    """
    millis = (seconds.cast("double") * F.lit(1000.0)).try_cast("long")
    return F.when(millis.between(-_MAX_MILLIS, _MAX_MILLIS), F.timestamp_millis(millis))


def timestamp_to_epoch_seconds(ts: Column) -> Column:
    """Timestamp to epoch seconds as a double, at millisecond precision."""
    return F.unix_millis(ts) / F.lit(1000.0)


def tumble_start(ts: Column, size: str | int | float, offset: str | int | float = 0) -> Column:
    """Start of the tumbling window holding ``ts``: ``t - ((t - offset) mod size)``.

    Windows are ``[start, start + size)``, aligned to the epoch; an offset of
    ``size`` or more is taken modulo ``size``.
    """
    size_us = duration_micros(size)
    if size_us <= 0:
        raise ValueError("window size must be positive")
    offset_us = duration_micros(offset) % size_us
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us - F.lit(offset_us), F.lit(size_us)))


def tumble_end(start: Column, size: str | int | float) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + F.lit(duration_micros(size)))


def utc_hour(ts: Column) -> Column:
    """The UTC hour holding ``ts``."""
    return tumble_start(ts, "1 hour")


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds at millisecond precision (negative when earlier is later)."""
    return (F.unix_millis(later) - F.unix_millis(earlier)) / F.lit(1000.0)


def floor_at_epoch(ts: Column) -> Column:
    """``ts``, but never before 1970-01-01 00:00:00 UTC (null stays null)."""
    return F.when(ts.isNull(), ts).otherwise(F.greatest(ts, F.timestamp_micros(F.lit(0))))
