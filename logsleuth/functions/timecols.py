"""Time helpers that work on epoch microseconds, so they never depend on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(col_of(ts).cast("timestamp"))


def floor_to(ts: Column | str, step_micros: int) -> Column:
    """Start of the UTC-aligned bucket of ``step_micros`` holding ``ts``."""
    us = micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_micros)))


def bucket_index(ts: Column | str, step_micros: int) -> Column:
    """Index of the epoch-aligned bucket of ``step_micros`` holding ``ts``."""
    return F.floor(micros(ts) / F.lit(step_micros)).cast("long")


def minute_start(ts: Column | str) -> Column:
    return floor_to(ts, MICROS_PER_MINUTE)


def hour_start(ts: Column | str) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(bucket_index(ts, MICROS_PER_DAY).cast("int"))


def diff_ms(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole milliseconds (floor), as a bigint."""
    return F.floor((micros(later) - micros(earlier)) / F.lit(MICROS_PER_MS)).cast("long")


def parse_duration_micros(duration: str | int) -> int:
    """Turn ``"60 minutes"``, ``"1 hour"``, ``"10 min"`` or a microsecond count into microseconds."""
    if isinstance(duration, int):
        return duration
    text = duration.strip().lower()
    number, _, unit = text.partition(" ")
    value = float(number)
    unit = unit.strip().rstrip("s")
    scale = {
        "microsecond": 1,
        "us": 1,
        "millisecond": MICROS_PER_MS,
        "ms": MICROS_PER_MS,
        "second": MICROS_PER_SECOND,
        "sec": MICROS_PER_SECOND,
        "minute": MICROS_PER_MINUTE,
        "min": MICROS_PER_MINUTE,
        "hour": MICROS_PER_HOUR,
        "day": MICROS_PER_DAY,
    }.get(unit)
    if scale is None:
        raise ValueError(f"unknown duration unit in {duration!r}")
    return int(round(value * scale))
