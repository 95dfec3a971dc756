"""Tumbling event-time windows and calendar groupings.

Windows are ``[start, start + size)`` with starts at whole multiples of ``size`` counted from
1970-01-01 00:00 UTC.  Bucket starts are computed from epoch microseconds, so results do
not depend on the session time zone, and every count is a plain hash aggregate with a
map-side partial step, so a hot minute or organisation never moves more than one partial
row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsleuth.functions.timecols import MICROS_PER_MINUTE, floor_to, micros, utc_day
from logsleuth.operators.registrations import is_registration

MINUTES_PER_DAY = 1440


def window_minutes(size: int) -> int:
    if size <= 0 or MINUTES_PER_DAY % size != 0:
        raise ValueError(f"window size must be a whole number of minutes dividing 1440, got {size}")
    return size


def registrations_per_window(events: DataFrame, size_minutes: int = 1, time: str = "createdate1") -> DataFrame:
    """Registrations per tumbling window: ``window_start``, ``window_end``, ``amt``."""
    step = window_minutes(size_minutes) * MICROS_PER_MINUTE
    rows = events.where(is_registration() & F.col(time).isNotNull())
    counts = rows.groupBy(floor_to(time, step).alias("window_start")).agg(F.count(F.lit(1)).alias("amt"))
    return counts.select(
        "window_start",
        F.timestamp_micros(micros("window_start") + F.lit(step)).alias("window_end"),
        "amt",
    )


def registrations_per_minute(events: DataFrame, time: str = "createdate1") -> DataFrame:
    """Registrations per one-minute window: ``tumble_start``, ``amt``."""
    return registrations_per_window(events, 1, time).select(
        F.col("window_start").alias("tumble_start"), "amt"
    )


def action_counts_per_minute(events: DataFrame, time: str = "createdate1") -> DataFrame:
    """Rows and distinct users per minute and action name (NULL action is a group)."""
    rows = events.where(F.col(time).isNotNull())
    return rows.groupBy(floor_to(time, MICROS_PER_MINUTE).alias("tumble_start"), "modulename").agg(
        F.count(F.lit(1)).alias("amt"), F.count_distinct("userid").alias("users")
    )


def registrations_per_org_day(events: DataFrame, time: str = "createdate1") -> DataFrame:
    """Daily registrations and distinct users per organisation (NULL orgid is a group)."""
    rows = events.where(is_registration() & F.col(time).isNotNull())
    return rows.groupBy("orgid", utc_day(time).alias("day")).agg(
        F.count(F.lit(1)).alias("registrations"), F.count_distinct("userid").alias("users")
    )
