"""Stateless filters and projections of the registration job and the closing-row predicate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsleuth.functions.timecols import utc_day
from logsleuth.schema import AUDIT_COLUMNS, DESKTOP_LOGIN, REGISTRATION, RESUME_PROCESSING

# Columns of the registration feed: the audit columns with username renamed to staffname.
FEED_COLUMNS = tuple("staffname" if c == "username" else c for c in AUDIT_COLUMNS)


def is_registration(action: str = "modulename"):
    """Byte-exact match on the registration literal; NULL and near misses do not pass."""
    return F.col(action) == F.lit(REGISTRATION)


def select_registrations(events: DataFrame) -> DataFrame:
    """Registration rows shaped for the registration sink (``username`` as ``staffname``).

    Every kept row is output, repeated, late and timeless rows included.
    """
    return events.where(is_registration()).select(
        *[F.col("username").alias("staffname") if c == "staffname" else F.col(c) for c in FEED_COLUMNS]
    )


def as_retract_rows(df: DataFrame) -> DataFrame:
    """Rows as a retract stream prints them: an add flag, then the columns.

    A filter over an append-only input only ever adds rows, so the flag is always true.
    """
    return df.select(F.lit(True).alias("is_add"), *df.columns)


def non_resume_actions(events: DataFrame) -> DataFrame:
    """Rows whose action is set and differs, byte for byte, from résumé processing."""
    action = F.col("modulename")
    return events.where(action.isNotNull() & (action != F.lit(RESUME_PROCESSING)))


def audit_view(events: DataFrame, name: str = "Ticker") -> DataFrame:
    """Register the 13 audit columns of ``events`` as a temporary view for SQL."""
    view = events.select(*AUDIT_COLUMNS)
    view.createOrReplaceTempView(name)
    return view


def activation_funnel(events: DataFrame) -> DataFrame:
    """New users per day of registration, and how many of them went on to log in and to process a résumé.

    Each step is a user's first row of its action at or after the step before.  Only one row per user
    is kept between steps, so each step is a join with that small side and a map-side combined minimum.
    """
    rows = events.where(F.col("userid").isNotNull() & F.col("createdate1").isNotNull()).select("userid", "createdate1", "modulename")

    def first_after(action: str, step: str, before: DataFrame, since: str) -> DataFrame:
        later = rows.where(F.col("modulename") == action).join(before, "userid").where(F.col("createdate1") >= F.col(since))
        return later.groupBy("userid").agg(F.min("createdate1").alias(step))

    registered = rows.where(F.col("modulename") == REGISTRATION).groupBy("userid").agg(F.min("createdate1").alias("registered_at"))
    logged_in = first_after(DESKTOP_LOGIN, "logged_in_at", registered, "registered_at")
    processed = first_after(RESUME_PROCESSING, "processed_at", logged_in, "logged_in_at")
    users = registered.join(logged_in, "userid", "left").join(processed, "userid", "left")
    return users.groupBy(utc_day("registered_at").alias("day")).agg(
        F.count("*").alias("registered"), F.count("logged_in_at").alias("logged_in"), F.count("processed_at").alias("processed")
    )
