"""User sessions: stretches of activity without a gap of a given length.

Two rows less than a gap apart are in one session.  So all rows of a user within a time bucket no longer than
the gap are, and the rows of a bucket combine into its first and last instant and a count before anything is
shuffled.  Only these bucket summaries are put in order per user and joined to sessions, however busy a user is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsleuth.functions.timecols import bucket_index, micros, parse_duration_micros

DEFAULT_GAP = "60 minutes"
#: Number of the bucket that a row falls in.
BUCKET = "_bucket"


def session_bucket(time: Column | str, gap: str | int = DEFAULT_GAP) -> Column:
    """The bucket of an instant; all rows of a user in one bucket share a session."""
    return bucket_index(time, parse_duration_micros(gap))


def session_buckets(rows: DataFrame, gap: str | int = DEFAULT_GAP, *, key: str = "userid", time: str = "createdate1") -> DataFrame:
    """Per ``key`` and bucket: ``session_start`` of its session, ``last`` instant and number of rows (``actions``).

    A session starts with a row that comes ``gap`` or more after the one before, or with the first row.  Rows
    without a time take no part, and a null key is one user.
    """
    instants = rows.where(F.col(time).isNotNull()).groupBy(key, session_bucket(time, gap).alias(BUCKET))
    buckets = instants.agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count("*").alias("actions"))
    order = Window.partitionBy(key).orderBy(BUCKET)
    pause = micros("first") - micros(F.lag("last").over(order))
    opens = F.when(pause.isNull() | (pause >= parse_duration_micros(gap)), F.col("first"))
    return buckets.withColumn("_opens", opens).select(
        key, BUCKET, F.last("_opens", ignorenulls=True).over(order).alias("session_start"), "last", "actions"
    )


def sessions_with(rows: DataFrame, found: DataFrame, gap: str | int = DEFAULT_GAP, *, key: str = "userid", time: str = "createdate1", found_time: str = "start_time") -> DataFrame:
    """Sessions that hold at least one row of ``found``, each with the number of them (``matches``).

    ``found`` has ``key`` and an instant, ``found_time``, at which the user has a row.  Returns ``key``,
    ``session_start``, ``session_end``, ``actions`` and ``matches``.
    """
    counts = found.groupBy(F.col(key).alias("_key"), session_bucket(found_time, gap).alias("_at")).agg(F.count("*").alias("matches"))
    buckets = session_buckets(rows, gap, key=key, time=time)
    joined = buckets.join(counts, F.col(key).eqNullSafe(F.col("_key")) & (F.col(BUCKET) == F.col("_at")), "left")
    sessions = joined.groupBy(key, "session_start").agg(F.max("last").alias("session_end"), F.sum("actions").alias("actions"), F.sum("matches").alias("matches"))
    return sessions.where("matches > 0")


def session_surprise(rows: DataFrame, gap: str | int = DEFAULT_GAP, *, key: str = "userid", time: str = "createdate1", action: str = "modulename", tiebreak: str = "logid") -> DataFrame:
    """How improbable each session's steps are among the steps of all sessions.

    A step leads from a row's action to that of the next row of its session.  Its surprise is the natural
    logarithm of how many steps leave the first action for each one that takes the same way.  Rows that agree in
    all four columns count once; rows without a key, time or action are left out.  Returns ``key``,
    ``session_start``, ``session_end``, ``steps``, ``surprise`` (mean) and ``peak`` (largest); sessions without a step are left out.
    """
    span = parse_duration_micros(gap)
    rows = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull() & F.col(action).isNotNull()).select(key, time, action, tiebreak).distinct()
    bucketed = rows.withColumn(BUCKET, session_bucket(time, gap))
    order = F.col(time), F.col(tiebreak).asc_nulls_first(), F.col(action)
    row = F.struct(time, tiebreak, action)

    # The row before, within a bucket, and for a bucket's first row the last one of the bucket before.
    inside = bucketed.withColumn("_before", F.lag(F.struct(time, action)).over(Window.partitionBy(key, BUCKET).orderBy(*order)))
    steps = inside.where("_before is not null").groupBy(key, BUCKET, F.col(f"_before.{action}").alias("x"), F.col(action).alias("y")).agg(F.count("*").alias("steps"))
    edges = bucketed.groupBy(key, BUCKET).agg(F.min(row).alias("first"), F.max(row).alias("last"))
    edges = edges.withColumn("_before", F.lag("last").over(Window.partitionBy(key).orderBy(BUCKET)))
    across = edges.where(micros(f"first.{time}") - micros(f"_before.{time}") < span).select(
        key, BUCKET, F.col(f"_before.{action}").alias("x"), F.col(f"first.{action}").alias("y"), F.lit(1).cast("long").alias("steps")
    )
    steps = steps.union(across)

    ways = steps.groupBy("x", "y").agg(F.sum("steps").alias("_way"))
    leaving = ways.groupBy("x").agg(F.sum("_way").alias("_all"))
    surprise = ways.join(leaving, "x").select("x", "y", F.ln(F.col("_all") / F.col("_way")).alias("_surprise"))
    sessions = session_buckets(rows, gap, key=key, time=time)
    ends = sessions.groupBy(key, "session_start").agg(F.max("last").alias("session_end"))
    scored = steps.join(surprise, ["x", "y"]).groupBy(key, BUCKET).agg(
        F.sum("steps").alias("steps"), F.sum(F.col("steps") * F.col("_surprise")).alias("_sum"), F.max("_surprise").alias("peak")
    )
    scored = scored.join(sessions, [key, BUCKET]).groupBy(key, "session_start").agg(
        F.sum("steps").alias("steps"), (F.sum("_sum") / F.sum("steps")).alias("surprise"), F.max("peak").alias("peak")
    )
    # The mean of equal values may differ from them in the last digit.
    return scored.join(ends, [key, "session_start"]).select(key, "session_start", "session_end", "steps", F.least("surprise", "peak").alias("surprise"), "peak")
