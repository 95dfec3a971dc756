"""Changes to the sequence matches as late records arrive.

A match lies within an hour after its login, so only rows in the hours from a login on matter.  These hours form
*stretches*, and the matches of one stretch depend on no other.  A stretch has a version for each day on which some
of its rows arrived, holding what had arrived by then.  Matching all versions at once tells what each day changed;
stretches without new arrivals are not looked at again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsleuth.functions.timecols import bucket_index, parse_duration_micros, utc_day
from logsleuth.operators.login_resume import DEFAULT_WITHIN
from logsleuth.operators.sequence import find_sequences, matches_of
from logsleuth.schema import DESKTOP_LOGIN, RESUME_PROCESSING

MATCH = ["userid", "start_logid", "end_logid"]


def match_changes(events: DataFrame, within: str | int = DEFAULT_WITHIN, *, arrival: str = "ingest_ts", after: dt.date | None = None) -> DataFrame:
    """What each day of arrival changes about the matches of all rows that have arrived.

    Returns ``day``, ``userid``, ``start_logid``, ``end_logid`` and ``change``: how many more matches with these rows there
    are than the day before, never 0.  With ``after``, only later days are worked out; ``events`` holds all rows still.
    """
    hours = parse_duration_micros(within)
    rows = events.where(F.col("createdate1").isNotNull()).select(
        "userid", "createdate1", "logid", "modulename", utc_day(arrival).alias("_arrived"), bucket_index("createdate1", hours).alias("_hour")
    )
    # The hours with logins and those after them; neighbouring ones are a stretch, named by its first.
    logins = rows.where(F.col("modulename") == DESKTOP_LOGIN).select("userid", "_hour").distinct()
    near = logins.select("userid", F.explode(F.array("_hour", F.col("_hour") + 1)).alias("_hour")).distinct()
    order = Window.partitionBy("userid").orderBy("_hour")
    opens = F.when(F.coalesce(F.lag("_hour").over(order) < F.col("_hour") - 1, F.lit(True)), F.col("_hour"))
    stretches = near.withColumn("_opens", opens).select(
        F.col("userid").alias("_user"), F.col("_hour").alias("_at"), F.last("_opens", ignorenulls=True).over(order).alias("_stretch")
    )
    rows = rows.join(stretches, F.col("userid").eqNullSafe(F.col("_user")) & (F.col("_hour") == F.col("_at"))).drop("_user", "_at", "_hour")

    days = rows.groupBy(F.col("userid").alias("_user"), F.col("_stretch").alias("_of")).agg(F.sort_array(F.collect_set("_arrived")).alias("_days"))
    if after is not None:
        # The last version before is needed to compare with, older ones are not.
        known = F.array_max(F.filter("_days", lambda day: day <= F.lit(after)))
        days = days.where(F.array_max("_days") > F.lit(after)).withColumn("_days", F.filter("_days", lambda day: known.isNull() | (day >= known)))
    versions = rows.join(days, F.col("userid").eqNullSafe(F.col("_user")) & (F.col("_stretch") == F.col("_of"))).select(
        "userid", "_stretch", "createdate1", "logid", "modulename", "_days",
        F.explode(F.filter("_days", lambda day: day >= F.col("_arrived"))).alias("_version"),
    )
    following = F.array_min(F.filter("_days", lambda day: day > F.col("_version")))
    action = F.col("modulename")
    found = matches_of(find_sequences(
        versions.withColumn("_next", following),
        keys=["userid", "_stretch", "_version"],
        time="createdate1",
        tiebreaks=["logid", "modulename"],
        start=action == F.lit(DESKTOP_LOGIN),
        repeat=action == F.lit(RESUME_PROCESSING),
        end=action != F.lit(RESUME_PROCESSING),
        within=within,
        payload=["logid", "_next"],
    ))
    # A match is there from its version on, until the next version says otherwise.
    entry = lambda day, change: F.struct(day.alias("day"), F.lit(change).cast("long").alias("change"))
    changes = found.select(*MATCH, F.explode(F.array(entry(F.col("_version"), 1), entry(F.col("start__next"), -1))).alias("_entry")).select("_entry.day", *MATCH, "_entry.change")
    changes = changes.where(F.col("day").isNotNull() & (F.lit(True) if after is None else F.col("day") > F.lit(after)))
    return changes.groupBy("day", *MATCH).agg(F.sum("change").alias("change")).where("change != 0")
