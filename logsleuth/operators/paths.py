"""Three-step paths through the actions of each user, repeated actions counted as one.

A *run* is a longest stretch of adjacent rows with the same action; rows without an action end a run and
belong to none.  A *path* is three runs that follow each other directly.

One user may have a large share of all rows, so rows are put in order per user and time bucket.  Paths that end
in the third run of a bucket or later lie within it and are counted there.  Of each bucket only the first two
and last two runs go on to a second step, which joins runs that cross a border and finds the paths that do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsleuth.functions.timecols import micros, parse_duration_micros

DEFAULT_BUCKET = "1 hour"


def action_paths(
    rows: DataFrame,
    within: str | int = "60 minutes",
    *,
    key: str = "userid",
    time: str = "createdate1",
    action: str = "modulename",
    tiebreaks: tuple[str, ...] = ("logid", "modulename"),
    bucket: str | int = DEFAULT_BUCKET,
) -> DataFrame:
    """Count the paths whose third run starts less than ``within`` after the first one ends.

    Rows are ordered by ``time``, then ``tiebreaks``, nulls first; those without a time take no part, and a null key
    is one user.  Paths may overlap.  Returns ``first_action``, ``second_action``, ``third_action``, ``paths`` and ``users``
    (with a key).
    """
    within_us, bucket_us = parse_duration_micros(within), parse_duration_micros(bucket)
    ties = [f"_tie{i}" for i in range(len(tiebreaks))]
    base = rows.where(F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), micros(time).alias("_t"), F.col(action).alias("_action"), *[F.col(c).alias(t) for c, t in zip(tiebreaks, ties)]
    ).withColumn("_bucket", F.floor(F.col("_t") / bucket_us))
    order = Window.partitionBy("_key", "_bucket").orderBy("_t", *[F.col(t).asc_nulls_first() for t in ties])
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    # Rows that open a run, with the end of the run before (_ended) and their number in the bucket.
    marked = base.withColumn("_before", F.lag(F.struct("_action", "_t")).over(order))
    marked = marked.withColumn("_opens", (F.col("_before").isNull() | ~F.col("_action").eqNullSafe(F.col("_before._action"))).cast("int"))
    marked = marked.withColumn("_n", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0))).withColumn("_runs", F.sum("_opens").over(whole))
    marked = marked.withColumn("_last", F.max("_t").over(whole))
    runs = marked.where("_opens = 1").withColumn("_ended", F.col("_before._t"))

    def paths(opened: DataFrame, by: Window) -> DataFrame:
        """The path that ends with each run, if there is one."""
        second = F.lag(F.struct("_action", "_ended")).over(by)
        found = opened.withColumn("_second", second).withColumn("_first", F.lag("_action", 2).over(by))
        actions = [F.col("_first").alias("first_action"), F.col("_second._action").alias("second_action"), F.col("_action").alias("third_action")]
        close = F.col("_t") - F.col("_second._ended") < within_us
        return found.where(F.col("_first").isNotNull() & F.col("_second._action").isNotNull() & F.col("_action").isNotNull() & close).select("_key", "_n", *actions)

    inside = paths(runs, order).where("_n > 2")
    by_key = Window.partitionBy("_key").orderBy("_bucket", "_n")
    outer = runs.where("_n <= 2 or _n >= _runs - 1").select("_key", "_bucket", "_n", "_t", "_action", "_ended", "_last")
    outer = outer.withColumn("_before", F.lag(F.struct("_action", "_last")).over(by_key))
    # The first run of a bucket may go on from the bucket before; then it opens nothing.
    goes_on = (F.col("_n") == 1) & F.col("_before").isNotNull() & F.col("_action").eqNullSafe(F.col("_before._action"))
    outer = outer.where(~goes_on).withColumn("_ended", F.when(F.col("_n") == 1, F.col("_before._last")).otherwise(F.col("_ended")))
    found = inside.union(paths(outer, by_key).where("_n <= 2"))

    steps = ["first_action", "second_action", "third_action"]
    per_user = found.groupBy("_key", *steps).agg(F.count("*").alias("paths"))
    return per_user.groupBy(*steps).agg(F.sum("paths").alias("paths"), F.count("_key").alias("users"))
