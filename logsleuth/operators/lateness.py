"""Arrival lateness: which rows a watermark drops, and how late records arrive.

A watermark with delay ``d`` over a stream read in arrival order drops a row ``r`` when
``r.time <= M - d``, where ``M`` is the greatest event time among rows that arrived strictly
before ``r``.  ``M`` is a running maximum over the whole arrival order, which a single
unpartitioned window would compute in one task.  Here it is computed in two levels:

1. rows are grouped into arrival buckets (``bucket``, default one minute) and each bucket's
   greatest event time is taken with a partial aggregate; a prefix maximum over this small
   table gives the greatest event time of all earlier buckets;
2. a bucket's maxima tell which of its rows can be late at all.  Only for those is the exact
   maximum looked up, by a window over the arrival instants that matter to them; all other
   rows pass without a shuffle.

The same bucket table, with offset blocks instead of time buckets, measures disorder inside
topic partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsleuth.functions.timecols import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    diff_ms,
    floor_to,
    micros,
    parse_duration_micros,
    utc_day,
)
from logsleuth.session import new_run_dir

DEFAULT_ARRIVAL_BUCKET = "1 minute"


def _bucket_maxima(rows: DataFrame, group: list[str], bucket: str, value: str, fanout: int = 1024) -> DataFrame:
    """Per bucket its greatest ``value`` (``_top``) and that of all earlier buckets of its group (``_before``).

    Bucket maxima are combined in two levels (within runs of ``fanout`` buckets, then across
    runs), so no step orders more than a small table in one place.  The result is written to
    the shared checkpoint folder, so Spark knows its size when it chooses how to join it.
    """
    buckets = rows.groupBy(*group, bucket).agg(F.max(value).alias("_top"))
    buckets = buckets.withColumn("_run", F.floor(F.col(bucket) / F.lit(fanout)).cast("long"))
    within_run = Window.partitionBy(*group, "_run").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_in_run", F.max("_top").over(within_run))
    runs = buckets.groupBy(*group, "_run").agg(F.max("_top").alias("_run_top"))
    across = Window.partitionBy(*group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_runs_before", F.max("_run_top").over(across)).drop("_run_top")
    maxima = buckets.join(runs, on=group + ["_run"]).select(
        *group, bucket, "_top", F.greatest("_in_run", "_runs_before").alias("_before")
    )
    path = new_run_dir(rows.sparkSession, "bucket-maxima")
    maxima.write.parquet(path)
    return rows.sparkSession.read.schema(maxima.schema).parquet(path)


def mark_late(
    rows: DataFrame,
    delay: str | int,
    *,
    time: str = "createdate1",
    arrival: str = "ingest_ts",
    bucket: str | int = DEFAULT_ARRIVAL_BUCKET,
    prior_max_us: int | None = None,
    fanout: int = 1024,
) -> DataFrame:
    """Add ``_late`` and ``_max_before`` (epoch microseconds) to rows with an event time.

    ``_max_before`` is the greatest event time among rows that arrived strictly earlier,
    also counting ``prior_max_us`` (the greatest event time of everything seen before these
    rows, as a stream carries it from one micro-batch to the next); it is NULL on rows that
    no earlier row of their bucket could make late.  Rows with NULL event time are dropped.
    """
    delay_us = F.lit(parse_duration_micros(delay))
    bucket_us = parse_duration_micros(bucket)
    staged = rows.where(F.col(time).isNotNull() & F.col(arrival).isNotNull()).select(
        "*",
        micros(arrival).alias("_arr"),
        F.floor(micros(arrival) / F.lit(bucket_us)).cast("long").alias("_ab"),
        micros(time).alias("_evt"),
    )
    maxima = _bucket_maxima(staged.select("_ab", "_evt"), [], "_ab", "_evt", fanout)
    before = F.greatest(F.col("_before"), F.lit(prior_max_us).cast("long"))
    known = staged.join(maxima.select("_ab", "_top", before.alias("_before")), "_ab")
    can_be_late = F.col("_evt") <= F.greatest("_before", "_top") - delay_us
    raises = F.col("_before").isNull() | (F.col("_evt") > F.col("_before"))

    instants = known.where(can_be_late | raises).groupBy("_ab", "_arr").agg(F.max("_evt").alias("_top"), F.first("_before").alias("_before"))
    earlier = Window.partitionBy("_ab").orderBy("_arr").rowsBetween(Window.unboundedPreceding, -1)
    instants = instants.select("_ab", "_arr", F.greatest("_before", F.max("_top").over(earlier)).alias("_max_before"))
    judged = known.where(can_be_late).join(instants, ["_ab", "_arr"])
    late = F.coalesce(F.col("_evt") <= F.col("_max_before") - delay_us, F.lit(False))
    on_time = known.where(~can_be_late)
    return judged.select(*rows.columns, "_evt", "_max_before", late.alias("_late")).union(
        on_time.select(*rows.columns, "_evt", F.lit(None).cast("long"), F.lit(False))
    )


def late_rows(
    events: DataFrame,
    delay: str | int = "1 minute",
    *,
    time: str = "createdate1",
    arrival: str = "ingest_ts",
    bucket: str | int = DEFAULT_ARRIVAL_BUCKET,
    columns: tuple[str, ...] = ("logid", "userid", "modulename"),
) -> DataFrame:
    """Rows a watermark of ``delay`` drops when ``events`` is read in ``arrival`` order.

    Output: ``columns``, ``time``, ``arrival``, ``watermark`` (greatest earlier event time
    minus the delay) and ``behind_ms`` (watermark minus the row's event time).  Repeated
    rows are reported separately.  Rows with NULL event time neither count nor appear.
    """
    delay_us = parse_duration_micros(delay)
    marked = mark_late(
        events.select(*columns, time, arrival), delay, time=time, arrival=arrival, bucket=bucket
    )
    wm = F.col("_max_before") - F.lit(delay_us)
    return marked.where("_late").select(
        *columns,
        time,
        arrival,
        F.timestamp_micros(wm).alias("watermark"),
        F.floor((wm - F.col("_evt")) / F.lit(1000)).cast("long").alias("behind_ms"),
    )


def lateness_profile(events: DataFrame, *, time: str = "createdate1", arrival: str = "ingest_ts") -> DataFrame:
    """Per UTC hour of arrival: records and how many arrive within 1 and 10 minutes, over an hour late."""
    lag_us = micros(arrival) - micros(time)
    rows = events.where(F.col(time).isNotNull()).select(
        floor_to(arrival, MICROS_PER_HOUR).alias("hour_start"), lag_us.alias("_lag")
    )
    return rows.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_lag") <= MICROS_PER_MINUTE).alias("within_1m"),
        F.count_if(F.col("_lag") <= 10 * MICROS_PER_MINUTE).alias("within_10m"),
        F.count_if(F.col("_lag") > MICROS_PER_HOUR).alias("over_1h"),
        F.floor(F.max("_lag") / F.lit(1000)).cast("long").alias("max_lag_ms"),
    )


def approx_lateness_quantiles(
    events: DataFrame,
    *,
    time: str = "createdate1",
    arrival: str = "ingest_ts",
    accuracy: int = 10_000,
) -> DataFrame:
    """Per UTC day of arrival: exact record count and approximate lag quantiles in ms.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches across
    tasks, so a busy day never gathers its rows in one place; with ``accuracy`` 10,000 the
    rank error is at most 0.01 % of the day's records.
    """
    rows = events.where(F.col(time).isNotNull()).select(
        utc_day(arrival).alias("day"), diff_ms(arrival, time).alias("_lag_ms")
    )
    q = F.percentile_approx("_lag_ms", [0.5, 0.9, 0.99, 0.999], accuracy)
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("records"), q.alias("_q")).select(
        "day",
        "records",
        F.col("_q")[0].cast("long").alias("p50_ms"),
        F.col("_q")[1].cast("long").alias("p90_ms"),
        F.col("_q")[2].cast("long").alias("p99_ms"),
        F.col("_q")[3].cast("long").alias("p999_ms"),
    )


def partition_disorder(
    decoded: DataFrame,
    *,
    block: int = 1_000_000,
    time: str = "createdate1",
) -> DataFrame:
    """How far event time runs backwards in offset order, per topic partition.

    ``lag_back`` of a row is the greatest event time of earlier offsets of its partition
    minus its own (0 when none is greater).  Offsets are split into blocks of ``block`` so
    that one busy partition is spread over many tasks.
    """
    group = ["topic", "kafka_partition"]
    rows = decoded.where(F.col(time).isNotNull()).select(
        *group,
        "kafka_offset",
        F.floor(F.col("kafka_offset") / F.lit(block)).cast("long").alias("_blk"),
        micros(time).alias("_evt"),
    )
    maxima = _bucket_maxima(rows, group, "_blk", "_evt").drop("_top")
    earlier = Window.partitionBy(*group, "_blk").orderBy("kafka_offset").rangeBetween(Window.unboundedPreceding, -1)
    with_max = rows.withColumn("_in_block", F.max("_evt").over(earlier)).join(maxima, [*group, "_blk"])
    lag_back = F.greatest(F.greatest("_before", "_in_block") - F.col("_evt"), F.lit(0))
    return (
        with_max.select(*group, lag_back.alias("_back"))
        .groupBy(*group)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("_back") > MICROS_PER_MINUTE).alias("behind_1m"),
            F.count_if(F.col("_back") > 10 * MICROS_PER_MINUTE).alias("behind_10m"),
            F.floor(F.max("_back") / F.lit(1000)).cast("long").alias("max_back_ms"),
        )
    )
