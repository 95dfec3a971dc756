"""Active users per organisation over spans of days, from small summaries of each day.

A day's summary is a sketch of the users seen (a few kilobytes at most, however many they are).  Sketches
merge, so any span is answered from the stored summaries without reading the audit rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsleuth.functions.timecols import utc_day
from logsleuth.storage import write_once

#: A sketch has 2**PRECISION registers; its error is about 1.6 %.
PRECISION = 12
SUMMARY_SCHEMA = "orgid long, day date, actions long, users binary"


def store_daily_users(events: DataFrame, path: str) -> None:
    """Write one row per organisation and UTC day to ``path``: its rows (``actions``) and a sketch of its ``users``.

    Rows without an event time or a user take no part.  A table that is there already is left alone.
    """
    rows = events.where("createdate1 is not null and userid is not null")
    daily = rows.groupBy("orgid", utc_day("createdate1").alias("day")).agg(
        F.count("*").alias("actions"), F.hll_sketch_agg("userid", F.lit(PRECISION)).alias("users")
    )
    write_once(daily, path)


def active_users(spark: SparkSession, path: str, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """For every stored organisation and day, about how many users the ``spans`` of days ending with it saw.

    Returns ``orgid``, ``day``, ``actions`` and ``users_<n>d`` for each span of n days.
    """
    daily = spark.read.schema(SUMMARY_SCHEMA).parquet(path).withColumn("_number", F.unix_date("day"))
    by_org = Window.partitionBy("orgid").orderBy("_number")
    users = [F.hll_sketch_estimate(F.hll_union_agg("users").over(by_org.rangeBetween(1 - n, 0))).alias(f"users_{n}d") for n in spans]
    return daily.select("orgid", "day", "actions", *users)
