"""The login → résumé run → other action matcher, one micro-batch after the other.

A micro-batch releases the rows that the watermark has passed; every later row comes after them in time.  The
released rows go through the same operator as history does, which splits each user's rows into time buckets,
so no user's rows have to fit in one task.  Two small tables carry a run from one micro-batch to the next:

* ``waiting``: rows that the watermark has not passed yet;
* ``open``: per user a login that no match has used up, the number of résumé actions after it, and nothing else since.

An open login goes back in with the next rows, and is dropped when the watermark has passed its time bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsleuth.functions.timecols import micros, parse_duration_micros
from logsleuth.operators.sequence import DEFAULT_BUCKET, find_sequences, matches_of, open_runs
from logsleuth.schema import DESKTOP_LOGIN, RESUME_PROCESSING
from logsleuth.sinks.tables import FolderTable
from logsleuth.storage import write_once

MATCH_SCHEMA = (
    T.StructType().add("userid", "long").add("modulename", "string").add("start_logid", "long").add("end_logid", "long")
    .add("start_time", "timestamp").add("end_time", "timestamp").add("resume_count", "long")
)
ROW_SCHEMA = "userid long, createdate1 timestamp, logid long, modulename string"
#: Résumé actions after the login, as far as earlier micro-batches saw them.
OPEN_SCHEMA = f"{ROW_SCHEMA}, repeats long"


def match_step(
    spark: SparkSession, rows: DataFrame, state: str, batch: str, previous: str | None, watermark_us: int | None,
    out: FolderTable, within: str | int, bucket: str | int = DEFAULT_BUCKET,
) -> None:
    """Append the matches that the watermark allows now to ``out``, and write the state after them.

    ``rows`` are the on-time rows of this micro-batch; ``state`` is the folder of the state tables, ``previous`` the name of the
    micro-batch before.  Without a watermark all rows are released, as at the end of the input.  A step that is done again leaves what
    it wrote as it is.
    """
    rows = rows.select("userid", "createdate1", "logid", "modulename")
    opened = spark.createDataFrame([], OPEN_SCHEMA)
    if previous is not None:
        rows = rows.union(spark.read.schema(ROW_SCHEMA).parquet(f"{state}/waiting/batch={previous}"))
        opened = spark.read.schema(OPEN_SCHEMA).parquet(f"{state}/open/batch={previous}")
    passed = F.lit(True) if watermark_us is None else micros("createdate1") <= watermark_us
    write_once(rows.where(~passed), f"{state}/waiting/batch={batch}")

    # Of the résumé actions after an open login one stands for all; the others are only counted.
    more = F.greatest(F.col("repeats") - 1, F.lit(0)).alias("counted")
    logins = opened.select("userid", "createdate1", "logid", "modulename", F.lit(0).alias("turn"), more)
    repeats = opened.where("repeats > 0").select("userid", "createdate1", "logid", F.lit(RESUME_PROCESSING), F.lit(1), F.lit(0).cast("long"))
    released = rows.where(passed).select("*", F.lit(2).alias("turn"), F.lit(0).cast("long").alias("counted"))
    action = F.col("modulename")
    result = find_sequences(
        released.union(logins).union(repeats),
        keys=["userid"],
        time="createdate1",
        tiebreaks=["turn", "logid", "modulename"],
        start=action == F.lit(DESKTOP_LOGIN),
        repeat=action == F.lit(RESUME_PROCESSING),
        end=action != F.lit(RESUME_PROCESSING),
        within=within,
        payload=["logid", "modulename", "counted"],
        bucket=bucket,
    )
    out.append(matches_of(result).select(
        "userid", F.col("start_modulename").alias("modulename"), "start_logid", "end_logid", "start_time", "end_time",
        (F.col("resume_count") + F.col("start_counted")).alias("resume_count"),
    ), batch=batch)
    still = open_runs(result, within).select(
        "userid", F.col("tail_time").alias("createdate1"), F.col("tail_logid").alias("logid"), F.col("tail_modulename").alias("modulename"),
        (F.col("resume_count") + F.col("tail_counted")).alias("repeats"),
    )
    if watermark_us is not None:
        still = still.where(micros("createdate1") + parse_duration_micros(within) > watermark_us)
    write_once(still, f"{state}/open/batch={batch}")
