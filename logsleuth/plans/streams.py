"""The streaming jobs run over captured tables, each a function of (spark, folder).

Each call reads the table as a file stream, runs the job to the end of the available input
in a fresh run folder under the shared checkpoint folder, and returns the job's output
table.  The jobs that keep state get the table in arrival-ordered slices (``slices``; by
default as many as its size asks for).  To resume a stopped job, call it again with the same
``run_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsleuth.functions.timecols import diff_ms, utc_day
from logsleuth.operators.registrations import FEED_COLUMNS
from logsleuth.plans.sequences import login_resume_match_detail
from logsleuth.plans.topics import LIVE_START
from logsleuth.schema import REGISTER_SINK_SCHEMA, REGISTRATION_TOPIC, SEQUENCE_TOPIC
from logsleuth.session import new_run_dir
from logsleuth.sinks.tables import FolderTable
from logsleuth.sources.tables import AUDIT_EVENTS, AUDIT_MESSAGES, audit_events, audit_messages, stream_table
from logsleuth.sources.topics import scan_topic, scan_topic_after
from logsleuth.storage import write_once
from logsleuth.streaming import jobs
from logsleuth.streaming.matching import MATCH_SCHEMA
from logsleuth.streaming.replay import OneBatchPerSlice, Replay

RECORD_KEY = ("topic", "kafka_partition", "kafka_offset", "value")


def registration_feed_job(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """The registration job end to end; returns the rows appended to ``ihr_register``.

    Invalid records go to the run's rejects folder instead of failing the job.
    """
    run_dir = run_dir or new_run_dir(spark, "registration-feed")
    sink = FolderTable(f"{run_dir}/ihr_register", REGISTER_SINK_SCHEMA)
    jobs.run_registration_feed(
        spark,
        lambda: stream_table(spark, folder, AUDIT_MESSAGES),
        run_dir,
        sink,
        topic=REGISTRATION_TOPIC,
        fail_on_rejects=False,
    )
    return sink.read(spark).toDF(*FEED_COLUMNS)


def registration_feed_live(
    spark: SparkSession, folder: str, run_dir: str | None = None, start_instant: str = LIVE_START, slices: int = 2
) -> DataFrame:
    """The registration feed that skips what the topic holds at its first start, stopped after each slice.

    ``start_instant`` counts at the first start only: it is kept in ``run_dir``, and a later start goes on
    where the last run ended.  Invalid records go to the run's rejects folder.
    """
    run_dir = run_dir or new_run_dir(spark, "registration-live")
    write_once(spark.createDataFrame([(start_instant,)], "start_instant string"), f"{run_dir}/first-start")
    first_start = spark.read.parquet(f"{run_dir}/first-start").first()[0]
    replay = Replay(spark, audit_messages(spark, folder), "kafka_ts", f"{run_dir}/replay", slices)
    sink = FolderTable(f"{run_dir}/ihr_register", REGISTER_SINK_SCHEMA)
    replay.run(lambda last: jobs.run_registration_feed(
        spark,
        lambda: scan_topic_after(replay.source(), REGISTRATION_TOPIC, first_start),
        run_dir,
        sink,
        topic=REGISTRATION_TOPIC,
        fail_on_rejects=False,
    ))
    return sink.read(spark).toDF(*FEED_COLUMNS)


def _topic_replay(spark: SparkSession, folder: str, topic: str, run_dir: str, slices: int | None) -> Replay:
    """The captured records of a topic in order of arrival."""
    whole = lambda: scan_topic(stream_table(spark, folder, AUDIT_MESSAGES), topic)
    return Replay(spark, scan_topic(audit_messages(spark, folder), topic), "kafka_ts", f"{run_dir}/replay", slices, whole=whole)


def registrations_per_minute_job(
    spark: SparkSession, folder: str, run_dir: str | None = None, fail_on_rejects: bool = True, slices: int | None = None
) -> DataFrame:
    """Per-minute registration counts as a running stream with a 10-minute watermark.

    A bad record fails the job; without ``fail_on_rejects`` it goes to the run's rejects folder.
    """
    run_dir = run_dir or new_run_dir(spark, "registrations-per-minute")
    replay = _topic_replay(spark, folder, REGISTRATION_TOPIC, run_dir, slices)
    out = replay.run(lambda last: jobs.run_minute_counts(
        spark,
        replay.source,
        run_dir,
        decode_batch=jobs.message_decoder(REGISTRATION_TOPIC, wide=False),
        arrival="kafka_ts",
        reject_columns=RECORD_KEY,
        finish=last,
        fail_on_rejects=fail_on_rejects,
    ))
    return out.read(spark)


def login_resume_match_job(
    spark: SparkSession, folder: str, run_dir: str | None = None, fail_on_rejects: bool = True, slices: int | None = None
) -> DataFrame:
    """The sequence job end to end over the sequence topic, with a 1-minute watermark.

    A bad record fails the job; without ``fail_on_rejects`` it goes to the run's rejects folder.
    """
    run_dir = run_dir or new_run_dir(spark, "login-resume-match")
    replay = _topic_replay(spark, folder, SEQUENCE_TOPIC, run_dir, slices)
    out = replay.run(lambda last: jobs.run_sequence_matcher(
        spark,
        replay.source,
        run_dir,
        decode_batch=jobs.message_decoder(SEQUENCE_TOPIC, wide=True),
        arrival="kafka_ts",
        reject_columns=RECORD_KEY,
        finish=last,
        fail_on_rejects=fail_on_rejects,
    ))
    return out.read(spark).select("userid", "modulename", "start_logid", "end_logid")


def match_account_age(spark: SparkSession, folder: str) -> DataFrame:
    """How long before each sequence match its account registered, from the results of the two live jobs.

    Bad records are set aside.  ``registered_at`` and ``age_ms`` are NULL where no registration came before the login.
    """
    matching, feed = new_run_dir(spark, "login-resume-match"), new_run_dir(spark, "registration-feed")
    login_resume_match_job(spark, folder, matching, fail_on_rejects=False)
    matches = FolderTable(f"{matching}/out", MATCH_SCHEMA).read(spark)
    accounts = registration_feed_job(spark, folder, feed).groupBy("userid").agg(F.min("createdate1").alias("registered_at"))
    known = F.when(F.col("registered_at") <= F.col("start_time"), F.col("registered_at"))
    return matches.join(accounts, "userid", "left").select(
        "userid", "start_logid", "end_logid", "start_time", known.alias("registered_at"), diff_ms("start_time", known).alias("age_ms")
    )


def login_resume_match_stream(
    spark: SparkSession, folder: str, run_dir: str | None = None, slices: int | None = None
) -> DataFrame:
    """The sequence matcher over typed audit rows read as a stream in arrival order."""
    run_dir = run_dir or new_run_dir(spark, "login-resume-stream")
    whole = lambda: stream_table(spark, folder, AUDIT_EVENTS)
    replay = Replay(spark, audit_events(spark, folder), "ingest_ts", f"{run_dir}/replay", slices, whole=whole)
    out = replay.run(lambda last: jobs.run_sequence_matcher(
        spark,
        replay.source,
        run_dir,
        decode_batch=jobs.typed_events_decoder,
        arrival="ingest_ts",
        reject_columns=("logid",),
        finish=last,
    ))
    return out.read(spark).select("userid", "modulename", "start_logid", "end_logid")


def stream_late_rows(spark: SparkSession, folder: str, delay: str = "1 minute", run_dir: str | None = None) -> DataFrame:
    """What a stream with a watermark receives, drops as late and admits, a micro-batch for each day of arrival."""
    run_dir = run_dir or new_run_dir(spark, "late-rows")
    replay = Replay(spark, audit_events(spark, folder), "ingest_ts", f"{run_dir}/replay", by=utc_day("ingest_ts"))
    counts = jobs.run_late_counts(spark, replay.source, run_dir, arrival="ingest_ts", delay=delay, runner=OneBatchPerSlice(replay))
    return counts.select(utc_day("first_arrival").alias("day"), "received", "no_event_time", "late", "admitted")


def stream_job_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that the sequence job and the per-minute job set aside because they do not decode, with the reason."""
    sequence, minutes = new_run_dir(spark, "login-resume-match"), new_run_dir(spark, "registrations-per-minute")
    login_resume_match_job(spark, folder, sequence, fail_on_rejects=False)
    registrations_per_minute_job(spark, folder, minutes, fail_on_rejects=False)
    rejects = spark.read.schema("topic string, kafka_partition int, kafka_offset long, value binary, reason string")
    return rejects.option("recursiveFileLookup", "true").parquet(f"{sequence}/admit/rejects", f"{minutes}/admit/rejects")


def match_late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Matches that the stream missed or wrongly reported because it dropped late rows.

    One row per match that the stream (``streamed``) and the whole history (``actual``) hold a different
    number of times; applying the differences to the streamed matches gives the actual ones.
    """
    match = ["userid", "start_logid", "end_logid"]
    streamed = login_resume_match_stream(spark, folder).select(*match, F.lit(1).alias("_streamed"))
    actual = login_resume_match_detail(spark, folder).select(*match, F.lit(0).alias("_streamed"))
    counts = streamed.union(actual).groupBy(*match).agg(
        F.sum("_streamed").alias("streamed"), F.sum(1 - F.col("_streamed")).alias("actual")
    )
    return counts.where(F.col("streamed") != F.col("actual"))
