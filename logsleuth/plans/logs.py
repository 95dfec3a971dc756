"""Archived hourly log files: scans, decoding, backfills and replay.

Each function takes (spark, folder) and reads the captured lines (``log_lines``).  Nothing
is late in a backfill: every line with an event time takes part.  Invalid lines are
reported with file name and line number through :func:`log_line_rejects`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsleuth.functions import decode
from logsleuth.functions.timecols import utc_day
from logsleuth.operators import login_resume, registrations, windows
from logsleuth.plans.topics import audit_message_decode_wide
from logsleuth.schema import AUDIT_COLUMNS, REGISTER_SINK_SCHEMA, SEQUENCE_TOPIC, audit_schema
from logsleuth.session import new_run_dir
from logsleuth.sinks.loads import LoadedTable
from logsleuth.sinks.tables import FolderTable
from logsleuth.sinks.topics import line_records, write_to_folder, write_to_kafka
from logsleuth.sources.logfiles import scan_log_lines
from logsleuth.sources.tables import log_lines

LINE_KEY = ("file_name", "line_no")


def log_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the hourly log files with file name and line number, CRLF normalised."""
    return scan_log_lines(log_lines(spark, folder))


LOG_FILE_SCAN_SQL = r"""
SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM log_lines
"""


def decoded_lines(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_lines(log_file_scan(spark, folder))


def log_line_decode(
    spark: SparkSession, folder: str, on_invalid: str = decode.REJECTS, rejects_path: str | None = None,
    columns: tuple[str, ...] = (*LINE_KEY, *AUDIT_COLUMNS), wide: bool = False,
) -> DataFrame:
    """The 13 typed audit columns of every valid log line, or those that ``columns`` names.

    Invalid lines are written with file name, line number and reason to a rejects folder
    (``on_invalid="fail"`` fails the job instead, ``"drop"`` skips them).
    """
    if on_invalid == decode.REJECTS and not rejects_path:
        rejects_path = new_run_dir(spark, "log-line-rejects")
    return decode.keep_valid(
        decode.decode_lines(log_file_scan(spark, folder), wide_moduletype=wide),
        list(LINE_KEY),
        on_invalid=on_invalid,
        rejects_path=rejects_path,
        reject_columns=[*LINE_KEY, "line"],
        columns=list(columns),
    )


def log_line_rejects(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Lines that do not decode, with their first reason, written to their own folder."""
    rejects = decode.rejected_rows(decoded_lines(spark, folder)).select(*LINE_KEY, "line", decode.REASON)
    path = rejects_path or new_run_dir(spark, "log-line-rejects")
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def log_history_match_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence matches (60 minutes) recomputed from the archived log lines."""
    events = log_line_decode(spark, folder, columns=("userid", "createdate1", "logid", "modulename", "orgid"))
    return login_resume.match_ids(login_resume.login_resume_sequences(events))


def log_history_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations per minute recomputed from the archived log lines."""
    return windows.registrations_per_minute(log_line_decode(spark, folder, columns=("createdate1", "modulename")))


def log_history_registration_backfill(
    spark: SparkSession, folder: str, table: FolderTable | None = None
) -> DataFrame:
    """Registrations from the archived log lines, appended by position to ``ihr_register``.

    Returns the rows in the feed layout (createdate1 ... staffname, usertype); the table
    holds the same rows under its own names.  ``table`` defaults to a fresh folder table.
    """
    feed = registrations.select_registrations(log_line_decode(spark, folder, columns=AUDIT_COLUMNS))
    sink = table or FolderTable(new_run_dir(spark, "ihr_register"), REGISTER_SINK_SCHEMA)
    sink.append(feed)
    return sink.read(spark).toDF(*registrations.FEED_COLUMNS)


HISTORY_PARTS = {
    "rows": T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), *audit_schema().fields, T.StructField("event_day", T.DateType())]),
    "rejects": T.StructType().add("file_name", "string").add("line_no", "long").add("line", "string").add(decode.REASON, "string"),
    "files": T.StructType().add("file_name", "string").add("lines", "long").add("loaded", "long").add("rejected", "long").add("event_days", "long"),
}


def log_archive_load(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Load the log files that the history table in ``path`` lacks, typed and divided by event day; returns all its files.

    Readers see all rows of a load or none.  A file that is there already is not loaded again, and a load that was
    stopped is done anew.  Lines that do not decode are in the table's ``rejects``.
    """
    table = LoadedTable(path or new_run_dir(spark, "log-history"), HISTORY_PARTS)
    known = table.read(spark, "files").select("file_name")
    lines = log_file_scan(spark, folder).join(known, "file_name", "left_anti")

    def write(folders: dict[str, str]) -> None:
        valid = decode.keep_valid(
            decode.decode_lines(lines), list(LINE_KEY), on_invalid=decode.REJECTS, rejects_path=folders["rejects"],
            reject_columns=[*LINE_KEY, "line"], columns=[*LINE_KEY, *AUDIT_COLUMNS],
        ).withColumn("event_day", utc_day("createdate1"))
        # Days of any size come in files of a good size.
        valid.hint("rebalance", "event_day").write.partitionBy("event_day").parquet(folders["rows"])
        loaded = valid.groupBy("file_name").agg(F.count("*").alias("loaded"), F.count_distinct("event_day").alias("event_days"))
        rejected = spark.read.schema(HISTORY_PARTS["rejects"]).parquet(folders["rejects"]).groupBy("file_name").agg(F.count("*").alias("rejected"))
        counts = {name: F.coalesce(name, F.lit(0)).alias(name) for name in ("loaded", "rejected", "event_days")}
        files = loaded.join(rejected, "file_name", "full").select("file_name", *counts.values())
        files.withColumn("lines", F.col("loaded") + F.col("rejected")).write.parquet(folders["files"])

    if not lines.isEmpty():
        table.load(spark, write)
    return table.read(spark, "files")


def audit_history_build(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """One history table from both topics and the log files, written to ``path``; each record once.

    Deliveries are the same record when all 13 fields agree, NULLs agreeing.  Their numbers are kept
    as ``topic_deliveries`` and ``file_deliveries``.  Records that do not decode go to rejects folders.
    """
    topic = audit_message_decode_wide(spark, folder, on_invalid=decode.REJECTS).select(*AUDIT_COLUMNS, F.lit(1).alias("_topic"))
    files = log_line_decode(spark, folder, columns=AUDIT_COLUMNS, wide=True).withColumn("_topic", F.lit(0))
    history = topic.union(files).groupBy(*AUDIT_COLUMNS).agg(
        F.sum("_topic").alias("topic_deliveries"), F.sum(1 - F.col("_topic")).alias("file_deliveries")
    )
    path = path or new_run_dir(spark, "audit-history")
    history.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def log_replay_job(
    spark: SparkSession, folder: str, topic: str = SEQUENCE_TOPIC, target: str | None = None, brokers: str | None = None
) -> DataFrame:
    """Every log line as a keyless record for ``topic``, published to ``target``.

    With ``brokers`` the records go to the live topic, with the feeder's producer settings, and are
    returned.  Otherwise ``target`` is a folder standing for the topic (a fresh one by default).
    """
    records = line_records(log_file_scan(spark, folder), topic)
    if brokers:
        write_to_kafka(records, brokers)
        return records
    path = target or new_run_dir(spark, f"topic-{topic}")
    write_to_folder(records, path)
    return spark.read.parquet(path)


REPLAY_KEY = "audit-replay"


def replay_keyed_records(
    spark: SparkSession, folder: str, topic: str = SEQUENCE_TOPIC, key: str = REPLAY_KEY, target: str | None = None,
    brokers: str | None = None,
) -> DataFrame:
    """Every log line as a record with one constant message key, published to ``brokers`` or ``target``."""
    records = line_records(log_file_scan(spark, folder), topic, key=key)
    if brokers:
        write_to_kafka(records, brokers)
        return records
    path = target or new_run_dir(spark, f"topic-{topic}-keyed")
    write_to_folder(records, path)
    return spark.read.parquet(path)
