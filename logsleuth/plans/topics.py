"""Scans, decoding and health reports over captured topic records (``audit_messages``).

Each function takes (spark, folder).  Decoding rejects are written to their own folder
under the shared checkpoint folder by :func:`audit_decode_rejects`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsleuth.functions import decode
from logsleuth.functions.event_time import parse_event_time
from logsleuth.operators import lateness, quality
from logsleuth.operators.login_resume import login_resume_sequences, match_ids
from logsleuth.operators.unknown_members import unknown_members
from logsleuth.schema import AUDIT_COLUMNS, BOOK_SINK_SCHEMA, REGISTRATION_TOPIC, SEQUENCE_TOPIC
from logsleuth.session import checkpoint_root, new_run_dir
from logsleuth.sinks.tables import FolderTable, SinkSchemaError, check_positional
from logsleuth.sources.tables import audit_messages
from logsleuth.sources.topics import scan_topic, scan_topic_after

KEY_COLUMNS = ("topic", "kafka_partition", "kafka_offset")

# The instant standing for the registration job's first start in the stated scan; records
# that arrived at or before it count as already present.
LIVE_START = "2024-03-15 00:00:00+00:00"


def topic_scan_earliest(spark: SparkSession, folder: str, topic: str = SEQUENCE_TOPIC) -> DataFrame:
    """Every record of one topic from the earliest offset, unchanged."""
    return scan_topic(audit_messages(spark, folder), topic)


TOPIC_SCAN_EARLIEST_SQL = """
SELECT topic, kafka_partition, kafka_offset, make_timestamp(epoch_us(kafka_ts)) AS kafka_ts, msg_key, value
FROM audit_messages WHERE topic = 'order_sql'
"""


def topic_scan_latest(
    spark: SparkSession, folder: str, topic: str = REGISTRATION_TOPIC, start_instant: str | None = LIVE_START
) -> DataFrame:
    """Records of one topic that arrived after the job's first start."""
    return scan_topic_after(audit_messages(spark, folder), topic, start_instant)


TOPIC_SCAN_LATEST_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, make_timestamp(epoch_us(kafka_ts)) AS kafka_ts, msg_key, value
FROM audit_messages WHERE topic = 'CepIhrTopic' AND kafka_ts > TIMESTAMPTZ '{LIVE_START}'
"""


def decoded_messages(spark: SparkSession, folder: str, wide: bool = False, keep_wire: bool = False) -> DataFrame:
    return decode.decode_messages(audit_messages(spark, folder), wide_moduletype=wide, keep_wire=keep_wire)


def _decoded_columns(spark: SparkSession, decoded: DataFrame, on_invalid: str, rejects_path: str | None) -> DataFrame:
    if on_invalid == decode.REJECTS and not rejects_path:
        rejects_path = new_run_dir(spark, "audit-decode-rejects")
    return decode.keep_valid(
        decoded,
        list(KEY_COLUMNS),
        on_invalid=on_invalid,
        rejects_path=rejects_path,
        reject_columns=[*KEY_COLUMNS, "value"],
        columns=[*KEY_COLUMNS, *AUDIT_COLUMNS],
    )


def audit_message_decode(
    spark: SparkSession, folder: str, on_invalid: str = decode.FAIL, rejects_path: str | None = None
) -> DataFrame:
    """The 13 typed audit columns of every valid record (32-bit moduletype).

    An invalid record fails the job; with ``on_invalid="rejects"`` they go to a rejects folder.
    """
    return _decoded_columns(spark, decoded_messages(spark, folder), on_invalid, rejects_path)


def audit_message_decode_wide(
    spark: SparkSession, folder: str, on_invalid: str = decode.FAIL, rejects_path: str | None = None
) -> DataFrame:
    """The 13 typed audit columns of every valid record (64-bit moduletype)."""
    return _decoded_columns(spark, decoded_messages(spark, folder, wide=True), on_invalid, rejects_path)


def message_rejects(decoded: DataFrame) -> DataFrame:
    return decode.rejected_rows(decoded).select(*KEY_COLUMNS, "value", decode.REASON)


def audit_decode_rejects(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Records that fail decoding with their first reason, written to their own folder."""
    rejects = message_rejects(decoded_messages(spark, folder))
    path = rejects_path or new_run_dir(spark, "audit-decode-rejects")
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def event_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """The event-time member of every JSON-object record as raw text and as an instant."""
    decoded = decoded_messages(spark, folder, keep_wire=True)
    has_member = F.col(decode.KEYS).isNotNull() & F.array_contains(F.col(decode.KEYS), "createdate")
    raw = F.col(decode.WIRE)["createdate"]
    return decode.select_rows(decoded, has_member).select(
        *KEY_COLUMNS, raw.alias("createdate_raw"), parse_event_time(raw).alias("createdate1")
    )


def missing_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and JSON member: valid records lacking it or holding null."""
    return quality.missing_field_report(decoded_messages(spark, folder, keep_wire=True))


def unknown_member_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic the JSON members that the schema does not declare, with types, counts and when they appeared."""
    decoded = decoded_messages(spark, folder, keep_wire=True)
    objects = decode.select_rows(decoded, F.col(decode.KEYS).isNotNull())
    return unknown_members(objects.select("topic", "kafka_ts", F.col("value").cast("string").alias("text")))


def decode_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per topic, UTC hour of arrival and reason, with all received."""
    return quality.reject_counts(decoded_messages(spark, folder))


def topic_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: counts, offset range and gaps, NULL values, keyed records."""
    return quality.topic_partition_summary(audit_messages(spark, folder))


TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, kafka_partition, count(*) AS records, min(kafka_offset) AS min_offset,
       max(kafka_offset) AS max_offset, max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE msg_key IS NOT NULL) AS keyed,
       make_timestamp(epoch_us(min(kafka_ts))) AS first_ts, make_timestamp(epoch_us(max(kafka_ts))) AS last_ts
FROM audit_messages GROUP BY 1, 2
"""


def partition_disorder_report(spark: SparkSession, folder: str, block: int = 1_000_000) -> DataFrame:
    """How far event time runs backwards in offset order, per topic partition."""
    decoded = audit_message_decode(spark, folder, on_invalid=decode.DROP).select(
        "topic", "kafka_partition", "kafka_offset", "createdate1"
    )
    # The disorder measure reads its input twice (block maxima, then rows); decode once.
    checkpoint_root(spark)
    return lateness.partition_disorder(decoded.checkpoint(eager=True), block=block)


def book_sink_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sequence job's matches into the two-column ``book`` table, by position.

    The matches are ``(userid bigint, modulename string)`` while ``book`` declares
    ``(symbol string, lastPrice bigint)``, so the positional check refuses the insert and
    nothing is written.  The result lists every match that could not be loaded, with the
    check's message naming the first position that does not fit.
    """
    topic = scan_topic(audit_messages(spark, folder), SEQUENCE_TOPIC)
    events = decode.valid_rows(decode.decode_messages(topic, wide_moduletype=True))
    matches = match_ids(login_resume_sequences(events))
    try:
        check_positional(matches.select("userid", "modulename").schema, BOOK_SINK_SCHEMA)
        reason = None
    except SinkSchemaError as err:
        reason = str(err)
    if reason is None:
        table = FolderTable(new_run_dir(spark, "book"), BOOK_SINK_SCHEMA)
        table.append(matches.select("userid", "modulename"), batch="matches")
        return matches.withColumn("rejected_because", F.lit(None).cast("string")).where(F.lit(False))
    return matches.withColumn("rejected_because", F.lit(reason))
