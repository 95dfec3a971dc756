"""Audit topics: record scans from the earliest offset or after a start instant.

Records carry ``topic, kafka_partition, kafka_offset, kafka_ts, msg_key, value``, the
columns Spark's Kafka source produces (renamed).  Two inputs are supported:

* a table of captured records (``audit_messages``), in batch or as a file stream;
* a live Kafka cluster through Spark's Kafka source (``kafka_reader``), when the
  connector is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value")


def scan_topic(records: DataFrame, topic: str) -> DataFrame:
    """Every record of ``topic`` (exact name), all partitions and offsets, unchanged.

    Works on batch and streaming inputs.  On a stream the start position is the earliest
    record and applies only when the query has no checkpoint yet; a restart resumes from
    the checkpointed position.
    """
    return records.where(F.col("topic") == F.lit(topic)).select(*RECORD_COLUMNS)


def scan_topic_after(records: DataFrame, topic: str, start_instant) -> DataFrame:
    """Records of ``topic`` that arrived after ``start_instant`` (a job's first start).

    Records at or before the instant count as already present and are skipped, as a
    "latest" start position does.  ``start_instant`` may be a timestamp string, a
    ``datetime`` or None (nothing skipped).
    """
    rows = scan_topic(records, topic)
    if start_instant is None:
        return rows
    return rows.where(F.col("kafka_ts") > F.lit(start_instant).cast("timestamp"))


def kafka_reader(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    stream: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a Kafka topic with Spark's Kafka source, renamed to the record columns.

    ``starting_offsets`` is ``earliest`` for the sequence job and ``latest`` for the
    registration job; Spark applies it only to a query without a checkpoint.  Extra
    consumer settings go in ``options`` as ``kafka.*`` keys.
    """
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").alias("msg_key"),
        "value",
    )
