"""Publish lines to a topic: records ``(topic, key, value)`` and their writers.

The feeder sends every log line unchanged, without a key (or with one constant key in its
keyed form).  Building the records is a narrow projection; writing them uses Spark's Kafka
sink, with the producer settings passed as ``kafka.*`` options, or a folder of Parquet
records where no broker is reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Producer settings of the feeder: acknowledgement by all replicas, no retries, 16 KiB
# batches, 1 ms linger and a 32 MiB send buffer.
FEEDER_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "0",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "1",
    "kafka.buffer.memory": "33554432",
}


def line_records(lines: DataFrame, topic: str, key: str | None = None, line_col: str = "line") -> DataFrame:
    """One record per line: ``topic``, ``key`` (UTF-8 bytes or NULL) and ``value`` (the line)."""
    key_col = F.encode(F.lit(key), "UTF-8") if key is not None else F.lit(None).cast("binary")
    return lines.select(
        F.lit(topic).alias("topic"),
        key_col.alias("key"),
        F.encode(F.col(line_col), "UTF-8").alias("value"),
    )


def write_to_kafka(records: DataFrame, bootstrap_servers: str, options: dict[str, str] | None = None) -> None:
    """Write records with Spark's Kafka sink (the ``topic`` column picks the topic)."""
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for key, value in {**FEEDER_PRODUCER_OPTIONS, **(options or {})}.items():
        writer = writer.option(key, value)
    writer.save()


def write_to_folder(records: DataFrame, path: str) -> None:
    """Write records as Parquet into ``path``, which must not exist yet."""
    records.write.mode("errorifexists").parquet(path)
