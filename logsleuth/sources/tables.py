"""Readers for the audit tables stored as Parquet, in batch or as a stream.

Each table lives in one Parquet file (or folder) ``<folder>/<name>.parquet``.  Batch reads
go through ``spark.read.parquet`` so Catalyst can prune columns and push filters into the
scan.  Streaming reads watch the folder and pick the table's files with ``pathGlobFilter``,
because a file stream source needs a directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AUDIT_EVENTS = "audit_events"
AUDIT_MESSAGES = "audit_messages"
LOG_LINES = "log_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(folder, name))


def audit_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed audit records, one row per record received, with ``ingest_ts``."""
    return read_table(spark, folder, AUDIT_EVENTS)


def audit_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw topic records: topic, partition, offset, broker time, key and value bytes."""
    return read_table(spark, folder, AUDIT_MESSAGES)


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the hourly log files with file name and 1-based line number."""
    return read_table(spark, folder, LOG_LINES)


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one table as a file stream.

    The schema is taken from the table itself (never inferred per file).  When the table is
    a single file the stream watches its folder and selects the file by name; when it is a
    folder of part files the folder itself is watched.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(location).isDirectory():
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(folder)
