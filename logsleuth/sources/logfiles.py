"""Hourly audit log files: lines with their file name and 1-based line number.

Two inputs are supported: a table of captured lines (``log_lines``) and a folder of raw
text files.  In both, a single carriage return ending a line (CRLF files) is removed and
nothing else changes: byte-order marks, padding, blank, truncated and prefixed lines stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsleuth.session import new_run_dir


#: Names of files whose size is not that of their text.
COMPRESSED = r"\.(gz|bz2|zst|lz4|snappy|deflate)$"


def strip_crlf(line: Column) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(line, "\r\\z", "")


def scan_log_lines(lines: DataFrame) -> DataFrame:
    """Captured log lines with CRLF endings normalised: file_name, line_no, line."""
    return lines.select("file_name", "line_no", strip_crlf(F.col("line")).alias("line"))


def read_log_files(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """Read raw log files under ``path`` as (file_name, line_no, line).

    Large files are read in parts by many tasks.  A first pass counts the lines of each part; their running sum
    numbers the lines of the second.  ``file_name`` is the path relative to ``base`` when given.  A file that cannot be
    read fails the job: the session's ``ignoreCorruptFiles`` and ``ignoreMissingFiles`` settings are forced off.
    """
    files = (
        spark.read.option("ignoreCorruptFiles", "false")
        .option("ignoreMissingFiles", "false")
        .option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(path)
    )
    # A task reads the lines of a part one after the other, so their row numbers follow each other.
    row = F.monotonically_increasing_id()
    about = F.col("_metadata")
    lines = files.select(about["file_path"].alias("_path"), about["file_block_start"].alias("_start"), about["file_size"].alias("_size"), row.alias("_row"), "value")
    parts = lines.groupBy("_path", "_start").agg(
        F.min("_row").alias("_first"), F.count("*").alias("_lines"), F.sum(F.octet_length("value") + 1).alias("_bytes"), F.first("_size").alias("_size")
    )
    file = Window.partitionBy("_path")
    earlier = file.orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    # The reader leaves out a byte-order mark, whose three bytes are then missing; the last line may lack its line break.
    marked = (F.col("_size") - F.sum("_bytes").over(file)).isin(2, 3) & ~F.col("_path").rlike(COMPRESSED)
    parts = parts.select("_path", "_start", "_first", "_lines", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"), marked.alias("_marked"))
    counted = new_run_dir(spark, "log-file-parts")
    parts.write.parquet(counted)
    parts = spark.read.schema(parts.schema).parquet(counted)

    name = F.col("_path")
    if base:
        prefix = base.rstrip("/") + "/"
        name = F.when(name.contains(prefix), F.substring_index(name, prefix, -1)).otherwise(name)
    at = F.col("_row") - F.col("_first")
    number = F.when((at >= 0) & (at < F.col("_lines")), F.col("_before") + at + 1).otherwise(
        F.raise_error(F.lit("the log files were read in other parts than they were counted in"))
    )
    numbered = lines.join(parts, ["_path", "_start"], "left").select(name.alias("file_name"), number.cast("long").alias("line_no"), "value", "_marked")
    line = F.when(F.col("_marked") & (F.col("line_no") == 1), F.concat(F.lit("\ufeff"), "value")).otherwise(F.col("value"))
    return numbered.select("file_name", "line_no", strip_crlf(line).alias("line"))
