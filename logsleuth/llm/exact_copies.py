"""Exact deduplication of whole texts, safe for texts that a large share of all rows repeat.

Equal texts are combined three times: within each task, within salted groups of tasks, and over
all groups.  A text thus reaches the last step at most once per salt, however often it occurs.
The text itself is part of the grouping key each time, so a digest never decides alone which
texts are equal; it only labels the rows afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 32


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", salts: int = SALTS) -> DataFrame:
    """Find for every row the row that stands for its text: the one with the largest key.

    A null text counts as empty.  Returns one row per input row: ``key``, ``keep_id`` (key of the row
    that stays), ``group_size`` (rows with this text), ``kept`` and ``text_sha256``.  Rows repeated under
    one key count one by one and are kept or dropped together; a null key is kept only where no row with
    the same text has a key.  An empty table gives an empty result.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.unhex(F.sha2(content, 256)).alias("digest"), content.alias("content"))
    salted = (
        rows.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.max("key").alias("keep_id"), F.count("*").alias("size"))
    )
    groups = salted.groupBy("digest", "content").agg(F.max("keep_id").alias("keep_id"), F.sum("size").alias("group_size"))
    return (
        rows.select("key", "digest", F.octet_length("content").alias("bytes"))
        .join(groups.select("digest", F.octet_length("content").alias("bytes"), "keep_id", "group_size"), ["digest", "bytes"])
        .select(
            F.col("key").alias(key), "keep_id", "group_size",
            F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
