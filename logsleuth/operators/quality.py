"""Data-quality reports over audit records and topic records.

All reports are hash aggregates with map-side partial aggregation; the only Python step
(Unicode normalisation for near-miss detection) runs on the distinct action names after
aggregation, never per row.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsleuth.functions.decode import (
    BAD_INTEGER,
    BLANK,
    KEYS,
    NO_EVENT_TIME,
    NOT_OBJECT,
    NOT_UTF8,
    NULL_VALUE,
    REASON,
    WIRE,
    valid_rows,
)
from logsleuth.functions.timecols import MICROS_PER_HOUR, floor_to
from logsleuth.schema import JSON_FIELDS, LITERALS

ALL_REASONS = (NULL_VALUE, NOT_UTF8, BLANK, NOT_OBJECT, NO_EVENT_TIME, BAD_INTEGER)

# Zero-width characters removed before comparing names: U+200B..U+200D and U+FEFF.
ZERO_WIDTH = "\u200b\u200c\u200d\ufeff"
_STRIP = re.compile(r"[\s" + ZERO_WIDTH + r"]+")


def fold_name(name: str | None) -> str | None:
    """NFKC-normalise, lower-case and drop white space and zero-width characters."""
    if name is None:
        return None
    return _STRIP.sub("", unicodedata.normalize("NFKC", name).lower())


def _fold_names_udf():
    """A vectorised ``fold_name`` whose body needs only the standard library and pandas.

    The function is built here so that it is shipped to the Python workers by value and
    does not require this package to be installed on them.
    """
    zero_width = ZERO_WIDTH

    @F.pandas_udf(T.StringType())
    def fold(names: pd.Series) -> pd.Series:
        import re as _re
        import unicodedata as _ud

        strip = _re.compile(r"[\s" + zero_width + r"]+")
        return names.map(lambda n: None if n is None else strip.sub("", _ud.normalize("NFKC", n).lower()))

    return fold


def literal_near_misses(events: DataFrame, literals: tuple[str, ...] = LITERALS) -> DataFrame:
    """Action names that equal a literal only after folding, with their row counts."""
    folded_literals = {fold_name(lit): lit for lit in literals}
    per_name = events.where(F.col("modulename").isNotNull()).groupBy("modulename").agg(
        F.count(F.lit(1)).alias("rows")
    )
    mapping = F.create_map(*[x for k, v in folded_literals.items() for x in (F.lit(k), F.lit(v))])
    named = per_name.withColumn("literal", mapping[_fold_names_udf()(F.col("modulename"))])
    return named.where(F.col("literal").isNotNull() & (F.col("modulename") != F.col("literal"))).select(
        "modulename", "literal", "rows"
    )


def duplicate_deliveries(events: DataFrame, key: str = "logid", arrival: str = "ingest_ts") -> DataFrame:
    """Keys held by two or more rows: copies, whether all copies agree, first and last arrival.

    Copies agree when every column except the arrival time is equal, NULLs agreeing.  Rows are
    compared by a 128-bit fingerprint of those columns, so only numbers of fixed width are
    shuffled, and a partial aggregate combines a key's copies before that.
    """
    content = [part for c in events.columns if c != arrival for part in (F.col(c), F.col(c).isNull())]
    prints = {f"_p{seed}": F.xxhash64(F.lit(seed), *content) for seed in (1, 2)}
    rows = events.where(F.col(key).isNotNull()).select(key, arrival, *[p.alias(name) for name, p in prints.items()])
    grouped = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        *[of(name).alias(f"{name}_{end}") for name in prints for end, of in (("lo", F.min), ("hi", F.max))],
        F.min(arrival).alias("first_ingest"),
        F.max(arrival).alias("last_ingest"),
    )
    identical = (F.col("_p1_lo") == F.col("_p1_hi")) & (F.col("_p2_lo") == F.col("_p2_hi"))
    return grouped.where(F.col("copies") >= 2).select(
        key, "copies", identical.alias("identical"), "first_ingest", "last_ingest"
    )


def top_k_groups(
    df: DataFrame, key: str, k: int, count_name: str, total: int | None = None
) -> DataFrame:
    """The ``k`` groups with most rows, ranked by count desc then key asc (NULL last).

    The ranking is a distributed top-k over the per-group counts; ``share`` is added when
    ``total`` (the number of rows behind the counts) is given.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.col(count_name).desc(), F.col(key).asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    cols: list[Column | str] = ["rank", key, count_name]
    if total is not None:
        cols.append((F.col(count_name) / F.lit(float(total) if total else float("nan"))).alias("share"))
    return ranked.select(*cols)


def topic_partition_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: record count, offset range, missing offsets, NULL values, keyed records."""
    return messages.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        (F.max("kafka_offset") - F.min("kafka_offset") + 1 - F.count(F.lit(1))).alias("missing"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.col("msg_key").isNotNull()).alias("keyed"),
        F.min("kafka_ts").alias("first_ts"),
        F.max("kafka_ts").alias("last_ts"),
    )


def missing_field_report(decoded: DataFrame) -> DataFrame:
    """Per topic and JSON member: valid records, records lacking it, records holding null.

    ``decoded`` must come from a decoder run with ``keep_wire``.  One partial aggregate
    computes all 26 counters in a single pass; the small result is then unpivoted.
    """
    valid = valid_rows(decoded)
    aggs = [F.count(F.lit(1)).alias("records")]
    for name in JSON_FIELDS:
        present = F.array_contains(F.col(KEYS), F.lit(name))
        aggs.append(F.count_if(~present).alias(f"a_{name}"))
        aggs.append(F.count_if(present & F.col(WIRE)[name].isNull()).alias(f"n_{name}"))
    per_topic = valid.groupBy("topic").agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(n).alias("field"), F.col(f"a_{n}").alias("absent"), F.col(f"n_{n}").alias("null_valued"))
                for n in JSON_FIELDS
            ]
        )
    )
    return per_topic.select("topic", "records", stacked.alias("_f")).select(
        "topic", "_f.field", "records", "_f.absent", "_f.null_valued"
    )


def reject_counts(decoded: DataFrame, arrival: str = "kafka_ts") -> DataFrame:
    """Per topic, UTC hour of arrival and reason: rejected records and all records received."""
    hour = floor_to(arrival, MICROS_PER_HOUR).alias("hour_start")
    aggs = [F.count(F.lit(1)).alias("received")] + [
        F.count_if(F.col(REASON) == F.lit(r)).alias(f"r_{r}") for r in ALL_REASONS
    ]
    per_hour = decoded.groupBy("topic", hour).agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(r).alias("reason"), F.col(f"r_{r}").alias("rejected")) for r in ALL_REASONS])
    )
    return (
        per_hour.select("topic", "hour_start", "received", stacked.alias("_r"))
        .where(F.col("_r.rejected") > 0)
        .select("topic", "hour_start", "_r.reason", "_r.rejected", "received")
    )
