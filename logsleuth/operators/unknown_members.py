"""What producers send beyond the declared schema: unknown JSON members, their types and when they appeared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsleuth.schema import JSON_FIELDS
from logsleuth.session import checkpoint_root

_ENTRIES = "map<string,variant>"
#: JSON types by how the schema of a value starts; all others are numbers.
TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def json_type(value: Column) -> Column:
    """``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    schema = F.schema_of_variant(value)
    named = F.lit("number")
    for start, name in TYPES.items():
        named = F.when(schema.startswith(start), F.lit(name)).otherwise(named)
    return named


def unknown_members(records: DataFrame, text: str = "text", known: tuple[str, ...] = tuple(JSON_FIELDS)) -> DataFrame:
    """Count per topic the members of the JSON objects in ``text`` that are not ``known``, at any depth.

    ``records`` has ``topic``, ``kafka_ts`` and one object per row.  Members inside unknown objects are unknown too and are
    named from the outside in, joined by dots; arrays are not entered.  Where an inner object repeats a name, its last
    value counts.  Returns ``topic``, ``member``, ``json_type``, ``records``, ``first_ts`` and ``last_ts``.
    """
    spark = records.sparkSession
    checkpoint_root(spark)
    entries = lambda members, prefix: F.transform(F.map_entries(members), lambda e: F.struct(F.concat(prefix, e["key"]).alias("member"), e["value"].alias("value")))
    top = F.filter(entries(F.from_json(text, _ENTRIES), F.lit("")), lambda e: ~e["member"].isin(*known))
    none = F.array().cast("array<struct<member: string, json_type: string>>")
    some = F.exists(F.json_object_keys(text), lambda name: ~name.isin(*known))
    level = records.where(some).select("topic", "kafka_ts", top.alias("open"), none.alias("found"))

    # One level of nesting after the other; most records are done after the first.
    repeated_names = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(repeated_names, "false")
    spark.conf.set(repeated_names, "true")
    try:
        done = []
        while True:
            named = F.transform("open", lambda e: F.struct(e["member"].alias("member"), json_type(e["value"]).alias("json_type")))
            inner = F.flatten(F.transform(
                F.filter("open", lambda e: json_type(e["value"]) == "object"),
                lambda e: entries(e["value"].cast(_ENTRIES), F.concat(e["member"], F.lit("."))),
            ))
            level = level.select("topic", "kafka_ts", inner.alias("open"), F.array_union("found", named).alias("found")).checkpoint()
            done.append(level.where(F.size("open") == 0).select("topic", "kafka_ts", "found"))
            level = level.where(F.size("open") > 0)
            if level.isEmpty():
                break
    finally:
        spark.conf.set(repeated_names, before)
    every = done[0]
    for rows in done[1:]:
        every = every.union(rows)
    members = every.select("topic", "kafka_ts", F.explode("found").alias("_found"))
    return members.groupBy("topic", "_found.member", "_found.json_type").agg(
        F.count("*").alias("records"), F.min("kafka_ts").alias("first_ts"), F.max("kafka_ts").alias("last_ts")
    )
