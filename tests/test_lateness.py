"""Late-row detection and partition disorder against a direct scan."""

import collections

from pyspark.sql import functions as F

from logsleuth.operators import lateness
from logsleuth.plans import topics


def brute_late(rows, delay_us):
    out = []
    for r in rows:
        if r["createdate1"] is None:
            continue
        earlier = [x["createdate1"] for x in rows if x["createdate1"] is not None and x["ingest_ts"] < r["ingest_ts"]]
        if earlier and r["createdate1"] <= max(earlier) - __import__("datetime").timedelta(microseconds=delay_us):
            out.append(r["logid"])
    return out


def test_late_rows_small_buckets_match_direct_scan(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/audit_events.parquet")
    rows = [r.asDict() for r in events.select("logid", "createdate1", "ingest_ts").collect()]
    expected = brute_late(rows, 60_000_000)
    for bucket in ("1 second", "1 minute", "1 day"):
        got = [r.logid for r in lateness.late_rows(events, "1 minute", bucket=bucket).collect()]
        assert collections.Counter(got) == collections.Counter(expected)


def test_partition_disorder_blocks_do_not_change_result(spark, sf001):
    decoded = topics.audit_message_decode(spark, sf001, on_invalid="rejects")
    whole = sorted(tuple(r) for r in lateness.partition_disorder(decoded).collect())
    small = sorted(tuple(r) for r in lateness.partition_disorder(decoded, block=97).collect())
    assert whole == small
    rows = decoded.select("topic", "kafka_partition", "kafka_offset", F.unix_micros("createdate1").alias("t")).collect()
    per = collections.defaultdict(list)
    for r in rows:
        per[(r.topic, r.kafka_partition)].append((r.kafka_offset, r.t))
    expected = []
    for (topic, part), items in per.items():
        items.sort()
        best, backs = None, []
        for _, t in items:
            backs.append(0 if best is None else max(0, best - t))
            best = t if best is None else max(best, t)
        expected.append((topic, part, len(items), sum(b > 60e6 for b in backs), sum(b > 600e6 for b in backs), max(backs) // 1000))
    assert whole == sorted(expected)


def test_prefix_levels_do_not_change_late_rows(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/audit_events.parquet")
    rows = [r.asDict() for r in events.select("logid", "createdate1", "ingest_ts").collect()]
    expected = collections.Counter(brute_late(rows, 60_000_000))
    for fanout in (1, 7, 1024):
        marked = lateness.mark_late(events, "1 minute", bucket="1 second", fanout=fanout)
        assert marked.count() == sum(r["createdate1"] is not None for r in rows)
        assert collections.Counter(r.logid for r in marked.where("_late").collect()) == expected


def test_disorder_shuffles_rows_once(spark, sf0001):
    decoded = topics.audit_message_decode(spark, sf0001, on_invalid="rejects")
    plan = lateness.partition_disorder(decoded)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(topic") == 2  # the rows by block, then one partial result per task
