"""Loads of archived log files, members outside the schema, and reports over both live jobs' results."""

import collections
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from logsleuth.operators.unknown_members import unknown_members
from logsleuth.plans import logs, streams, topics
from logsleuth.sinks.loads import LoadedTable
from reference_impl import FIELDS, decode_value


def counted(frame):
    return collections.Counter(map(str, frame.collect()))


def history(spark, path, part="rows"):
    return LoadedTable(path, logs.HISTORY_PARTS).read(spark, part)


def test_files_are_loaded_once_and_completely(spark, sf0001, tmp_path, monkeypatch):
    lines = spark.read.parquet(f"{sf0001}/log_lines.parquet")
    (tmp_path / "some").mkdir()
    lines.where("hash(file_name) % 2 = 0").write.parquet(str(tmp_path / "some" / "log_lines.parquet"))
    path = str(tmp_path / "history")
    first = counted(logs.log_archive_load(spark, str(tmp_path / "some"), path))
    rows = counted(history(spark, path))
    assert counted(logs.log_archive_load(spark, str(tmp_path / "some"), path)) == first and counted(history(spark, path)) == rows

    # A load that is stopped after it wrote its rows leaves readers with what they had.
    with monkeypatch.context() as patch:
        patch.setattr(F, "count_distinct", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            logs.log_archive_load(spark, sf0001, path)
    assert counted(history(spark, path)) == rows

    files = logs.log_archive_load(spark, sf0001, path)
    assert counted(files) == counted(logs.log_archive_load(spark, sf0001))
    assert counted(history(spark, path).drop("event_day")) == counted(logs.log_line_decode(spark, sf0001))
    assert counted(history(spark, path, "rejects")) == counted(logs.log_line_rejects(spark, sf0001))
    assert {r["file_name"]: r["lines"] for r in files.collect()} == {r["file_name"]: r["count"] for r in lines.groupBy("file_name").count().collect()}


def named_members(value, prefix=""):
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}
    for name, inner in value.items():
        if prefix or name not in FIELDS:
            yield prefix + name, kinds[type(inner)]
            if isinstance(inner, dict):
                yield from named_members(inner, f"{prefix}{name}.")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unknown_members_of_topics(spark, data_root, folder):
    expected = collections.defaultdict(list)
    for r in spark.read.parquet(f"{data_root}/{folder}/audit_messages.parquet").collect():
        if decode_value(r.value)[0] not in ("null_value", "not_utf8", "not_object"):
            for member in set(named_members(json.loads(r.value))):
                expected[(r.topic, *member)].append(r.kafka_ts)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in topics.unknown_member_survey(spark, f"{data_root}/{folder}").collect()}
    assert found == {k: (len(v), min(v), max(v)) for k, v in expected.items()}
    assert found


def test_odd_members(spark):
    # Made-up objects: repeated names, dots in names, values of all types.
    texts = ['{"UserId":1,"userid":2,"a":{"b":{"c":null,"c":1.5},"d":[{"e":1}]},"a.d":[],"x":"1","x":"2","x":true}', '{"ip":"1"}', "{}", '{"a":{}}']
    rows = spark.createDataFrame([("t", t) for t in texts], "topic string, text string").withColumn("kafka_ts", F.current_timestamp())
    found = {(r.member, r.json_type): r.records for r in unknown_members(rows).collect()}
    assert found == {
        ("UserId", "number"): 1, ("a", "object"): 2, ("a.b", "object"): 1, ("a.b.c", "number"): 1, ("a.d", "array"): 1, ("x", "string"): 1, ("x", "boolean"): 1,
    }


def test_account_age_of_matches(spark, sf001):
    found = streams.match_account_age(spark, sf001).collect()
    registered = {}
    for r in streams.registration_feed_job(spark, sf001).select("userid", "createdate1").collect():
        registered[r.userid] = min(r.createdate1, registered.get(r.userid, r.createdate1))
    registered.pop(None, None)
    for r in found:
        at = registered.get(r.userid)
        at = at if at is not None and at <= r.start_time else None
        assert r.registered_at == at and r.age_ms == (None if at is None else (r.start_time - at) // dt.timedelta(milliseconds=1))
    matches = streams.login_resume_match_job(spark, sf001, fail_on_rejects=False)
    assert collections.Counter((r.userid, r.start_logid, r.end_logid) for r in found) == collections.Counter((r.userid, r.start_logid, r.end_logid) for r in matches.collect())
