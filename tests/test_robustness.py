"""Odd records, appended tables, shared-storage paths and resumed streams."""

import json
import os
import subprocess
import sys

import pytest

from logsleuth.functions import decode
from logsleuth.plans import logs, streams, topics
from logsleuth.schema import REGISTER_SINK_SCHEMA
from logsleuth.sinks import topics as topic_sink
from logsleuth.sinks.tables import FolderTable, SinkSchemaError, check_positional
from test_streaming import Batches, message, run_matcher

GOOD = '{"createdate":1704067200000}'


# Deliberately broken JSON, made up for this test.
@pytest.mark.parametrize("text,reason", [
    (GOOD, None), (f" {GOOD}\n", None), (GOOD + " junk }", "not_object"), (GOOD + GOOD, "not_object"), (f"{GOOD},{GOOD}", "not_object"),
    ("{'createdate':1704067200000}", "not_object"), ('{"createdate":1704067200000,"ip":"a\nb"}', "not_object"),
    ('{"createdate":1704067200000,"url":NaN}', "not_object"), ('{"createdate":1704067200000,"ip":-Infinity}', "not_object"),
    ('{"createdate":"12\\n"}', "no_event_time"), ('{"createdate":"2024-01-01T00:00:00Z\\n"}', "no_event_time"),
])
def test_only_one_well_formed_object_is_valid(spark, text, reason):
    rows = spark.createDataFrame([(text.encode(),)], "value binary")
    assert decode.decode_messages(rows).first()["reason"] == reason


def test_decoding_fails_by_default(spark, sf0001):
    with pytest.raises(decode.DecodeError):
        topics.audit_message_decode(spark, sf0001)


def test_folder_table_streams_the_same_by_uri(spark, sf0001, tmp_path):
    source = spark.read.parquet(f"{sf0001}/audit_messages.parquet")
    source.repartition(3).write.parquet(str(tmp_path / "audit_messages.parquet"))
    plain = streams.registration_feed_job(spark, str(tmp_path)).count()
    assert plain == streams.registration_feed_job(spark, f"file://{tmp_path}").count() == streams.registration_feed_job(spark, sf0001).count() > 0


def test_second_append_is_kept_and_a_replayed_batch_is_not_doubled(spark, sf0001, tmp_path):
    table = FolderTable(str(tmp_path / "register"), REGISTER_SINK_SCHEMA)
    once = logs.log_history_registration_backfill(spark, sf0001, table).count()
    assert logs.log_history_registration_backfill(spark, sf0001, table).count() == 2 * once > 0
    rows = table.read(spark).limit(3)
    table.append(rows, batch="b")
    table.append(rows, batch="b")
    assert table.read(spark).count() == 2 * once + 3


def test_arity_error_names_the_position():
    with pytest.raises(SinkSchemaError, match="position 13"):
        check_positional(REGISTER_SINK_SCHEMA[:12], REGISTER_SINK_SCHEMA)


def test_default_runs_over_growing_input_find_all_matches(spark, tmp_path):
    feed = Batches(spark, str(tmp_path))
    run = f"{tmp_path}/run"
    feed.add([message(1, 0, "L", 1), message(2, 1, "R", 1), message(3, 2, "X", 1)])
    feed.add([message(4, 200, "X", 2)])
    run_matcher(spark, feed, run, finish=False)
    feed.add([message(5, 201, "L", 1), message(6, 202, "R", 1), message(7, 203, "X", 1)])
    assert run_matcher(spark, feed, run) == [(1, 1, 3), (1, 5, 7)]
    feed.add([message(8, 300, "X", 1)])
    with pytest.raises(Exception, match="end-of-input marker"):
        run_matcher(spark, feed, run)


def test_large_ids_beside_nulls_and_far_dates(spark, tmp_path):
    def record(offset, minute, code, logid):
        row = list(message(offset, minute, code, 1))
        row[-1] = json.dumps({**json.loads(row[-1]), "logid": logid}).encode()
        return tuple(row)

    large = 9007199254740993
    feed = Batches(spark, str(tmp_path))
    feed.add([record(1, 0, "L", large), record(2, 1, "R", None), record(3, 2, "X", large + 2)])
    far = list(message(4, 200, "X", 2))
    far[-1] = json.dumps({"createdate": "9999-12-31T00:00:00Z", "logid": 4, "modulename": "x", "userid": 2}).encode()
    feed.add([tuple(far)])
    assert run_matcher(spark, feed, f"{tmp_path}/run") == [(1, large, large + 2)]


def test_every_row_of_a_batch_is_printed():
    code = (
        "from pyspark.sql import SparkSession\n"
        "from logsleuth.streaming.jobs import print_rows\n"
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "print_rows(s.range(25), 'match')\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=120)
    assert (done.stdout + done.stderr).count("match (") == 25


def test_replay_publishes_to_brokers_with_the_feeder_settings(spark, sf0001, monkeypatch):
    sent = {}
    monkeypatch.setattr(logs, "write_to_kafka", lambda records, brokers: sent.update(rows=records.count(), brokers=brokers))
    logs.replay_keyed_records(spark, sf0001, brokers="broker:9092")
    assert sent == {"rows": logs.log_file_scan(spark, sf0001).count(), "brokers": "broker:9092"}
    assert topic_sink.FEEDER_PRODUCER_OPTIONS["kafka.acks"] == "all"
