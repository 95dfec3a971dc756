"""The history table, the live feed, bad records and late corrections against direct counts."""

import collections

import pytest

from logsleuth.functions import decode
from logsleuth.plans import logs, sequences, streams, topics
from logsleuth.schema import AUDIT_COLUMNS


def counted(df, columns):
    return collections.Counter(tuple(r) for r in df.select(*columns).collect())


def test_history_holds_each_record_once(spark, sf0001):
    in_topics = counted(topics.audit_message_decode_wide(spark, sf0001, on_invalid=decode.DROP), AUDIT_COLUMNS)
    in_files = counted(logs.log_line_decode(spark, sf0001, on_invalid=decode.DROP, wide=True), AUDIT_COLUMNS)
    rows = [tuple(r) for r in logs.audit_history_build(spark, sf0001).collect()]
    assert {r[:13]: r[13:] for r in rows} == {k: (in_topics[k], in_files[k]) for k in in_topics | in_files}
    assert len(rows) == len(in_topics | in_files)


def test_rejects_are_written_with_the_raw_line(spark, sf0001, tmp_path):
    path = str(tmp_path / "rejects")
    logs.log_line_decode(spark, sf0001, rejects_path=path, columns=("createdate1",))
    expected = counted(logs.log_line_rejects(spark, sf0001), ["file_name", "line_no", "line", "reason"])
    assert counted(spark.read.parquet(path), ["file_name", "line_no", "line", "reason"]) == expected


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_corrections_turn_streamed_matches_into_actual_ones(spark, data_root, size):
    match = ["userid", "start_logid", "end_logid"]
    streamed = counted(streams.login_resume_match_stream(spark, f"{data_root}/{size}"), match)
    actual = counted(sequences.login_resume_match_detail(spark, f"{data_root}/{size}"), match)
    for *key, was, should_be in streams.match_late_corrections(spark, f"{data_root}/{size}").collect():
        assert was != should_be and streamed[tuple(key)] == was
        streamed[tuple(key)] = should_be
    assert +streamed == actual


@pytest.mark.parametrize("slices", [1, 3])
def test_live_feed_delivers_what_arrives_after_the_first_start(spark, sf0001, slices):
    later = topics.topic_scan_latest(spark, sf0001)
    rows = decode.valid_rows(decode.decode_messages(later)).where("modulename = '注册'")
    expected = counted(rows, AUDIT_COLUMNS)
    live = streams.registration_feed_live(spark, sf0001, slices=slices)
    assert counted(live.withColumnRenamed("staffname", "username"), AUDIT_COLUMNS) == expected and expected


def test_jobs_set_every_bad_record_aside(spark, sf0001):
    columns = ["topic", "kafka_partition", "kafka_offset", "value", "reason"]
    wide = topics.message_rejects(topics.decoded_messages(spark, sf0001, wide=True)).where("topic = 'order_sql'")
    narrow = topics.message_rejects(topics.decoded_messages(spark, sf0001)).where("topic = 'CepIhrTopic'")
    assert counted(streams.stream_job_bad_records(spark, sf0001), columns) == counted(wide.union(narrow), columns)
