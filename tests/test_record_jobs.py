"""Jobs over topic records and log lines equal plain Python over the same records."""

import collections
import datetime as dt

import pytest

from logsleuth.plans import logs, topics
from logsleuth.schema import REGISTRATION, SEQUENCE_TOPIC
from reference_impl import decode_text, decode_value, match_sequences

HOUR_US = 3_600_000_000


def floor(time, **parts):
    return time.replace(tzinfo=None, second=0, microsecond=0, **parts)


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return [r.line for r in logs.log_file_scan(spark, sf001).collect()]


@pytest.fixture(scope="module")
def line_rows(lines):
    return [row for reason, row in (decode_text(line.lstrip("﻿")) for line in lines) if reason is None]


@pytest.fixture(scope="module")
def messages(spark, sf001):
    return spark.read.parquet(f"{sf001}/audit_messages.parquet").collect()


def test_matches_from_log_lines(spark, sf001, line_rows):
    found = collections.Counter((r.userid, r.start_logid, r.end_logid) for r in logs.log_history_match_backfill(spark, sf001).collect())
    matches, _, _ = match_sequences(line_rows, HOUR_US)
    assert found and found == collections.Counter(match[:3] for match in matches)


def test_minute_counts_from_log_lines(spark, sf001, line_rows):
    found = {r.tumble_start: r.amt for r in logs.log_history_minute_counts(spark, sf001).collect()}
    assert found and found == collections.Counter(floor(r["createdate1"]) for r in line_rows if r["modulename"] == REGISTRATION)


def test_replayed_records_are_the_lines_without_keys(spark, sf001, lines, tmp_path):
    target = str(tmp_path / "topic")
    records = logs.log_replay_job(spark, sf001, target=target).collect()
    assert {(r.topic, r.key) for r in records} == {(SEQUENCE_TOPIC, None)}
    assert collections.Counter(bytes(r.value).decode() for r in records) == collections.Counter(lines)
    assert spark.read.parquet(target).count() == len(lines)


def test_reject_counts_per_hour(spark, sf001, messages):
    received, rejected = collections.Counter(), collections.Counter()
    for r in messages:
        hour = r.topic, floor(r.kafka_ts.astimezone(dt.timezone.utc), minute=0)
        reason, _ = decode_value(r.value)
        received[hour] += 1
        if reason:
            rejected[*hour, reason] += 1
    found = topics.decode_reject_counts(spark, sf001).collect()
    assert {(r.topic, r.hour_start, r.reason): (r.rejected, r.received) for r in found} == {
        key: (count, received[key[:2]]) for key, count in rejected.items()
    }


def test_every_match_is_refused_by_the_book_table(spark, sf001, messages):
    decoded = (decode_value(r.value, wide=True) for r in messages if r.topic == SEQUENCE_TOPIC)
    matches, _, _ = match_sequences([row for reason, row in decoded if reason is None], HOUR_US)
    refused = topics.book_sink_insert(spark, sf001).collect()
    assert refused and collections.Counter((r.userid, r.start_logid, r.end_logid) for r in refused) == collections.Counter(m[:3] for m in matches)
    assert all("position 1" in r.rejected_because for r in refused)
