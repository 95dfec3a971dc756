"""Decoding audit records from topic values and log lines."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from logsleuth.functions import decode
from logsleuth.plans import logs, topics
from reference_impl import decode_text, decode_value

UTC = dt.timezone.utc
MIDNIGHT = dt.datetime(2024, 1, 1, tzinfo=UTC)

# Made-up messages covering every wire form and failure.
CASES = [
    (b'{"createdate":"2024-01-01T00:00:00Z","importid":1,"ip":"192.0.2.1","logid":1,"moduledesc":"signup",'
     b'"moduleid":1,"modulename":"\xe6\xb3\xa8\xe5\x86\x8c","moduletype":0,"orgid":7,"url":"https://example.com/signup",'
     b'"userid":7,"username":"user_7","usertype":3}', None),
    (b'{"createdate":"2024-01-01T00:00:00Z"}', None),
    (b'{"createdate":1704067200000}', None),
    (b'{"createdate":"2024-01-01T08:00:00+08:00"}', None),
    (b'{"createdate":"2024-01-01 00:00:00.000"}', None),
    (b'  {"createdate":"1704067200000"}\n', None),
    (b'{"createdate":1704067200000,"moduleid":"3","usertype":"2"}', None),
    (b'{"createdate":1704067200000,"extra":{"a":1},"traceid":"x"}', None),
    (b'{"createdate":1704067200000,"moduletype":3000000000}', "bad_integer"),
    (b'{"createdate":1704067200000,"userid":"12a"}', "bad_integer"),
    (b'{"createdate":1704067200000,"moduleid":1.5}', "bad_integer"),
    (b'{"createdate":"junk"}', "no_event_time"),
    (b'{"createdate":"0000-00-00 00:00:00"}', "no_event_time"),
    (b'{"createdate":""}', "no_event_time"),
    (b'{"createdate":null}', "no_event_time"),
    (b"{}", "no_event_time"),
    (b'{"moduleid":,"ip":"x"}', "not_object"),
    (b"[1]", "not_object"),
    (b"null", "not_object"),
    (b"", "not_object"),
    (b'{"createdate":1704067200000', "not_object"),
    (b'{"createdate":1704067200000} trailing', "not_object"),
    (b'\xff\xfe{"createdate":1704067200000}', "not_utf8"),
    (None, "null_value"),
]


def test_decoder_cases(spark):
    rows = [("t", 0, i, v) for i, (v, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, value binary")
    got = {r.kafka_offset: r for r in decode.decode_messages(df).collect()}
    for i, (_, reason) in enumerate(CASES):
        assert got[i].reason == reason, (i, CASES[i][0])
    for i in (1, 2, 3, 4, 5):
        assert got[i].createdate1.replace(tzinfo=UTC) == MIDNIGHT
    assert got[6].moduleid == 3 and got[6].usertype == 2
    assert got[0].modulename == "注册" and got[0].userid == 7 and got[0].ip == "192.0.2.1"


def test_wide_moduletype_accepts_64_bits(spark):
    df = spark.createDataFrame(
        [("t", 0, 0, b'{"createdate":1704067200000,"moduletype":3000000000}')],
        "topic string, kafka_partition int, kafka_offset bigint, value binary",
    )
    row = decode.decode_messages(df, wide_moduletype=True).first()
    assert row.reason is None and row.moduletype == 3000000000


def _naive(ts):
    return None if ts is None else ts.replace(tzinfo=UTC)


@pytest.mark.parametrize("wide", [False, True])
def test_topic_records_against_reference(spark, sf001, wide):
    messages = spark.read.parquet(f"{sf001}/audit_messages.parquet")
    decoded = decode.decode_messages(messages, wide_moduletype=wide).collect()
    reasons = collections.Counter()
    for r in decoded:
        reason, row = decode_value(r.value, wide)
        reasons[reason] += 1
        assert r.reason == reason
        if row:
            for k, v in row.items():
                have = _naive(r[k]) if k == "createdate1" else r[k]
                assert have == v, (k, r.value)
    assert reasons["not_object"] > 0 and reasons["no_event_time"] > 0 and reasons[None] > 0


def test_decoded_and_rejected_cover_every_record(spark, sf001):
    valid = topics.audit_message_decode(spark, sf001, on_invalid="rejects").count()
    rejects = topics.audit_decode_rejects(spark, sf001)
    total = spark.read.parquet(f"{sf001}/audit_messages.parquet").count()
    assert valid + rejects.count() == total
    assert set(r.reason for r in rejects.select("reason").distinct().collect()) <= {
        "null_value", "not_utf8", "not_object", "no_event_time", "bad_integer"}


def test_log_lines_against_reference(spark, sf001):
    scanned = logs.log_file_scan(spark, sf001)
    decoded = {(r.file_name, r.line_no): r for r in logs.log_line_decode(spark, sf001).collect()}
    rejects = {(r.file_name, r.line_no): r.reason for r in logs.log_line_rejects(spark, sf001).collect()}
    for line in scanned.collect():
        body = line.line.lstrip("﻿")
        if body.strip() == "":
            expected, row = "blank", None
        else:
            expected, row = decode_text(body)
        key = (line.file_name, line.line_no)
        if expected is None:
            assert key in decoded and key not in rejects
            assert decoded[key].logid == row["logid"]
        else:
            assert rejects[key] == expected and key not in decoded


def test_crlf_removed_once(spark):
    df = spark.createDataFrame([("f", 1, "a\r"), ("f", 2, "b\r\r"), ("f", 3, " c ")], "file_name string, line_no bigint, line string")
    from logsleuth.sources.logfiles import scan_log_lines

    got = [r.line for r in scan_log_lines(df).orderBy("line_no").collect()]
    assert got == ["a", "b\r", " c "]


def test_event_time_forms(spark, sf001):
    parsed = topics.event_time_parse(spark, sf001).collect()
    assert parsed
    for r in parsed:
        from reference_impl import parse_time

        assert _naive(r.createdate1) == parse_time(r.createdate_raw)


def test_invalid_records_fail_by_default_or_go_to_rejects(spark, tmp_path):
    rows = [("t", 0, 0, b'{"createdate":1704067200000}'), ("t", 0, 1, b"[1]")]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, value binary")
    decoded = decode.decode_messages(df)
    with pytest.raises(decode.DecodeError, match="kafka_offset': 1"):
        decode.keep_valid(decoded, ["topic", "kafka_partition", "kafka_offset"])
    path = str(tmp_path / "rejects")
    valid = decode.keep_valid(
        decoded, ["topic", "kafka_partition", "kafka_offset"], on_invalid="rejects", rejects_path=path
    )
    assert [r.kafka_offset for r in valid.collect()] == [0]
    assert [(r.kafka_offset, r.reason) for r in spark.read.parquet(path).collect()] == [(1, "not_object")]


def random_time_texts(seed, n=2000):
    """Made-up createdate values: every accepted form, edge dates, and malformed text."""
    import random

    rng = random.Random(seed)
    out = []
    for _ in range(n):
        y, mo, d = rng.choice([1970, 1999, 2024, 2100, 9999, 1]), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 24), rng.randint(0, 60), rng.randint(0, 60)
        text = f"{y:04d}-{mo:02d}-{d:02d}{rng.choice('T ')}{h:02d}:{mi:02d}:{s:02d}"
        if rng.random() < 0.6:
            text += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 9)))
        zone = rng.choice(["", "Z", "+08:00", "-05:30", "+14:00", "+0800", "z", " Z"])
        text += zone
        form = rng.random()
        if form < 0.2:
            text = str(rng.randint(-10**13, 10**13))
        elif form < 0.25:
            text = rng.choice(["junk", "", "0000-00-00 00:00:00", "null", "2024-03-01", " 1709274563467", "1e12", "-0"])
        out.append(text)
    return out


@pytest.mark.parametrize("seed", [7, 11, 13])
def test_event_time_parser_against_reference(spark, seed):
    from logsleuth.functions.event_time import parse_event_time
    from reference_impl import parse_time

    texts = random_time_texts(seed)
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    # Compared as epoch microseconds: Python cannot hold every instant Spark can.
    got = [r.us for r in df.select(F.unix_micros(parse_event_time(F.col("raw"))).alias("us")).collect()]
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    for text, value in zip(texts, got):
        expected = parse_time(text)
        if expected is not None and not (dt.datetime(1, 1, 1, tzinfo=UTC) <= expected <= dt.datetime(9999, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)):
            expected = None
        expected_us = None if expected is None else (expected - epoch) // dt.timedelta(microseconds=1)
        assert value == expected_us, text
