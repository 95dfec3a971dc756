"""Streaming jobs: scenarios on small made-up inputs and agreement with the batch jobs."""

import collections
import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from logsleuth.operators import lateness, login_resume, windows
from logsleuth.plans import streams
from logsleuth.schema import REGISTER_SINK_SCHEMA
from logsleuth.sinks.tables import FolderTable
from logsleuth.streaming import jobs

BASE = dt.datetime(2024, 3, 1, 0, 0, 0)
RECORDS = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key binary, value binary"
ACTION = {"L": "PC登录", "R": "简历处理", "X": "职位发布", "G": "注册"}


def message(offset, minute, code, user, arrival_minute=None):
    """A made-up audit record on the sequence topic."""
    body = {
        "createdate": int((BASE + dt.timedelta(minutes=minute) - dt.datetime(1970, 1, 1)).total_seconds() * 1000),
        "logid": offset, "modulename": ACTION[code], "userid": user,
    }
    arrival = BASE + dt.timedelta(minutes=minute if arrival_minute is None else arrival_minute, seconds=1)
    return ("order_sql", 0, offset, arrival, None, json.dumps(body, ensure_ascii=False).encode())


class Batches:
    """Feeds records to a job one file per micro-batch, like records arriving over time."""

    def __init__(self, spark, root):
        self.spark, self.root, self.n = spark, root, 0
        self.live = f"{root}/live"
        os.makedirs(self.live, exist_ok=True)

    def add(self, rows):
        self.spark.createDataFrame(rows, RECORDS).coalesce(1).write.parquet(f"{self.live}/part={self.n:03d}")
        self.n += 1

    def source(self):
        schema = self.spark.createDataFrame([], RECORDS).schema
        return lambda: (self.spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
                        .option("recursiveFileLookup", "true").parquet(self.live))


def run_matcher(spark, feed, run_dir, finish=True):
    out = jobs.run_sequence_matcher(
        spark, feed.source(), run_dir, decode_batch=jobs.message_decoder("order_sql", wide=True),
        arrival="kafka_ts", reject_columns=("topic", "kafka_partition", "kafka_offset", "value"),
        finish=finish, show=False,
    )
    return sorted((r.userid, r.start_logid, r.end_logid) for r in out.read(spark).collect())


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / uuid.uuid4().hex[:8])


def test_match_across_batches_then_quiet(spark, root):
    feed = Batches(spark, root)
    for row in (message(1, 0, "L", 1), message(2, 1, "R", 1), message(3, 2, "X", 1), message(4, 200, "X", 2)):
        feed.add([row])
    assert run_matcher(spark, feed, f"{root}/run") == [(1, 1, 3)]


def test_disorder_inside_delay(spark, root):
    feed = Batches(spark, root)
    feed.add([message(1, 0, "L", 1), message(3, 2, "X", 1)])
    feed.add([message(4, 2, "X", 2)])
    feed.add([message(2, 1.5, "R", 1, arrival_minute=2.1)])
    feed.add([message(5, 200, "X", 2)])
    assert run_matcher(spark, feed, f"{root}/run") == [(1, 1, 3)]


def test_late_row_is_dropped_and_breaks_nothing(spark, root):
    feed = Batches(spark, root)
    feed.add([message(1, 0, "L", 1), message(3, 10, "X", 1)])
    feed.add([message(4, 11, "X", 2)])
    feed.add([message(2, 1, "R", 1, arrival_minute=12)])
    feed.add([message(5, 200, "X", 2)])
    assert run_matcher(spark, feed, f"{root}/run") == []


def test_restart_keeps_open_run(spark, root):
    feed = Batches(spark, root)
    feed.add([message(1, 0, "L", 1)])
    feed.add([message(2, 1, "R", 1)])
    assert run_matcher(spark, feed, f"{root}/run", finish=False) == []
    feed.add([message(3, 2, "X", 1)])
    feed.add([message(4, 200, "X", 2)])
    assert run_matcher(spark, feed, f"{root}/run") == [(1, 1, 3)]


def test_equal_arrival_times_can_be_split_over_batches(spark, root):
    rows = [message(1, 0, "L", 1, 30), message(2, 1, "R", 1, 30), message(4, 29, "X", 2, 30), message(3, 2, "X", 1, 30)]
    for n, parts in enumerate(([rows], [rows[2:], rows[:2]])):
        feed = Batches(spark, f"{root}/{n}")
        for part in parts:
            feed.add(part)
        assert run_matcher(spark, feed, f"{root}/{n}/run") == [(1, 1, 3)]


def test_slices_bound_what_a_batch_holds_and_not_the_result(spark, sf0001, tmp_path):
    whole = collections.Counter(tuple(r) for r in streams.login_resume_match_stream(spark, sf0001).collect())
    sliced = streams.login_resume_match_stream(spark, sf0001, str(tmp_path / "run"), slices=4)
    assert collections.Counter(tuple(r) for r in sliced.collect()) == whole
    rows = spark.read.parquet(str(tmp_path / "run" / "admit" / "rows" / "batch=*"))
    sizes = [r["count"] for r in rows.groupBy(F.regexp_extract(F.input_file_name(), "batch=[^/]*", 0)).count().collect()]
    assert len(sizes) >= 4 and max(sizes) < 0.4 * sum(sizes)


def test_window_edges(spark, root):
    def reg(offset, ts, code="G"):
        body = {"createdate": ts, "logid": offset, "modulename": ACTION[code], "userid": 9}
        return ("CepIhrTopic", 0, offset, BASE + dt.timedelta(hours=1, seconds=offset), None, json.dumps(body).encode())

    feed = Batches(spark, root)
    feed.add([reg(1, "2024-03-01 00:00:00.000"), reg(2, "2024-03-01 00:00:59.999"),
              reg(3, "2024-03-01 00:01:00.000"), reg(4, "2024-03-01 00:30:00.000", "X")])
    out = jobs.run_minute_counts(
        spark, feed.source(), f"{root}/run", decode_batch=jobs.message_decoder("CepIhrTopic", wide=False),
        arrival="kafka_ts", reject_columns=("topic", "kafka_partition", "kafka_offset", "value"), finish=True,
    )
    got = sorted((r.tumble_start, r.amt) for r in out.read(spark).collect())
    assert got == [(BASE, 2), (BASE + dt.timedelta(minutes=1), 1)]


def test_stream_equals_batch_on_on_time_rows(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/audit_events.parquet")
    got = collections.Counter(tuple(r) for r in streams.login_resume_match_stream(spark, sf0001).collect())
    on_time = lateness.mark_late(events, "1 minute").where(~F.col("_late"))
    expected = collections.Counter(
        tuple(r) for r in login_resume.match_ids(login_resume.login_resume_sequences(on_time)).collect()
    )
    assert got == expected


def test_minute_job_equals_batch_on_on_time_rows(spark, sf0001):
    from logsleuth.functions import decode
    from logsleuth.sources.topics import scan_topic

    messages = spark.read.parquet(f"{sf0001}/audit_messages.parquet")
    valid = decode.valid_rows(decode.decode_messages(scan_topic(messages, "CepIhrTopic")))
    on_time = lateness.mark_late(valid, "10 minutes", arrival="kafka_ts").where(~F.col("_late"))
    expected = sorted(tuple(r) for r in windows.registrations_per_minute(on_time).collect())
    got = sorted(tuple(r) for r in streams.registrations_per_minute_job(spark, sf0001, fail_on_rejects=False).collect())
    assert got == expected


def test_registration_feed_keeps_every_registration(spark, sf0001, tmp_path):
    from logsleuth.functions import decode
    from logsleuth.sources.topics import scan_topic

    got = streams.registration_feed_job(spark, sf0001, run_dir=str(tmp_path / "feed"))
    messages = spark.read.parquet(f"{sf0001}/audit_messages.parquet")
    valid = decode.valid_rows(decode.decode_messages(scan_topic(messages, "CepIhrTopic")))
    assert got.count() == valid.where(F.col("modulename") == "注册").count()
    assert FolderTable(str(tmp_path / "feed" / "ihr_register"), REGISTER_SINK_SCHEMA).read(spark).columns[0] == "createdate"


@pytest.mark.parametrize("job", [streams.login_resume_match_job, streams.registrations_per_minute_job])
def test_a_bad_record_fails_the_job_by_default(spark, sf0001, job):
    with pytest.raises(Exception, match="invalid audit record"):
        job(spark, sf0001)


def test_busy_users_match_with_tiny_buckets(spark, root):
    """A user's rows are never taken together beyond a bucket, and runs go on over many of them."""
    rows = [message(1, 0, "L", 1)] + [message(2 + i, 1 + i / 4, "R", 1) for i in range(200)] + [message(300, 59, "L", 1), message(301, 60, "R", 1), message(302, 61, "X", 1)]
    feed = Batches(spark, root)
    for some in (rows[:90], rows[90:], [message(400, 200, "X", 2)]):
        feed.add(some)
    out = jobs.run_sequence_matcher(
        spark, feed.source(), f"{root}/run", decode_batch=jobs.message_decoder("order_sql", wide=True), arrival="kafka_ts",
        reject_columns=("topic", "kafka_partition", "kafka_offset", "value"), bucket="30 seconds", finish=True, show=False,
    )
    assert [(r.start_logid, r.end_logid, r.resume_count) for r in out.read(spark).collect()] == [(1, 300, 200)]


def test_late_rows_are_counted_by_the_stream(spark, sf0001, tmp_path):
    """One micro-batch a day of arrival; stopping after some days and going on changes nothing."""
    events = spark.read.parquet(f"{sf0001}/audit_events.parquet").where("ingest_ts < '2024-03-07'")
    events.repartition(3).write.parquet(str(tmp_path / "audit_events.parquet"))
    marked = lateness.late_rows(events, "1 minute").groupBy(F.to_date("ingest_ts").alias("day")).count()
    late = {r["day"]: r["count"] for r in marked.collect()}
    days = events.groupBy(F.to_date("ingest_ts").alias("day")).agg(F.count("*").alias("n"), F.count_if(F.col("createdate1").isNull()).alias("untimed"))
    expected = sorted((r.day, r.n, r.untimed, late.get(r.day, 0), r.n - r.untimed - late.get(r.day, 0)) for r in days.collect())
    assert sorted(map(tuple, streams.stream_late_rows(spark, str(tmp_path), run_dir=str(tmp_path / "run")).collect())) == expected
    assert sum(late.values()) > 0

    class StopsEarly(streams.OneBatchPerSlice):
        def __call__(self, writer):
            self.replay.steps = lambda steps=self.replay.steps(): (next(steps) for _ in range(2))
            super().__call__(writer)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(streams, "OneBatchPerSlice", StopsEarly)
        assert streams.stream_late_rows(spark, str(tmp_path), run_dir=str(tmp_path / "stopped")).count() == 2
    assert sorted(map(tuple, streams.stream_late_rows(spark, str(tmp_path), run_dir=str(tmp_path / "stopped")).collect())) == expected


def _drain(df, path, checkpoint):
    query = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True).start()
    query.awaitTermination()


def test_topic_scan_as_stream_equals_batch(spark, sf0001, tmp_path):
    from logsleuth.sources.tables import stream_table
    from logsleuth.sources.topics import scan_topic

    _drain(scan_topic(stream_table(spark, sf0001, "audit_messages"), "order_sql"),
           str(tmp_path / "out"), str(tmp_path / "ck"))
    streamed = collections.Counter(tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    batch = scan_topic(spark.read.parquet(f"{sf0001}/audit_messages.parquet"), "order_sql")
    assert streamed == collections.Counter(tuple(r) for r in batch.collect())


def test_view_over_a_stream_gives_the_table_rows(spark, sf0001, tmp_path):
    from logsleuth.operators.registrations import audit_view
    from logsleuth.sources.tables import stream_table

    audit_view(stream_table(spark, sf0001, "audit_events"), "TickerStream")
    _drain(spark.sql("SELECT * FROM TickerStream WHERE modulename = '注册'"), str(tmp_path / "out"), str(tmp_path / "ck"))
    streamed = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    batch = audit_view(spark.read.parquet(f"{sf0001}/audit_events.parquet"), "TickerBatch")
    expected = sorted(tuple(r) for r in batch.where(F.col("modulename") == "注册").collect())
    assert streamed == expected


def test_continuous_run_finds_matches_while_running(spark, root):
    import time

    feed = Batches(spark, root)
    feed.add([message(1, 0, "L", 1), message(2, 1, "R", 1), message(3, 2, "X", 1)])
    feed.add([message(4, 200, "X", 2)])
    feed.add([message(5, 201, "X", 2)])  # the latest arrival instant waits for a later record
    runner = jobs.ContinuousRun("1 second")
    try:
        out = jobs.run_sequence_matcher(
            spark, feed.source(), f"{root}/run", decode_batch=jobs.message_decoder("order_sql", wide=True),
            arrival="kafka_ts", reject_columns=("topic", "kafka_partition", "kafka_offset", "value"),
            show=False, runner=runner,
        )
        found = []
        deadline = time.time() + 120
        while time.time() < deadline and not found:
            time.sleep(2)
            if os.path.isdir(f"{root}/run/out"):
                found = [(r.userid, r.start_logid, r.end_logid) for r in out.read(spark).collect()]
        assert found == [(1, 1, 3)]
        assert all(q.isActive for q in runner.queries)
    finally:
        runner.stop()
