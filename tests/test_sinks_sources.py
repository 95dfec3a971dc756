"""Positional inserts, folder tables, log-file reading and topic records."""

import pytest
from pyspark.sql import types as T

from logsleuth.schema import BOOK_SINK_SCHEMA, REGISTER_SINK_SCHEMA
from logsleuth.sinks.tables import FolderTable, SinkSchemaError, conform_by_position, split_by_fit
from logsleuth.sinks.topics import line_records
from logsleuth.sources.logfiles import read_log_files
from logsleuth.plans import history


def test_arity_and_type_checked_before_write(spark, tmp_path):
    matches = spark.createDataFrame([(1, "PC登录")], "userid bigint, modulename string")
    with pytest.raises(SinkSchemaError, match="position 1"):
        conform_by_position(matches, BOOK_SINK_SCHEMA)
    with pytest.raises(SinkSchemaError, match="columns"):
        conform_by_position(matches.select("userid"), BOOK_SINK_SCHEMA)
    table = FolderTable(str(tmp_path / "book"), BOOK_SINK_SCHEMA)
    with pytest.raises(SinkSchemaError):
        table.append(matches, batch="0")
    assert not (tmp_path / "book").exists()


def test_values_that_do_not_fit_are_rejected_not_truncated(spark, sf001):
    feed = history.registration_select(spark, sf001)
    fitting, rejected = split_by_fit(feed, REGISTER_SINK_SCHEMA)
    assert fitting.count() + rejected.count() == feed.count()
    assert fitting.schema["moduletype"].dataType == T.IntegerType()
    for r in rejected.collect():
        assert not (-(2**31) <= r.moduletype < 2**31)


def test_folder_table_writes_a_replayed_batch_once(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1)], "symbol string, lastPrice bigint")
    table = FolderTable(str(tmp_path / "t"), BOOK_SINK_SCHEMA)
    table.append(rows, batch="7")
    table.append(rows, batch="7")
    table.append(rows, batch="8")
    assert table.read(spark).count() == 2


def test_read_log_files_keeps_lines(spark, tmp_path):
    # Made-up log lines: a byte-order mark, CRLF endings, a blank and a prefixed line.
    folder = tmp_path / "collector"
    folder.mkdir()
    (folder / "2024030100").write_bytes('﻿{"a":1}\r\n\r\n  \t\r\nINFO {"b":2}\r\n'.encode())
    (folder / "2024030101").write_bytes(b'{"c":3}\n{"d":')
    rows = sorted((r.file_name, r.line_no, r.line) for r in read_log_files(spark, str(folder), base=str(tmp_path)).collect())
    assert rows == [
        ("collector/2024030100", 1, '﻿{"a":1}'),
        ("collector/2024030100", 2, ""),
        ("collector/2024030100", 3, "  \t"),
        ("collector/2024030100", 4, 'INFO {"b":2}'),
        ("collector/2024030101", 1, '{"c":3}'),
        ("collector/2024030101", 2, '{"d":'),
    ]


def test_one_large_log_file_is_read_by_many_tasks(spark, tmp_path):
    lines = [f"\ufeffline {i}" if i % 50 == 0 else " " * (i % 97) for i in range(20_000)]
    (tmp_path / "large").write_text("\n".join(lines), encoding="utf-8")
    (tmp_path / "small").write_text("\ufeffone\n\ntwo\n", encoding="utf-8")
    (tmp_path / "empty").write_text("")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1000")
    try:
        found = read_log_files(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() > 8
        rows = found.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    of = lambda name: [(r.line_no, r.line) for r in sorted(rows) if r.file_name.endswith(name)]
    assert of("/large") == list(enumerate(lines, 1))
    assert of("/small") == [(1, "\ufeffone"), (2, ""), (3, "two")]
    assert of("/empty") == []


def test_unreadable_log_folder_fails(spark, tmp_path):
    with pytest.raises(Exception):
        read_log_files(spark, str(tmp_path / "missing")).collect()


def test_line_records(spark):
    lines = spark.createDataFrame([("f", 1, "x"), ("f", 2, "")], "file_name string, line_no bigint, line string")
    keyless = line_records(lines, "order_sql").collect()
    assert [(r.topic, r.key, bytes(r.value)) for r in keyless] == [("order_sql", None, b"x"), ("order_sql", None, b"")]
    keyed = line_records(lines, "t", key="k").collect()
    assert all(bytes(r.key) == b"k" for r in keyed)


def test_command_line_runs_a_job(spark, sf0001, tmp_path):
    from logsleuth.__main__ import available_jobs, main

    assert {"login_resume_match_batch", "registration_feed_job", "log_line_decode"} <= set(available_jobs())
    out = str(tmp_path / "regs")
    main(["registrations_per_minute", sf0001, out])
    assert spark.read.parquet(out).columns == ["tumble_start", "amt"]
