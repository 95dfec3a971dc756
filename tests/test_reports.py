"""Every report with a reference SQL statement equals that statement run in DuckDB."""

import collections
import datetime as dt
import math

import duckdb
import pytest

from logsleuth.plans import behaviour, history, logs, sequences, topics

TABLES = ("audit_events", "audit_messages", "log_lines")

CASES = [
    (history.registration_select, history.REGISTRATION_SELECT_SQL),
    (history.registration_retract_rows, history.REGISTRATION_RETRACT_ROWS_SQL),
    (history.non_resume_actions, history.NON_RESUME_ACTIONS_SQL),
    (history.audit_view_sql, history.AUDIT_VIEW_SQL_SQL),
    (history.registrations_per_minute, history.REGISTRATIONS_PER_MINUTE_SQL),
    (history.registrations_per_window, history.REGISTRATIONS_PER_WINDOW_SQL),
    (history.action_counts_per_minute, history.ACTION_COUNTS_PER_MINUTE_SQL),
    (history.registrations_per_org_day, history.REGISTRATIONS_PER_ORG_DAY_SQL),
    (history.registration_activation_funnel, history.REGISTRATION_ACTIVATION_FUNNEL_SQL),
    (history.busiest_users, history.BUSIEST_USERS_SQL),
    (history.duplicate_delivery_report, history.DUPLICATE_DELIVERY_REPORT_SQL),
    (history.lateness_profile, history.LATENESS_PROFILE_SQL),
    (history.late_row_report, history.LATE_ROW_REPORT_SQL),
    (history.late_registrations, history.LATE_REGISTRATIONS_SQL),
    (history.positional_insert_check, history.POSITIONAL_INSERT_CHECK_SQL),
    (sequences.login_resume_match_batch, sequences.LOGIN_RESUME_MATCH_BATCH_SQL),
    (sequences.login_resume_match_24h, sequences.LOGIN_RESUME_MATCH_24H_SQL),
    (sequences.login_resume_match_detail, sequences.LOGIN_RESUME_MATCH_DETAIL_SQL),
    (sequences.login_resume_candidates, sequences.LOGIN_RESUME_CANDIDATES_SQL),
    (sequences.pending_sequences, sequences.PENDING_SEQUENCES_SQL),
    (sequences.sequence_match_generic, sequences.SEQUENCE_MATCH_GENERIC_SQL),
    (sequences.matches_per_hour, sequences.MATCHES_PER_HOUR_SQL),
    (sequences.matches_per_org_day, sequences.MATCHES_PER_ORG_DAY_SQL),
    (sequences.matches_per_user, sequences.MATCHES_PER_USER_SQL),
    (sequences.resume_run_lengths, sequences.RESUME_RUN_LENGTHS_SQL),
    (behaviour.sequence_match_sessions, behaviour.SEQUENCE_MATCH_SESSIONS_SQL),
    (behaviour.action_path_counts, behaviour.ACTION_PATH_COUNTS_SQL),
    (behaviour.unusual_sessions, behaviour.UNUSUAL_SESSIONS_SQL),
    (topics.topic_scan_earliest, topics.TOPIC_SCAN_EARLIEST_SQL),
    (topics.topic_scan_latest, topics.TOPIC_SCAN_LATEST_SQL),
    (topics.topic_partition_summary, topics.TOPIC_PARTITION_SUMMARY_SQL),
    (logs.log_file_scan, logs.LOG_FILE_SCAN_SQL),
]


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(norm(x) for x in r) for r in cur.fetchall()]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_equals_reference_sql(spark, data_root, folder_name, query, sql):
    folder = f"{data_root}/{folder_name}"
    df = query(spark, folder)
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    cols, exp = duck(folder, sql)
    assert list(df.columns) == cols
    assert collections.Counter(got) == collections.Counter(exp)


def test_busiest_users_share_sums_below_one(spark, sf001):
    rows = history.busiest_users(spark, sf001).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert 0 < sum(r.share for r in rows) <= 1


def test_approx_users_per_hour_within_bounds(spark, sf001):
    approx = {r.hour_start: r for r in history.approx_users_per_hour(spark, sf001).collect()}
    _, exact = duck(sf001, """
        SELECT make_timestamp((epoch_us(createdate1) // 3600000000) * 3600000000) AS h,
               count(*) AS events, count(DISTINCT userid) AS users
        FROM audit_events WHERE createdate1 IS NOT NULL AND userid IS NOT NULL GROUP BY 1""")
    good = 0
    for hour, events, users in exact:
        row = approx[dt.datetime.fromisoformat(hour)]
        assert row.events == events
        err = abs(row.users_approx - users)
        assert err <= 0.15 * users
        good += err <= (2 if users < 40 else 0.05 * users)
    assert good >= 0.95 * len(exact)


def test_approx_lateness_quantiles_within_rank_error(spark, sf001):
    got = {r.day: r for r in history.approx_lateness_quantiles(spark, sf001).collect()}
    _, lags = duck(sf001, """
        SELECT CAST(make_timestamp((epoch_us(ingest_ts) // 86400000000) * 86400000000) AS DATE) AS d,
               (epoch_us(ingest_ts) - epoch_us(createdate1)) // 1000 AS lag
        FROM audit_events WHERE createdate1 IS NOT NULL""")
    per_day = collections.defaultdict(list)
    for d, lag in lags:
        per_day[d].append(lag)
    for d, values in per_day.items():
        values.sort()
        row = got[dt.date.fromisoformat(d)]
        assert row.records == len(values)
        for q, name in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms"), (0.999, "p999_ms")):
            rank = math.ceil(q * len(values))
            tol = 0.01 * len(values)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(r - rank) for r in ranks) <= max(tol, 1)


def test_literal_near_misses(spark):
    # Made-up action names: the literals, their near misses and unrelated names.
    names = ["注册", "注册 ", "PC​登录", "ＰＣ登录", "pc登录", "简历处理　", "PC登陆", "简歷處理", None]
    df = spark.createDataFrame([(n,) for n in names for _ in range(2)], "modulename string")
    from logsleuth.operators.quality import literal_near_misses

    got = {r.modulename: (r.literal, r.rows) for r in literal_near_misses(df).collect()}
    assert got == {
        "注册 ": ("注册", 2), "PC​登录": ("PC登录", 2), "ＰＣ登录": ("PC登录", 2),
        "pc登录": ("PC登录", 2), "简历处理　": ("简历处理", 2),
    }


def test_missing_field_report_counts(spark):
    # Made-up topic records with absent and null members.
    rows = [
        ("a", 0, 0, b'{"createdate":1704067200000,"ip":null}'),
        ("a", 0, 1, b'{"createdate":1704067200000,"ip":"x","userid":null}'),
        ("a", 0, 2, b"[1]"),
    ]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, value binary")
    from logsleuth.functions.decode import decode_messages
    from logsleuth.operators.quality import missing_field_report

    got = {r.field: (r.records, r.absent, r.null_valued) for r in missing_field_report(decode_messages(df, keep_wire=True)).collect()}
    assert got["createdate"] == (2, 0, 0)
    assert got["ip"] == (2, 0, 1)
    assert got["userid"] == (2, 1, 1)
    assert got["url"] == (2, 2, 0)
