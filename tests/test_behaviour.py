"""Sessions and action paths against a sequential scan per user, with several bucket sizes."""

import collections
import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from logsleuth.operators import login_resume, paths, sessions
from logsleuth.operators.match_changes import match_changes
from logsleuth.plans import behaviour
from reference_impl import _order, match_sequences
from test_sequence import SCHEMA, build, random_rows

COLUMNS = ["userid", "createdate1", "logid", "modulename", "orgid"]


def by_user(rows):
    users = collections.defaultdict(list)
    for row in rows:
        users[row[0]].append(dict(zip(COLUMNS, row)))
    return {user: sorted(own, key=_order) for user, own in users.items()}


def scanned_sessions(rows, matches, gap):
    out = []
    for user, own in by_user(rows).items():
        parts = []
        for row in own:
            if not parts or row["createdate1"] - parts[-1][-1] >= gap:
                parts.append([])
            parts[-1].append(row["createdate1"])
        for part in parts:
            held = sum(m[0] == user and part[0] <= m[1] <= part[-1] for m in matches)
            if held:
                out.append((user, part[0], part[-1], len(part), held))
    return collections.Counter(out)


@pytest.mark.parametrize("gap", [60, 61, 90, 240])
def test_sessions_equal_a_sequential_scan(spark, gap):
    rows = random_rows(gap)
    events = spark.createDataFrame(rows, SCHEMA)
    matches = login_resume.match_details(login_resume.login_resume_sequences(events))
    starts = [(m.userid, m.start_time) for m in matches.collect()]
    found = sessions.sessions_with(events, matches, f"{gap} minutes").collect()
    assert collections.Counter(map(tuple, found)) == scanned_sessions(rows, starts, dt.timedelta(minutes=gap))
    assert sum(r.matches for r in found) == len(starts) > 0


def scanned_paths(rows, within):
    counts, users = collections.Counter(), collections.defaultdict(set)
    for user, own in by_user(rows).items():
        runs = []
        for row in own:
            if not runs or runs[-1][0] != row["modulename"]:
                runs.append([row["modulename"], row["createdate1"], None])
            runs[-1][2] = row["createdate1"]
        for first, second, third in zip(runs, runs[1:], runs[2:]):
            path = first[0], second[0], third[0]
            if None not in path and third[1] - first[2] < within:
                counts[path] += 1
                users[path].add(user)
    return {path: (n, len(users[path] - {None})) for path, n in counts.items()}


@pytest.mark.parametrize("bucket", ["1 minute", "10 minutes", "1 hour", "7 hours", "365 days"])
def test_paths_equal_a_sequential_scan(spark, bucket):
    rows = random_rows(3)
    found = paths.action_paths(spark.createDataFrame(rows, SCHEMA), "60 minutes", bucket=bucket).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == scanned_paths(rows, dt.timedelta(minutes=60))


@pytest.mark.parametrize("spec,expected", [
    ("L0 R1 X2", {("L", "R", "X"): 1}),
    ("L0 L30 R31 R80 X89", {("L", "R", "X"): 1}),  # the bound starts at the end of the first run
    ("L0 R1 X60", {}),
    ("L0 R1 N2 X3", {}),
    ("L0 R1 L2 R3", {("L", "R", "L"): 1, ("R", "L", "R"): 1}),
    ("", {}),
])
def test_small_paths(spark, spec, expected):
    names = {"PC登录": "L", "简历处理": "R", "职位发布": "X"}
    found = paths.action_paths(build(spark, spec), bucket="2 minutes").collect()
    assert {tuple(names[a] for a in tuple(r)[:3]): r.paths for r in found} == expected


def test_paths_over_a_login_sum_to_the_candidates(spark, sf001):
    events = spark.read.parquet(f"{sf001}/audit_events.parquet")
    found = paths.action_paths(events).where("first_action = 'PC登录' and second_action = '简历处理'").agg({"paths": "sum"}).first()[0]
    assert found == login_resume.candidate_rows(login_resume.login_resume_sequences(events)).count() > 0


def test_match_changes_equal_matching_everything_each_day(spark):
    rng = random.Random(4)
    rows = [(*row, row[1] + dt.timedelta(hours=rng.choice([0, 0, 0, 5, 30, 80]))) for row in random_rows(9, users=150)]
    events = spark.createDataFrame(rows, f"{SCHEMA}, ingest_ts timestamp")
    before, expected = collections.Counter(), collections.Counter()
    days = sorted({row[-1].date() for row in rows})
    for day in days:
        arrived = [dict(zip(COLUMNS, row)) for row in rows if row[-1].date() <= day]
        now = collections.Counter(m[:3] for m in match_sequences(arrived, 3_600_000_000)[0])
        for match in now | before:
            if now[match] != before[match]:
                expected[(day, *match)] = now[match] - before[match]
        before = now
    found = lambda changes: {tuple(r)[:4]: r.change for r in changes.collect()}
    assert found(match_changes(events)) == dict(expected)
    assert any(change < 0 for change in expected.values())
    half = days[len(days) // 2]
    assert found(match_changes(events, after=half)) == {k: v for k, v in expected.items() if k[0] > half}


def test_change_log_goes_on_with_new_days(spark, sf0001, tmp_path):
    events = spark.read.parquet(f"{sf0001}/audit_events.parquet")
    log = str(tmp_path / "log")
    (tmp_path / "early").mkdir()
    events.where("ingest_ts < '2024-03-12'").write.parquet(str(tmp_path / "early" / "audit_events.parquet"))
    rows = lambda frame: sorted(map(str, frame.collect()))
    early = rows(behaviour.match_change_log(spark, str(tmp_path / "early"), log))
    assert rows(behaviour.match_change_log(spark, str(tmp_path / "early"), log)) == early
    assert rows(behaviour.match_change_log(spark, sf0001, log)) == rows(behaviour.match_change_log(spark, sf0001)) != early


def test_active_users_stay_within_their_error(spark, sf001, tmp_path):
    found = behaviour.active_users_by_span(spark, sf001, str(tmp_path / "daily")).collect()
    seen = collections.defaultdict(lambda: collections.defaultdict(set))
    counts = collections.Counter()
    day = F.to_date("createdate1")
    for org, on, user in spark.read.parquet(f"{sf001}/audit_events.parquet").where("createdate1 is not null and userid is not null").select("orgid", day, "userid").collect():
        seen[org][on].add(user)
        counts[org, on] += 1
    assert {(r.orgid, r.day): r.actions for r in found} == counts
    good = []
    for row in found:
        for span in (1, 7, 28):
            exact = len(set().union(*(seen[row.orgid].get(row.day - dt.timedelta(days=i), set()) for i in range(span))))
            error = abs(row[f"users_{span}d"] - exact)
            assert error <= max(2, 0.15 * exact)
            good.append(error <= max(2, 0.05 * exact))
    assert sum(good) >= 0.95 * len(good)
