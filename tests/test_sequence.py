"""The login → résumé run → other action matcher: golden cases, skew splitting, random data."""

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from logsleuth.operators import login_resume
from logsleuth.operators.sequence import find_sequences
from logsleuth.operators.windows import registrations_per_minute
from reference_impl import LOGIN, RESUME, match_sequences

SCHEMA = "userid bigint, createdate1 timestamp, logid bigint, modulename string, orgid bigint"
BASE = dt.datetime(2024, 3, 1, 0, 0, 0)
ACTION = {"L": LOGIN, "R": RESUME, "X": "职位发布", "N": None}


def build(spark, spec):
    """Rows from ``"L0 R1 X2/2"``: action code, minute, optional user (``null`` for NULL)."""
    rows = []
    for pos, item in enumerate(spec.split(), start=1):
        token, _, user = item.partition("/")
        user_id = 1 if not user else (None if user == "null" else int(user))
        code, minute = token[0], float(token[1:])
        rows.append((user_id, BASE + dt.timedelta(minutes=minute), pos, ACTION[code], 7))
    return spark.createDataFrame(rows, SCHEMA)


GOLDEN = [
    ("L0 R1 X2", [(1, 3)]),
    ("L0 R1 R2 R3 X4", [(1, 5)]),
    ("L0 X1", []),
    ("L0 R1 R2", []),
    ("L0 X1 R2 X3", []),
    ("L0 L1 R2 X3", [(2, 4)]),
    ("L0 R1 L2 R3 X4", [(1, 3)]),
    ("L0 R1 L2 R3 L4 R5 X6", [(1, 3), (5, 7)]),
    ("L0 R1 L70 R71 X72", [(3, 5)]),
    ("L0 R1 X2 L3 R4 X5", [(1, 3), (4, 6)]),
    ("L0 R1 X59", [(1, 3)]),
    ("L0 R1 X60", []),
    ("L0 R1 N2 X3", []),
    ("X2 L0 R1", [(2, 1)]),
    ("L0 R0 X0", [(1, 3)]),
    ("L0 X1/2 R2 X3", [(1, 4)]),
    ("L0/null R1/null X2/null", [(1, 3)]),
]


@pytest.mark.parametrize("spec,expected", GOLDEN)
@pytest.mark.parametrize("bucket", ["365 days", "1 minute"])
def test_golden_sequences(spark, spec, expected, bucket):
    events = build(spark, spec)
    result = login_resume.login_resume_sequences(events, "60 minutes", bucket=bucket)
    got = sorted((r.start_logid, r.end_logid) for r in login_resume.match_ids(result).collect())
    assert got == sorted(expected)
    assert all(r.modulename == LOGIN for r in login_resume.match_rows(result).collect())


def test_equal_rows_are_all_kept(spark):
    events = build(spark, "L0 R1 X2 L3 R4 X5")
    result = login_resume.login_resume_sequences(events)
    rows = [tuple(r) for r in login_resume.match_rows(result).collect()]
    assert rows == [(1, LOGIN), (1, LOGIN)]


def test_repeat_overlapping_start_is_rejected(spark):
    events = build(spark, "L0 R1 X2")
    action = F.col("modulename")
    with pytest.raises(Exception, match="repeat predicate"):
        result = find_sequences(
            events, keys=["userid"], time="createdate1", tiebreaks=["logid"],
            start=action.isNotNull(), repeat=action == RESUME, end=action != RESUME,
            within="60 minutes", payload=["logid"],
        )
        result.candidates.collect()


def random_rows(seed, users=300):
    """Made-up activity with ties, chains, NULL actions and exact 60-minute spans."""
    rng = random.Random(seed)
    rows, logid = [], 0
    for u in range(users):
        user = None if u == 0 else u
        t = BASE + dt.timedelta(minutes=rng.randrange(0, 3000))
        for _ in range(rng.randint(1, 30)):
            t += dt.timedelta(minutes=rng.choice([0, 5, 10, 20, 30]))
            logid += 1
            code = rng.choices("LRXN", weights=[8, 9, 2, 1])[0]
            rows.append((user, t, logid if rng.random() > 0.02 else None, ACTION[code], u % 5))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_random_against_sequential_scan(spark, seed):
    rows = random_rows(seed)
    events = spark.createDataFrame(rows, SCHEMA)
    dict_rows = [dict(zip(["userid", "createdate1", "logid", "modulename", "orgid"], r)) for r in rows]
    for within in ("60 minutes", "1440 minutes"):
        within_us = int(within.split()[0]) * 60_000_000
        exp_m, exp_c, exp_p = match_sequences(dict_rows, within_us)
        for bucket in ("1 hour", "10 minutes"):
            res = login_resume.login_resume_sequences(events, within, bucket=bucket)
            got_m = [(r.userid, r.start_logid, r.end_logid, r.resume_count) for r in login_resume.match_details(res).collect()]
            got_c = [tuple(r) for r in login_resume.candidate_rows(res).collect()]
            got_p = [(r.userid, r.start_logid, r.resume_count) for r in login_resume.pending_rows(res, within).collect()]
            assert collections.Counter(got_m) == collections.Counter(exp_m)
            assert collections.Counter(got_c) == collections.Counter(exp_c)
            assert collections.Counter(got_p) == collections.Counter(exp_p)


def test_table_against_sequential_scan(spark, sf001):
    events = spark.read.parquet(f"{sf001}/audit_events.parquet")
    rows = [r.asDict() for r in events.select("userid", "createdate1", "logid", "modulename").collect()]
    exp_m, _, _ = match_sequences(rows, 60 * 60_000_000)
    res = login_resume.login_resume_sequences(events, bucket="1 minute")
    got = [(r.userid, r.start_logid, r.end_logid, r.resume_count) for r in login_resume.match_details(res).collect()]
    assert collections.Counter(got) == collections.Counter(exp_m)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    """The registration count reads two columns and pushes its filter into the Parquet scan."""
    events = spark.read.parquet(f"{sf001}/audit_events.parquet")
    plan = registrations_per_minute(events)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(modulename), EqualTo(modulename,注册), IsNotNull(createdate1)]" in plan
    assert "ReadSchema: struct<createdate1:timestamp,modulename:string>" in plan


def test_row_stage_shuffles_input_once(spark, sf001):
    """Every input row crosses one hash exchange on (user, bucket), and nothing is broadcast."""
    from logsleuth.operators.sequence import sequence_row_stage

    events = spark.read.parquet(f"{sf001}/audit_events.parquet")
    action = F.col("modulename")
    kept, _, _, _ = sequence_row_stage(
        events, keys=["userid"], time="createdate1", tiebreaks=["logid", "modulename"],
        start=action == LOGIN, repeat=action == RESUME, end=action.isNotNull() & (action != RESUME),
        within="60 minutes", payload=["logid", "modulename", "orgid"],
    )
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(_k0") == 1
    assert "BroadcastExchange" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<createdate1:timestamp,logid:bigint,modulename:string,orgid:bigint,userid:bigint>" in plan
