"""Login → résumé run → other action sequences over history, and reports built on them.

Each function takes (spark, folder) and reads ``audit_events``.  ``SEQUENCE_CANDIDATES_SQL``
states the matching rule in DuckDB SQL (a recursive walk over the candidates, independent
of the window-based plan); the ``*_SQL`` constants built on it are what the tests compare
the reports with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsleuth.functions.timecols import MICROS_PER_HOUR, floor_to, utc_day
from logsleuth.operators import login_resume
from logsleuth.operators.quality import top_k_groups
from logsleuth.operators.sequence import match_sequence
from logsleuth.schema import DESKTOP_LOGIN, RESUME_PROCESSING
from logsleuth.sources.tables import audit_events

WITHIN = "60 minutes"
WITHIN_24H = "1440 minutes"


def _sequences(spark: SparkSession, folder: str, within: str = WITHIN):
    return login_resume.login_resume_sequences(audit_events(spark, folder), within)


def login_resume_match_batch(spark: SparkSession, folder: str, within: str = WITHIN) -> DataFrame:
    """One row per match (userid, modulename) over history, 60-minute bound."""
    return login_resume.match_rows(_sequences(spark, folder, within))


def login_resume_match_24h(spark: SparkSession, folder: str) -> DataFrame:
    """The same sequence with a 24-hour bound."""
    return login_resume_match_batch(spark, folder, WITHIN_24H)


def login_resume_match_detail(spark: SparkSession, folder: str, within: str = WITHIN) -> DataFrame:
    """Matches with login and closing row ids and times, closing action and run length."""
    return login_resume.match_details(_sequences(spark, folder, within)).drop("start_orgid")


def login_resume_candidates(spark: SparkSession, folder: str, within: str = WITHIN) -> DataFrame:
    """Every candidate, flagged ``consumed`` when the no-overlap rule suppresses it."""
    return login_resume.candidate_rows(_sequences(spark, folder, within))


def pending_sequences(spark: SparkSession, folder: str, within: str = WITHIN) -> DataFrame:
    """Users whose latest rows are an open login and résumé run, not yet closed."""
    return login_resume.pending_rows(_sequences(spark, folder, within), within)


def sequence_match_generic(spark: SparkSession, folder: str) -> DataFrame:
    """The generic ``START REPEAT+ END`` matcher, stated for the audit sequence."""
    events = audit_events(spark, folder)
    action = F.col("modulename")
    return match_sequence(
        events,
        keys=["userid"],
        time="createdate1",
        tiebreaks=["logid", "modulename"],
        start=action == F.lit(DESKTOP_LOGIN),
        repeat=action == F.lit(RESUME_PROCESSING),
        end=action != F.lit(RESUME_PROCESSING),
        within=WITHIN,
        measures=["modulename"],
    )


def matches_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Matches and distinct users per UTC hour of the closing row."""
    details = login_resume.match_details(_sequences(spark, folder))
    return details.groupBy(floor_to("end_time", MICROS_PER_HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("matches"), F.count_distinct("userid").alias("users")
    )


def matches_per_org_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily matches per organisation of the login row."""
    details = login_resume.match_details(_sequences(spark, folder))
    return details.groupBy(F.col("start_orgid").alias("orgid"), utc_day("end_time").alias("day")).agg(
        F.count(F.lit(1)).alias("matches"), F.count_distinct("userid").alias("users")
    )


MATCHES_PER_USER_K = 100


def matches_per_user(spark: SparkSession, folder: str, k: int = MATCHES_PER_USER_K) -> DataFrame:
    """The k users with most matches."""
    matches = login_resume.match_rows(_sequences(spark, folder))
    return top_k_groups(matches, "userid", k, "matches")


def resume_run_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """How many matches have each résumé-run length, with their share of all matches."""
    details = login_resume.match_details(_sequences(spark, folder))
    per_len = details.groupBy("resume_count").agg(F.count(F.lit(1)).alias("matches"))
    # One row per distinct run length, so the total is a window over a small table.
    total = F.sum("matches").over(Window.partitionBy())
    return per_len.select("resume_count", "matches", (F.col("matches") / total).alias("share"))


def _sequence_sql(within_minutes: int, source: str = "audit_events") -> str:
    """Candidates with a ``consumed`` flag, by a recursive walk per user (DuckDB)."""
    return f"""
WITH RECURSIVE o AS (
  SELECT userid, logid, createdate1 AS t, modulename AS m, orgid,
         row_number() OVER (PARTITION BY userid
                            ORDER BY createdate1, logid NULLS FIRST, modulename NULLS FIRST) AS rn
  FROM {source} WHERE createdate1 IS NOT NULL
), stops AS (
  SELECT *, lead(rn) OVER w AS c_rn, lead(t) OVER w AS c_t, lead(m) OVER w AS c_m,
         lead(logid) OVER w AS c_logid
  FROM o WHERE m IS DISTINCT FROM '简历处理'
  WINDOW w AS (PARTITION BY userid ORDER BY rn)
), cand AS (
  SELECT *, row_number() OVER (PARTITION BY userid ORDER BY rn) AS k
  FROM stops
  WHERE m = 'PC登录' AND c_rn > rn + 1 AND c_m IS NOT NULL
    AND c_t < t + INTERVAL {within_minutes} MINUTE
), walk AS (
  SELECT userid, k, rn, c_rn AS consumed_to, true AS kept FROM cand WHERE k = 1
  UNION ALL
  SELECT c.userid, c.k, c.rn,
         CASE WHEN c.rn > w.consumed_to THEN c.c_rn ELSE w.consumed_to END,
         c.rn > w.consumed_to
  FROM walk w JOIN cand c ON c.userid IS NOT DISTINCT FROM w.userid AND c.k = w.k + 1
)
SELECT c.userid, c.m AS modulename, c.logid AS start_logid, make_timestamp(epoch_us(c.t)) AS start_time,
       c.c_logid AS end_logid, make_timestamp(epoch_us(c.c_t)) AS end_time, c.c_m AS end_modulename,
       c.c_rn - c.rn - 1 AS resume_count, c.orgid AS start_orgid, NOT w.kept AS consumed
FROM cand c JOIN walk w ON c.userid IS NOT DISTINCT FROM w.userid AND c.k = w.k
"""


SEQUENCE_CANDIDATES_SQL = _sequence_sql(60)
SEQUENCE_CANDIDATES_24H_SQL = _sequence_sql(1440)

LOGIN_RESUME_MATCH_BATCH_SQL = (
    f"SELECT userid, modulename FROM ({SEQUENCE_CANDIDATES_SQL}) s WHERE NOT consumed"
)
LOGIN_RESUME_MATCH_24H_SQL = (
    f"SELECT userid, modulename FROM ({SEQUENCE_CANDIDATES_24H_SQL}) s WHERE NOT consumed"
)
LOGIN_RESUME_MATCH_DETAIL_SQL = f"""
SELECT userid, modulename, start_logid, start_time, end_logid, end_time, end_modulename, resume_count
FROM ({SEQUENCE_CANDIDATES_SQL}) s WHERE NOT consumed
"""
LOGIN_RESUME_CANDIDATES_SQL = (
    f"SELECT userid, start_logid, end_logid, consumed FROM ({SEQUENCE_CANDIDATES_SQL}) s"
)
SEQUENCE_MATCH_GENERIC_SQL = LOGIN_RESUME_MATCH_BATCH_SQL
MATCHES_PER_HOUR_SQL = f"""
SELECT make_timestamp((epoch_us(end_time) // 3600000000) * 3600000000) AS hour_start,
       count(*) AS matches, count(DISTINCT userid) AS users
FROM ({SEQUENCE_CANDIDATES_SQL}) s WHERE NOT consumed GROUP BY 1
"""
MATCHES_PER_ORG_DAY_SQL = f"""
SELECT start_orgid AS orgid, CAST(make_timestamp((epoch_us(end_time) // 86400000000) * 86400000000) AS DATE) AS day,
       count(*) AS matches, count(DISTINCT userid) AS users
FROM ({SEQUENCE_CANDIDATES_SQL}) s WHERE NOT consumed GROUP BY 1, 2
"""
MATCHES_PER_USER_SQL = f"""
WITH c AS (SELECT userid, count(*) AS matches FROM ({SEQUENCE_CANDIDATES_SQL}) s WHERE NOT consumed GROUP BY userid),
r AS (SELECT CAST(row_number() OVER (ORDER BY matches DESC, userid ASC NULLS LAST) AS INTEGER) AS rank, userid, matches FROM c)
SELECT * FROM r WHERE rank <= 100
"""
RESUME_RUN_LENGTHS_SQL = f"""
WITH c AS (SELECT resume_count, count(*) AS matches FROM ({SEQUENCE_CANDIDATES_SQL}) s WHERE NOT consumed GROUP BY 1)
SELECT resume_count, matches, matches / sum(matches) OVER ()::DOUBLE AS share FROM c
"""
PENDING_SEQUENCES_SQL = f"""
WITH o AS (
  SELECT userid, logid, createdate1 AS t, modulename AS m,
         row_number() OVER (PARTITION BY userid
                            ORDER BY createdate1, logid NULLS FIRST, modulename NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY userid) AS n
  FROM audit_events WHERE createdate1 IS NOT NULL
), last_stop AS (
  SELECT userid, arg_max(struct_pack(rn := rn, logid := logid, t := t, m := m), rn) AS s, any_value(n) AS n
  FROM o WHERE m IS DISTINCT FROM '简历处理' GROUP BY userid
), ends AS (
  SELECT userid, end_logid, end_time FROM ({SEQUENCE_CANDIDATES_SQL}) x WHERE NOT consumed
)
SELECT l.userid, l.s.logid AS start_logid, make_timestamp(epoch_us(l.s.t)) AS start_time,
       l.n - l.s.rn AS resume_count,
       make_timestamp(epoch_us(l.s.t) + 3600000000) AS expires_at
FROM last_stop l
WHERE l.s.m = 'PC登录'
  AND NOT EXISTS (SELECT 1 FROM ends e WHERE e.userid IS NOT DISTINCT FROM l.userid
                  AND e.end_logid IS NOT DISTINCT FROM l.s.logid AND e.end_time = make_timestamp(epoch_us(l.s.t)))
"""
