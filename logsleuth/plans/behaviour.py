"""Reports on what users do in a visit: sessions with matches, action paths, unusual sessions.

Each function takes (spark, folder) and reads ``audit_events``; the ``*_SQL`` constants state the same results
in DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsleuth.functions.timecols import utc_day
from logsleuth.operators import active_users, paths, sessions
from logsleuth.operators.match_changes import match_changes
from logsleuth.plans.sequences import LOGIN_RESUME_MATCH_DETAIL_SQL, login_resume_match_detail
from logsleuth.session import new_run_dir
from logsleuth.sources.tables import audit_events
from logsleuth.storage import subfolders, write_once


def sequence_match_sessions(spark: SparkSession, folder: str, gap: str = sessions.DEFAULT_GAP) -> DataFrame:
    """User sessions with at least one login and résumé match, so that a visit with several is reported once."""
    found = sessions.sessions_with(audit_events(spark, folder), login_resume_match_detail(spark, folder), gap)
    return found.select("userid", "session_start", "session_end", "actions", "matches")


def action_path_counts(spark: SparkSession, folder: str, within: str = "60 minutes") -> DataFrame:
    """How often users take each path of three actions within an hour, to find sequences worth watching."""
    return paths.action_paths(audit_events(spark, folder), within)


def unusual_sessions(spark: SparkSession, folder: str, gap: str = sessions.DEFAULT_GAP) -> DataFrame:
    """Every session with how improbable its steps are, to find behaviour that no watched sequence names."""
    return sessions.session_surprise(audit_events(spark, folder), gap)


def active_users_by_span(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Each organisation's daily, weekly and four-weekly active users, about, from summaries stored in ``path``."""
    path = path or new_run_dir(spark, "daily-users")
    active_users.store_daily_users(audit_events(spark, folder), path)
    return active_users.active_users(spark, path)


def match_change_log(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Per day of arrival the sequence matches to add and to withdraw, kept in ``path``.

    A call works out the days that arrived since the last one and adds them to the log; days that are there stay as they
    are.  The sum of a match's changes up to a day is how often it is in the table of matches after that day.
    """
    path = path or new_run_dir(spark, "match-changes")
    events = audit_events(spark, folder)
    loads = [dt.date.fromisoformat(name.partition("=")[2]) for name in subfolders(spark, path, "through=")]
    newest = events.agg(F.max(utc_day("ingest_ts"))).first()[0]
    if newest is not None and (not loads or newest > max(loads)):
        write_once(match_changes(events, after=max(loads, default=None)), f"{path}/through={newest}")
    schema = "day date, userid long, start_logid long, end_logid long, change long"
    if not loads and newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


SEQUENCE_MATCH_SESSIONS_SQL = f"""
WITH o AS (
  SELECT userid, createdate1 AS t, lag(createdate1) OVER (PARTITION BY userid ORDER BY createdate1) AS before
  FROM audit_events WHERE createdate1 IS NOT NULL
), numbered AS (
  SELECT userid, t, sum(CASE WHEN before IS NULL OR t >= before + INTERVAL 60 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY userid ORDER BY t RANGE UNBOUNDED PRECEDING) AS session
  FROM o
), s AS (
  SELECT userid, min(t) AS session_start, max(t) AS session_end, count(*) AS actions FROM numbered GROUP BY userid, session
)
SELECT s.userid, make_timestamp(epoch_us(session_start)) AS session_start, make_timestamp(epoch_us(session_end)) AS session_end,
       actions, count(*) AS matches
FROM s JOIN ({LOGIN_RESUME_MATCH_DETAIL_SQL}) m ON m.userid IS NOT DISTINCT FROM s.userid
 AND epoch_us(m.start_time) BETWEEN epoch_us(session_start) AND epoch_us(session_end)
GROUP BY ALL
"""

ACTION_PATH_COUNTS_SQL = """
WITH o AS (
  SELECT userid, createdate1 AS t, modulename AS m, row_number() OVER w AS rn, lag(modulename) OVER w AS m_before, lag(createdate1) OVER w AS t_before
  FROM audit_events WHERE createdate1 IS NOT NULL
  WINDOW w AS (PARTITION BY userid ORDER BY createdate1, logid NULLS FIRST, modulename NULLS FIRST)
), runs AS (
  SELECT * FROM o WHERE rn = 1 OR m IS DISTINCT FROM m_before
), p AS (
  SELECT userid, t, m AS third_action, lag(m) OVER w AS second_action, lag(m, 2) OVER w AS first_action, lag(t_before) OVER w AS first_end
  FROM runs WINDOW w AS (PARTITION BY userid ORDER BY rn)
)
SELECT first_action, second_action, third_action, count(*) AS paths, count(DISTINCT userid) AS users
FROM p WHERE first_action IS NOT NULL AND second_action IS NOT NULL AND third_action IS NOT NULL AND t < first_end + INTERVAL 60 MINUTE
GROUP BY ALL
"""

UNUSUAL_SESSIONS_SQL = """
WITH d AS (
  SELECT DISTINCT userid, createdate1 AS t, modulename AS m, logid FROM audit_events
  WHERE userid IS NOT NULL AND createdate1 IS NOT NULL AND modulename IS NOT NULL
), o AS (
  SELECT *, row_number() OVER w AS rn, lag(t) OVER w AS t_before, lag(m) OVER w AS x
  FROM d WINDOW w AS (PARTITION BY userid ORDER BY t, logid NULLS FIRST, m)
), s AS (
  SELECT *, t_before IS NULL OR t >= t_before + INTERVAL 60 MINUTE AS opens FROM o
), n AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY userid ORDER BY rn) AS session FROM s
), ways AS (
  SELECT x, m AS y, count(*) AS way, sum(count(*)) OVER (PARTITION BY x) AS leaving FROM n WHERE NOT opens GROUP BY x, m
)
SELECT userid, make_timestamp(epoch_us(min(t))) AS session_start, make_timestamp(epoch_us(max(t))) AS session_end,
       count(*) - 1 AS steps, avg(ln(leaving / way)) FILTER (NOT opens) AS surprise, max(ln(leaving / way)) FILTER (NOT opens) AS peak
FROM n LEFT JOIN ways ON NOT opens AND ways.x = n.x AND y = m
GROUP BY userid, session HAVING count(*) > 1
"""
