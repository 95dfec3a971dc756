"""Reports over typed audit records (``audit_events``), each a function of (spark, folder).

The ``*_SQL`` constants state, in DuckDB SQL over a table named ``audit_events``, what the
report next to them returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsleuth.functions.timecols import MICROS_PER_HOUR, floor_to
from logsleuth.operators import lateness, quality, registrations, windows
from logsleuth.schema import REGISTER_SINK_SCHEMA
from logsleuth.session import new_run_dir
from logsleuth.sinks.tables import FolderTable, split_by_fit
from logsleuth.sources.tables import audit_events

# Shared DuckDB fragment: the feed columns in their sink order.
_FEED_SQL_COLUMNS = (
    "make_timestamp(epoch_us(createdate1)) AS createdate1, importid, ip, logid, moduledesc, "
    "moduleid, modulename, moduletype, orgid, url, userid, username AS staffname, usertype"
)


def registration_select(spark: SparkSession, folder: str) -> DataFrame:
    """Registration rows shaped for the registration sink."""
    return registrations.select_registrations(audit_events(spark, folder))


REGISTRATION_SELECT_SQL = f"""
SELECT {_FEED_SQL_COLUMNS}
FROM audit_events WHERE modulename = '注册'
"""


def registration_retract_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Registration rows as the retract stream prints them (is_add, then the columns)."""
    return registrations.as_retract_rows(registration_select(spark, folder))


REGISTRATION_RETRACT_ROWS_SQL = f"""
SELECT true AS is_add, {_FEED_SQL_COLUMNS}
FROM audit_events WHERE modulename = '注册'
"""


def non_resume_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose action is anything but résumé processing (the closing-row predicate)."""
    return registrations.non_resume_actions(audit_events(spark, folder))


NON_RESUME_ACTIONS_SQL = """
SELECT make_timestamp(epoch_us(createdate1)) AS createdate1, importid, ip, logid, moduledesc,
       moduleid, modulename, moduletype, orgid, url, userid, username, usertype,
       make_timestamp(epoch_us(ingest_ts)) AS ingest_ts
FROM audit_events WHERE modulename IS NOT NULL AND modulename <> '简历处理'
"""


def audit_view_sql(spark: SparkSession, folder: str, sql: str = "SELECT * FROM Ticker") -> DataFrame:
    """Register the audit columns as view ``Ticker`` and run ``sql`` over it."""
    registrations.audit_view(audit_events(spark, folder), "Ticker")
    return spark.sql(sql)


AUDIT_VIEW_SQL_SQL = """
SELECT make_timestamp(epoch_us(createdate1)) AS createdate1, importid, ip, logid, moduledesc,
       moduleid, modulename, moduletype, orgid, url, userid, username, usertype
FROM audit_events
"""


def registrations_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations per one-minute event-time window over history."""
    return windows.registrations_per_minute(audit_events(spark, folder))


REGISTRATIONS_PER_MINUTE_SQL = """
SELECT make_timestamp((epoch_us(createdate1) // 60000000) * 60000000) AS tumble_start,
       count(*) AS amt
FROM audit_events WHERE modulename = '注册' AND createdate1 IS NOT NULL
GROUP BY 1
"""

REGISTRATION_WINDOW_MINUTES = 5


def registrations_per_window(
    spark: SparkSession, folder: str, size_minutes: int = REGISTRATION_WINDOW_MINUTES
) -> DataFrame:
    """Registrations per tumbling window of ``size_minutes`` (a divisor of 1440)."""
    return windows.registrations_per_window(audit_events(spark, folder), size_minutes)


REGISTRATIONS_PER_WINDOW_SQL = """
SELECT make_timestamp((epoch_us(createdate1) // 300000000) * 300000000) AS window_start,
       make_timestamp((epoch_us(createdate1) // 300000000) * 300000000 + 300000000) AS window_end,
       count(*) AS amt
FROM audit_events WHERE modulename = '注册' AND createdate1 IS NOT NULL
GROUP BY 1, 2
"""


def action_counts_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct users per minute and action name."""
    return windows.action_counts_per_minute(audit_events(spark, folder))


ACTION_COUNTS_PER_MINUTE_SQL = """
SELECT make_timestamp((epoch_us(createdate1) // 60000000) * 60000000) AS tumble_start,
       modulename, count(*) AS amt, count(DISTINCT userid) AS users
FROM audit_events WHERE createdate1 IS NOT NULL
GROUP BY 1, 2
"""


def registrations_per_org_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily registrations and distinct users per organisation."""
    return windows.registrations_per_org_day(audit_events(spark, folder))


REGISTRATIONS_PER_ORG_DAY_SQL = """
SELECT orgid, CAST(make_timestamp((epoch_us(createdate1) // 86400000000) * 86400000000) AS DATE) AS day,
       count(*) AS registrations, count(DISTINCT userid) AS users
FROM audit_events WHERE modulename = '注册' AND createdate1 IS NOT NULL
GROUP BY 1, 2
"""

BUSIEST_USERS_K = 20


def busiest_users(spark: SparkSession, folder: str, k: int = BUSIEST_USERS_K) -> DataFrame:
    """The k users with most audit rows, to spot hot keys before a keyed shuffle."""
    events = audit_events(spark, folder)
    total = events.count()
    return quality.top_k_groups(events, "userid", k, "events", total=total)


BUSIEST_USERS_SQL = """
WITH c AS (SELECT userid, count(*) AS events FROM audit_events GROUP BY userid),
r AS (SELECT CAST(row_number() OVER (ORDER BY events DESC, userid ASC NULLS LAST) AS INTEGER) AS rank,
             userid, events, events / (SELECT count(*) FROM audit_events)::DOUBLE AS share FROM c)
SELECT * FROM r WHERE rank <= 20
"""


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records received more than once, by logid."""
    return quality.duplicate_deliveries(audit_events(spark, folder))


DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT logid, count(*) AS copies,
       count(DISTINCT (createdate1, importid, ip, moduledesc, moduleid, modulename, moduletype,
                       orgid, url, userid, username, usertype)) = 1 AS identical,
       make_timestamp(epoch_us(min(ingest_ts))) AS first_ingest,
       make_timestamp(epoch_us(max(ingest_ts))) AS last_ingest
FROM audit_events WHERE logid IS NOT NULL
GROUP BY logid HAVING count(*) >= 2
"""


def lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delay profile per UTC hour of arrival."""
    return lateness.lateness_profile(audit_events(spark, folder))


LATENESS_PROFILE_SQL = """
SELECT make_timestamp((epoch_us(ingest_ts) // 3600000000) * 3600000000) AS hour_start,
       count(*) AS records,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(createdate1) <= 60000000) AS within_1m,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(createdate1) <= 600000000) AS within_10m,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(createdate1) > 3600000000) AS over_1h,
       max((epoch_us(ingest_ts) - epoch_us(createdate1)) // 1000) AS max_lag_ms
FROM audit_events WHERE createdate1 IS NOT NULL
GROUP BY 1
"""


def approx_users_per_hour(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per UTC hour of event time (HyperLogLog++ sketches)."""
    events = audit_events(spark, folder).where(
        F.col("createdate1").isNotNull() & F.col("userid").isNotNull()
    )
    return events.groupBy(floor_to("createdate1", MICROS_PER_HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("userid", rsd).alias("users_approx")
    )


def approx_lateness_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate arrival-delay quantiles per UTC day of arrival."""
    return lateness.approx_lateness_quantiles(audit_events(spark, folder))


def literal_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Action names that look like one of the three literals but differ from it."""
    return quality.literal_near_misses(audit_events(spark, folder))


SEQUENCE_DELAY = "1 minute"
REGISTRATION_DELAY = "10 minutes"


def late_row_report(spark: SparkSession, folder: str, delay: str = SEQUENCE_DELAY) -> DataFrame:
    """Rows a watermark with ``delay`` drops when the table is read in arrival order."""
    return lateness.late_rows(audit_events(spark, folder), delay)


def _late_rows_sql(delay_us: int, registrations_only: bool) -> str:
    keep = "AND modulename = '注册'" if registrations_only else ""
    cols = (
        "logid, userid, make_timestamp(epoch_us(createdate1)) AS createdate1, "
        "make_timestamp(epoch_us(ingest_ts)) AS ingest_ts, "
        if registrations_only
        else "logid, userid, modulename, make_timestamp(epoch_us(createdate1)) AS createdate1, "
        "make_timestamp(epoch_us(ingest_ts)) AS ingest_ts, make_timestamp(m - {d}) AS watermark, "
    ).format(d=delay_us)
    return f"""
WITH e AS (SELECT *, epoch_us(createdate1) AS t, epoch_us(ingest_ts) AS a FROM audit_events
           WHERE createdate1 IS NOT NULL),
m AS (SELECT a, max(t) AS mt FROM e GROUP BY a),
p AS (SELECT a, max(mt) OVER (ORDER BY a ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM m),
j AS (SELECT e.*, p.m FROM e JOIN p USING (a))
SELECT {cols}(m - {delay_us} - t) // 1000 AS behind_ms
FROM j WHERE m IS NOT NULL AND t <= m - {delay_us} {keep}
"""


LATE_ROW_REPORT_SQL = _late_rows_sql(60_000_000, False)


def late_registrations(spark: SparkSession, folder: str, delay: str = REGISTRATION_DELAY) -> DataFrame:
    """Registrations the feed delivers but a per-minute count with ``delay`` drops as late."""
    late = lateness.late_rows(audit_events(spark, folder), delay)
    return late.where(registrations.is_registration()).select(
        "logid", "userid", "createdate1", "ingest_ts", "behind_ms"
    )


LATE_REGISTRATIONS_SQL = _late_rows_sql(600_000_000, True)


def positional_insert_check(spark: SparkSession, folder: str, table: FolderTable | None = None) -> DataFrame:
    """Registration rows inserted by position into the ``ihr_register`` declaration.

    Rows whose moduletype does not fit the sink's 32-bit column are rejected before the
    insert; the remaining rows pass the arity and type check, are written under the sink's
    names, and the stored rows are returned.  ``table`` defaults to a fresh folder table.
    """
    fitting, _rejected = split_by_fit(registration_select(spark, folder), REGISTER_SINK_SCHEMA)
    sink = table or FolderTable(new_run_dir(spark, "ihr_register"), REGISTER_SINK_SCHEMA)
    sink.append(fitting)
    return sink.read(spark)


POSITIONAL_INSERT_CHECK_SQL = """
SELECT make_timestamp(epoch_us(createdate1)) AS createdate, importid, ip, logid, moduledesc, moduleid,
       modulename, CAST(moduletype AS INTEGER) AS moduletype, orgid, url, userid,
       username AS staffname, usertype
FROM audit_events
WHERE modulename = '注册' AND (moduletype IS NULL OR moduletype BETWEEN -2147483648 AND 2147483647)
"""


def registration_activation_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """New accounts per day of registration, followed to their first login and first résumé action."""
    return registrations.activation_funnel(audit_events(spark, folder))


REGISTRATION_ACTIVATION_FUNNEL_SQL = """
WITH e AS (SELECT userid, epoch_us(createdate1) AS t, modulename FROM audit_events
           WHERE userid IS NOT NULL AND createdate1 IS NOT NULL),
r AS (SELECT userid, min(t) AS t FROM e WHERE modulename = '注册' GROUP BY 1),
l AS (SELECT e.userid, min(e.t) AS t FROM e JOIN r ON e.userid = r.userid AND e.t >= r.t
      WHERE modulename = 'PC登录' GROUP BY 1),
p AS (SELECT e.userid, min(e.t) AS t FROM e JOIN l ON e.userid = l.userid AND e.t >= l.t
      WHERE modulename = '简历处理' GROUP BY 1)
SELECT CAST(make_timestamp((r.t // 86400000000) * 86400000000) AS DATE) AS day,
       count(*) AS registered, count(l.t) AS logged_in, count(p.t) AS processed
FROM r LEFT JOIN l USING (userid) LEFT JOIN p USING (userid) GROUP BY 1
"""
