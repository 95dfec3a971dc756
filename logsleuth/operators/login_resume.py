"""The login → résumé run → other action sequence of the audit log.

Per user (NULL user ids form one user), rows are ordered by ``createdate1``, then ``logid``,
then ``modulename``, NULLs first; rows without event time take no part.

* A (start): ``modulename = 'PC登录'`` (desktop login)
* B (repeat): ``modulename = '简历处理'`` (résumé processing)
* C (end): ``modulename`` not NULL and not ``'简历处理'``; a login is therefore also a C row

Comparisons are byte-exact, so near misses of the literals are ordinary C rows and a NULL
action is none of A, B and C (it breaks a run).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsleuth.operators.sequence import (
    DEFAULT_BUCKET,
    SequenceResult,
    find_sequences,
    matches_of,
    open_runs,
)
from logsleuth.schema import DESKTOP_LOGIN, RESUME_PROCESSING

DEFAULT_WITHIN = "60 minutes"


def login_resume_sequences(
    events: DataFrame,
    within: str | int = DEFAULT_WITHIN,
    *,
    bucket: str | int = DEFAULT_BUCKET,
) -> SequenceResult:
    """Candidates and tails of the sequence over typed audit rows."""
    action = F.col("modulename")
    return find_sequences(
        events,
        keys=["userid"],
        time="createdate1",
        tiebreaks=["logid", "modulename"],
        start=action == F.lit(DESKTOP_LOGIN),
        repeat=action == F.lit(RESUME_PROCESSING),
        end=action.isNotNull() & (action != F.lit(RESUME_PROCESSING)),
        within=within,
        payload=["logid", "modulename", "orgid"],
        bucket=bucket,
    )


def match_rows(result: SequenceResult) -> DataFrame:
    """One row per match: userid and the login's action name."""
    return matches_of(result).select("userid", F.col("start_modulename").alias("modulename"))


def match_ids(result: SequenceResult) -> DataFrame:
    """One row per match with the login and closing rows' logids."""
    return matches_of(result).select(
        "userid",
        F.col("start_modulename").alias("modulename"),
        F.col("start_logid").alias("start_logid"),
        F.col("end_logid").alias("end_logid"),
    )


def match_details(result: SequenceResult) -> DataFrame:
    """Matches with the rows that make them and the length of the résumé run."""
    return matches_of(result).select(
        "userid",
        F.col("start_modulename").alias("modulename"),
        "start_logid",
        "start_time",
        "end_logid",
        "end_time",
        "end_modulename",
        "resume_count",
        F.col("start_orgid").alias("start_orgid"),
    )


def candidate_rows(result: SequenceResult) -> DataFrame:
    """Every candidate, flagged ``consumed`` when the no-overlap rule suppresses it."""
    return result.candidates.select("userid", "start_logid", "end_logid", "consumed")


def pending_rows(result: SequenceResult, within: str | int = DEFAULT_WITHIN) -> DataFrame:
    """Users whose last rows are an unconsumed login followed only by résumé actions."""
    return open_runs(result, within).select(
        "userid",
        F.col("tail_logid").alias("start_logid"),
        F.col("tail_time").alias("start_time"),
        "resume_count",
        "expires_at",
    )
