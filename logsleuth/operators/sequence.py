"""Row-pattern matching ``START REPEAT+ END`` within a time bound, per key, in time order.

Semantics (one pass per key, rows ordered by time then the tiebreak columns, NULLs first):

* a row is a *start*, *repeat* or *end* row by caller-given predicates; a NULL predicate is
  false; repeat must never hold together with start or end (checked, raising an error);
* a match is a start row, one or more repeat rows and an end row, adjacent in that order,
  with ``end.time - start.time < within``;
* scanning from the first row, a match is emitted and scanning resumes after its end row
  (so an end row that is also a start row cannot open the next match); otherwise the scan
  moves on one row.

Because repeat rows are neither start nor end rows, the repeat run after a start row is
always taken whole: the only possible end row of a match opened at a start row is the first
non-repeat row after it.  A *candidate* is a start row whose first following non-repeat row
is an end row at least two positions later and inside the bound.  Candidates interact only
through *chains*, where one candidate's end row is the next one's start row; the scan keeps
the 1st, 3rd, 5th ... candidate of each chain.

Execution plan, built for skewed keys:

1. The rows of every key are split into time buckets of ``bucket``.
2. One shuffle on (key, bucket).  A window numbers the rows, computes whole-bucket
   aggregates and, over the non-repeat rows, the next non-repeat row.  Only local
   candidates, start rows that reach the bucket's end and one summary row per bucket are
   kept, and that small set is checkpointed.
3. Bucket summaries are stitched per key with windows whose size is bounded by the number
   of buckets of a key (time span / bucket size), giving global row numbers and the first
   non-repeat row after each bucket.  Chain parity is resolved per bucket and carried
   across buckets the same way.

No step gathers a key's rows into one task beyond one bucket, and nothing is
collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsleuth.functions.timecols import micros, parse_duration_micros
from logsleuth.session import checkpoint_root

#: Time span of a bucket; a task gets one key's rows of one bucket.
DEFAULT_BUCKET = "1 hour"


class PatternDefinitionError(ValueError):
    """A row satisfies the repeat predicate together with start or end."""


@dataclass(frozen=True)
class SequenceResult:
    """Candidates (with ``consumed``) and the per-key tail used to report open runs."""

    candidates: DataFrame
    tails: DataFrame


def _fill_value(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.NumericType,)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(0).cast("timestamp").cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, T.BinaryType):
        return F.lit(b"")
    raise TypeError(f"unsupported key type {dtype.simpleString()}")


def sequence_row_stage(
    df: DataFrame,
    *,
    keys: list[str],
    time: str,
    tiebreaks: list[str],
    start: Column,
    repeat: Column,
    end: Column,
    within: str | int,
    payload: list[str] = (),
    bucket: str | int = DEFAULT_BUCKET,
) -> tuple[DataFrame, list[str], list[str], dict]:
    """The row-level stage: the only step that reads and shuffles every input row.

    Returns the reduced rows (local candidates, start rows reaching their bucket's end and
    one summary row per bucket) as a lazy DataFrame, with the internal key, payload names
    and input types.  :func:`find_sequences` checkpoints it and works on it from there.
    """
    within_us = parse_duration_micros(within)
    bucket_us = parse_duration_micros(bucket)
    payload = list(dict.fromkeys(payload))
    dtypes = dict((f.name, f.dataType) for f in df.schema.fields)

    part = [f"_k{i}" for i in range(len(keys))] + [f"_kn{i}" for i in range(len(keys))]
    tbs = [f"_tb{j}" for j in range(len(tiebreaks))]
    pls = [f"_p{j}" for j in range(len(payload))]
    is_a = F.coalesce(start, F.lit(False))
    is_b = F.coalesce(repeat, F.lit(False))
    is_c = F.coalesce(end, F.lit(False))
    bad_definition = is_b & (is_a | is_c)
    base = df.where(F.col(time).isNotNull()).select(
        *[F.coalesce(F.col(k), _fill_value(dtypes[k])).alias(f"_k{i}") for i, k in enumerate(keys)],
        *[F.col(k).isNull().alias(f"_kn{i}") for i, k in enumerate(keys)],
        F.col(time).cast("timestamp").alias("_t"),
        *[F.col(c).alias(tbs[j]) for j, c in enumerate(tiebreaks)],
        *[F.col(c).alias(pls[j]) for j, c in enumerate(payload)],
        is_a.alias("_isA"),
        is_b.alias("_isB"),
        is_c.alias("_isC"),
        F.when(
            bad_definition,
            F.raise_error(F.lit("a row satisfies the repeat predicate together with start or end")),
        ).alias("_check"),
    )

    # 1. Split every key's rows into time buckets, so that no key has to fit in one task.
    base = base.withColumn("_b", F.floor(micros("_t") / F.lit(bucket_us)).cast("long"))

    # 2. One shuffle on (key, bucket): row numbers, bucket aggregates, next non-repeat row.
    order = [F.col("_t").asc()] + [F.col(c).asc_nulls_first() for c in tbs]
    w1 = Window.partitionBy(*part, "_b").orderBy(*order)
    w_all = w1.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    row_fields = [F.col("_rn").alias("rn"), F.col("_t").alias("t"), F.col("_isA").alias("isA"),
                  F.col("_isC").alias("isC")] + [F.col(p).alias(p) for p in pls]
    nonrep_struct = F.when(~F.col("_isB"), F.struct(*row_fields))
    rows = (
        base.withColumn("_rn", F.row_number().over(w1))
        .withColumn("_n", F.count(F.lit(1)).over(w_all))
        .withColumn("_first", F.first(nonrep_struct, ignorenulls=True).over(w_all))
        .withColumn("_last", F.last(nonrep_struct, ignorenulls=True).over(w_all))
        .where((F.col("_check").isNull()) & (~F.col("_isB") | (F.col("_rn") == 1)))
    )
    rows = rows.withColumn("_nxt", F.lead(F.struct(*row_fields)).over(w1))
    local_ok = (
        F.col("_nxt.isC")
        & (F.col("_nxt.rn") >= F.col("_rn") + 2)
        & ((micros("_nxt.t") - micros("_t")) < F.lit(within_us))
    )
    start_row = F.col("_isA") & ~F.col("_isB")
    kept = rows.where((start_row & (F.col("_nxt").isNull() | local_ok)) | (F.col("_rn") == 1)).select(
        *part, "_b", "_rn", "_t", *pls, "_n", "_first", "_last", "_nxt",
        (start_row & (F.col("_nxt").isNull() | local_ok)).alias("_is_start"),
        (F.col("_rn") == 1).alias("_is_rep"),
    )
    return kept, part, pls, dtypes


def find_sequences(
    df: DataFrame,
    *,
    keys: list[str],
    time: str,
    tiebreaks: list[str],
    start: Column,
    repeat: Column,
    end: Column,
    within: str | int,
    payload: list[str] = (),
    bucket: str | int = DEFAULT_BUCKET,
) -> SequenceResult:
    """All candidates of ``START REPEAT+ END`` per key, flagged ``consumed`` or not.

    Returned candidate columns: the key columns, ``start_time``, ``end_time``,
    ``start_<c>`` and ``end_<c>`` for every payload column ``c``, ``resume_count`` (repeat
    rows between start and end) and ``consumed`` (true when the no-overlap rule suppresses
    the candidate; the others are the matches).  The tails frame has, per key, the last
    non-repeat row (``tail_is_start``, ``tail_time``, ``tail_<c>``), the repeat rows after
    it (``tail_repeats``) and its global position, for open-run reports.
    """
    spark = df.sparkSession
    within_us = parse_duration_micros(within)
    payload = list(dict.fromkeys(payload))
    kept, part, pls, dtypes = sequence_row_stage(
        df, keys=keys, time=time, tiebreaks=tiebreaks, start=start, repeat=repeat, end=end,
        within=within, payload=payload, bucket=bucket,
    )
    checkpoint_root(spark)
    kept = kept.checkpoint(eager=True)

    # 3. Stitch buckets per key: global row numbers and the next bucket's first non-repeat row.
    wk = Window.partitionBy(*part).orderBy("_b")
    buckets = kept.where("_is_rep").select(*part, "_b", "_n", "_first", "_last")
    buckets = buckets.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).withColumn("_total", F.sum("_n").over(Window.partitionBy(*part)))
    first_g = F.when(
        F.col("_first").isNotNull(),
        F.struct(
            (F.col("_before") + F.col("_first.rn")).alias("grn"),
            F.col("_first.t").alias("t"),
            F.col("_first.isC").alias("isC"),
            *[F.col(f"_first.{p}").alias(p) for p in pls],
        ),
    )
    wk_desc = Window.partitionBy(*part).orderBy(F.col("_b").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    buckets = buckets.withColumn("_next_first", F.last(first_g, ignorenulls=True).over(wk_desc))

    starts = kept.where("_is_start").join(
        buckets.select(*part, "_b", "_before", "_next_first"), on=part + ["_b"], how="inner"
    )
    local_c = F.struct(
        (F.col("_before") + F.col("_nxt.rn")).alias("grn"),
        F.col("_nxt.t").alias("t"),
        F.col("_nxt.isC").alias("isC"),
        *[F.col(f"_nxt.{p}").alias(p) for p in pls],
    )
    starts = starts.withColumn("_grn", F.col("_before") + F.col("_rn")).withColumn(
        "_c", F.when(F.col("_nxt").isNotNull(), local_c).otherwise(F.col("_next_first"))
    )
    cands = starts.where(
        F.col("_c").isNotNull()
        & F.col("_c.isC")
        & (F.col("_c.grn") >= F.col("_grn") + 2)
        & ((micros("_c.t") - micros("_t")) < F.lit(within_us))
    ).select(*part, "_b", "_grn", "_t", *pls, "_c")

    # Chain parity inside each bucket of start rows ...
    wc = Window.partitionBy(*part, "_b").orderBy("_grn")
    wc_run = wc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cands = (
        cands.withColumn("_idx", F.row_number().over(wc))
        .withColumn("_head", ~F.coalesce(F.lag("_c.grn").over(wc) == F.col("_grn"), F.lit(False)))
        .withColumn("_chain", F.sum(F.col("_head").cast("int")).over(wc_run))
        .withColumn("_head_idx", F.max(F.when(F.col("_head"), F.col("_idx"))).over(wc_run))
        .withColumn("_pos", F.col("_idx") - F.col("_head_idx"))
    )
    # ... carried across buckets: a chain entering a bucket shifts its first chain's parity.
    groups = cands.groupBy(*part, "_b").agg(
        F.min("_grn").alias("_first_start"),
        F.max_by("_c.grn", "_grn").alias("_last_end"),
        F.max("_chain").alias("_chains"),
        (F.max_by("_pos", "_grn") + 1).alias("_len_last"),
    )
    groups = groups.withColumn(
        "_link_in", F.coalesce(F.lag("_last_end").over(wk) == F.col("_first_start"), F.lit(False))
    ).withColumn("_through", F.col("_link_in") & (F.col("_chains") == 1))
    groups = groups.withColumn(
        "_seg",
        F.sum(F.when(F.col("_through"), 0).otherwise(1)).over(
            wk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    groups = groups.withColumn(
        "_carry",
        F.sum("_len_last").over(
            Window.partitionBy(*part, "_seg").orderBy("_b").rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
        ),
    )
    groups = groups.withColumn(
        "_offset", F.when(F.col("_link_in"), F.lag("_carry").over(wk)).otherwise(F.lit(0))
    ).select(*part, "_b", "_offset")
    cands = cands.join(groups, on=part + ["_b"], how="inner").withColumn(
        "_gpos", F.col("_pos") + F.when(F.col("_chain") == 1, F.col("_offset")).otherwise(F.lit(0))
    )

    def restore_keys() -> list[Column]:
        return [
            F.when(F.col(f"_kn{i}"), F.lit(None).cast(dtypes[k])).otherwise(F.col(f"_k{i}")).alias(k)
            for i, k in enumerate(keys)
        ]

    candidates = cands.select(
        *restore_keys(),
        F.col("_t").alias("start_time"),
        F.col("_c.t").alias("end_time"),
        *[F.col(p).alias(f"start_{c}") for p, c in zip(pls, payload)],
        *[F.col(f"_c.{p}").alias(f"end_{c}") for p, c in zip(pls, payload)],
        (F.col("_c.grn") - F.col("_grn") - 1).cast("long").alias("resume_count"),
        (F.pmod(F.col("_gpos"), F.lit(2)) == 1).alias("consumed"),
        *part,
        F.col("_c.grn").alias("_end_grn"),
    )

    tails = (
        buckets.where(F.col("_last").isNotNull())
        .groupBy(*part)
        .agg(
            F.max_by(
                F.struct(
                    (F.col("_before") + F.col("_last.rn")).alias("grn"),
                    F.col("_last.isA").alias("isA"),
                    F.col("_last.t").alias("t"),
                    *[F.col(f"_last.{p}").alias(p) for p in pls],
                ),
                "_b",
            ).alias("_tail"),
            F.first("_total").alias("_total"),
        )
        .select(
            *restore_keys(),
            *part,
            F.col("_tail.grn").alias("tail_position"),
            F.col("_tail.isA").alias("tail_is_start"),
            F.col("_tail.t").alias("tail_time"),
            *[F.col(f"_tail.{p}").alias(f"tail_{c}") for p, c in zip(pls, payload)],
            (F.col("_total") - F.col("_tail.grn")).cast("long").alias("tail_repeats"),
        )
    )
    return SequenceResult(candidates=candidates, tails=tails)


def match_sequence(
    df: DataFrame,
    *,
    keys: list[str],
    time: str,
    tiebreaks: list[str],
    start: Column,
    repeat: Column,
    end: Column,
    within: str | int,
    measures: list[str],
    **options,
) -> DataFrame:
    """One row per match of ``START REPEAT+ END``: the key columns, then the measures.

    Measures are columns read from the start row and keep their names.  ``options`` are
    passed to :func:`find_sequences` (the bucket size).
    """
    result = find_sequences(
        df, keys=keys, time=time, tiebreaks=tiebreaks, start=start, repeat=repeat, end=end,
        within=within, payload=list(measures), **options,
    )
    return matches_of(result).select(*keys, *[F.col(f"start_{m}").alias(m) for m in measures])


def matches_of(result: SequenceResult) -> DataFrame:
    """Emitted matches: candidates not suppressed by the no-overlap rule."""
    return result.candidates.where(~F.col("consumed"))


def open_runs(result: SequenceResult, within: str | int) -> DataFrame:
    """Keys whose last non-repeat row is a start row that no emitted match consumed.

    Columns: the key columns, ``tail_*`` payload, ``start_time``, ``resume_count`` (repeat
    rows after it) and ``expires_at`` (start time plus the bound).
    """
    within_us = parse_duration_micros(within)
    cands = result.candidates
    part = [c for c in cands.columns if c.startswith("_k")]
    consumed_ends = matches_of(result).select(*part, F.col("_end_grn").alias("tail_position"))
    tails = result.tails.where(F.col("tail_is_start"))
    pending = tails.join(consumed_ends, on=part + ["tail_position"], how="left_anti")
    return pending.withColumn(
        "expires_at", F.timestamp_micros(micros("tail_time") + F.lit(within_us))
    ).withColumnRenamed("tail_repeats", "resume_count")
