"""The streaming jobs: registration feed, per-minute registration count, sequence matcher.

Layout of a job run folder (``run_dir``, on the shared checkpoint storage)::

    run_dir/
      admit/checkpoint      stage 1 query checkpoint (decode + lateness)
      admit/progress/       greatest event time after each micro-batch, and what it received, dropped and admitted
      admit/held/           rows of each micro-batch's last arrival instant
      admit/rows/           decoded, on-time rows, one sub-folder per micro-batch
      admit/rejects/        records that fail decoding, one sub-folder per micro-batch
      control/              end-of-input markers
      main/checkpoint       stage 2 query checkpoint (per-minute counts)
      state/                rows and open logins that the sequence matcher carries on
      out/                  result table, one sub-folder per micro-batch

Stage 1 is a ``foreachBatch`` query over the raw records: it decodes each micro-batch,
routes invalid records to ``rejects`` (or fails), and drops rows that are late for the
job's delay by the per-row rule "event time at or before the greatest earlier event time
minus the delay" (arrival order = the arrival column).  The greatest event time is carried
from one micro-batch to the next in ``progress``.  More rows of a micro-batch's last arrival
instant may follow in the next one, and they must not make each other late; so these rows are
held until a later record arrives or the run is finished.  The rule thus holds however the
input is split.

The sequence matcher takes each micro-batch from there in the same query (see ``matching``).  The
per-minute counts have a second stage, which reads the admitted rows as a file stream and declares the watermark
with the same delay; because stage 1 already removed every late row, Spark's own late-row filter removes nothing more.

Both stages write each micro-batch to a sub-folder named after its batch id, which appears
when it is complete and is left alone on a retry.  So stage 2 never reads half a micro-batch,
and one replayed after a failure or restart does not duplicate output.
Each call of a ``run_*`` function is one run: it resumes from the checkpoints if they
exist, processes everything available, and stops; open windows and matches wait for the next
run.  With ``runner=ContinuousRun(interval)`` the same queries are started with a
processing-time trigger and keep running instead.  ``finish=True`` appends an end-of-input marker (an event far in
the future on a control stream) so the watermark passes every buffered row and window, as at the end of a
bounded replay; a finished run takes no more input.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsleuth.functions import decode
from logsleuth.functions.timecols import micros, parse_duration_micros
from logsleuth.operators.lateness import mark_late
from logsleuth.operators.registrations import as_retract_rows, is_registration, select_registrations
from logsleuth.operators.sequence import DEFAULT_BUCKET
from logsleuth.schema import AUDIT_COLUMNS, audit_schema
from logsleuth.sinks.tables import FolderTable
from logsleuth.sources.topics import scan_topic
from logsleuth.storage import make_folder, path_exists, subfolders, write_once
from logsleuth.streaming.matching import MATCH_SCHEMA, match_step

# Event time of the end-of-input marker: later than any real event, and still inside the
# range pandas timestamps can hold.
END_OF_INPUT = dt.datetime(2200, 1, 1, 0, 0, 0)

SourceFactory = Callable[[], DataFrame]


class BoundedRun:
    """Run each query to the end of the input available now, then stop (the default)."""

    def __call__(self, writer) -> None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


class ContinuousRun:
    """Start each query with a processing-time trigger and leave it running.

    The started queries are kept in ``queries``; stop them with ``stop()``.  A job's
    checkpoints let a later run resume where these queries stopped.
    """

    def __init__(self, interval: str = "18 seconds"):
        self.interval = interval
        self.queries = []

    def __call__(self, writer) -> None:
        self.queries.append(writer.trigger(processingTime=self.interval).start())

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


_run_available_now = BoundedRun()


def print_rows(df: DataFrame, label: str) -> None:
    """Print every row of a micro-batch where it is, on the executors."""

    def print_partition(rows) -> None:
        for row in rows:
            print(f"{label} {tuple(row)}", flush=True)

    df.foreachPartition(print_partition)


# --------------------------------------------------------------------------- stage 1


ADMITTED_COLUMNS = AUDIT_COLUMNS + ("_arrival",)

#: The greatest event time up to a micro-batch (epoch microseconds), what the micro-batch received, and what became of it.
PROGRESS = (
    T.StructType().add("greatest", "long").add("first_arrival", "timestamp").add("received", "long")
    .add("no_event_time", "long").add("late", "long").add("admitted", "long")
)


def _admitted_schema(wide: bool) -> T.StructType:
    return T.StructType(list(audit_schema(wide).fields) + [T.StructField("_arrival", T.TimestampType(), True)])


def run_admission(
    spark: SparkSession,
    source: SourceFactory,
    run_dir: str,
    *,
    decode_batch: Callable[[DataFrame], DataFrame],
    arrival: str,
    delay: str,
    wide: bool,
    reject_columns: tuple[str, ...],
    fail_on_rejects: bool = False,
    cache_decoded: bool = True,
    whole_instants: bool = False,
    then: Callable[[int], None] | None = None,
    runner=None,
) -> None:
    """Stage 1: decode, quarantine rejects and drop late rows, micro-batch by micro-batch.

    ``whole_instants`` tells that rows which arrived at the same instant always share a micro-batch, so none
    need to be held.  ``then`` is called with the number of each micro-batch that is admitted.
    ``cache_decoded`` keeps the decoded micro-batch in memory (spilling to disk) while its
    outputs are written; turn it off when decoding is cheaper than caching, as for rows
    that are already typed.
    """
    admit = f"{run_dir}/admit"
    finished = path_exists(spark, f"{run_dir}/control/marker=1")

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        if finished and not batch_df.isEmpty():
            raise RuntimeError(f"{run_dir} was finished with an end-of-input marker; later records need a new run folder")
        decoded = decode_batch(batch_df)
        if cache_decoded:
            decoded = decoded.persist()
        try:
            if fail_on_rejects:
                decode.fail_on_rejects(decoded, list(reject_columns))
            write_once(
                decode.rejected_rows(decoded).select(*reject_columns, decode.REASON),
                f"{admit}/rejects/batch={batch_id}",
            )
            rows = decode.valid_rows(decoded).select(*AUDIT_COLUMNS, F.col(arrival).alias("_arrival"))
            prior = _greatest_admitted(spark, run_dir, batch_id - 1) if batch_id > 0 else None
            if not whole_instants:
                if batch_id > 0:
                    rows = rows.union(spark.read.schema(_admitted_schema(wide)).parquet(f"{admit}/held/batch={batch_id - 1}"))
                last = rows.agg(F.max(micros("_arrival"))).first()[0]
                is_last = micros("_arrival") == F.lit(last).cast("long")
                write_once(rows.where(is_last), f"{admit}/held/batch={batch_id}")
                rows = rows.where(~is_last)
            _admit(rows, run_dir, str(batch_id), delay, prior)
            if then:
                then(batch_id)
        finally:
            if cache_decoded:
                decoded.unpersist()

    stream = source()
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{admit}/checkpoint")
    (runner or _run_available_now)(writer)


def _greatest_admitted(spark: SparkSession, run_dir: str, batch_id: int) -> int | None:
    """Greatest event time (epoch microseconds) of everything admitted up to a micro-batch."""
    return spark.read.schema(PROGRESS).parquet(f"{run_dir}/admit/progress/batch={batch_id}").first()["greatest"]


def _admit(rows: DataFrame, run_dir: str, batch: str, delay: str, prior: int | None) -> None:
    """Write the on-time rows of a micro-batch for stage 2, what it dropped, and the greatest event time so far."""
    spark = rows.sparkSession
    path, progress = f"{run_dir}/admit/rows/batch={batch}", f"{run_dir}/admit/progress/batch={batch}"
    if path_exists(spark, progress):
        return
    marked = mark_late(rows, delay, time="createdate1", arrival="_arrival", prior_max_us=prior).select(*ADMITTED_COLUMNS, "_late")
    untimed = F.col("createdate1").isNull()
    seen = Observation()
    observed = marked.union(rows.where(untimed).select(*ADMITTED_COLUMNS, F.lit(None).cast("boolean"))).observe(
        seen, F.max(micros("createdate1")).alias("greatest"), F.min("_arrival").alias("first_arrival"), F.count(F.lit(1)).alias("received"),
        F.count_if(untimed).alias("no_event_time"), F.count_if("_late").alias("late"), F.count_if(~F.col("_late")).alias("admitted"),
    )
    if path_exists(spark, path):  # stopped between the two writes: only the counts are missing
        observed.write.format("noop").mode("overwrite").save()
    write_once(observed.where(~F.col("_late")).select(*ADMITTED_COLUMNS), path)
    counts = seen.get
    counts["greatest"] = max((g for g in (counts["greatest"], prior) if g is not None), default=None)
    write_once(spark.createDataFrame([tuple(counts[name] for name in PROGRESS.names)], PROGRESS), progress)


def _release_held(spark: SparkSession, run_dir: str, wide: bool, delay: str) -> int | None:
    """Admit the rows still held when the input has ended; they arrived together, so one limit holds for all.

    Returns the number of the last micro-batch, if there was any.
    """
    batches = [int(name.partition("=")[2]) for name in subfolders(spark, f"{run_dir}/admit/held", "batch=")]
    if batches:
        rows = spark.read.schema(_admitted_schema(wide)).parquet(f"{run_dir}/admit/held/batch={max(batches)}")
        greatest = _greatest_admitted(spark, run_dir, max(batches))
        limit = F.lit(None if greatest is None else greatest - parse_duration_micros(delay)).cast("long")
        on_time = F.col("createdate1").isNotNull() & (limit.isNull() | (micros("createdate1") > limit))
        write_once(rows.where(on_time), f"{run_dir}/admit/rows/batch=end")
    return max(batches, default=None)


def admitted_stream(spark: SparkSession, run_dir: str, wide: bool) -> DataFrame:
    """Stage 2 input: admitted rows plus the control stream, with a ``_ctl`` flag."""
    schema = _admitted_schema(wide)
    if not path_exists(spark, f"{run_dir}/admit/rows"):
        make_folder(spark, f"{run_dir}/admit/rows")
    rows = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{run_dir}/admit/rows")
    control_path = f"{run_dir}/control"
    if not path_exists(spark, control_path):
        make_folder(spark, control_path)
    control = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(control_path)
    return rows.withColumn("_ctl", F.lit(False)).unionByName(control.withColumn("_ctl", F.lit(True)))


def _write_marker(spark: SparkSession, run_dir: str, wide: bool, n: int) -> None:
    schema = _admitted_schema(wide)
    values = [None] * len(schema.fields)
    values[0] = END_OF_INPUT
    values[-1] = END_OF_INPUT
    write_once(spark.createDataFrame([tuple(values)], schema), f"{run_dir}/control/marker={n}")


def _run_main(
    spark: SparkSession, run_dir: str, build: Callable[[], object], finish: bool, wide: bool, delay: str, runner=None
) -> None:
    if runner is not None:
        runner(build())
        return
    if finish:
        # The marker moves the watermark past every real event.  Spark then runs a
        # micro-batch without data in which that watermark closes the remaining windows
        # and fires the remaining timeouts; where such micro-batches are switched off, a
        # second marker provides one.
        _write_marker(spark, run_dir, wide, 1)
    if path_exists(spark, f"{run_dir}/control/marker=1"):
        _release_held(spark, run_dir, wide, delay)
    _run_available_now(build())
    no_data_batches = spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled", "true")
    if finish and no_data_batches.lower() == "false":
        _write_marker(spark, run_dir, wide, 2)
        _run_available_now(build())


# --------------------------------------------------------------------------- decoders


def message_decoder(topic: str, wide: bool) -> Callable[[DataFrame], DataFrame]:
    """Decode a micro-batch of topic records (only records of ``topic``)."""

    def run(batch: DataFrame) -> DataFrame:
        return decode.decode_messages(scan_topic(batch, topic), wide_moduletype=wide)

    return run


def typed_events_decoder(batch: DataFrame) -> DataFrame:
    """Typed audit rows need no decoding: they are all valid."""
    return batch.withColumn(decode.REASON, F.lit(None).cast("string"))


# --------------------------------------------------------------------------- jobs


def run_registration_feed(
    spark: SparkSession,
    source: SourceFactory,
    run_dir: str,
    sink,
    *,
    topic: str,
    delay: str = "10 minutes",
    fail_on_rejects: bool = True,
    show: bool = True,
    runner=None,
) -> None:
    """Registration feed: decode, keep registrations, print as a retract stream, append to the sink.

    The filter keeps no state, so late rows are kept; the watermark is declared on the
    event time but drops nothing.  One persisted micro-batch feeds both outputs.
    """
    checkpoint = f"{run_dir}/main/checkpoint"
    rejects_path = f"{run_dir}/rejects"
    # Runs that share a sink keep their batches apart; a resumed run keeps its name.
    run_name = hashlib.sha256(run_dir.rstrip("/").encode()).hexdigest()[:12]

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            if fail_on_rejects:
                decode.fail_on_rejects(batch_df, ["topic", "kafka_partition", "kafka_offset"])
            rejects = decode.rejected_rows(batch_df).select(
                "topic", "kafka_partition", "kafka_offset", "value", decode.REASON
            )
            write_once(rejects, f"{rejects_path}/batch={batch_id}")
            feed = select_registrations(decode.valid_rows(batch_df))
            sink.append(feed, batch=f"{run_name}-{batch_id}")
            if show:
                print_rows(as_retract_rows(feed), "ihr_register +")
        finally:
            batch_df.unpersist()

    decoded = decode.decode_messages(scan_topic(source(), topic))
    stream = decoded.withWatermark("createdate1", delay)
    (runner or _run_available_now)(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))


def run_minute_counts(
    spark: SparkSession,
    source: SourceFactory,
    run_dir: str,
    *,
    decode_batch: Callable[[DataFrame], DataFrame],
    arrival: str,
    reject_columns: tuple[str, ...],
    delay: str = "10 minutes",
    finish: bool = False,
    fail_on_rejects: bool = True,
    runner=None,
) -> FolderTable:
    """Registrations per one-minute window, emitted once when the watermark closes it.

    All on-time rows advance the watermark; registrations are counted with ``count_if``
    and windows without any are not written.
    """
    out = FolderTable(
        f"{run_dir}/out",
        T.StructType([T.StructField("tumble_start", T.TimestampType()), T.StructField("amt", T.LongType())]),
    )
    run_admission(
        spark, source, run_dir, decode_batch=decode_batch, arrival=arrival, delay=delay, wide=False,
        reject_columns=reject_columns, cache_decoded=decode_batch is not typed_events_decoder,
        runner=runner, fail_on_rejects=fail_on_rejects,
    )

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        out.append(batch_df.where(F.col("amt") > 0), batch=str(batch_id))

    def build():
        events = admitted_stream(spark, run_dir, wide=False).withWatermark("createdate1", delay)
        counts = events.groupBy(F.window("createdate1", "1 minute")).agg(
            F.count_if(is_registration() & ~F.col("_ctl")).alias("amt")
        )
        result = counts.select(F.col("window.start").alias("tumble_start"), "amt")
        return (
            result.writeStream.outputMode("append")
            .foreachBatch(handle)
            .option("checkpointLocation", f"{run_dir}/main/checkpoint")
        )

    _run_main(spark, run_dir, build, finish and runner is None, wide=False, delay=delay, runner=runner)
    return out


def run_late_counts(spark: SparkSession, source: SourceFactory, run_dir: str, *, arrival: str, delay: str = "1 minute", runner=None) -> DataFrame:
    """What each micro-batch of typed rows received, dropped as late and admitted, counted by the stream itself.

    Rows that arrived at the same instant must share a micro-batch.  Returns ``first_arrival``, ``received``,
    ``no_event_time``, ``late`` and ``admitted`` for every micro-batch of the run so far.
    """
    run_admission(
        spark, source, run_dir, decode_batch=typed_events_decoder, arrival=arrival, delay=delay, wide=True,
        reject_columns=(arrival,), cache_decoded=False, whole_instants=True, runner=runner,
    )
    return spark.read.schema(PROGRESS).option("recursiveFileLookup", "true").parquet(f"{run_dir}/admit/progress").where("received > 0").drop("greatest")


def run_sequence_matcher(
    spark: SparkSession,
    source: SourceFactory,
    run_dir: str,
    *,
    decode_batch: Callable[[DataFrame], DataFrame],
    arrival: str,
    reject_columns: tuple[str, ...],
    wide: bool = True,
    within: str = "60 minutes",
    delay: str = "1 minute",
    bucket: str = DEFAULT_BUCKET,
    finish: bool = False,
    fail_on_rejects: bool = True,
    show: bool = True,
    runner=None,
) -> FolderTable:
    """Login → résumé run → other action matches, appended as they are found.

    A task holds one user's rows of one ``bucket`` of event time at most.
    """
    out = FolderTable(f"{run_dir}/out", MATCH_SCHEMA)
    state = f"{run_dir}/state"

    def step(batch: str, previous: str | None, watermark_us: int | None) -> None:
        rows = spark.read.schema(_admitted_schema(wide)).parquet(f"{run_dir}/admit/rows/batch={batch}")
        match_step(spark, rows, state, batch, previous, watermark_us, out, within, bucket)
        if show:
            print_rows(out.read_batch(spark, batch).select("userid", "modulename"), "match")

    def then(batch_id: int) -> None:
        greatest = _greatest_admitted(spark, run_dir, batch_id)
        # Before the first event there is nothing to release.
        watermark_us = -(2**63) if greatest is None else greatest - parse_duration_micros(delay)
        step(str(batch_id), str(batch_id - 1) if batch_id else None, watermark_us)

    run_admission(
        spark, source, run_dir, decode_batch=decode_batch, arrival=arrival, delay=delay, wide=wide,
        reject_columns=reject_columns, cache_decoded=decode_batch is not typed_events_decoder,
        then=then, runner=runner, fail_on_rejects=fail_on_rejects,
    )
    if finish and runner is None:
        _write_marker(spark, run_dir, wide, 1)
        last = _release_held(spark, run_dir, wide, delay)
        if last is not None:
            step("end", str(last), None)
    return out
