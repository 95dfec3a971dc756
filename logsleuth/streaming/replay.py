"""Captured history fed to a streaming job in arrival order, in slices of bounded size.

A stream that gets its whole history in one micro-batch has no watermark until the end, and keeps
all of it in state.  Here the history is dealt once into slices that follow one another in arrival
time.  The job runs to the end of each slice before the next one is added, so its state holds about
one slice and one watermark delay.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsleuth.storage import make_folder, move, path_exists, subfolders, write_once

#: Rows that a slice holds, about.
SLICE_ROWS = 50_000_000


class Replay:
    """The slices of ``table`` in ``folder``, ordered by the timestamp column ``arrival``.

    Rows that arrived at the same instant share a slice.  A replay that was stopped goes on with
    the slices that are left when it is created again with the same folder.  With ``by``, each of its values
    is a slice; they must ascend with ``arrival``.

    Where one slice is enough and ``whole`` can read the table as a stream, nothing is copied.
    """

    def __init__(
        self, spark: SparkSession, table: DataFrame, arrival: str, folder: str, slices: int | None = None, by: Column | None = None,
        whole: Callable[[], DataFrame] | None = None,
    ):
        self.spark, self.schema = spark, table.schema
        self.waiting, self.live = f"{folder}/waiting", f"{folder}/live"
        slices = slices or max(1, -(-table.count() // SLICE_ROWS))
        self.whole = whole if slices == 1 and by is None and not path_exists(spark, self.waiting) else None
        if self.whole:
            return
        tasks = spark.sparkContext.defaultParallelism  # that write one slice
        ranged = table.repartitionByRange(slices * tasks, arrival)
        number = F.format_string("%08d", F.floor(F.spark_partition_id() / tasks).cast("int"))
        name = F.concat(F.lit("n"), number if by is None else by.cast("string"))
        write_once(ranged.withColumn("slice", name), self.waiting, ("slice",))
        make_folder(spark, self.live)

    def source(self) -> DataFrame:
        """The slices added so far, as a stream."""
        if self.whole:
            return self.whole()
        return self.spark.readStream.schema(self.schema).option("recursiveFileLookup", "true").parquet(self.live)

    def steps(self) -> Iterator[bool]:
        """Add one slice after the other; yields whether it was the last.  Yields once where none is left."""
        left = subfolders(self.spark, self.waiting, "slice=")
        for name in left:
            move(self.spark, f"{self.waiting}/{name}", f"{self.live}/{name}")
            yield name == left[-1]
        if not left:
            yield True

    def run(self, job: Callable[[bool], object]):
        """Call ``job(last)`` after each slice; returns its last result."""
        result = None
        for last in self.steps():
            result = job(last)
        return result


class OneBatchPerSlice:
    """Runs a query over a replay so that each slice is a micro-batch, without starting the query anew."""

    def __init__(self, replay: Replay):
        self.replay = replay

    def __call__(self, writer) -> None:
        query = writer.start()
        try:
            query.processAllAvailable()  # what an earlier run left
            for _ in self.replay.steps():
                query.processAllAvailable()
        finally:
            query.stop()
