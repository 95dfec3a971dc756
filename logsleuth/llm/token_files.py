"""Token counts of documents in flat token files.

Such a file is a plain run of token ids, with an end id after each document and no index.  It is read
in blocks of a fixed size, each of which lists the separators that it holds.  A prefix scan over the
blocks of a file then tells each block how many documents ended before it and where the last one did,
which completes the documents that cross their borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsleuth.llm.near_copies import stored

BLOCK_TOKENS = 4_000_000


def document_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Count the tokens of every document in the files of ``folder``.

    ``dtype`` is the numpy type of an id.  Returns ``file``, ``document`` (its number in the file, from 0),
    ``start`` (its first token's position) and ``n_tokens`` (without the separator).  Two separators in a
    row enclose an empty document; tokens after a file's last separator form a document of their own.  Empty
    files have no documents; bytes that do not fill a whole id raise an error.  Files are read through
    Arrow's file systems, so every executor must be able to open them.
    """
    width = np.dtype(dtype).itemsize
    size = block_tokens * width
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / size))).alias("block")).repartition("path", "block")

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                if row.length % width:
                    raise ValueError(f"{row.path} has {row.length} bytes, which is not a multiple of {width}")
                path = row.path if "://" in row.path else row.path.removeprefix("file:")
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as data:
                    data.seek(row.block * size)
                    ids = np.frombuffer(data.read(size), dtype)
                ends = row.block * block_tokens + np.flatnonzero(ids == separator)
                total = row.length // width
                if (row.block + 1) * size >= row.length and ids[-1] != separator:
                    ends = np.append(ends, total)  # the last document has no separator
                yield pd.DataFrame({"path": [row.path], "block": [row.block], "ends": [ends]})

    # Written first: the scan below needs two numbers of a block, and only the blocks themselves need all separators.
    scanned = stored(blocks.mapInPandas(scan, "path string, block long, ends array<long>"), "separators").where(F.size("ends") > 0)
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    borders = scanned.select("path", "block", F.size("ends").alias("ended"), F.array_max("ends").alias("last")).select(
        "path", "block",
        F.coalesce(F.sum("ended").over(earlier), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("last_end"),
    )
    before = F.concat(F.array("last_end"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))))
    spans = F.arrays_zip(before.alias("before"), F.col("ends").alias("end"))
    documents = scanned.join(borders, ["path", "block"]).select("path", "documents", F.posexplode(spans).alias("i", "span"))
    start = F.col("span")["before"] + 1
    return documents.select(
        F.col("path").alias("file"), (F.col("documents") + F.col("i")).alias("document"), start.alias("start"), (F.col("span")["end"] - start).alias("n_tokens")
    )
