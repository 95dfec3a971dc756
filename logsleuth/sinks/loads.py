"""A table that grows by whole loads, on any storage.

A load first writes all its files to a folder of its own, then one small file that names the folder.  Readers look
only at folders that are named, so they see all rows of a load or none, with or without atomic renames.  What a
stopped load leaves behind is never named and never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logsleuth.storage import path_exists


@dataclass
class LoadedTable:
    """A table below ``path`` with parts (such as rows, rejects and a list of files) that each load adds together."""

    path: str
    parts: dict[str, T.StructType]

    def load(self, spark: SparkSession, write: Callable[[dict[str, str]], None]) -> None:
        """Add what ``write`` puts into the folders it is given, one for each part."""
        name = uuid.uuid4().hex
        write({part: f"{self.path}/{part}/load={name}" for part in self.parts})
        spark.createDataFrame([(name,)], "load string").coalesce(1).write.mode("append").parquet(f"{self.path}/loads")

    def read(self, spark: SparkSession, part: str) -> DataFrame:
        """All rows of one part."""
        schema = self.parts[part]
        loads = f"{self.path}/loads"
        names = [r["load"] for r in spark.read.schema("load string").parquet(loads).collect()] if path_exists(spark, loads) else []
        if not names:
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(schema).option("basePath", f"{self.path}/{part}").parquet(*[f"{self.path}/{part}/load={name}" for name in names])
        return rows.select(*schema.names)
