"""Append results to a declared sink table by position.

A sink declares column names and types.  Inserting by position first checks the result
against the declaration: the column counts must agree and every result type must be
storable in the sink type at the same position without loss (same type or a widening such
as int to bigint).  Only then are rows written, under the sink's names.

Two table kinds are provided:

* :class:`FolderTable` - a Parquet table in a (shared) folder; each micro-batch or job run
  writes its own sub-folder once, so a replayed micro-batch is not duplicated;
* :class:`JdbcTable` - a relational table reached through Spark's JDBC writer with a plain
  append (at least once: a retried batch can insert its rows again).  Connection details
  come from the caller.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsleuth.storage import write_once


class SinkSchemaError(ValueError):
    """The result does not fit the sink declaration; nothing was written."""


# Lossless widenings allowed when storing a value of one type in a column of another.
_WIDENINGS = {
    T.ByteType: (T.ShortType, T.IntegerType, T.LongType),
    T.ShortType: (T.IntegerType, T.LongType),
    T.IntegerType: (T.LongType,),
    T.FloatType: (T.DoubleType,),
    T.DateType: (T.TimestampType,),
}


def storable(source: T.DataType, target: T.DataType) -> bool:
    """Whether every value of ``source`` can be stored in ``target`` without loss."""
    if source == target or isinstance(source, T.NullType):
        return True
    return any(isinstance(target, t) for t in _WIDENINGS.get(type(source), ()))


def check_positional(result: T.StructType, sink: T.StructType) -> None:
    """Raise :class:`SinkSchemaError` naming the first position that does not fit."""
    if len(result.fields) != len(sink.fields):
        raise SinkSchemaError(
            f"position {min(len(result.fields), len(sink.fields)) + 1}: "
            f"result has {len(result.fields)} columns, sink declares {len(sink.fields)}"
        )
    for pos, (have, want) in enumerate(zip(result.fields, sink.fields), start=1):
        if not storable(have.dataType, want.dataType):
            raise SinkSchemaError(
                f"position {pos}: result column {have.name} {have.dataType.simpleString()} "
                f"cannot be stored in sink column {want.name} {want.dataType.simpleString()}"
            )


def conform_by_position(result: DataFrame, sink: T.StructType) -> DataFrame:
    """Check ``result`` against ``sink`` and rename (and widen) its columns to the sink's."""
    check_positional(result.schema, sink)
    return result.select(
        *[F.col(have).cast(want.dataType).alias(want.name) for have, want in zip(result.columns, sink.fields)]
    )


def value_fits(column: Column, target: T.DataType) -> Column:
    """True when a value can be cast to ``target`` without overflow (NULL fits)."""
    return column.isNull() | column.try_cast(target).isNotNull()


def split_by_fit(result: DataFrame, sink: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Rows whose values all fit the sink's types (cast to them) and the rows that do not.

    Use this before :func:`conform_by_position` when a result column is wider than the sink
    column: rows that would be truncated are rejected instead.
    """
    if len(result.columns) != len(sink.fields):
        raise SinkSchemaError(
            f"result has {len(result.columns)} columns, sink declares {len(sink.fields)}"
        )
    ok = F.lit(True)
    for have, want in zip(result.columns, sink.fields):
        if not storable(result.schema[have].dataType, want.dataType):
            ok = ok & value_fits(F.col(have), want.dataType)
    fitting = result.where(ok).select(
        *[
            (F.col(have) if storable(result.schema[have].dataType, want.dataType) else F.col(have).try_cast(want.dataType)).alias(have)
            for have, want in zip(result.columns, sink.fields)
        ]
    )
    return fitting, result.where(~ok)


@dataclass
class FolderTable:
    """A Parquet table in a folder; each batch is written once, to its own sub-folder."""

    path: str
    schema: T.StructType

    def append(self, rows: DataFrame, batch: str | None = None) -> None:
        """Add rows; a named batch that is already there is left alone, an unnamed one is always new."""
        conformed = conform_by_position(rows, self.schema)
        write_once(conformed, f"{self.path.rstrip('/')}/batch={batch or uuid.uuid4().hex}")

    def read_batch(self, spark: SparkSession, batch: str) -> DataFrame:
        """The rows one write added."""
        return spark.read.schema(self.schema).parquet(f"{self.path.rstrip('/')}/batch={batch}")

    def read(self, spark: SparkSession) -> DataFrame:
        try:
            return (
                spark.read.schema(self.schema)
                .option("recursiveFileLookup", "true")
                .parquet(self.path)
                .select(*[f.name for f in self.schema.fields])
            )
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return spark.createDataFrame([], self.schema)
            raise


@dataclass
class JdbcTable:
    """A table reached through JDBC; rows are appended with a plain insert."""

    url: str
    table: str
    schema: T.StructType
    properties: dict[str, str] = field(default_factory=dict)

    def append(self, rows: DataFrame, batch: str | None = None) -> None:
        conformed = conform_by_position(rows, self.schema)
        conformed.write.jdbc(self.url, self.table, mode="append", properties=dict(self.properties))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=dict(self.properties))
