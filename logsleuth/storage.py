"""Folders on any file system that Hadoop reaches: local disks, HDFS, object stores."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _located(spark: SparkSession, path: str):
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def path_exists(spark: SparkSession, path: str) -> bool:
    files, location = _located(spark, path)
    return files.exists(location)


def make_folder(spark: SparkSession, path: str) -> None:
    files, location = _located(spark, path)
    files.mkdirs(location)


def subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders in ``path`` that start with ``prefix``, in order; none where ``path`` is missing."""
    files, location = _located(spark, path)
    if not files.exists(location):
        return []
    return sorted(s.getPath().getName() for s in files.listStatus(location) if s.isDirectory() and s.getPath().getName().startswith(prefix))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; ``target`` must not exist.  Readers see all of it or nothing where renames are atomic."""
    files, location = _located(spark, source)
    _, destination = _located(spark, target)
    if files.exists(destination):
        raise FileExistsError(target)
    files.mkdirs(destination.getParent())
    if not files.rename(location, destination):
        raise OSError(f"could not move {source} to {target}")


def write_once(rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``rows`` as the Parquet folder ``path`` unless it is there already.

    The files are first written to a hidden folder beside it, which readers of the parent folder skip,
    and appear under ``path`` only when all are complete.  An attempt that fails leaves its hidden folder.
    """
    spark = rows.sparkSession
    if path_exists(spark, path):
        return
    parent, _, name = path.rstrip("/").rpartition("/")
    hidden = f"{parent}/.{name}-{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy(*partition_by).parquet(hidden)
    move(spark, hidden, path)
