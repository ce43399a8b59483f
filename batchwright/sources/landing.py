"""Landed tables that are replaced atomically.

A landed table is a folder holding one Parquet sub-folder per version. Versions
are named so that they sort by creation time, and Spark's job commit writes a
``_SUCCESS`` marker into a version only once all of its files are in place.
Readers take the newest version that carries the marker, so they never see a
half-written table, and a rerun or a restarted job simply adds the next
version. Folder listings go through Hadoop's FileSystem API on the driver, so
the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def committed_versions(spark: SparkSession, table_dir: str, prefix: str = "v-") -> Iterator[str]:
    """Names of the folders in ``table_dir`` that start with ``prefix`` and carry the
    commit marker, greatest name first."""
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return
    names = sorted((s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()), reverse=True)
    jvm = spark.sparkContext._jvm
    for name in names:
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{name}/{_MARKER}")):
            yield name


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Name of the newest committed version of the table, or None."""
    return next(committed_versions(spark, table_dir), None)


def write_version(df: DataFrame, table_dir: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of the table (partitioned on disk by
    ``partition_by``); it becomes current when its job commits."""
    version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_dir}/{version}")
    return version


def read_current(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """The current version of a landed table, or None when nothing was landed."""
    version = current_version(spark, table_dir)
    if version is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{table_dir}/{version}")
