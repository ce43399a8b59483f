"""Spark session settings and the shared working folder of a job.

Jobs that cut lineage, keep streaming state or stage files need a folder every
executor can reach. The cluster names it in ``spark.checkpoint.dir``; this module
reads that setting and only invents a folder when Spark runs in local mode and
nothing is set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


# Settings for tables in the tens of terabytes. Shuffles start with many
# partitions and adaptive execution merges them to the advisory size, so the
# same job fits both the small and the large end.
LARGE_SCALE_CONF = {
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
}


def build_session(app_name: str = "batchwright", master: str | None = None,
                  shuffle_partitions: int | None = None, scale: str = "default") -> SparkSession:
    """A session tuned for the export jobs: adaptive execution with skew-join
    splitting, partition coalescing, Arrow transfer for the workbook codecs and
    no web UI. ``scale="large"`` adds ``LARGE_SCALE_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if scale == "large":
        for key, value in LARGE_SCALE_CONF.items():
            builder = builder.config(key, value)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of this application, as named by ``spark.checkpoint.dir``.

    In local mode with no setting, a fresh folder is created and registered as
    the checkpoint folder. On a cluster the setting is required, because a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return _strip_scheme(current)
    if not _is_local(spark):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; point it at storage shared by all executors")
    folder = tempfile.mkdtemp(prefix="batchwright-")
    sc.setCheckpointDir(folder)
    spark.conf.set(_CHECKPOINT_KEY, folder)
    return _strip_scheme(sc.getCheckpointDir() or folder)


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job,
    created through Hadoop's FileSystem API (local disk, HDFS or object store)."""
    path = f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
    return path


def local_path(path: str) -> str:
    """``path`` as a file-system path for Python file operations; URLs of other
    file systems are rejected (their folders must be mounted instead)."""
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        raise ValueError(f"{path} is not a mounted path; workbook files are written "
                         f"with ordinary file operations")
    return path


_SHIPPED_KEY = "batchwright.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor.

    Jobs with Python code on the executors (workbook codecs, stateful stream
    operators) call this first. When the package is already installed on the
    cluster nothing is needed, but shipping a zip through ``addPyFile`` works
    everywhere and happens once per application."""
    import importlib.util
    import zipfile

    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    spec = importlib.util.find_spec("batchwright")
    package_dir = os.path.dirname(spec.origin)
    archive = os.path.join(tempfile.mkdtemp(prefix="batchwright-pkg-"), "batchwright.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, "true")
