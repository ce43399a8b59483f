"""The maintained tag link table, kept in buckets of neighbouring link ids.

A merge writes only its own links, as the next part of the buckets that they fall into;
readers pick the current version of every link from the parts. So a few late links do not
cause whole buckets to be written again. Every ``MERGES``-th merge also brings the parts of
each bucket together, which bounds what readers have to go through. A part counts once
Spark has committed it, so readers never see half of a merge. Batch extracts and streams
merge in the same way.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchwright.operators.upsert import LINK_COLUMNS, latest_link_versions
from batchwright.sources.landing import committed_versions
from batchwright.sources.tables import SCHEMAS

BUCKET_IDS = 4_000_000
MERGES = 16
_PREFIX = "version="
_WHOLE = "whole"
_KEYS = ("bucket", "id")
#: Picks one row per key from link versions; stored ones carry the number of their ``version``.
Newest = Callable[[DataFrame, tuple[str, ...]], DataFrame]


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the committed versions, ``<number>.<source>.<random>``, newest first."""
    return [name[len(_PREFIX):] for name in committed_versions(spark, table_dir, _PREFIX)]


def _parts(rows: DataFrame) -> DataFrame:
    """``bucket, version`` of the parts that count: of each bucket the last one that was
    brought together, and those after it. One row per part, far fewer than links."""
    whole = F.when(F.col("version").contains(f".{_WHOLE}."), F.col("version"))
    first = F.coalesce(F.max(whole).over(Window.partitionBy("bucket")), F.lit(""))
    return (rows.select("bucket", "version").distinct().withColumn("_first", first)
            .where("version >= _first").select("bucket", "version"))


def _stored(spark: SparkSession, table_dir: str, versions: list[str]) -> DataFrame:
    """All links of ``versions`` with their ``version`` and ``bucket``."""
    schema = SCHEMAS["model_tags"].simpleString()[len("struct<"):-1].replace(":", " ")
    return (spark.read.schema(f"{schema}, version string, bucket bigint").option("basePath", table_dir)
            .parquet(*(f"{table_dir}/{_PREFIX}{v}" for v in versions)))


def _current(rows: DataFrame, parts: DataFrame, newest: Newest) -> DataFrame:
    """The current version of every link in ``parts``, with its bucket."""
    rows = rows.join(F.broadcast(parts), ["bucket", "version"])
    return newest(rows.withColumn("version", F.substring("version", 1, 9).cast("int")), _KEYS)


def _write(links: DataFrame, table_dir: str, number: int, source: str) -> str:
    version = f"{number:09d}.{source}.{uuid.uuid4().hex[:8]}"
    links.select(*LINK_COLUMNS, "bucket").write.partitionBy("bucket").parquet(f"{table_dir}/{_PREFIX}{version}")
    return version


def merge_extract(extract: DataFrame, table_dir: str, source: str = "extract",
                  newest: Newest = latest_link_versions) -> None:
    """Merge ``extract`` into the table as the next part of the buckets it touches.

    A ``source`` other than the default names one micro-batch of one stream. What it
    brought is merged once: when the stream repeats it, nothing is written. One merge
    runs at a time."""
    spark = extract.sparkSession
    versions = _versions(spark, table_dir)
    if source != "extract" and any(v.split(".")[1] == source for v in versions):
        return
    number = 1 + max((int(v.split(".")[0]) for v in versions), default=-1)
    rows = extract.withColumn("bucket", F.floor(F.coalesce("id", F.lit(0)) / BUCKET_IDS)).repartition("bucket")
    versions.append(_write(newest(rows, _KEYS), table_dir, number, source))
    if number % MERGES == MERGES - 1:
        rows = _stored(spark, table_dir, versions)
        several = F.count(F.lit(1)).over(Window.partitionBy("bucket")) > 1
        parts = _parts(rows).withColumn("_several", several).where("_several").drop("_several")
        _write(_current(rows, parts, newest).repartition("bucket"), table_dir, number + 1, _WHOLE)


def current_links(spark: SparkSession, table_dir: str, newest: Newest = latest_link_versions) -> DataFrame:
    """The maintained link table: one row per id, its current version. ``newest`` is what
    the table was merged with."""
    versions = _versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], SCHEMAS["model_tags"])
    rows = _stored(spark, table_dir, versions)
    return _current(rows, _parts(rows), newest).select(*LINK_COLUMNS)
