"""Entity tag profiles kept current while tag links stream in.

The stream keeps the link table itself, one row per link id, where the version that
arrives later replaces the earlier one. Profiles are computed from that table and
the tag dictionary of the moment: a link that arrives deleted or moves to another
record takes effect, and so does a tag that is added or renamed between runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchwright.constants import ENTITY
from batchwright.operators.tags import tag_profile
from batchwright.operators.upsert import LINK_COLUMNS
from batchwright.sources.link_table import current_links
from batchwright.streaming.links import merge_into, read_link_stream


def _last_arrivals(links: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """The last arrival of every link id: by the merge that brought it, within one merge by
    file time, file and row."""
    order = F.struct(*(c for c in ("version", "_file_time", "_file", "_row") if c in links.columns))
    link = F.struct(*(c for c in LINK_COLUMNS if c != "id"))
    return links.groupBy(*keys).agg(F.max_by(link, order).alias("link")).select(*keys, "link.*")


def start_profile_stream(spark: SparkSession, source_dir: str, target_dir: str,
                         checkpoint_dir: str, available_now: bool = True,
                         files_per_trigger: int = 1) -> StreamingQuery:
    """Start keeping the links that profiles need from files arriving in
    ``source_dir``."""
    links = read_link_stream(spark, source_dir, files_per_trigger).select(
        *LINK_COLUMNS, F.col("_metadata.file_modification_time").alias("_file_time"),
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    writer = (links.writeStream.foreachBatch(merge_into(target_dir, checkpoint_dir, _last_arrivals))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_profiles(spark: SparkSession, target_dir: str, tags: DataFrame) -> DataFrame:
    """Profiles of all entities as of the last processed micro-batch."""
    return tag_profile(current_links(spark, target_dir, _last_arrivals), tags, ENTITY)
