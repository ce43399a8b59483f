"""Maintaining the current tag link table while link changes stream in.

Each micro-batch is merged into the bucketed link table (see ``sources.link_table``)
as its next part, which carries the stream's id and the batch's number. Nothing but
the file log is kept in streaming state. A batch that was merged before a failure is
recognized when it is replayed, so changes are neither lost nor repeated, and batch
merges and several streams can share one table.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from batchwright.operators.upsert import latest_link_versions
from batchwright.sources.link_table import Newest, merge_extract
from batchwright.sources.tables import SCHEMAS


def read_link_stream(spark: SparkSession, source_dir: str,
                     files_per_trigger: int = 1) -> DataFrame:
    """Link versions arriving as Parquet files in ``source_dir``, in file order,
    read with the declared ``model_tags`` schema."""
    return (spark.readStream.schema(SCHEMAS["model_tags"])
            .option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir))


def merge_into(target_dir: str, checkpoint_dir: str, newest: Newest = latest_link_versions
               ) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink that merges each micro-batch into the buckets it touches. The
    stream's id is the one Spark keeps in ``checkpoint_dir``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        stream = json.loads(batch.sparkSession.read.text(f"{checkpoint_dir}/metadata").first()[0])["id"]
        merge_extract(batch, target_dir, f"{stream}-{batch_id}", newest)
    return sink


def start_link_upsert(spark: SparkSession, source_dir: str, target_dir: str,
                      checkpoint_dir: str, available_now: bool = True,
                      files_per_trigger: int = 1) -> StreamingQuery:
    """Start the streaming upsert of link versions from ``source_dir`` into
    ``target_dir``. With ``available_now`` the query processes what has arrived
    and stops."""
    writer = (read_link_stream(spark, source_dir, files_per_trigger).writeStream
              .foreachBatch(merge_into(target_dir, checkpoint_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
