"""Case export rows produced while approval rows stream in.

The batch plan and the candidate cases (live cases whose own country tag is a
market, with their tag string) are computed once when the stream starts and
written to the shared folder, so every micro-batch joins against the same
fixed snapshot. Approval rows repeated across micro-batches are dropped by a
streaming de-duplication on ``(sheet_file, sheet_row)``, whose keys live in
the checkpointed state store; each micro-batch's new rows are written as its
own slice of the output, overwritten if the batch is replayed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchwright.constants import CASE
from batchwright.functions.expressions import outreach_tag_string
from batchwright.operators.tags import live_rows, tag_profile
from batchwright.sources.tables import SCHEMAS

STREAM_CASE_COLUMNS = ("market", "batch_no", "entity_id", "case_id", "entity_tags",
                       "approved_machines_quantity", "all_time_machines", "sheet_file",
                       "sheet_row")


CHANGES = "changes"


def write_batch_slice(target_dir: str):
    """foreachBatch sink writing each micro-batch to its own slice of the
    target; replaying a batch overwrites the same slice (idempotent)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(
            os.path.join(target_dir, CHANGES, f"slice={batch_id:012d}"))
    return sink


def candidate_cases(cases: DataFrame, model_tags: DataFrame, tags: DataFrame,
                    batches: DataFrame) -> DataFrame:
    """Live cases whose country tag is a market of ``batches`` (``market,
    batch_no``), with the entity tag string for that batch."""
    profiles = tag_profile(model_tags, tags, CASE, ("country", "region"))
    plan = F.broadcast(batches.select(F.col("market").alias("country"), "batch_no"))
    return (live_rows(cases).select("id", "case_id", "entity_id")
            .join(profiles.withColumnRenamed("model_id", "id"), "id")
            .join(plan, "country")
            .select(F.col("country").alias("market"), "batch_no", "entity_id", "case_id",
                    outreach_tag_string("country", "region", "batch_no").alias("entity_tags")))


def start_case_row_stream(spark: SparkSession, source_dir: str, candidates: DataFrame,
                          snapshot_dir: str, target_dir: str, checkpoint_dir: str,
                          available_now: bool = True,
                          files_per_trigger: int = 1) -> StreamingQuery:
    """Start producing case rows from approval files arriving in ``source_dir``.
    ``candidates`` is materialized into ``snapshot_dir`` first."""
    candidates.write.mode("overwrite").parquet(snapshot_dir)
    fixed = spark.read.parquet(snapshot_dir)
    approvals = (spark.readStream.schema(SCHEMAS["approvals"])
                 .option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)
                 .dropDuplicates(["sheet_file", "sheet_row"])
                 .where(F.col("case_id").isNotNull()))
    rows = approvals.join(fixed, "case_id").select(*STREAM_CASE_COLUMNS)
    writer = (rows.writeStream.outputMode("append")
              .foreachBatch(write_batch_slice(target_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streamed_case_rows(spark: SparkSession, target_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(target_dir, CHANGES)).select(*STREAM_CASE_COLUMNS)
