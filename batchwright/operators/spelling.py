"""Merging tags that differ only in case or outer spaces.

Exact comparison misses records that carry ``japan`` or ``Peru `` instead of the name the
exports look for. The most used spelling of a tag stays; links to the others are moved
to it, or dropped where the record has it already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchwright.operators.tags import live_rows


def replaced_tags(tags: DataFrame, model_tags: DataFrame) -> DataFrame:
    """``old_tag_id, new_tag_id`` of every live tag that another spelling replaces: the
    one in its category with most live links, of equal ones the smallest id."""
    spelled = live_rows(tags).select(F.col("id").alias("tag_id"), "tag_category_id",
                                     F.lower(F.trim("name")).alias("spelling"))
    alike = Window.partitionBy("tag_category_id", "spelling")
    several = spelled.withColumn("n", F.count(F.lit(1)).over(alike)).where("n > 1").drop("n")
    used = (live_rows(model_tags).join(several.select("tag_id"), "tag_id", "left_semi")
            .groupBy("tag_id").agg(F.countDistinct("id").alias("links")))
    best = F.max(F.struct(F.coalesce("links", F.lit(0)).alias("links"), (-F.col("tag_id")).alias("id"))).over(alike)["id"]
    return (several.join(used, "tag_id", "left").select(F.col("tag_id").alias("old_tag_id"), (-best).alias("new_tag_id"))
            .where("old_tag_id <> new_tag_id"))


def link_changes(model_tags: DataFrame, replaced: DataFrame) -> DataFrame:
    """One row per live link to a replaced tag: ``id, model_type, model_id, old_tag_id,
    new_tag_id, action``. Of a record's links to one tag the first is ``moved``, unless it
    has the kept spelling; the others are ``dropped``."""
    kept = replaced.select(F.col("new_tag_id").alias("old_tag_id"), "new_tag_id").distinct()
    links = (live_rows(model_tags).select("id", "model_type", "model_id", F.col("tag_id").alias("old_tag_id"))
             .join(replaced.union(kept), "old_tag_id").dropDuplicates(["id"]))
    replaces = F.col("old_tag_id") != F.col("new_tag_id")
    first = F.min(F.struct(replaces, "id")).over(Window.partitionBy("model_type", "model_id", "new_tag_id"))["id"]
    return (links.withColumn("action", F.when(F.col("id") == first, "moved").otherwise("dropped")).where(replaces)
            .select("id", "model_type", "model_id", "old_tag_id", "new_tag_id", "action"))


def merged_tables(tags: DataFrame, model_tags: DataFrame, replaced: DataFrame,
                  changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tags and links after the merge, replaced tags and dropped links soft-deleted."""
    now = F.current_timestamp()
    gone = F.col("old_tag_id").isNotNull()
    new_tags = (tags.join(replaced, tags["id"] == replaced["old_tag_id"], "left")
                .withColumns({"deleted_at": F.when(gone, now).otherwise(F.col("deleted_at")),
                              "updated_at": F.when(gone, now).otherwise(F.col("updated_at"))}).select(*tags.columns))
    new_links = (model_tags.join(changes.select("id", "new_tag_id", "action"), "id", "left").withColumns({
        "tag_id": F.when(F.col("action") == "moved", F.col("new_tag_id")).otherwise(F.col("tag_id")),
        "deleted_at": F.when(F.col("action") == "dropped", now).otherwise(F.col("deleted_at")),
        "updated_at": F.when(F.col("action").isNotNull(), now).otherwise(F.col("updated_at"))}).select(*model_tags.columns))
    return new_tags, new_links
