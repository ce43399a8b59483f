"""Tag links and per-record tag profiles.

Tags reach records through ``model_tags``, a polymorphic link table keyed by
``(model_type, model_id)``. A *profile* pivots one record's live links to live
tags into columns: the greatest country, region and batch name, the EDU/GOV
reason, the on-hold flag and the ordered list of decisions.

The pivot is one ``groupBy(model_id)`` whose aggregates are all partial
(map-side combined), so a hot tag or a record with many links never gathers
raw link rows in one task. Link rows extracted twice share their ``id``; the
max aggregates are insensitive to them and the decision list collects each
link id once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.constants import (BATCH_PREFIX, CATEGORY_BATCH, CATEGORY_COUNTRY,
                                   CATEGORY_DECISION, CATEGORY_REGION, ON_HOLD_TAG,
                                   UNQ_REASON_TAGS)
from batchwright.functions.expressions import batch_number, is_live

PROFILE_COLUMNS = ("country", "region", "batch", "unq_reason", "investigation_on_hold",
                   "decisions")


def live_rows(df: DataFrame) -> DataFrame:
    """Rows that are not soft-deleted; repeated rows stay repeated."""
    return df.where(is_live())


def model_type_filter(model_tags: DataFrame, model_type: str) -> DataFrame:
    """Links of one record type, matched exactly (``'entity'`` is not ``'Entity'``)."""
    return model_tags.where(F.col("model_type") == model_type)


def live_tag_dictionary(tags: DataFrame) -> DataFrame:
    """Live tags as ``tag_id, name, tag_category_id``."""
    return live_rows(tags).select(F.col("id").alias("tag_id"), "name", "tag_category_id")


def tag_link_join(model_tags: DataFrame, tags: DataFrame,
                  model_type: str | None = None) -> DataFrame:
    """Live links joined to live tags: ``id, model_type, model_id, tag_id, name,
    tag_category_id``. Links to unknown or deleted tags drop out."""
    return _tagged_links(model_tags, live_tag_dictionary(tags), model_type).select(
        "id", "model_type", "model_id", "tag_id", "name", "tag_category_id")


def _tagged_links(model_tags: DataFrame, dictionary: DataFrame,
                  model_type: str | None) -> DataFrame:
    links = live_rows(model_tags)
    if model_type is not None:
        links = model_type_filter(links, model_type)
    return links.select("id", "model_type", "model_id", "tag_id").join(dictionary, "tag_id")


def _decisions(entries_source) -> F.Column:
    # One entry per distinct link (tag id, link id), ordered by tag id.
    entries = F.array_sort(F.collect_set(entries_source))
    return F.when(F.size(entries) > 0,
                  F.array_join(F.transform(entries, lambda e: e["name"]), ", "))


def _profile_aggregates(columns: Iterable[str]) -> list:
    name, cat = F.col("name"), F.col("tag_category_id")
    exprs = {
        "country": F.max(F.when(cat == CATEGORY_COUNTRY, name)),
        "region": F.max(F.when(cat == CATEGORY_REGION, name)),
        "batch": F.max(F.when(cat == CATEGORY_BATCH, name)),
        "unq_reason": F.max(F.when(name.isin(*UNQ_REASON_TAGS), name)),
        "investigation_on_hold": F.max(F.when(name == ON_HOLD_TAG, name)),
        "decisions": _decisions(F.when(cat == CATEGORY_DECISION,
                                       F.struct("tag_id", "id", "name"))),
    }
    return [exprs[c].alias(c) for c in columns]


def profile_from_links(tagged_links: DataFrame,
                       columns: Iterable[str] = PROFILE_COLUMNS) -> DataFrame:
    """Pivot tagged links (``id, model_id, tag_id, name, tag_category_id``) into
    one profile row per ``model_id``, comparing names directly."""
    return tagged_links.groupBy("model_id").agg(*_profile_aggregates(columns))


def tag_profile(model_tags: DataFrame, tags: DataFrame, model_type: str,
                columns: Iterable[str] = PROFILE_COLUMNS,
                records: DataFrame | None = None) -> DataFrame:
    """Profile of every record of ``model_type`` with at least one live link to a
    live tag: ``model_id`` and the requested ``columns``.

    ``records`` (a one-column frame of ids) restricts the pivot to those
    records before aggregating, which keeps the shuffle proportional to the
    records a job actually needs."""
    links = _tagged_links(model_tags, live_tag_dictionary(tags), model_type)
    if records is not None:
        key = records.columns[0]
        links = links.join(records.select(F.col(key).alias("model_id")), "model_id",
                           "left_semi")
    return profile_from_links(links, columns)


def tag_category_pivot(model_tags: DataFrame, tags: DataFrame, model_type: str) -> DataFrame:
    return tag_profile(model_tags, tags, model_type, ("country", "region", "batch"))


def tag_name_flags(model_tags: DataFrame, tags: DataFrame, model_type: str) -> DataFrame:
    return tag_profile(model_tags, tags, model_type, ("unq_reason", "investigation_on_hold"))


def tag_ordered_concat(model_tags: DataFrame, tags: DataFrame, model_type: str) -> DataFrame:
    return tag_profile(model_tags, tags, model_type, ("decisions",))


def batch_tag_filter(tags: DataFrame) -> DataFrame:
    """Live tags whose name starts with ``Batch`` (case-sensitive, untrimmed),
    whatever their category."""
    return live_rows(tags).where(F.col("name").startswith(BATCH_PREFIX)).select(
        "id", "name", "tag_category_id")


def batch_numbers(tags: DataFrame) -> DataFrame:
    """Every live batch-category tag with the number its name ends in."""
    return (live_rows(tags).where(F.col("tag_category_id") == CATEGORY_BATCH)
            .select("id", "name", batch_number("name").alias("batch_no")))


def batched_records(model_tags: DataFrame, tags: DataFrame, model_type: str) -> DataFrame:
    """Ids of records with a live link to a live batch-category tag."""
    batch_tags = (live_rows(tags).where(F.col("tag_category_id") == CATEGORY_BATCH)
                  .select(F.col("id").alias("tag_id")))
    links = model_type_filter(live_rows(model_tags), model_type).select("model_id", "tag_id")
    return links.join(batch_tags, "tag_id", "left_semi").select("model_id")
