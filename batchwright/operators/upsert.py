"""Keeping one current row per tag link while link extracts keep arriving.

The CRM extracts ``model_tags`` repeatedly; the same link id can come back
unchanged, updated or soft-deleted, and late. The current version of a link is
the one with the greatest ``updated_at`` (NULL oldest); among equal times a
deleted version wins, then the greatest ``created_at``, then the greatest
``tag_id``, ``model_id`` and ``model_type``. Identical repeats collapse.

Choosing the version is one ``max`` over a struct whose leading fields are
the ordering keys, grouped by link id: a partial aggregate, so repeats of one
id are reduced before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINK_COLUMNS = ("id", "model_type", "model_id", "tag_id", "created_at", "updated_at",
                "deleted_at")


def version_rank() -> Column:
    """Struct that orders versions of one link id, newest greatest, carrying the
    whole row so the maximum is the winning version itself."""
    return F.struct(
        F.col("updated_at").alias("_u"),
        F.col("deleted_at").isNotNull().alias("_d"),
        F.col("created_at").alias("_c"),
        F.col("tag_id").alias("_t"),
        F.col("model_id").alias("_m"),
        F.col("model_type").alias("_y"),
        F.col("deleted_at").alias("_del"),
    )


def _unpack(col: str = "v") -> list[Column]:
    return [F.col("id"), F.col(f"{col}._y").alias("model_type"),
            F.col(f"{col}._m").alias("model_id"), F.col(f"{col}._t").alias("tag_id"),
            F.col(f"{col}._c").alias("created_at"), F.col(f"{col}._u").alias("updated_at"),
            F.col(f"{col}._del").alias("deleted_at")]


def latest_link_versions(links: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """One row per link id: its current version, all seven columns unchanged. ``keys`` may
    name columns that follow from the id; they are kept."""
    return links.groupBy(*keys).agg(F.max(version_rank()).alias("v")).select(
        *_unpack(), *(k for k in keys if k != "id"))


def merge_link_versions(current: DataFrame | None, extract: DataFrame) -> DataFrame:
    """The current link table after merging ``extract``: new ids are inserted and
    newer versions replace older ones. Merging the same extract twice gives the
    same table."""
    rows = extract.select(*LINK_COLUMNS)
    if current is not None:
        rows = current.select(*LINK_COLUMNS).unionByName(rows)
    return latest_link_versions(rows)
