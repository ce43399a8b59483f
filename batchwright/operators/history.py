"""The batch state of the markets at many points in time, from one pass.

A row counts at a point when it was created by then and not yet deleted. Instead of
computing the state once per point, every row carries the first and the last month
start at which it counts. Joined rows count where their ranges overlap. Few different
ranges are left per campaign and batch tag; only those are spread over the months.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.constants import BATCH_PREFIX, ENTITY, MARKETS
from batchwright.functions.expressions import batch_number
from batchwright.operators.batches import market_latest_batch
from batchwright.operators.tags import model_type_filter


def existing_at(rows: DataFrame, at: dt.datetime) -> DataFrame:
    """The rows that existed at ``at``, with later deletions undone."""
    return (rows.where(F.col("created_at").isNull() | (F.col("created_at") <= F.lit(at)))
            .withColumn("deleted_at", F.when(F.col("deleted_at") <= F.lit(at), F.col("deleted_at"))))


def _month(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time)


def _with_months(rows: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Add ``since`` and ``until``, the first and last month start from ``first`` to
    ``last`` at which a row counts, as month numbers; rows without any drop out."""
    created, deleted = F.col("created_at"), F.col("deleted_at")
    start, end = F.lit(12 * first.year + first.month), F.lit(12 * last.year + last.month)
    since = _month(created) + (created > F.date_trunc("month", created)).cast("int")
    until = _month(deleted) - (deleted == F.date_trunc("month", deleted)).cast("int")
    return (rows.withColumns({"since": F.greatest(start, since), "until": F.least(end, until)})
            .where("since <= until"))


def _both(joined: DataFrame) -> DataFrame:
    """Where the ranges of both sides of a join overlap."""
    return (joined.withColumns({"since": F.greatest("since", "since_2"), "until": F.least("until", "until_2")})
            .drop("since_2", "until_2").where("since <= until"))


def batch_state_history(tags: DataFrame, model_tags: DataFrame, entities: DataFrame, campaigns: DataFrame,
                        campaign_targets: DataFrame, first: dt.date, last: dt.date,
                        markets: Sequence[str] = MARKETS) -> DataFrame:
    """``as_of, market, campaign_name, batch_name, batch_no`` at every month start from
    ``first`` to ``last``. A market without a batch at a point has no row for it; a
    batch name without a number gives a NULL ``batch_no``."""
    def spans(rows: DataFrame, *columns: str | Column) -> DataFrame:
        return _with_months(rows, first, last).select(*columns, "since", "until")

    def second(rows: DataFrame) -> DataFrame:
        return rows.withColumnsRenamed({"since": "since_2", "until": "until_2"})

    batch_tags = spans(tags.where(F.col("name").startswith(BATCH_PREFIX)), F.col("id").alias("tag_id"),
                       F.col("name").alias("highest_batch_name"))
    links = spans(model_type_filter(model_tags, ENTITY), F.col("model_id").alias("entity_id"), "tag_id")
    tagged = _both(links.join(second(batch_tags), "tag_id")).drop("tag_id").distinct()
    tagged = _both(tagged.join(second(spans(entities, F.col("id").alias("entity_id"))), "entity_id"))
    named = spans(campaigns.where(F.col("name").isNotNull()), F.col("id").alias("campaign_id"),
                  F.col("name").alias("campaign_name"))
    targets = _both(spans(campaign_targets, "entity_id", "campaign_id").join(second(named), "campaign_id"))
    chain = _both(tagged.join(second(targets.drop("campaign_id").distinct()), "entity_id"))
    ranges = chain.select("campaign_name", "highest_batch_name", "since", "until").distinct()
    best = (ranges.withColumn("month", F.explode(F.sequence("since", "until")))
            .groupBy("month", "campaign_name").agg(F.max("highest_batch_name").alias("highest_batch_name")))
    winners = market_latest_batch(best, markets, by=("month",))
    return winners.select(
        F.make_date(F.floor((F.col("month") - 1) / 12).cast("int"), (F.col("month") - 1) % 12 + 1, F.lit(1)).alias("as_of"),
        "market", "campaign_name", "batch_name", batch_number("batch_name").alias("batch_no"))
