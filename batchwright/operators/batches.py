"""Which outreach batch each market is on, and which one it exports next.

The batch state is read from a chain of live rows: a batch tag (name starting
with ``Batch``), an ``Entity`` link to it, the entity, a campaign target row and
the campaign. Per campaign name the highest batch tag wins; per market, the
campaign whose name sorts last among those starting with the market's name.

The expensive part is the chain over links, entities and targets. Links are
first reduced to one row per entity (its highest batch tag), which shrinks the
join with the targets to one row per targeted entity. The campaign table and
the per-market results are tiny and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.constants import BATCH_PREFIX, ENTITY, MARKETS
from batchwright.functions.expressions import batch_number, matching_markets
from batchwright.operators.tags import live_rows, live_tag_dictionary, model_type_filter


def _batch_links(tags: DataFrame, model_tags: DataFrame, entities: DataFrame) -> DataFrame:
    """Live ``Entity`` links to live ``Batch...`` tags of live entities:
    ``entity_id, tag_id, tag_name``."""
    batch_tags = (live_tag_dictionary(tags).where(F.col("name").startswith(BATCH_PREFIX))
                  .select("tag_id", F.col("name").alias("tag_name")))
    links = (model_type_filter(live_rows(model_tags), ENTITY)
             .select(F.col("model_id").alias("entity_id"), "tag_id")
             .join(batch_tags, "tag_id"))
    live_entities = live_rows(entities).select(F.col("id").alias("entity_id"))
    return links.join(live_entities, "entity_id", "left_semi")


def _targets(campaigns: DataFrame, campaign_targets: DataFrame) -> DataFrame:
    """Live targets of live campaigns: ``entity_id, campaign_id, campaign_name``."""
    live_campaigns = live_rows(campaigns).select(F.col("id").alias("campaign_id"),
                                                 F.col("name").alias("campaign_name"))
    return (live_rows(campaign_targets).select("entity_id", "campaign_id")
            .join(live_campaigns, "campaign_id"))


def campaign_chain(tags: DataFrame, model_tags: DataFrame, entities: DataFrame,
                   campaigns: DataFrame, campaign_targets: DataFrame) -> DataFrame:
    """Every distinct live (campaign, entity, batch tag) combination the batch
    state is computed from."""
    chain = _batch_links(tags, model_tags, entities).join(
        _targets(campaigns, campaign_targets), "entity_id")
    return chain.select("campaign_id", "campaign_name", "entity_id", "tag_id",
                        "tag_name").distinct()


def _best_per_campaign_name(per_entity: DataFrame, campaigns: DataFrame,
                            campaign_targets: DataFrame, value: str) -> DataFrame:
    targets = _targets(campaigns, campaign_targets).where(F.col("campaign_name").isNotNull())
    return (per_entity.join(targets, "entity_id")
            .groupBy("campaign_name").agg(F.max(value).alias(value)))


def campaign_latest_batch(tags: DataFrame, model_tags: DataFrame, entities: DataFrame,
                          campaigns: DataFrame, campaign_targets: DataFrame) -> DataFrame:
    """Per non-NULL campaign name, the greatest chained batch tag name in binary
    text order (``'Batch 9'`` beats ``'Batch 10'``)."""
    per_entity = (_batch_links(tags, model_tags, entities)
                  .groupBy("entity_id").agg(F.max("tag_name").alias("highest_batch_name")))
    return _best_per_campaign_name(per_entity, campaigns, campaign_targets, "highest_batch_name")


def campaign_latest_batch_numeric(tags: DataFrame, model_tags: DataFrame,
                                  entities: DataFrame, campaigns: DataFrame,
                                  campaign_targets: DataFrame) -> DataFrame:
    """Per campaign name, the chained batch tag with the greatest trailing
    number (ties to the greater name); names without trailing digits are
    ignored. Columns ``campaign_name, highest_batch_name, batch_no``."""
    best = (_batch_links(tags, model_tags, entities)
            .withColumn("batch_no", batch_number("tag_name"))
            .where(F.col("batch_no").isNotNull())
            .groupBy("entity_id").agg(F.max(F.struct("batch_no", "tag_name")).alias("b")))
    best = _best_per_campaign_name(best, campaigns, campaign_targets, "b")
    return best.select("campaign_name", F.col("b.tag_name").alias("highest_batch_name"),
                       F.col("b.batch_no").alias("batch_no"))


def campaign_prefix_join(latest: DataFrame, markets: Sequence[str] = MARKETS) -> DataFrame:
    """Pairs each market with every campaign name that starts with it, ignoring
    case: ``market, campaign_name`` plus the remaining columns of ``latest``."""
    rest = [c for c in latest.columns if c != "campaign_name"]
    return (latest.select(F.explode(matching_markets("campaign_name", markets)).alias("market"),
                          "campaign_name", *rest))


def market_latest_batch(latest: DataFrame, markets: Sequence[str] = MARKETS,
                        by: Sequence[str] = ()) -> DataFrame:
    """Per market with a matching campaign, the campaign whose name is greatest in
    binary order, with its highest batch name (and number when present); for each
    value of the columns ``by``, if any."""
    pairs = campaign_prefix_join(latest, markets)
    carried = [c for c in latest.columns if c not in ("campaign_name", *by)]
    winner = F.max(F.struct("campaign_name", *carried)).alias("w")
    out = pairs.groupBy(*by, "market").agg(winner)
    cols = [*by, F.col("market"), F.col("w.campaign_name").alias("campaign_name")]
    cols.append(F.col("w.highest_batch_name").alias("batch_name"))
    if "batch_no" in carried:
        cols.append(F.col("w.batch_no").alias("batch_no"))
    return out.select(*cols)


def markets_frame(spark, markets: Sequence[str]) -> DataFrame:
    """One row per market name: a table bounded by the market list."""
    return spark.createDataFrame([(m,) for m in markets], "market string")


def _checked(state: DataFrame) -> DataFrame:
    """Fail the job, naming the market, when a market has no batch or its batch
    name does not end in a number. The check is a filter, so it runs whatever
    columns a caller keeps."""
    problem: Column = F.when(
        F.col("batch_name").isNull(),
        F.concat(F.lit("no batch tag found for market "), F.col("market"))
    ).when(
        F.col("batch_no").isNull(),
        F.concat(F.lit("batch name of market "), F.col("market"),
                 F.lit(" has no trailing number: "), F.col("batch_name")))
    return state.where(F.when(problem.isNull(), F.lit(True)).otherwise(
        F.raise_error(problem).cast("boolean")))


def market_batch_state(tags: DataFrame, model_tags: DataFrame, entities: DataFrame,
                       campaigns: DataFrame, campaign_targets: DataFrame,
                       markets: Sequence[str] = MARKETS, numeric: bool = False) -> DataFrame:
    """Current batch of every market: ``market, campaign_name, batch_name,
    batch_no``; one row per market, or a failure naming the market.

    ``numeric=True`` ranks batch tags by their number instead of as text."""
    if numeric:
        latest = campaign_latest_batch_numeric(tags, model_tags, entities, campaigns,
                                               campaign_targets)
    else:
        latest = campaign_latest_batch(tags, model_tags, entities, campaigns,
                                       campaign_targets)
    winners = market_latest_batch(latest, markets)
    if not numeric:
        winners = winners.withColumn("batch_no", batch_number("batch_name"))
    # One row per market by construction, so both sides are bounded by the
    # number of markets.
    state = F.broadcast(markets_frame(tags.sparkSession, markets)).join(
        F.broadcast(winners), "market", "left")
    return _checked(state.select("market", "campaign_name", "batch_name",
                                 F.col("batch_no").cast("int").alias("batch_no")))


def validate_held(held: Sequence[str], markets: Sequence[str] = MARKETS) -> list[str]:
    unknown = [h for h in held if h not in markets]
    if unknown:
        raise ValueError(f"held markets are not markets: {unknown}; markets are {list(markets)}")
    return list(held)


def held_market_split(state: DataFrame, held: Sequence[str],
                      markets: Sequence[str] = MARKETS) -> DataFrame:
    """Flags each market of the state as held (stays on its batch) or advancing."""
    held = validate_held(held, markets)
    flag = F.col("market").isin(*held) if held else F.lit(False)
    return state.select("market", "batch_name", flag.alias("is_held"))


def batch_plan(state: DataFrame, held: Sequence[str] = (),
               markets: Sequence[str] = MARKETS) -> DataFrame:
    """Batch numbers per market: ``market, batch_no, is_held, next_batch_no``.
    Held markets keep their number, the others advance by one."""
    held = validate_held(held, markets)
    flag = F.col("market").isin(*held) if held else F.lit(False)
    return state.select(
        "market", "batch_no", flag.alias("is_held"),
        F.when(flag, F.col("batch_no")).otherwise(F.col("batch_no") + 1)
        .cast("int").alias("next_batch_no"))
