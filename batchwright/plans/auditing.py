"""Data-quality and sizing reports over the CRM tables and the exports.

These jobs explain why rows do or do not reach an export: broken references,
soft-deleted targets, conflicting tags, repeated keys, and how many records a
market or a campaign holds. All counts are aggregations that Spark combines
map-side before shuffling, so a hot tag or key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.constants import (BATCH_PREFIX, CASE, CONTACT, ENTITY, MARKETS,
                                   RECORD_TYPES)
from batchwright.operators.batches import markets_frame
from batchwright.operators.selection import approval_keys, distinct_approvals
from batchwright.operators.tags import (batched_records, live_rows, model_type_filter,
                                        tag_link_join, tag_profile)
from batchwright.plans.batching import fixed_plan
from batchwright.plans.exporting import case_rows, contact_rows
from batchwright.session import run_dir
from batchwright.sources.tables import CRM_TABLES, CrmTables

_RECORD_TABLES = {ENTITY: "entities", CASE: "cases", CONTACT: "contacts"}


def _records(t: CrmTables) -> DataFrame:
    """``model_type, model_id, record_deleted`` for every entity, case and contact."""
    parts = [t.get(table).select(F.lit(kind).alias("model_type"), F.col("id").alias("model_id"),
                                 F.col("deleted_at").isNotNull().alias("record_deleted"))
             for kind, table in _RECORD_TABLES.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _typed_live_links(t: CrmTables) -> DataFrame:
    return (live_rows(t.model_tags).where(F.col("model_type").isin(*RECORD_TYPES))
            .select("id", "model_type", "model_id", "tag_id"))


def _tag_states(t: CrmTables) -> DataFrame:
    return (t.tags.select(F.col("id").alias("tag_id"),
                                           F.col("deleted_at").isNotNull().alias("tag_deleted")))


def _reason(a: str, b: str, a_flag: str, b_flag: str) -> F.Column:
    return (F.when(F.col(a_flag) & F.col(b_flag), F.lit(f"{a}_and_{b}"))
            .when(F.col(a_flag), F.lit(a)).when(F.col(b_flag), F.lit(b)))


def orphan_tag_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live links whose tag or record does not exist at all."""
    t = CrmTables(spark, tables_dir)
    flagged = (_typed_live_links(t).join(_tag_states(t), "tag_id", "left")
               .join(_records(t), ["model_type", "model_id"], "left")
               .select("id", "model_type", "model_id", "tag_id",
                       F.col("tag_deleted").isNull().alias("no_tag"),
                       F.col("record_deleted").isNull().alias("no_record")))
    return (flagged.where(F.col("no_tag") | F.col("no_record"))
            .select("id", "model_type", "model_id", "tag_id",
                    _reason("unknown_tag", "record", "no_tag", "no_record").alias("reason"))
            .withColumn("reason", F.regexp_replace("reason", "^record$", "unknown_record"))
            .distinct())


_TYPED_LIVE_LINKS_SQL = """
SELECT DISTINCT id, model_type, model_id, tag_id FROM model_tags
WHERE deleted_at IS NULL AND model_type IN ('Entity', 'Case', 'Contact')
"""
_RECORDS_SQL = """
SELECT 'Entity' AS model_type, id, deleted_at FROM entities
UNION ALL SELECT 'Case', id, deleted_at FROM cases
UNION ALL SELECT 'Contact', id, deleted_at FROM contacts
"""

ORPHAN_TAG_LINKS_SQL = f"""
WITH l AS ({_TYPED_LIVE_LINKS_SQL}), r AS ({_RECORDS_SQL}),
f AS (
  SELECT l.*, NOT EXISTS (SELECT 1 FROM tags t WHERE t.id = l.tag_id) AS no_tag,
         NOT EXISTS (SELECT 1 FROM r WHERE r.model_type = l.model_type AND r.id = l.model_id)
           AS no_record
  FROM l)
SELECT id, model_type, model_id, tag_id,
  CASE WHEN no_tag AND no_record THEN 'unknown_tag_and_record'
       WHEN no_tag THEN 'unknown_tag' ELSE 'unknown_record' END AS reason
FROM f WHERE no_tag OR no_record
"""


def dead_target_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live links whose tag or record exists but is soft-deleted."""
    t = CrmTables(spark, tables_dir)
    flagged = (_typed_live_links(t).join(_tag_states(t), "tag_id", "left")
               .join(_records(t), ["model_type", "model_id"], "left")
               .select("id", "model_type", "model_id", "tag_id",
                       F.coalesce("tag_deleted", F.lit(False)).alias("dead_tag"),
                       F.coalesce("record_deleted", F.lit(False)).alias("dead_record")))
    return (flagged.where(F.col("dead_tag") | F.col("dead_record"))
            .select("id", "model_type", "model_id", "tag_id",
                    _reason("deleted_tag", "record", "dead_tag", "dead_record").alias("reason"))
            .withColumn("reason", F.regexp_replace("reason", "^record$", "deleted_record"))
            .distinct())


DEAD_TARGET_LINKS_SQL = f"""
WITH l AS ({_TYPED_LIVE_LINKS_SQL}), r AS ({_RECORDS_SQL}),
f AS (
  SELECT l.*,
    EXISTS (SELECT 1 FROM tags t WHERE t.id = l.tag_id)
      AND NOT EXISTS (SELECT 1 FROM tags t WHERE t.id = l.tag_id AND t.deleted_at IS NULL)
      AS dead_tag,
    EXISTS (SELECT 1 FROM r WHERE r.model_type = l.model_type AND r.id = l.model_id)
      AND NOT EXISTS (SELECT 1 FROM r WHERE r.model_type = l.model_type AND r.id = l.model_id
                      AND r.deleted_at IS NULL) AS dead_record
  FROM l)
SELECT id, model_type, model_id, tag_id,
  CASE WHEN dead_tag AND dead_record THEN 'deleted_tag_and_record'
       WHEN dead_tag THEN 'deleted_tag' ELSE 'deleted_record' END AS reason
FROM f WHERE dead_tag OR dead_record
"""


def duplicate_case_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business case keys carried by more than one case row."""
    cases = CrmTables(spark, tables_dir).cases
    return (cases.groupBy("case_id")
            .agg(F.count(F.lit(1)).alias("n_cases"),
                 F.count_if(F.col("deleted_at").isNull()).alias("n_live"),
                 F.countDistinct("entity_id").alias("n_entities"))
            .where(F.col("n_cases") >= 2))


DUPLICATE_CASE_KEYS_SQL = """
SELECT case_id, count(*) AS n_cases, count(*) FILTER (WHERE deleted_at IS NULL) AS n_live,
  count(DISTINCT entity_id) AS n_entities
FROM cases GROUP BY case_id HAVING count(*) >= 2
"""


def case_entity_country_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live cases whose own country tag differs from their entity's."""
    t = CrmTables(spark, tables_dir)
    cases = (live_rows(t.cases).where(F.col("entity_id").isNotNull())
             .select("id", "case_id", "entity_id"))
    case_country = tag_profile(t.model_tags, t.tags, CASE, ("country",),
                               records=cases.select("id"))
    entity_country = tag_profile(t.model_tags, t.tags, ENTITY, ("country",),
                                 records=cases.select("entity_id"))
    return (cases.join(case_country.select(F.col("model_id").alias("id"),
                                           F.col("country").alias("case_country")), "id")
            .join(entity_country.select(F.col("model_id").alias("entity_id"),
                                        F.col("country").alias("entity_country")), "entity_id")
            .where(F.col("case_country") != F.col("entity_country"))
            .select("id", "case_id", "entity_id", "case_country", "entity_country"))


def tag_usage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live link and record counts per tag and record type."""
    t = CrmTables(spark, tables_dir)
    links = tag_link_join(t.model_tags, t.tags).where(F.col("model_type").isin(*RECORD_TYPES))
    return (links.groupBy("tag_id", "model_type")
            .agg(F.first("name").alias("tag_name"),
                 F.first("tag_category_id").alias("tag_category_id"),
                 F.countDistinct("id").alias("n_links"),
                 F.countDistinct("model_id").alias("n_records"))
            .select("tag_id", "tag_name", "tag_category_id", "model_type", "n_links",
                    "n_records"))


TAG_USAGE_COUNTS_SQL = """
SELECT l.tag_id, t.name AS tag_name, t.tag_category_id, l.model_type,
  count(DISTINCT l.id) AS n_links, count(DISTINCT l.model_id) AS n_records
FROM model_tags l JOIN tags t ON l.tag_id = t.id AND t.deleted_at IS NULL
WHERE l.deleted_at IS NULL AND l.model_type IN ('Entity', 'Case', 'Contact')
GROUP BY l.tag_id, t.name, t.tag_category_id, l.model_type
"""


def tag_reach_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct records per tag and record type (HyperLogLog++), cheap
    enough for dashboards: one small sketch per group instead of a distinct set."""
    t = CrmTables(spark, tables_dir)
    links = tag_link_join(t.model_tags, t.tags).where(F.col("model_type").isin(*RECORD_TYPES))
    return (links.groupBy("tag_id", "model_type")
            .agg(F.first("name").alias("tag_name"),
                 F.approx_count_distinct("model_id", rsd).alias("approx_records"))
            .select("tag_id", "model_type", "tag_name", "approx_records"))


def unbatched_contacts_by_market(spark: SparkSession, tables_dir: str,
                                 markets: Sequence[str] = MARKETS) -> DataFrame:
    """Per market, live contacts of profiled entities and how many lack a batch tag."""
    t = CrmTables(spark, tables_dir)
    profiles = (tag_profile(t.model_tags, t.tags, ENTITY, ("country",))
                .where(F.col("country").isin(*markets))
                .select(F.col("model_id").alias("parent_entity_id"), "country"))
    batched = batched_records(t.model_tags, t.tags, CONTACT).distinct().select(
        F.col("model_id").alias("id"), F.lit(True).alias("batched"))
    people = (live_rows(t.contacts).select("id", "parent_entity_id")
              .join(profiles, "parent_entity_id")
              .join(batched, "id", "left"))
    counts = people.groupBy(F.col("country").alias("market")).agg(
        F.count(F.lit(1)).alias("n_contacts"),
        F.count_if(F.col("batched").isNull()).alias("n_unbatched"))
    # At most one row per market on each side.
    return (F.broadcast(markets_frame(spark, markets)).join(F.broadcast(counts), "market", "left")
            .select("market", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                for c in ("n_contacts", "n_unbatched")]))


def batch_distribution(spark: SparkSession, tables_dir: str,
                       markets: Sequence[str] = MARKETS) -> DataFrame:
    """Live entities per market and batch tag."""
    t = CrmTables(spark, tables_dir)
    profiles = (tag_profile(t.model_tags, t.tags, ENTITY, ("country", "batch"))
                .where(F.col("country").isin(*markets)))
    live = live_rows(t.entities).select(F.col("id").alias("model_id"))
    return (profiles.join(live, "model_id", "left_semi")
            .groupBy(F.col("country").alias("market"), "batch")
            .agg(F.count(F.lit(1)).alias("n_entities")))


def campaign_batch_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per live campaign: live targeted entities, how many carry a batch tag, and
    the highest 'Batch...' tag among them."""
    t = CrmTables(spark, tables_dir)
    members = (live_rows(t.campaign_targets).select("campaign_id", "entity_id")
               .join(live_rows(t.entities).select(F.col("id").alias("entity_id")), "entity_id",
                     "left_semi")
               .distinct())
    entity_ids = members.select("entity_id")
    batch = tag_profile(t.model_tags, t.tags, ENTITY, ("batch",), records=entity_ids).select(
        F.col("model_id").alias("entity_id"), "batch")
    prefix_tags = (
        live_rows(t.tags).where(F.col("name").startswith(BATCH_PREFIX))
        .select(F.col("id").alias("tag_id"), F.col("name").alias("tag_name")))
    highest = (model_type_filter(live_rows(t.model_tags), ENTITY)
               .select(F.col("model_id").alias("entity_id"), "tag_id")
               .join(prefix_tags, "tag_id")
               .join(entity_ids, "entity_id", "left_semi")
               .groupBy("entity_id").agg(F.max("tag_name").alias("top_tag")))
    per_campaign = (members.join(batch, "entity_id", "left").join(highest, "entity_id", "left")
                    .groupBy("campaign_id")
                    .agg(F.count(F.lit(1)).alias("n_entities"),
                         F.count_if(F.col("batch").isNotNull()).alias("n_batched"),
                         F.max("top_tag").alias("highest_batch_name")))
    campaigns = live_rows(t.campaigns).select(F.col("id").alias("campaign_id"),
                                              F.col("name").alias("campaign_name"))
    return (campaigns.join(per_campaign, "campaign_id", "left")
            .select("campaign_id", "campaign_name",
                    F.coalesce("n_entities", F.lit(0)).cast("bigint").alias("n_entities"),
                    F.coalesce("n_batched", F.lit(0)).cast("bigint").alias("n_batched"),
                    "highest_batch_name"))


def approved_quantity_quantiles(spark: SparkSession, tables_dir: str,
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of approved quantities per market
    in the next case export (Greenwald-Khanna sketches merged across tasks)."""
    q = F.col("revenue_opportunity_invoice_item_0_quantity")
    rows = case_rows(spark, tables_dir, numbered=False).where(q.isNotNull())
    return (rows.groupBy("market")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(q, [0.5, 0.9], accuracy).alias("p"))
            .select("market", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90")))


def approval_funnel(spark: SparkSession, tables_dir: str,
                    markets: Sequence[str] = MARKETS) -> DataFrame:
    """How approval rows narrow down to exported case and contact rows."""
    t = CrmTables(spark, tables_dir)
    sheet = distinct_approvals(t.approvals)
    keys = approval_keys(t.approvals)
    matched = (t.cases.select("id", "case_id", "deleted_at")
               .join(keys, "case_id", "left_semi"))
    live_matched = live_rows(matched)
    countries = tag_profile(t.model_tags, t.tags, CASE, ("country",),
                            records=live_matched.select("id"))
    in_market = (live_matched.join(countries.withColumnRenamed("model_id", "id"), "id")
                 .where(F.col("country").isin(*markets)))
    p = fixed_plan(t)
    cases_out = case_rows(spark, tables_dir, numbered=False, batch_plan=p)
    stages = [
        ("approval_rows", sheet.agg(F.count(F.lit(1)))),
        ("distinct_keys", keys.agg(F.count(F.lit(1)))),
        ("keys_with_case", matched.agg(F.countDistinct("case_id"))),
        ("keys_with_live_case", live_matched.agg(F.countDistinct("case_id"))),
        ("keys_in_market", in_market.agg(F.countDistinct("case_id"))),
        ("case_export_rows", cases_out.agg(F.count(F.lit(1)))),
        ("case_export_entities", cases_out.agg(F.countDistinct("entity_id"))),
        ("contact_export_rows",
         contact_rows(spark, tables_dir, numbered=False, batch_plan=p).agg(F.count(F.lit(1)))),
    ]
    frames = [df.select(F.lit(name).alias("stage"), F.col(df.columns[0]).cast("bigint")
                        .alias("n")) for name, df in stages]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------------------
# Quality report over the landed tables


def _table_metrics(name: str, df: DataFrame) -> list[DataFrame]:
    first = F.col(df.columns[0])
    guarded_rows = F.when(F.count_if(first.isNull()) > 0, F.raise_error(
        F.lit(f"table {name} has NULL values in its first column {df.columns[0]}"))
    ).otherwise(F.count(F.lit(1)))
    base = df.agg(guarded_rows.alias("rows"),
                  F.count_if(F.col("deleted_at").isNotNull()).alias("deleted"))
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("d"))
    distinct_ids = df.select(first.alias("k")).distinct().agg(F.count(F.lit(1)).alias("d"))

    def metric(frame: DataFrame, check: str, col: str) -> DataFrame:
        return frame.select(F.lit(name).alias("table_name"), F.lit(check).alias("check"),
                            F.col(col).cast("bigint").alias("n"))

    return [metric(base, "rows", "rows"), metric(base, "deleted", "deleted"),
            metric(distinct_rows, "distinct_rows", "d"), metric(distinct_ids, "distinct_ids", "d")]


def _count(table: str, check: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check"),
        F.col("n").cast("bigint").alias("n"))


def quality_report(t: CrmTables) -> DataFrame:
    """One row per (table_name, check) with its count, over all rows including
    deleted ones. Fails when a table's first column holds NULL."""
    parts: list[DataFrame] = []
    for name in CRM_TABLES:
        parts.extend(_table_metrics(name, t.get(name)))
    mt = t.model_tags
    tag_ids = (t.tags.select(F.col("id").alias("tag_id")).distinct())
    parts.append(_count("model_tags", "unknown_tag", mt.join(tag_ids, "tag_id", "left_anti")))
    records = _records(t).select("model_type", "model_id")
    parts.append(_count("model_tags", "unknown_record",
                        mt.where(F.col("model_type").isin(*RECORD_TYPES))
                        .join(records, ["model_type", "model_id"], "left_anti")))
    parts.append(_count("model_tags", "other_model_type",
                        mt.where(~F.col("model_type").isin(*RECORD_TYPES))))
    entity_ids = t.entities.select(F.col("id").alias("entity_id"))
    parts.append(_count("cases", "null_entity", t.cases.where(F.col("entity_id").isNull())))
    parts.append(_count("cases", "unknown_entity",
                        t.cases.where(F.col("entity_id").isNotNull())
                        .join(entity_ids, "entity_id", "left_anti")))
    parts.append(_count("contacts", "null_parent",
                        t.contacts.where(F.col("parent_entity_id").isNull())))
    parts.append(_count("contacts", "unknown_parent",
                        t.contacts.where(F.col("parent_entity_id").isNotNull())
                        .join(entity_ids.withColumnRenamed("entity_id", "parent_entity_id"),
                              "parent_entity_id", "left_anti")))
    campaign_ids = (t.campaigns.select(F.col("id").alias("campaign_id")))
    parts.append(_count("campaign_targets", "unknown_campaign",
                        t.campaign_targets.join(campaign_ids, "campaign_id", "left_anti")))
    parts.append(_count("campaign_targets", "unknown_entity",
                        t.campaign_targets.join(entity_ids, "entity_id", "left_anti")))
    metrics = parts[0]
    for p in parts[1:]:
        metrics = metrics.unionByName(p)
    # Derive the repeat counts from rows and distinct counts (a few rows per table).
    wide = metrics.groupBy("table_name").pivot(
        "check", ["rows", "distinct_rows", "distinct_ids"]).agg(F.first("n"))
    repeats = wide.select("table_name", F.explode(F.array(
        F.struct(F.lit("repeated_rows").alias("check"),
                 (F.col("rows") - F.col("distinct_rows")).alias("n")),
        F.struct(F.lit("repeated_ids").alias("check"),
                 (F.col("rows") - F.col("distinct_ids")).alias("n")))).alias("r")).select(
        "table_name", "r.check", F.col("r.n").cast("bigint").alias("n"))
    kept = metrics.where(~F.col("check").isin("distinct_rows", "distinct_ids"))
    return kept.unionByName(repeats)


def crm_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts soft deletions, repeated rows and broken references, and writes the
    report as a table in the shared folder."""
    report = quality_report(CrmTables(spark, tables_dir))
    path = run_dir(spark, "crm-quality-report")
    report.write.mode("overwrite").parquet(path + "/report")
    return spark.read.parquet(path + "/report")


def _metric_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, 'rows' AS "check", count(*) AS n FROM {table}
UNION ALL SELECT '{table}', 'deleted', count(*) FILTER (WHERE deleted_at IS NOT NULL) FROM {table}
UNION ALL SELECT '{table}', 'repeated_rows',
  (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))
UNION ALL SELECT '{table}', 'repeated_ids',
  (SELECT count(*) FROM {table}) - (SELECT count(DISTINCT id) FROM {table})
"""


CRM_QUALITY_REPORT_SQL = " UNION ALL ".join(f"({_metric_sql(t)})" for t in CRM_TABLES) + """
UNION ALL SELECT 'model_tags', 'unknown_tag',
  count(*) FILTER (WHERE tag_id NOT IN (SELECT id FROM tags)) FROM model_tags
UNION ALL SELECT 'model_tags', 'unknown_record', count(*) FROM model_tags l
  WHERE (l.model_type = 'Entity' AND l.model_id NOT IN (SELECT id FROM entities))
     OR (l.model_type = 'Case' AND l.model_id NOT IN (SELECT id FROM cases))
     OR (l.model_type = 'Contact' AND l.model_id NOT IN (SELECT id FROM contacts))
UNION ALL SELECT 'model_tags', 'other_model_type',
  count(*) FILTER (WHERE model_type NOT IN ('Entity', 'Case', 'Contact')) FROM model_tags
UNION ALL SELECT 'cases', 'null_entity', count(*) FILTER (WHERE entity_id IS NULL) FROM cases
UNION ALL SELECT 'cases', 'unknown_entity', count(*) FILTER (
  WHERE entity_id IS NOT NULL AND entity_id NOT IN (SELECT id FROM entities)) FROM cases
UNION ALL SELECT 'contacts', 'null_parent',
  count(*) FILTER (WHERE parent_entity_id IS NULL) FROM contacts
UNION ALL SELECT 'contacts', 'unknown_parent', count(*) FILTER (
  WHERE parent_entity_id IS NOT NULL AND parent_entity_id NOT IN (SELECT id FROM entities))
  FROM contacts
UNION ALL SELECT 'campaign_targets', 'unknown_campaign', count(*) FILTER (
  WHERE campaign_id NOT IN (SELECT id FROM campaigns)) FROM campaign_targets
UNION ALL SELECT 'campaign_targets', 'unknown_entity', count(*) FILTER (
  WHERE entity_id NOT IN (SELECT id FROM entities)) FROM campaign_targets
"""


# ---------------------------------------------------------------------------
# Approval workbook validation


def classify_approvals(t: CrmTables, markets: Sequence[str] = MARKETS) -> DataFrame:
    """Status of every distinct approval workbook row: the first reason it cannot
    reach an export, or 'ok'."""
    rows = distinct_approvals(t.approvals).select("sheet_file", "sheet_row", "case_id")
    keys = approval_keys(t.approvals)
    cases = t.cases.select("id", "case_id", "deleted_at").join(keys, "case_id", "left_semi")
    live = live_rows(cases)
    countries = tag_profile(t.model_tags, t.tags, CASE, ("country",), records=live.select("id"))
    live_in_market = (live.join(countries.withColumnRenamed("model_id", "id"), "id")
                      .where(F.col("country").isin(*markets)))
    per_key = (cases.groupBy("case_id").agg(F.count_if(F.col("deleted_at").isNull()).alias("n_live"))
               .join(live_in_market.select("case_id").distinct()
                     .withColumn("in_market", F.lit(True)), "case_id", "left"))
    repeats = (rows.where(F.col("case_id").isNotNull()).groupBy("case_id")
               .agg(F.count(F.lit(1)).alias("n_rows")))
    key = F.col("case_id")
    status = (F.when(key.isNull() | (key == ""), "null_key")
              .when(key != F.trim(key), "blank_padded")
              .when(F.col("n_live").isNull(), "unknown")
              .when(F.col("n_live") == 0, "deleted_only")
              .when(F.col("in_market").isNull(), "no_market")
              .otherwise("ok"))
    return (rows.join(per_key, "case_id", "left").join(repeats, "case_id", "left")
            .select("sheet_file", "sheet_row", "case_id", status.alias("status"),
                    F.coalesce(F.col("n_rows") > 1, F.lit(False)).alias("repeated_key")))


def approvals_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifies every approval row, writes the rows that cannot reach an
    export to a quarantine table and the counts per status beside it."""
    classified = classify_approvals(CrmTables(spark, tables_dir))
    path = run_dir(spark, "approvals-validation")
    classified.write.mode("overwrite").parquet(path + "/classified")
    result = spark.read.parquet(path + "/classified")
    result.where(F.col("status") != "ok").write.mode("overwrite").parquet(path + "/quarantine")
    result.groupBy("status").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(
        path + "/status_counts")
    return result


def approval_key_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval rows whose key has leading or trailing blanks and would match a
    live case once trimmed: what padded keys keep out of the exports, with the
    key they should carry."""
    t = CrmTables(spark, tables_dir)
    padded = (distinct_approvals(t.approvals)
              .where(F.col("case_id").isNotNull() & (F.col("case_id") != F.trim("case_id")))
              .select("sheet_file", "sheet_row", "case_id",
                      F.trim("case_id").alias("repaired_case_id")))
    live = live_rows(t.cases).select(F.col("case_id").alias("repaired_case_id"),
                                     F.col("id").alias("case_row_id"))
    return padded.join(live, "repaired_case_id").select(
        "sheet_file", "sheet_row", "case_id", "repaired_case_id", "case_row_id")


APPROVAL_KEY_REPAIRS_SQL = """
WITH r AS (SELECT sheet_file, sheet_row, any_value(case_id) AS case_id FROM approvals
           GROUP BY sheet_file, sheet_row)
SELECT r.sheet_file, r.sheet_row, r.case_id, trim(r.case_id) AS repaired_case_id,
  c.id AS case_row_id
FROM r JOIN cases c ON c.case_id = trim(r.case_id) AND c.deleted_at IS NULL
WHERE r.case_id IS NOT NULL AND r.case_id <> trim(r.case_id)
"""
