"""Reviews of an export before or after it is imported and mailed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.constants import CASE, CONTACT, ENTITY, KIND_CASES, KIND_CONTACTS
from batchwright.functions.expressions import batch_number
from batchwright.operators.batches import batch_plan, campaign_latest_batch, market_latest_batch
from batchwright.operators.exports import case_export_rows, contact_export_rows
from batchwright.operators.history import existing_at
from batchwright.operators.imports import imported_tags, missing_links
from batchwright.operators.selection import approval_keys
from batchwright.operators.tags import tag_profile
from batchwright.plans.batching import fixed_plan
from batchwright.plans.exporting import case_rows, contact_rows
from batchwright.session import run_dir, shared_dir
from batchwright.sources.tables import CRM_TABLES, CrmTables


def _exports(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Case rows (with the case's row ``id``) and contact rows of the next run."""
    plan = fixed_plan(CrmTables(spark, tables_dir))
    return (case_rows(spark, tables_dir, numbered=False, batch_plan=plan, keep=("id",)),
            contact_rows(spark, tables_dir, numbered=False, batch_plan=plan))


def import_tag_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags that the next run's workbooks give to records which lack them: ``model_type,
    model_id, tag_name`` and whether a tag of that name exists."""
    t = CrmTables(spark, tables_dir)
    return missing_links(imported_tags(*_exports(spark, tables_dir)), t.model_tags, t.tags)


def entity_import_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities to which case rows give different values, of which the last imported one
    would win: their rows and the number of different values per column, NULL being
    one. One aggregation; a set of values grows only with an entity's different ones."""
    def values(column: str) -> Column:
        return F.size(F.collect_set(F.struct(column))).cast("bigint")

    counts = {"n_tags": "entity_tags", "n_years": "entity_years_machines_approved_for_engagement",
              "n_totals": "entity_total_machines", "n_actionable": "entity_actionable_machines"}
    rows = case_rows(spark, tables_dir, numbered=False).where(F.col("entity_id").isNotNull())
    return (rows.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                          *(values(column).alias(name) for name, column in counts.items()))
            .where(F.greatest(*counts) > 1))


def mailing_list(contacts: DataFrame, people: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(addresses, unreachable)`` for exported ``contacts`` with the e-mails of
    ``people``: each address once, with the smallest contact that has it and the number
    of those that do, and the contacts without an address. Numbers and rows together
    make up ``contacts``."""
    address = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    reached = contacts.join(people.select(F.col("id").alias("contact_id"), address.alias("address")),
                            "contact_id", "left")
    has_one = F.coalesce(F.col("address") != "", F.lit(False))
    first = F.min(F.struct("contact_id", "market", "contact_tags")).alias("first")
    return (reached.where(has_one).groupBy("address").agg(first, F.count(F.lit(1)).alias("n_contacts"))
            .select("address", "first.*", "n_contacts"), reached.where(~has_one).drop("address"))


def contact_mailing_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that the contact export's scheduled e-mails reach. Contacts without one
    are written to the table ``unreachable`` of a new folder below the shared folder."""
    folder = run_dir(spark, "mailing-list")
    contact_rows(spark, tables_dir, numbered=False).write.parquet(f"{folder}/exported")
    addresses, unreachable = mailing_list(spark.read.parquet(f"{folder}/exported"), CrmTables(spark, tables_dir).contacts)
    unreachable.write.parquet(f"{folder}/unreachable")
    return addresses


def export_exclusion_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported cases and contacts that are on hold, marked EDU or GOV, or belong to
    deleted records, by their own tags and by those of their entity."""
    t = CrmTables(spark, tables_dir)
    cases, contacts = _exports(spark, tables_dir)
    columns = ("record_id", "market", "entity_id")
    records = {KIND_CASES: (CASE, cases.select(F.col("id").alias("record_id"), *columns[1:]).distinct()),
               KIND_CONTACTS: (CONTACT, contacts.select(F.col("contact_id").alias("record_id"), *columns[1:]))}
    entities = t.entities.select(F.col("id").alias("entity_id"), F.col("deleted_at").isNotNull().alias("deleted"))
    approved = (t.cases.join(approval_keys(t.approvals), "case_id", "left_semi").where(F.col("entity_id").isNotNull())
                .groupBy("entity_id").agg(F.bool_and(F.col("deleted_at").isNotNull()).alias("all_deleted")))

    def flags(kind: str, key: str, rows: DataFrame, prefix: str) -> DataFrame:
        found = tag_profile(t.model_tags, t.tags, kind, ("unq_reason", "investigation_on_hold"),
                            records=rows.select(key).where(F.col(key).isNotNull()))
        return found.select(F.col("model_id").alias(key), F.col("unq_reason").alias(f"{prefix}_reason"),
                            F.col("investigation_on_hold").isNotNull().alias(f"{prefix}_hold"))

    def reviewed(name: str) -> DataFrame:
        kind, rows = records[name]
        joined = (rows.join(flags(kind, "record_id", rows, "own"), "record_id", "left")
                  .join(flags(ENTITY, "entity_id", rows, "entity"), "entity_id", "left")
                  .join(entities, "entity_id", "left").join(approved, "entity_id", "left"))
        yes = lambda column: F.coalesce(column, F.lit(False))
        return joined.select(
            F.lit(name.removesuffix("s")).alias("kind"), *columns, yes(F.col("deleted")).alias("entity_deleted"),
            (yes(F.col("all_deleted")) if name == KIND_CONTACTS else F.lit(False)).alias("only_deleted_cases"),
            (yes(F.col("own_hold")) | yes(F.col("entity_hold"))).alias("on_hold"),
            F.greatest("own_reason", "entity_reason").alias("unq_reason"))

    return reviewed(KIND_CASES).union(reviewed(KIND_CONTACTS)).where(
        "entity_deleted OR only_deleted_cases OR on_hold OR unq_reason IS NOT NULL")


def _run_tags(t: CrmTables, plan: DataFrame) -> DataFrame:
    """``kind, record_id, tags`` of every exported case and contact under ``plan``."""
    cases = case_export_rows(t.cases, t.model_tags, t.tags, t.approvals, t.account_managers,
                             plan.select("market", F.col("next_batch_no").alias("batch_no")), numbered=False, keep=("id",))
    contacts = contact_export_rows(t.contacts, t.cases, t.model_tags, t.tags, t.approvals, plan, numbered=False)
    return (cases.select(F.lit("case").alias("kind"), F.col("id").alias("record_id"), F.col("entity_tags").alias("tags"))
            .union(contacts.select(F.lit("contact"), "contact_id", "contact_tags")).distinct())


def outreach_run_changes(spark: SparkSession, tables_dir: str,
                         before: dt.datetime = dt.datetime(2024, 12, 1)) -> DataFrame:
    """Cases and contacts that a run now tags differently from one at ``before``, rebuilt
    from creation and deletion times: ``kind, record_id, change, tags_before, tags_now``.
    A market without a batch at ``before`` had no rows then."""
    shared_dir(spark)
    t = CrmTables(spark, tables_dir)
    then = CrmTables(spark, tables_dir, {name: existing_at(t.get(name), before) for name in CRM_TABLES})
    latest = market_latest_batch(campaign_latest_batch(then.tags, then.model_tags, then.entities, then.campaigns,
                                                       then.campaign_targets))
    state = latest.withColumn("batch_no", batch_number("batch_name")).where(F.col("batch_no").isNotNull())
    old = _run_tags(then, batch_plan(state).checkpoint()).withColumnRenamed("tags", "tags_before")
    new = _run_tags(t, fixed_plan(t)).withColumnRenamed("tags", "tags_now")
    change = (F.when(F.col("tags_before").isNull(), "added").when(F.col("tags_now").isNull(), "removed")
              .otherwise("changed"))
    return (old.join(new, ["kind", "record_id"], "full").where(~F.col("tags_before").eqNullSafe(F.col("tags_now")))
            .select("kind", "record_id", change.alias("change"), "tags_before", "tags_now"))
