"""Case and contact export jobs, their ordering and their previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.constants import (CASE, CASE_IMPORT_HEADERS, CONTACT_IMPORT_HEADERS, KIND_CASES,
                                   KIND_CONTACTS)
from batchwright.functions.expressions import export_file_name as file_name_expr
from batchwright.operators import exports as ops
from batchwright.operators.tags import tag_profile
from batchwright.operators.exports import ExportSettings
from batchwright.plans.batching import fixed_plan, plan
from batchwright.session import run_dir
from batchwright.sources.tables import CrmTables
from batchwright.sources.workbooks import write_market_workbooks


def case_rows(spark: SparkSession, tables_dir: str, held: Sequence[str] = (),
              numeric: bool = False, settings: ExportSettings = ExportSettings(),
              numbered: bool = True, batch_plan: DataFrame | None = None,
              keep: Sequence[str] = ()) -> DataFrame:
    """Case import rows under each market's next batch number, from
    ``batch_plan`` when the caller already holds the plan."""
    t = CrmTables(spark, tables_dir)
    if batch_plan is None:
        batch_plan = plan(spark, tables_dir, held, numeric)
    batches = batch_plan.select("market", F.col("next_batch_no").alias("batch_no"))
    return ops.case_export_rows(t.cases, t.model_tags, t.tags, t.approvals,
                                t.account_managers, batches, settings, numbered=numbered, keep=keep)


def contact_rows(spark: SparkSession, tables_dir: str, next_batch: bool = False,
                 include_batched: bool = False, numbered: bool = True,
                 batch_plan: DataFrame | None = None) -> DataFrame:
    """Contact import rows under each market's current (or next) batch number,
    from ``batch_plan`` when the caller already holds the plan."""
    t = CrmTables(spark, tables_dir)
    number = "next_batch_no" if next_batch else "batch_no"
    if batch_plan is None:
        batch_plan = plan(spark, tables_dir)
    batches = batch_plan.select("market", F.col(number).alias("batch_no"))
    return ops.contact_export_rows(t.contacts, t.cases, t.model_tags, t.tags, t.approvals,
                                   batches, include_batched, numbered)


def issued(rows: DataFrame, batch_plan: DataFrame, kind: str, number: str) -> DataFrame:
    """Save ``rows``, write them as one workbook per market of the plan (header-only
    for a market without rows) and return the saved rows."""
    spark = rows.sparkSession
    folder = run_dir(spark, f"{kind.lower()}-export")
    rows.write.parquet(f"{folder}/rows")
    saved = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    names = batch_plan.select("market", file_name_expr(ExportSettings().file_prefix, "market",
                                                       number, kind).alias("file_name"))
    headers = CASE_IMPORT_HEADERS if kind == KIND_CASES else CONTACT_IMPORT_HEADERS
    (write_market_workbooks(names, saved, f"{folder}/workbooks", headers)
     .write.parquet(f"{folder}/manifest"))
    return saved


def _issued_contacts(spark: SparkSession, tables_dir: str, number: str = "batch_no",
                     include_batched: bool = False) -> DataFrame:
    p = fixed_plan(CrmTables(spark, tables_dir))
    rows = contact_rows(spark, tables_dir, number == "next_batch_no", include_batched, batch_plan=p)
    return issued(rows, p, KIND_CONTACTS, number)


def case_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case import rows of every market's next batch, all markets advancing; also
    written as one workbook per market in a new folder under the shared folder."""
    p = fixed_plan(CrmTables(spark, tables_dir))
    return issued(case_rows(spark, tables_dir, batch_plan=p), p, KIND_CASES, "next_batch_no")


def case_export_held(spark: SparkSession, tables_dir: str,
                     held: Sequence[str] = ("Peru",)) -> DataFrame:
    """Case export and workbooks with Peru held on its current batch number."""
    p = fixed_plan(CrmTables(spark, tables_dir), held)
    return issued(case_rows(spark, tables_dir, batch_plan=p), p, KIND_CASES, "next_batch_no").select(
        "market", "batch_no", "file_row", "entity_id", "case_id", "entity_tags", "case_tags",
        "revenue_opportunity_invoice_item_0_quantity", "entity_total_machines", "sheet_file",
        "sheet_row")


def case_export_numeric_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case export whose batch numbers come from numerically ranked batch tags."""
    return case_rows(spark, tables_dir, numeric=True).select(
        "market", "batch_no", "file_row", "entity_id", "case_id", "entity_tags", "case_tags",
        "sheet_file", "sheet_row")


def contact_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbatched contacts of approved entities under each market's current batch,
    also written as workbooks."""
    return _issued_contacts(spark, tables_dir)


def contact_export_with_batched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact export that keeps contacts already carrying a batch tag."""
    return _issued_contacts(spark, tables_dir, include_batched=True)


def contact_export_next_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact export labelled with the case export's next batch numbers."""
    return _issued_contacts(spark, tables_dir, "next_batch_no")


def contact_export_adhoc(spark: SparkSession, tables_dir: str, market: str = "Peru",
                         batch_no: int = 7, max_sheet_row: int = 21) -> DataFrame:
    """Unbatched Peru contacts for batch 7, approved by the case keys on the
    first rows of the approval workbooks (a hand-picked key list)."""
    t = CrmTables(spark, tables_dir)
    keys = t.approvals.where(F.col("sheet_row") <= max_sheet_row).select("case_id")
    return ops.contact_export_adhoc(t.contacts, t.cases, t.model_tags, t.tags, keys, market,
                                    batch_no)


def contacts_from_key_lists(t: CrmTables) -> DataFrame:
    """Contacts of entities approved by lists of case keys, already batched ones
    included, under the numerically next batch; also written as workbooks. Only the keys
    of the approvals are used; empty ones match nothing."""
    p = fixed_plan(t, numeric=True)
    rows = ops.contact_export_rows(t.contacts, t.cases, t.model_tags, t.tags, t.approvals.where("case_id != ''"),
                                   p.select("market", F.col("next_batch_no").alias("batch_no")),
                                   include_batched=True)
    return issued(rows, p, KIND_CONTACTS, "next_batch_no")


def case_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook row order of the case export."""
    return case_rows(spark, tables_dir).select("market", "file_row", "entity_id", "case_id",
                                               "sheet_file", "sheet_row")


def contact_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook row order of the contact export."""
    return contact_rows(spark, tables_dir).select("market", "file_row", "entity_id",
                                                  "contact_id")


def next_batch_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market, how many case and contact rows the next run would export."""
    p = fixed_plan(CrmTables(spark, tables_dir))
    cases = case_rows(spark, tables_dir, numbered=False, batch_plan=p).groupBy("market").agg(
        F.count(F.lit(1)).alias("n_case_rows"),
        F.countDistinct("entity_id").alias("n_case_entities"))
    contacts = contact_rows(spark, tables_dir, numbered=False, batch_plan=p).groupBy(
        "market").agg(F.count(F.lit(1)).alias("n_contact_rows"))
    # Both sides have at most one row per market.
    out = (p.join(F.broadcast(cases), "market", "left")
           .join(F.broadcast(contacts), "market", "left"))
    return out.select("market", "batch_no", "next_batch_no",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("n_case_rows", "n_case_entities", "n_contact_rows")])


def export_entity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities of the case export with the number of their contacts the
    contact export reaches."""
    p = fixed_plan(CrmTables(spark, tables_dir))
    cases = (case_rows(spark, tables_dir, numbered=False, batch_plan=p)
             .where(F.col("entity_id").isNotNull())
             .groupBy("market", "entity_id").agg(F.count(F.lit(1)).alias("n_case_rows")))
    contacts = contact_rows(spark, tables_dir, numbered=False, batch_plan=p).groupBy(
        "entity_id").agg(F.count(F.lit(1)).alias("n_contacts"))
    return (cases.join(contacts, "entity_id", "left")
            .select("market", "entity_id", "n_case_rows",
                    F.coalesce("n_contacts", F.lit(0)).cast("bigint").alias("n_contacts")))


def contact_export_numeric_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact export under each market's current batch with batch tags ranked by
    their number, the contact-side twin of the numeric case export."""
    t = CrmTables(spark, tables_dir)
    batches = plan(spark, tables_dir, numeric=True).select("market", "batch_no")
    return ops.contact_export_rows(t.contacts, t.cases, t.model_tags, t.tags, t.approvals,
                                   batches)


def rebatched_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the next case export whose case already carries a live batch tag:
    exporting them would put a case into a second batch."""
    t = CrmTables(spark, tables_dir)
    rows = case_rows(spark, tables_dir, numbered=False, keep=("id",))
    batches = (tag_profile(t.model_tags, t.tags, CASE, ("batch",), records=rows.select("id"))
               .where(F.col("batch").isNotNull())
               .select(F.col("model_id").alias("id"), F.col("batch").alias("current_batch")))
    return rows.join(batches, "id").select(
        "market", "batch_no", "entity_id", "case_id", F.col("id").alias("case_row_id"),
        "current_batch", "sheet_file", "sheet_row")
