"""Jobs that select approved cases and reachable contacts, one step at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.constants import CASE
from batchwright.operators import exports as export_ops
from batchwright.operators import selection as ops
from batchwright.operators.tags import live_rows, tag_profile
from batchwright.plans.batching import plan
from batchwright.sources.tables import CrmTables


def approval_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct case keys named by the approval workbooks."""
    return ops.approval_keys(CrmTables(spark, tables_dir).approvals)


APPROVAL_KEYS_SQL = "SELECT DISTINCT case_id FROM approvals WHERE case_id IS NOT NULL"


def approved_semi_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live cases whose key appears in the approvals."""
    t = CrmTables(spark, tables_dir)
    return ops.approved_semi_join(t.cases, t.approvals)


APPROVED_LIVE_CASES_SQL = """
SELECT id, case_id, entity_id FROM cases
WHERE deleted_at IS NULL AND case_id IN (SELECT case_id FROM approvals)
"""


def exists_semi_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live contacts whose parent entity owns an approved case, deleted or not."""
    t = CrmTables(spark, tables_dir)
    return ops.exists_semi_join(t.contacts, t.cases, ops.approval_keys(t.approvals))


CONTACTS_OF_APPROVED_ENTITIES_SQL = """
SELECT id, parent_entity_id FROM contacts c
WHERE deleted_at IS NULL AND EXISTS (
  SELECT 1 FROM cases k WHERE k.entity_id = c.parent_entity_id
  AND k.case_id IN (SELECT case_id FROM approvals WHERE case_id IS NOT NULL))
"""


def unbatched_anti_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live contacts without a live batch-category tag."""
    t = CrmTables(spark, tables_dir)
    return ops.unbatched_anti_join(t.contacts, t.model_tags, t.tags)


UNBATCHED_CONTACTS_SQL = """
SELECT id, parent_entity_id FROM contacts c
WHERE deleted_at IS NULL AND NOT EXISTS (
  SELECT 1 FROM model_tags l JOIN tags t ON l.tag_id = t.id
  AND t.deleted_at IS NULL AND t.tag_category_id = 2
  WHERE l.deleted_at IS NULL AND l.model_type = 'Contact' AND l.model_id = c.id)
"""


def _case_profiles(t: CrmTables) -> DataFrame:
    return tag_profile(t.model_tags, t.tags, CASE, ("country", "region", "batch"))


def profile_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live cases joined to their own tag profile."""
    t = CrmTables(spark, tables_dir)
    cases = live_rows(t.cases).select("id", "case_id", "entity_id")
    return ops.profile_join(cases, _case_profiles(t)).select(
        "id", "case_id", "entity_id", "country", "region", "batch")


def approval_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved live cases with every matching approval sheet row."""
    t = CrmTables(spark, tables_dir)
    approved = ops.approved_semi_join(t.cases, t.approvals)
    return ops.approval_left_join(approved, t.approvals).select(
        "id", "case_id", "machines_approved_for_engagement", "approved_machines_quantity",
        "all_time_machines", "sheet_file", "sheet_row")


APPROVED_CASE_SHEET_ROWS_SQL = """
SELECT DISTINCT c.id, c.case_id, a.machines_approved_for_engagement,
  a.approved_machines_quantity, a.all_time_machines, a.sheet_file, a.sheet_row
FROM cases c JOIN approvals a ON a.case_id = c.case_id WHERE c.deleted_at IS NULL
"""


def market_plan_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiled live cases of the markets with their market's batch numbers."""
    t = CrmTables(spark, tables_dir)
    cases = ops.profile_join(live_rows(t.cases).select("id"),
                             tag_profile(t.model_tags, t.tags, CASE, ("country",)))
    return ops.market_plan_join(cases, plan(spark, tables_dir).select(
        "market", "batch_no", "next_batch_no")).select("id", "market", "batch_no",
                                                       "next_batch_no")


def manager_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiled live cases with the account manager of their market."""
    t = CrmTables(spark, tables_dir)
    cases = ops.profile_join(live_rows(t.cases).select("id"),
                             tag_profile(t.model_tags, t.tags, CASE, ("country",)))
    return ops.manager_lookup(cases, t.account_managers).select(
        "id", "country", "manager_name", "manager_email", "manager_phone")


def in_list_filter(spark: SparkSession, tables_dir: str,
                   sheet_file: str = "approved_cases_0002.xlsx") -> DataFrame:
    """Cases, deleted or not, whose key is listed in one approval workbook."""
    t = CrmTables(spark, tables_dir)
    listed = t.approvals.where(F.col("sheet_file") == sheet_file).select("case_id")
    return ops.in_list_filter(t.cases, "case_id", listed).select(
        "id", "case_id", "entity_id", "deleted_at")


LISTED_CASES_SQL = """
SELECT id, case_id, entity_id, deleted_at FROM cases
WHERE case_id IN (SELECT case_id FROM approvals WHERE sheet_file = 'approved_cases_0002.xlsx')
"""


def constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved live cases with the fixed import values and empty placeholders."""
    t = CrmTables(spark, tables_dir)
    approved = ops.approved_semi_join(t.cases, t.approvals).select("id")
    return export_ops.constant_columns(approved)


APPROVED_CASE_CONSTANTS_SQL = f"""
SELECT id, 'Ready for Engagement' AS case_investigation_status, 'Client' AS recipient_type,
  '01. Notification (System)' AS ro_status, 'Product A' AS product,
  CAST(3 AS INTEGER) AS term, '2025-01-15' AS effective_date,
  CAST(NULL AS VARCHAR) AS years_approved, CAST(NULL AS BIGINT) AS quantity
FROM ({APPROVED_LIVE_CASES_SQL})
"""
