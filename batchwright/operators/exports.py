"""Rows of the case and contact import files.

Both exports run all markets through one plan: the per-market batch numbers
come in as a small table joined on the market, instead of one query per
market. Tag profiles are only computed for the records an export can reach
(cases named in the approvals, entities owning such a case), so the largest
table, the tag links, is shuffled once and only its relevant part is
aggregated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.constants import (CASE, CONTACT, ENTITY, INVESTIGATION_STATUS, MARKETS,
                                   RECIPIENT_TYPE, RO_STATUS)
from batchwright.functions.expressions import case_tag_string, outreach_tag_string
from batchwright.operators.ordering import number_rows
from batchwright.operators.selection import (approval_keys, approved_entities,
                                             distinct_approvals, manager_lookup)
from batchwright.operators.tags import batched_records, live_rows, tag_profile


@dataclass(frozen=True)
class ExportSettings:
    """Values the CRM import expects on every revenue opportunity, and the
    prefix of the workbook names."""

    product: str = "Product A"
    term: int = 3
    effective_date: dt.date = dt.date(2025, 1, 15)
    file_prefix: str = "Export"


def constant_columns(rows: DataFrame, settings: ExportSettings = ExportSettings()) -> DataFrame:
    """Adds the fixed status, product, term and launch date and the two NULL
    placeholders that the approval values fill later."""
    return rows.select(
        *rows.columns,
        F.lit(INVESTIGATION_STATUS).alias("case_investigation_status"),
        F.lit(RECIPIENT_TYPE).alias("recipient_type"),
        F.lit(RO_STATUS).alias("ro_status"),
        F.lit(settings.product).alias("product"),
        F.lit(settings.term).cast("int").alias("term"),
        F.lit(settings.effective_date.isoformat()).alias("effective_date"),
        F.lit(None).cast("string").alias("years_approved"),
        F.lit(None).cast("bigint").alias("quantity"),
    )


def _market_batches(batches: DataFrame) -> DataFrame:
    # One row per market: bounded by the number of markets.
    return F.broadcast(batches.select(F.col("market").alias("_market"),
                                      F.col("batch_no").cast("int").alias("batch_no")))


CASE_ORDER = ("entity_id", "case_id", "machines_approved_for_engagement",
              "approved_machines_quantity", "all_time_machines", "sheet_file", "sheet_row",
              "entity_tags", "id")


def case_export_rows(cases: DataFrame, model_tags: DataFrame, tags: DataFrame,
                     approvals: DataFrame, managers: DataFrame, batches: DataFrame,
                     settings: ExportSettings = ExportSettings(),
                     markets: Sequence[str] = MARKETS, numbered: bool = True,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Import rows for every pair of a live case and an approval row with its
    exact ``case_id``, where the case's own country tag is a market.

    ``batches`` holds ``market, batch_no``: the number each market exports
    under. ``file_row`` numbers each market's rows in workbook order; jobs that
    only count rows pass ``numbered=False`` and get NULL instead. ``keep`` adds
    columns such as ``id``, the case's row id."""
    sheet = distinct_approvals(approvals).where(F.col("case_id").isNotNull()).select(
        "case_id", "machines_approved_for_engagement", "approved_machines_quantity",
        "all_time_machines", "sheet_file", "sheet_row")
    pairs = live_rows(cases).select("id", "case_id", "entity_id").join(sheet, "case_id")
    profiles = tag_profile(model_tags, tags, CASE, ("country", "region"),
                           records=pairs.select("id"))
    rows = (pairs.join(profiles.withColumnRenamed("model_id", "id"), "id")
            .join(_market_batches(batches), F.col("country") == F.col("_market"))
            .withColumnRenamed("_market", "market"))
    rows = manager_lookup(rows, managers, country="market", markets=markets)
    years = F.col("machines_approved_for_engagement")
    quantity = F.col("approved_machines_quantity")
    out = rows.select(
        "market", "batch_no", "id", "entity_id", "case_id",
        F.lit(INVESTIGATION_STATUS).alias("case_investigation_status"),
        F.col("manager_name").alias("entity_account_manager"),
        F.col("manager_email").alias("entity_account_managers"),
        F.col("manager_phone").alias("entity_account_manager_phone"),
        F.col("manager_email").alias("entity_account_manager_email"),
        outreach_tag_string("country", "region", "batch_no").alias("entity_tags"),
        years.alias("entity_years_machines_approved_for_engagement"),
        years.alias("case_years_machines_approved_for_engagement"),
        case_tag_string("batch_no").alias("case_tags"),
        F.lit(RECIPIENT_TYPE).alias("revenue_opportunity_recipient_type"),
        F.lit(RO_STATUS).alias("revenue_opportunity_status"),
        F.lit(settings.product).alias("revenue_opportunity_invoice_item_0_product"),
        F.lit(settings.term).cast("int").alias("revenue_opportunity_invoice_item_0_term"),
        quantity.alias("revenue_opportunity_invoice_item_0_quantity"),
        F.col("manager_name").alias("revenue_opportunity_ro_account_manager"),
        F.lit(settings.effective_date.isoformat()).alias("revenue_opportunity_effective_date"),
        F.col("all_time_machines").alias("entity_total_machines"),
        quantity.alias("entity_actionable_machines"),
        F.col("case_id").alias("entity_case_id"),
        "sheet_file", "sheet_row",
        # sort keys kept until numbered, and what callers may keep
        "region",
        "machines_approved_for_engagement", "approved_machines_quantity", "all_time_machines",
    )
    if not numbered:
        return out.withColumn("file_row", F.lit(None).cast("int")).select(*CASE_EXPORT_COLUMNS, *keep)
    return number_rows(out, ["market"], CASE_ORDER, "file_row").select(*CASE_EXPORT_COLUMNS, *keep)


CASE_EXPORT_COLUMNS = (
    "market", "batch_no", "file_row", "entity_id", "case_id", "case_investigation_status",
    "entity_account_manager", "entity_account_managers", "entity_account_manager_phone",
    "entity_account_manager_email", "entity_tags",
    "entity_years_machines_approved_for_engagement",
    "case_years_machines_approved_for_engagement", "case_tags",
    "revenue_opportunity_recipient_type", "revenue_opportunity_status",
    "revenue_opportunity_invoice_item_0_product", "revenue_opportunity_invoice_item_0_term",
    "revenue_opportunity_invoice_item_0_quantity", "revenue_opportunity_ro_account_manager",
    "revenue_opportunity_effective_date", "entity_total_machines", "entity_actionable_machines",
    "entity_case_id", "sheet_file", "sheet_row",
)

CONTACT_EXPORT_COLUMNS = ("market", "batch_no", "file_row", "entity_id", "contact_id",
                          "contact_tags")


def contact_candidates(contacts: DataFrame, cases: DataFrame, model_tags: DataFrame,
                       tags: DataFrame, keys: DataFrame,
                       include_batched: bool = False) -> DataFrame:
    """Live contacts whose parent entity owns a case (deleted or not) with a key
    in ``keys``, with the parent entity's country and region:
    ``contact_id, entity_id, country, region``. Unless ``include_batched``,
    contacts that already carry a live batch tag are left out."""
    owners = approved_entities(cases, keys)
    people = live_rows(contacts).select(F.col("id").alias("contact_id"),
                                        F.col("parent_entity_id").alias("entity_id"))
    if not include_batched:
        batched = batched_records(model_tags, tags, CONTACT).withColumnRenamed(
            "model_id", "contact_id")
        people = people.join(batched, "contact_id", "left_anti")
    # The profiles only cover owning entities, so the inner join also keeps
    # exactly the contacts of owners.
    profiles = tag_profile(model_tags, tags, ENTITY, ("country", "region"), records=owners)
    return people.join(profiles.withColumnRenamed("model_id", "entity_id"), "entity_id")


def contact_export_rows(contacts: DataFrame, cases: DataFrame, model_tags: DataFrame,
                        tags: DataFrame, approvals: DataFrame, batches: DataFrame,
                        include_batched: bool = False, numbered: bool = True) -> DataFrame:
    """Contact import rows of every market: ``market, batch_no, file_row,
    entity_id, contact_id, contact_tags``, each contact once (``file_row`` is
    NULL unless ``numbered``)."""
    people = contact_candidates(contacts, cases, model_tags, tags, approval_keys(approvals),
                                include_batched)
    rows = (people.join(_market_batches(batches), F.col("country") == F.col("_market"))
            .select(F.col("_market").alias("market"), "batch_no", "entity_id", "contact_id",
                    outreach_tag_string("country", "region", "batch_no").alias("contact_tags")))
    if not numbered:
        return rows.withColumn("file_row", F.lit(None).cast("int")).select(
            *CONTACT_EXPORT_COLUMNS)
    return number_rows(rows, ["market"], ["entity_id", "contact_id"], "file_row").select(
        *CONTACT_EXPORT_COLUMNS)


def contact_export_adhoc(contacts: DataFrame, cases: DataFrame, model_tags: DataFrame,
                         tags: DataFrame, case_keys: DataFrame, market: str,
                         batch_no: int) -> DataFrame:
    """Unbatched contacts of one market for a given batch number and a list of
    approved case keys (a one-column DataFrame): ``entity_id, country,
    contact_id, contact_tags``."""
    keys = case_keys.select(F.col(case_keys.columns[0]).cast("string").alias("case_id")) \
        .where(F.col("case_id").isNotNull())
    people = contact_candidates(contacts, cases, model_tags, tags, keys)
    return (people.where(F.col("country") == market)
            .select("entity_id", "country", "contact_id",
                    outreach_tag_string("country", "region", batch_no).alias("contact_tags")))
