"""Selecting the cases and contacts that make up a batch.

Approved cases are found by their business key in the approval workbooks.
Every step is a join the optimizer can plan freely: semi joins stand in for
``IN``/``EXISTS``, an anti join for ``NOT EXISTS``. Key lists stay
DataFrames, so a long approval list never lands in the query text or on the
driver; Spark broadcasts it only when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.constants import CONTACT, MARKETS
from batchwright.operators.tags import batched_records, live_rows


def distinct_approvals(approvals: DataFrame) -> DataFrame:
    """One row per workbook row: rows equal in ``sheet_file, sheet_row`` are
    copies of the same extract."""
    return approvals.dropDuplicates(["sheet_file", "sheet_row"])


def approval_keys(approvals: DataFrame) -> DataFrame:
    """Distinct non-NULL case keys of the approval workbooks, as written."""
    key = approvals.columns[0]
    return (approvals.select(F.col(key).cast("string").alias("case_id"))
            .where(F.col("case_id").isNotNull()).distinct())


def approved_semi_join(cases: DataFrame, approvals: DataFrame) -> DataFrame:
    """Live cases whose ``case_id`` equals an approval key exactly."""
    return (live_rows(cases).join(approval_keys(approvals), "case_id", "left_semi")
            .select("id", "case_id", "entity_id"))


def approved_entities(cases: DataFrame, keys: DataFrame) -> DataFrame:
    """Distinct entity ids owning a case, deleted or not, whose key is in ``keys``."""
    return (cases.where(F.col("entity_id").isNotNull())
            .join(keys, "case_id", "left_semi").select("entity_id").distinct())


def exists_semi_join(contacts: DataFrame, cases: DataFrame, keys: DataFrame) -> DataFrame:
    """Live contacts whose parent entity owns an approved case, even a deleted one."""
    owners = approved_entities(cases, keys).withColumnRenamed("entity_id", "parent_entity_id")
    return live_rows(contacts).join(owners, "parent_entity_id", "left_semi").select(
        "id", "parent_entity_id")


def unbatched_anti_join(contacts: DataFrame, model_tags: DataFrame,
                        tags: DataFrame) -> DataFrame:
    """Live contacts without a live ``Contact`` link to a live batch-category tag;
    contacts without any link are kept."""
    batched = batched_records(model_tags, tags, CONTACT).withColumnRenamed("model_id", "id")
    return live_rows(contacts).join(batched, "id", "left_anti").select("id", "parent_entity_id")


def profile_join(records: DataFrame, profiles: DataFrame, key: str = "id") -> DataFrame:
    """Inner join of records to the profile of ``key``; untagged records drop out."""
    return records.join(profiles.withColumnRenamed("model_id", key), key)


def market_filter(profiles: DataFrame, market: str) -> DataFrame:
    """Profiles whose aggregated country is exactly ``market``."""
    return profiles.where(F.col("country") == market)


def in_list_filter(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Rows whose ``column`` equals a value of the one-column frame ``values``.

    The list is a DataFrame rather than literals so that its length never
    burdens the driver or the plan."""
    vals = values.select(F.col(values.columns[0]).alias(column)).where(
        F.col(column).isNotNull())
    return df.join(vals, column, "left_semi")


def approval_left_join(rows: DataFrame, approvals: DataFrame) -> DataFrame:
    """Approval sheet values for each row; repeated keys multiply rows. Rows
    without an approval keep NULL values."""
    sheet = distinct_approvals(approvals).where(F.col("case_id").isNotNull()).select(
        "case_id", "machines_approved_for_engagement", "approved_machines_quantity",
        "all_time_machines", "sheet_file", "sheet_row")
    return rows.join(sheet, "case_id", "left")


def market_plan_join(rows: DataFrame, plan: DataFrame, country: str = "country") -> DataFrame:
    """Gives each row its market's plan columns, matching ``country`` to the
    market exactly; rows outside the markets drop out. The plan has one row per
    market and is broadcast."""
    markets = F.broadcast(plan.withColumnRenamed("market", "_plan_market"))
    return (rows.join(markets, F.col(country) == F.col("_plan_market"))
            .withColumnRenamed("_plan_market", "market"))


def manager_lookup(rows: DataFrame, managers: DataFrame, country: str = "country",
                   markets: Sequence[str] = MARKETS) -> DataFrame:
    """Adds ``manager_name, manager_email, manager_phone`` of the row's market;
    NULL for countries that are not markets. No row is dropped."""
    table = (
        managers.where(F.col("market").isin(*markets))
        .select(F.col("market").alias("_manager_market"), "manager_name", "manager_email",
                "manager_phone"))
    return (rows.join(table, F.col(country) == F.col("_manager_market"), "left")
            .drop("_manager_market"))
