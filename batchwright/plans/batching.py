"""Jobs that work out each market's current batch and the batch it exports next."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.constants import KIND_CASES, KIND_CONTACTS, MARKETS
from batchwright.functions.expressions import case_tag_string as case_tags_expr
from batchwright.functions.expressions import export_file_name as file_name_expr
from batchwright.operators import batches as ops
from batchwright.operators import history
from batchwright.session import shared_dir
from batchwright.sources.tables import CrmTables


def _chain_tables(t: CrmTables) -> tuple[DataFrame, ...]:
    return t.tags, t.model_tags, t.entities, t.campaigns, t.campaign_targets


def state(spark: SparkSession, tables_dir: str, numeric: bool = False,
          markets: Sequence[str] = MARKETS) -> DataFrame:
    return ops.market_batch_state(*_chain_tables(CrmTables(spark, tables_dir)),
                                  markets=markets, numeric=numeric)


def plan(spark: SparkSession, tables_dir: str, held: Sequence[str] = (),
         numeric: bool = False) -> DataFrame:
    return ops.batch_plan(state(spark, tables_dir, numeric), held)


def fixed_plan(t: CrmTables, held: Sequence[str] = (), numeric: bool = False) -> DataFrame:
    """The batch plan, computed and validated for every market once and
    checkpointed to the shared folder, so every export of a job reads the same
    numbers without recomputing the batch state from the tag links."""
    shared_dir(t.spark)
    state = ops.market_batch_state(*_chain_tables(t), numeric=numeric)
    return ops.batch_plan(state, held).checkpoint(eager=True)


def market_batch_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current batch of each market, batch tags compared as text."""
    return state(spark, tables_dir)


def market_batch_state_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current batch of each market, batch tags ranked by their number."""
    return state(spark, tables_dir, numeric=True)


def batch_plan(spark: SparkSession, tables_dir: str, held: Sequence[str] = ("Peru",)) -> DataFrame:
    """Next batch numbers with Peru held on its current batch."""
    return plan(spark, tables_dir, held)


def next_batch_number(spark: SparkSession, tables_dir: str,
                      held: Sequence[str] = ("Peru", "UAE")) -> DataFrame:
    """Next batch numbers with Peru and UAE held."""
    return plan(spark, tables_dir, held).select("market", "batch_no", "next_batch_no")


def held_market_split(spark: SparkSession, tables_dir: str,
                      held: Sequence[str] = ("Peru",)) -> DataFrame:
    """Which markets are held and which advance."""
    return ops.held_market_split(state(spark, tables_dir), held)


def campaign_latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest batch tag name per campaign name, compared as text."""
    latest = ops.campaign_latest_batch(*_chain_tables(CrmTables(spark, tables_dir)))
    return latest.select("campaign_name", "highest_batch_name")


def market_latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market, the batch name of the matching campaign whose name sorts last."""
    latest = ops.campaign_latest_batch(*_chain_tables(CrmTables(spark, tables_dir)))
    return ops.market_latest_batch(latest)


def campaign_prefix_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (market, campaign name) pair where the name starts with the market."""
    latest = ops.campaign_latest_batch(*_chain_tables(CrmTables(spark, tables_dir)))
    return ops.campaign_prefix_join(latest).select("market", "campaign_name",
                                                   "highest_batch_name")


def campaign_chain_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct live campaign, entity and batch tag combinations."""
    return ops.campaign_chain(*_chain_tables(CrmTables(spark, tables_dir)))


def case_tag_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case tag string of each market for its next batch."""
    return plan(spark, tables_dir).select("market", case_tags_expr("next_batch_no")
                                          .alias("case_tags"))


def file_names(plan_df: DataFrame, prefix: str, contact_number: str = "batch_no") -> DataFrame:
    """Workbook names per market and kind: cases under the next number,
    contacts under the column ``contact_number``, the current one by default."""
    cases = plan_df.select("market", F.lit(KIND_CASES).alias("kind"),
                           F.col("next_batch_no").alias("batch_no"),
                           file_name_expr(prefix, "market", "next_batch_no", KIND_CASES)
                           .alias("file_name"))
    contacts = plan_df.select("market", F.lit(KIND_CONTACTS).alias("kind"),
                              F.col(contact_number).alias("batch_no"),
                              file_name_expr(prefix, "market", contact_number, KIND_CONTACTS)
                              .alias("file_name"))
    return cases.unionByName(contacts)


def export_file_name(spark: SparkSession, tables_dir: str, prefix: str = "Export",
                     held: Sequence[str] = ("Peru",)) -> DataFrame:
    """Names of the workbooks a run writes, with Peru held."""
    return file_names(plan(spark, tables_dir, held), prefix).select("market", "kind",
                                                                    "file_name")


def batch_state_history(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2021, 2, 1),
                        last: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Current batch of each market at every month start, to see how fast they advance."""
    return history.batch_state_history(*_chain_tables(CrmTables(spark, tables_dir)), first, last)
