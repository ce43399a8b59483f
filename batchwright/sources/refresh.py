"""Bringing landed tables up to date from the rows that changed since the last landing.

Only rows created, updated or deleted since then are read from the source; the filter
reaches the database or the Parquet scan. They are saved first, so counting and merging
see the same rows. The merged table becomes current when its version commits: a stopped
refresh leaves the previous one readable, and a repeated one finds nothing to change.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from batchwright.session import run_dir
from batchwright.sources.jdbc import LANDED_PARTITIONING, read_landed
from batchwright.sources.landing import write_version
from batchwright.sources.tables import CRM_TABLES

_TIMES = ("created_at", "updated_at", "deleted_at")


def changed_since(rows: DataFrame, since: dt.datetime) -> DataFrame:
    """Rows created, updated or deleted at ``since`` or later."""
    return rows.where(reduce(or_, [F.col(c) >= F.lit(since) for c in _TIMES if c in rows.columns]))


def refresh_table(spark: SparkSession, landed_dir: str, name: str, source: DataFrame,
                  since: dt.datetime) -> dict[str, int | str]:
    """Merge the changed rows of ``source`` into the landed table ``name``. Each id is
    then held once. Returns how many ids were inserted, updated and left unchanged,
    and how many rows are live. The landed rows are shuffled once, and counted while the
    merged table is written."""
    path = f"{run_dir(spark, 'changes')}/{name}"
    changed_since(source, since).select(*source.columns).dropDuplicates(["id"]).write.parquet(path)
    changes = spark.read.schema(source.schema).parquet(path)
    landed = read_landed(spark, landed_dir, name)
    columns = landed.columns
    # A landed row that equals a change has its times, so only such rows are compared.
    if changes.select(*columns).subtract(changed_since(landed, since)).isEmpty():
        rows, ids, live = landed.agg(F.count(F.lit(1)), F.countDistinct("id"),
                                     F.count_if(F.col("deleted_at").isNull())).first()
        if rows == ids:
            return {"table_name": name, "n_inserted": 0, "n_updated": 0, "n_unchanged": ids, "n_live": live}
    before = landed.repartition("id").dropDuplicates(["id"]).select("id", F.struct(*columns).alias("_old"))
    pairs = before.join(changes.select("id", F.struct(*columns).alias("_new")), "id", "full_outer")
    old, new = F.col("_old"), F.col("_new")
    updated = old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)
    row = F.coalesce(new, old)
    counts = Observation()
    merged = pairs.observe(counts, F.count_if(old.isNull()).alias("n_inserted"), F.count_if(updated).alias("n_updated"),
                           F.count_if(old.isNotNull() & ~updated).alias("n_unchanged"),
                           F.count_if(row["deleted_at"].isNull()).alias("n_live")).select(row.alias("_row")).select("_row.*")
    write_version(merged, os.path.join(landed_dir, name), LANDED_PARTITIONING.get(name, ()))
    return {"table_name": name} | counts.get


def refresh_tables(spark: SparkSession, landed_dir: str, source: Callable[[str], DataFrame],
                   since: dt.datetime, tables: Sequence[str] = CRM_TABLES) -> DataFrame:
    """Refresh ``tables`` from ``source`` (a function of the table's name) and report one
    row per table."""
    schema = "table_name string, n_inserted bigint, n_updated bigint, n_unchanged bigint, n_live bigint"
    report = [refresh_table(spark, landed_dir, name, source(name), since) for name in tables]
    return spark.createDataFrame(report, schema)
