"""Declared schemas of the CRM tables and readers for their columnar snapshots.

Every table is read with its declared schema, so a snapshot whose column types
drift fails at the scan instead of producing silently re-typed rows. The
readers stay lazy: filters and column selections of later steps reach the
Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "tags": _schema(("id", T.LongType()), ("name", T.StringType()),
                    ("tag_category_id", T.IntegerType()), ("created_at", _TS),
                    ("updated_at", _TS), ("deleted_at", _TS)),
    "model_tags": _schema(("id", T.LongType()), ("model_type", T.StringType()),
                          ("model_id", T.LongType()), ("tag_id", T.LongType()),
                          ("created_at", _TS), ("updated_at", _TS), ("deleted_at", _TS)),
    "entities": _schema(("id", T.LongType()), ("name", T.StringType()),
                        ("website", T.StringType()), ("created_at", _TS),
                        ("updated_at", _TS), ("deleted_at", _TS)),
    "cases": _schema(("id", T.LongType()), ("case_id", T.StringType()),
                     ("entity_id", T.LongType()), ("status", T.StringType()),
                     ("created_at", _TS), ("updated_at", _TS), ("deleted_at", _TS)),
    "contacts": _schema(("id", T.LongType()), ("parent_entity_id", T.LongType()),
                        ("first_name", T.StringType()), ("last_name", T.StringType()),
                        ("email", T.StringType()), ("phone", T.StringType()),
                        ("created_at", _TS), ("updated_at", _TS), ("deleted_at", _TS)),
    "campaigns": _schema(("id", T.LongType()), ("name", T.StringType()),
                         ("created_at", _TS), ("updated_at", _TS), ("deleted_at", _TS)),
    "campaign_targets": _schema(("id", T.LongType()), ("campaign_id", T.LongType()),
                                ("entity_id", T.LongType()), ("created_at", _TS),
                                ("deleted_at", _TS)),
    "approvals": _schema(("case_id", T.StringType()),
                         ("machines_approved_for_engagement", T.StringType()),
                         ("approved_machines_quantity", T.LongType()),
                         ("all_time_machines", T.LongType()),
                         ("sheet_file", T.StringType()), ("sheet_row", T.IntegerType())),
    "account_managers": _schema(("market", T.StringType()), ("manager_name", T.StringType()),
                                ("manager_email", T.StringType()),
                                ("manager_phone", T.StringType())),
}

# The seven tables that live in the CRM database (approvals come from
# workbooks, account managers from configuration).
CRM_TABLES: tuple[str, ...] = ("tags", "model_tags", "entities", "cases", "contacts",
                               "campaigns", "campaign_targets")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table snapshot ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(base_dir, f"{name}.parquet"))


@dataclass
class CrmTables:
    """Lazy access to the snapshot tables of one folder.

    ``tables.cases`` returns the cases DataFrame; each table is read once per
    instance. Tables can also be supplied directly, e.g. from JDBC or tests.
    """

    spark: SparkSession
    base_dir: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def get(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.base_dir is None:
                raise KeyError(f"table {name!r} was not supplied")
            self.frames[name] = read_table(self.spark, self.base_dir, name)
        return self.frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.get(name)
        raise AttributeError(name)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "CrmTables":
        return cls(spark=spark, base_dir=None, frames=dict(frames))

    @classmethod
    def from_landed(cls, spark: SparkSession, landed_dir: str,
                    extra_dir: str | None = None) -> "CrmTables":
        """The current landed copies of the CRM tables; approvals and account
        managers come from ``extra_dir`` snapshots when given."""
        from batchwright.sources.jdbc import read_landed

        frames = {name: read_landed(spark, landed_dir, name) for name in CRM_TABLES}
        return cls(spark=spark, base_dir=extra_dir, frames=frames)
