"""Landing the CRM tables from the relational database into Parquet.

Each table is read through Spark's JDBC source, split into parallel range
partitions of its id column so no single connection streams a whole large
table, checked against the declared schema, and written as a new version of a
landed table (see ``landing``). Partitioned JDBC reads do not share one
database snapshot; landing first and computing from the landed copy keeps
every later job consistent.
"""

from __future__ import annotations

import math
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.sources.landing import read_current, write_version
from batchwright.sources.tables import CRM_TABLES, SCHEMAS


def _check_schema(name: str, df: DataFrame) -> DataFrame:
    declared = SCHEMAS[name]
    found = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        dtype = found.get(field.name.lower())
        if dtype is None:
            problems.append(f"{field.name} missing")
        elif dtype != field.dataType:
            problems.append(f"{field.name} is {dtype.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"table {name} does not match its declared schema: "
                         + "; ".join(problems))
    by_lower = {f.name.lower(): f.name for f in df.schema.fields}
    return df.select(*[F.col(by_lower[f.name.lower()]).alias(f.name) for f in declared.fields])


#: Rows of one range read, and rows fetched per round trip (drivers default to as few as 10).
RANGE_ROWS = 1_000_000
FETCH_ROWS = "10000"


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: Mapping[str, str] | None = None,
                    partitions: int | None = None, key: str = "id") -> DataFrame:
    """Read ``table`` in parallel ranges of ``key`` (a quoted, case-sensitive column
    name): ``partitions`` of them, or by default one per ``RANGE_ROWS`` rows. Rows
    with a NULL key land in the first range, so nothing is lost."""
    props = {"fetchsize": FETCH_ROWS} | dict(properties or {})
    lo, hi, rows = (spark.read.format("jdbc").options(url=url, **props)
                    .option("query", f'SELECT MIN("{key}") AS lo, MAX("{key}") AS hi, '
                                     f'CAST(COUNT(*) AS BIGINT) AS n FROM {table}')
                    .load().first())
    partitions = partitions or math.ceil(rows / RANGE_ROWS)
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **props)
    if partitions > 1 and lo is not None and hi > lo:
        reader = reader.options(partitionColumn=key, lowerBound=str(lo),
                                upperBound=str(hi + 1), numPartitions=str(partitions))
    return reader.load()


# Landed tables partitioned on disk: every job reads the tag links of one record
# type, so partitioning by it lets the scan skip the other types' files.
LANDED_PARTITIONING = {"model_tags": ("model_type",)}


def land_tables(spark: SparkSession, url: str, landed_dir: str,
                tables: Sequence[str] = CRM_TABLES,
                properties: Mapping[str, str] | None = None,
                partitions: int | None = None) -> DataFrame:
    """Land ``tables`` into ``landed_dir/<table>`` and report what was landed:
    ``table_name, n_rows, n_live, n_distinct_ids`` from the landed copies."""
    reports = []
    for name in tables:
        props = dict(properties or {})
        # Resolving the schema reads no rows; check it before any range query.
        _check_schema(name, spark.read.format("jdbc").options(url=url, dbtable=name, **props)
                      .load())
        source = _check_schema(name, read_jdbc_table(spark, url, name, properties,
                                                     partitions))
        table_dir = os.path.join(landed_dir, name)
        write_version(source, table_dir, LANDED_PARTITIONING.get(name, ()))
        landed = read_landed(spark, landed_dir, name)
        first = landed.columns[0]
        reports.append(landed.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("deleted_at").isNull()).alias("n_live"),
            F.countDistinct(first).alias("n_distinct_ids"),
        ).select(F.lit(name).alias("table_name"), "n_rows", "n_live", "n_distinct_ids"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def read_landed(spark: SparkSession, landed_dir: str, name: str) -> DataFrame:
    """The current landed copy of one CRM table, columns in declared order."""
    df = read_current(spark, os.path.join(landed_dir, name), SCHEMAS[name])
    if df is None:
        raise FileNotFoundError(f"table {name} has not been landed in {landed_dir}")
    return df.select(*SCHEMAS[name].fieldNames())
