"""Row numbers within groups, computed without sending a group to one task.

A window ``row_number() OVER (PARTITION BY market ORDER BY ...)`` moves every
row of a market into one task; with four markets that is four tasks however
large the cluster. ``number_rows`` instead range-partitions the rows on
``(group, order)`` so every task sorts a slice, tags each row with its slice
and position, and adds the sizes of the earlier slices of the same group. Only
a table of slice sizes (at most one row per slice and group boundary) is
gathered and broadcast.

The sorted, position-tagged rows are checkpointed to the shared folder before
the slice sizes are taken, so both uses see the same rows in the same slices
even when a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchwright.session import shared_dir


def _asc(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                name: str = "row_no") -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``group`` following ``order``
    (ascending, NULLs last). ``order`` should make the order total; rows that
    tie on every key are numbered in an arbitrary but fixed order."""
    spark = df.sparkSession
    shared_dir(spark)
    keys = [_asc(c) for c in (*group, *order)]
    tagged = (df.repartitionByRange(*keys)
              .sortWithinPartitions(*keys)
              .withColumn("_slice", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = (tagged.groupBy("_slice", *group)
             .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", *group, "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # Slices hold contiguous key ranges, so this table has at most
    # (slices + groups) rows: bounded by the shuffle partition count.
    joined = tagged.join(F.broadcast(offsets), ["_slice", *group])
    number = (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast("int")
    return joined.withColumn(name, number).drop("_slice", "_pos", "_first", "_before")
