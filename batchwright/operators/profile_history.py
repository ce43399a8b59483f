"""Country, region and batch of every record over time, as validity periods.

A link counts from the later creation to the earlier deletion of itself and its tag.
Links of one record to tags of the same name are first merged into unbroken spans,
which spreads a record with very many links over its tag names and leaves few rows of
it. Their starts and ends, sorted by record and time, then pass through one sweep that
holds only the names in force.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchwright.constants import CATEGORY_BATCH, CATEGORY_COUNTRY, CATEGORY_REGION
from batchwright.operators.tags import model_type_filter
from batchwright.session import ship_package

CATEGORIES = (CATEGORY_COUNTRY, CATEGORY_REGION, CATEGORY_BATCH)
# Microseconds that stand for "without beginning" and "without end".
BEGINNING, END = -(1 << 63), (1 << 63) - 1
BATCH_ROWS = 10_000


def tag_spans(model_tags: DataFrame, tags: DataFrame, model_type: str) -> DataFrame:
    """The longest spans in which a record of ``model_type`` carries a country, region or
    batch name: ``model_id, category, name, since, until`` in microseconds."""
    def micros(earliest_or_latest: Column, missing: int) -> Column:
        return F.coalesce(F.unix_micros(earliest_or_latest), F.lit(missing))

    dictionary = tags.where(F.col("tag_category_id").isin(*CATEGORIES) & F.col("name").isNotNull()).select(
        F.col("id").alias("tag_id"), F.col("tag_category_id").alias("category"), "name",
        F.col("created_at").alias("tag_created_at"), F.col("deleted_at").alias("tag_deleted_at"))
    group = ["model_id", "category", "name"]
    links = (model_type_filter(model_tags, model_type).where(F.col("model_id").isNotNull())
             .join(dictionary, "tag_id")
             .select(*group, micros(F.greatest("created_at", "tag_created_at"), BEGINNING).alias("since"),
                     micros(F.least("deleted_at", "tag_deleted_at"), END).alias("until"))
             .where("since < until"))
    in_order = Window.partitionBy(*group).orderBy("since")
    ended = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1)) < F.col("since")
    return (links.withColumn("opens", F.coalesce(ended, F.lit(True)).cast("int"))
            .withColumn("span", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*group, "span").agg(F.min("since").alias("since"), F.max("until").alias("until"))
            .drop("span"))


def _periods(changes: Iterator[tuple]) -> Iterator[tuple]:
    """Periods ``model_id, valid_from, valid_to, country, region, batch`` from changes
    ``model_id, at, category, name, starts`` sorted by record and time."""
    for model_id, of_record in groupby(changes, key=lambda change: change[0]):
        in_force = {category: set() for category in CATEGORIES}
        state, since = (None,) * len(CATEGORIES), BEGINNING
        for at, together in groupby(of_record, key=lambda change: change[1]):
            for _, _, category, name, starts in together:
                (in_force[category].add if starts else in_force[category].remove)(name)
            now = tuple(max(names, default=None) for names in in_force.values())
            if now != state:
                if any(value is not None for value in state):
                    yield model_id, since, at, *state
                state, since = now, at
        if any(value is not None for value in state):
            yield model_id, since, END, *state


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c, pa.int64()) for c in ("model_id", "since", "until")]
                       + [(c, pa.string()) for c in ("country", "region", "batch")])
    periods = _periods(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    while part := list(islice(periods, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def profile_history(model_tags: DataFrame, tags: DataFrame, model_type: str) -> DataFrame:
    """``model_id, valid_from, valid_to, country, region, batch``: one row per record and
    longest period in which its greatest country, region and batch names stay the same
    and not all are missing. ``valid_from`` is inclusive and NULL without a beginning,
    ``valid_to`` exclusive and NULL without an end."""
    ship_package(model_tags.sparkSession)
    change = lambda at, starts: F.struct(F.col(at).alias("at"), "category", "name", F.lit(starts).alias("starts"))
    changes = (tag_spans(model_tags, tags, model_type)
               .select("model_id", F.inline(F.array(change("since", True), change("until", False))))
               .where(F.col("at") < END))
    periods = (changes.repartition("model_id").sortWithinPartitions("model_id", "at")
               .mapInArrow(_sweep, "model_id long, since long, until long, country string, region string, batch string"))
    time = lambda column, missing: F.when(F.col(column) != missing, F.timestamp_micros(column))
    return periods.select("model_id", time("since", BEGINNING).alias("valid_from"), time("until", END).alias("valid_to"),
                          "country", "region", "batch")
