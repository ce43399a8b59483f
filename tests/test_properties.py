"""Properties of the exports that hold whatever the data layout."""

import os

import pytest
from pyspark.sql import functions as F

from batchwright.plans import exporting
from batchwright.sources.tables import SCHEMAS, read_table
from golden import write_golden_tables
from sql_check import normalized


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_partitioning_changes_nothing(spark, mid_dir):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                             "spark.sql.files.maxPartitionBytes")}
    results = []
    try:
        for shuffle, max_bytes in (("3", "134217728"), ("23", "4096")):
            spark.conf.set("spark.sql.shuffle.partitions", shuffle)
            spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
            results.append((normalized(exporting.case_export(spark, mid_dir).collect()),
                            normalized(exporting.contact_export(spark, mid_dir).collect())))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert results[0] == results[1]


def _copy_tables(spark, source, target, **replaced):
    for name in SCHEMAS:
        df = replaced.get(name, read_table(spark, source, name))
        df.write.parquet(os.path.join(target, f"{name}.parquet"))
    return target


def test_repeated_approvals_do_not_change_contacts(spark, mid_dir, tmp_path):
    approvals = read_table(spark, mid_dir, "approvals")
    shifted = approvals.withColumn("sheet_row", F.col("sheet_row") + 100000)
    doubled = _copy_tables(spark, mid_dir, str(tmp_path / "t"),
                           approvals=approvals.unionByName(shifted))
    assert normalized(exporting.contact_export(spark, doubled).collect()) == \
        normalized(exporting.contact_export(spark, mid_dir).collect())


def test_tagging_exported_contacts_empties_the_next_run(spark, tmp_path):
    golden = write_golden_tables(spark, str(tmp_path / "golden"))
    exported = exporting.contact_export(spark, golden)
    assert exported.count() > 0
    tags = read_table(spark, golden, "tags").where("deleted_at IS NULL")
    batch_tags = tags.select(F.col("id").alias("tag_id"), F.col("name").alias("tag"))
    links = read_table(spark, golden, "model_tags")
    new_links = (exported.select("contact_id", F.concat(F.lit("Batch "), F.col("batch_no")
                                                        .cast("string")).alias("tag"))
                 .join(batch_tags, "tag")
                 .select((F.col("contact_id") + 100000).alias("id"),
                         F.lit("Contact").alias("model_type"),
                         F.col("contact_id").alias("model_id"), "tag_id",
                         F.current_timestamp().alias("created_at"),
                         F.current_timestamp().alias("updated_at"),
                         F.lit(None).cast("timestamp").alias("deleted_at")))
    assert new_links.count() == exported.count()
    tagged = _copy_tables(spark, golden, str(tmp_path / "tagged"),
                          model_tags=links.unionByName(new_links))
    assert exporting.contact_export(spark, tagged).count() == 0
