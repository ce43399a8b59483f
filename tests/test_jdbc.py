"""Landing CRM tables from an embedded Derby database (no server, no port)."""

import os

import pytest

from batchwright.plans import exporting
from batchwright.sources.jdbc import land_tables, read_landed
from batchwright.sources.landing import current_version
from batchwright.sources.tables import CRM_TABLES, CrmTables, read_table
from golden import write_golden_tables
from sql_check import normalized

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("jdbc")
    tables = write_golden_tables(spark, str(base / "tables"))
    url = f"jdbc:derby:{base / 'crm'}"
    for name in CRM_TABLES:
        (read_table(spark, tables, name).write.format("jdbc")
         .options(url=url + ";create=true", dbtable=name, **DRIVER).mode("overwrite").save())
    report = land_tables(spark, url, str(base / "landed"), properties=DRIVER, partitions=3)
    return tables, str(base / "landed"), report


def test_landed_tables_equal_source_rows(spark, landed):
    tables, landed_dir, report = landed
    counts = {r["table_name"]: r["n_rows"] for r in report.collect()}
    for name in CRM_TABLES:
        source = read_table(spark, tables, name)
        copy = read_landed(spark, landed_dir, name)
        assert copy.schema == source.schema
        assert normalized(copy.collect()) == normalized(source.collect())
        assert counts[name] == source.count()


def test_model_tags_are_partitioned_by_record_type(spark, landed):
    _, landed_dir, _ = landed
    folder = os.path.join(landed_dir, "model_tags")
    version = current_version(spark, folder)
    parts = sorted(p for p in os.listdir(os.path.join(folder, version)) if "=" in p)
    assert parts == ["model_type=Case", "model_type=Contact", "model_type=Entity"]


def test_exports_from_landed_tables(spark, landed):
    tables, landed_dir, _ = landed
    t = CrmTables.from_landed(spark, landed_dir, extra_dir=tables)
    from batchwright.operators.batches import batch_plan, market_batch_state
    from batchwright.operators.exports import case_export_rows
    plan = batch_plan(market_batch_state(t.tags, t.model_tags, t.entities, t.campaigns,
                                         t.campaign_targets)).selectExpr(
        "market", "next_batch_no AS batch_no")
    got = case_export_rows(t.cases, t.model_tags, t.tags, t.approvals, t.account_managers,
                           plan)
    assert normalized(got.collect()) == normalized(exporting.case_export(spark, tables).collect())


def test_schema_mismatch_fails(spark, tmp_path):
    url = f"jdbc:derby:{tmp_path / 'bad'}"
    spark.createDataFrame([(1, "x")], "id string, name string").write.format("jdbc").options(
        url=url + ";create=true", dbtable="tags", **DRIVER).save()
    with pytest.raises(ValueError, match="declared schema"):
        land_tables(spark, url, str(tmp_path / "landed"), tables=("tags",), properties=DRIVER)
