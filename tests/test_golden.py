"""Export semantics pinned on the hand-worked dataset."""

import pytest

from batchwright.operators.batches import batch_plan, market_batch_state
from batchwright.plans import batching, exporting, tagging
from batchwright.sources.tables import CrmTables
from golden import write_golden_tables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden_tables(spark, str(tmp_path_factory.mktemp("golden")))


def test_entity_profile(spark, golden):
    rows = {r["model_id"]: r for r in tagging.tag_profile_entity(spark, golden).collect()}
    assert rows[1].asDict() == {"model_id": 1, "country": "Japan", "region": "Kanto",
                                "batch": "Batch 9", "unq_reason": "GOV",
                                "investigation_on_hold": "Investigation On-Hold",
                                "decisions": "Reviewed, Approved"}
    assert rows[2].asDict() == {"model_id": 2, "country": "Peru", "region": None,
                                "batch": "Batch 2", "unq_reason": None,
                                "investigation_on_hold": None, "decisions": None}


def test_batch_state_text_and_numeric(spark, golden):
    state = {r["market"]: (r["campaign_name"], r["batch_no"])
             for r in batching.market_batch_state(spark, golden).collect()}
    assert state == {"Japan": ("Japan 2024", 9), "Peru": ("Peru 2024", 2),
                     "Philippines": ("philippines a", 2), "UAE": ("UAE 2024", 2)}
    numeric = {r["market"]: r["batch_no"]
               for r in batching.market_batch_state_numeric(spark, golden).collect()}
    assert numeric == {"Japan": 10, "Peru": 2, "Philippines": 2, "UAE": 2}


def test_plan_with_peru_held(spark, golden):
    plan = {r["market"]: (r["batch_no"], r["is_held"], r["next_batch_no"])
            for r in batching.batch_plan(spark, golden).collect()}
    assert plan == {"Japan": (9, False, 10), "Peru": (2, True, 2),
                    "Philippines": (2, False, 3), "UAE": (2, False, 3)}


def test_unknown_held_market_is_rejected(spark, golden):
    with pytest.raises(ValueError, match="Chile"):
        batching.plan(spark, golden, held=["Chile"])


def test_market_without_batch_fails_naming_it(spark, golden):
    t = CrmTables(spark, golden)
    state = market_batch_state(t.tags, t.model_tags, t.entities, t.campaigns,
                               t.campaign_targets, markets=("Japan", "Chile"))
    with pytest.raises(Exception, match="Chile"):
        batch_plan(state, markets=("Japan", "Chile")).select("market").collect()


def test_case_export_with_peru_held(spark, golden):
    rows = exporting.case_export_held(spark, golden).orderBy("market", "file_row").collect()
    got = [(r["market"], r["file_row"], r["entity_id"], r["case_id"], r["entity_tags"],
            r["case_tags"], r["revenue_opportunity_invoice_item_0_quantity"],
            r["entity_total_machines"]) for r in rows]
    assert got == [
        ("Japan", 1, 1, "100#1", "Japan,Kanto,Batch 10,Send Scheduled Emails",
         "Client Approved,Batch 10", 3, 5),
        ("Peru", 1, 2, "200#1", "Peru,Batch 2,Send Scheduled Emails",
         "Client Approved,Batch 2", 4, 2),
        ("Peru", 2, 2, "200#1", "Peru,Batch 2,Send Scheduled Emails",
         "Client Approved,Batch 2", 1, 2),
        ("Peru", 3, 5, "500#1", "Peru,Batch 2,Send Scheduled Emails",
         "Client Approved,Batch 2", None, 1),
    ]


def test_case_export_constants_and_managers(spark, golden):
    row = exporting.case_export(spark, golden).where("case_id = '100#1'").collect()[0]
    assert row["case_investigation_status"] == "Ready for Engagement"
    assert row["entity_account_manager"] == "Manager J"
    assert row["entity_account_managers"] == row["entity_account_manager_email"] == \
        "j@crm.example.com"
    assert row["revenue_opportunity_invoice_item_0_term"] == 3
    assert row["revenue_opportunity_effective_date"] == "2025-01-15"
    assert row["entity_case_id"] == "100#1"
    assert row["entity_actionable_machines"] == 3


def test_contact_export(spark, golden):
    rows = exporting.contact_export(spark, golden).orderBy("market", "file_row").collect()
    got = [(r["market"], r["file_row"], r["contact_id"], r["contact_tags"]) for r in rows]
    assert got == [
        ("Japan", 1, 1, "Japan,Kanto,Batch 9,Send Scheduled Emails"),
        ("Japan", 2, 3, "Japan,Kanto,Batch 9,Send Scheduled Emails"),
        ("Japan", 3, 7, "Japan,Batch 9,Send Scheduled Emails"),
        ("Peru", 1, 5, "Peru,Batch 2,Send Scheduled Emails"),
        ("Peru", 2, 6, "Peru,Batch 2,Send Scheduled Emails"),
        ("Philippines", 1, 8, "Philippines,Batch 2,Send Scheduled Emails"),
    ]


def test_contact_export_with_batched_keeps_tagged_contact(spark, golden):
    ids = {r["contact_id"] for r in exporting.contact_export_with_batched(spark, golden).collect()}
    assert ids == {1, 2, 3, 5, 6, 7, 8}
