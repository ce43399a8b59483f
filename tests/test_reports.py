"""Selections, previews and reports, worked out by hand on the small dataset of ``golden``."""

import pytest

from batchwright.plans import auditing, batching, exporting, selecting, tagging
from batchwright.sources.tables import SCHEMAS
from golden import write_golden_tables

MAIL = "Send Scheduled Emails"
BOOK = "approved_cases_0001.xlsx"


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden_tables(spark, str(tmp_path_factory.mktemp("reports")))


EXPECTED = [
    # Entity 5 is deleted, which the profile does not look at.
    (tagging.market_filter, {(2, "Peru", None, "Batch 2"), (5, "Peru", None, "Batch 9")}),
    # Case 4 is deleted and case 5 has no tags; of two countries the greater counts.
    (selecting.profile_join, {(1, "100#1", 1, "Japan", "Kanto", None), (2, "200#1", 2, "Peru", None, None),
                              (3, "500#1", 5, "Peru", None, None), (6, "400#1", 4, "UAE", None, None)}),
    (selecting.market_plan_join, {(1, "Japan", 9, 10), (2, "Peru", 2, 3), (3, "Peru", 2, 3), (6, "UAE", 2, 3)}),
    (batching.held_market_split, {("Japan", "Batch 9", False), ("Peru", "Batch 2", True),
                                  ("Philippines", "Batch 2", False), ("UAE", "Batch 2", False)}),
    (exporting.contact_export_adhoc, {(2, "Peru", 5, f"Peru,Batch 7,{MAIL}"), (5, "Peru", 6, f"Peru,Batch 7,{MAIL}")}),
    (exporting.next_batch_preview, {("Japan", 9, 10, 1, 1, 3), ("Peru", 2, 3, 3, 2, 2),
                                    ("Philippines", 2, 3, 0, 0, 1), ("UAE", 2, 3, 0, 0, 0)}),
    (exporting.export_entity_gaps, {("Japan", 1, 1, 2), ("Peru", 2, 2, 1), ("Peru", 5, 1, 1)}),
    # By number, Batch 10 of Japan follows Batch 9.
    (exporting.case_export_numeric_order, {
        ("Japan", 11, 1, 1, "100#1", f"Japan,Kanto,Batch 11,{MAIL}", "Client Approved,Batch 11", BOOK, 2),
        ("Peru", 3, 1, 2, "200#1", f"Peru,Batch 3,{MAIL}", "Client Approved,Batch 3", BOOK, 4),
        ("Peru", 3, 2, 2, "200#1", f"Peru,Batch 3,{MAIL}", "Client Approved,Batch 3", BOOK, 3),
        ("Peru", 3, 3, 5, "500#1", f"Peru,Batch 3,{MAIL}", "Client Approved,Batch 3", BOOK, 5)}),
    (exporting.contact_export_numeric_order, {
        ("Japan", 10, 1, 1, 1, f"Japan,Kanto,Batch 10,{MAIL}"), ("Japan", 10, 2, 1, 3, f"Japan,Kanto,Batch 10,{MAIL}"),
        ("Japan", 10, 3, 6, 7, f"Japan,Batch 10,{MAIL}"), ("Peru", 2, 1, 2, 5, f"Peru,Batch 2,{MAIL}"),
        ("Peru", 2, 2, 5, 6, f"Peru,Batch 2,{MAIL}"), ("Philippines", 2, 1, 3, 8, f"Philippines,Batch 2,{MAIL}")}),
    (exporting.contact_export_next_batch, {
        ("Japan", 10, 1, 1, 1, f"Japan,Kanto,Batch 10,{MAIL}"), ("Japan", 10, 2, 1, 3, f"Japan,Kanto,Batch 10,{MAIL}"),
        ("Japan", 10, 3, 6, 7, f"Japan,Batch 10,{MAIL}"), ("Peru", 3, 1, 2, 5, f"Peru,Batch 3,{MAIL}"),
        ("Peru", 3, 2, 5, 6, f"Peru,Batch 3,{MAIL}"), ("Philippines", 3, 1, 3, 8, f"Philippines,Batch 3,{MAIL}")}),
    (auditing.approval_funnel, {
        ("approval_rows", 7), ("distinct_keys", 6), ("keys_with_case", 5), ("keys_with_live_case", 4),
        ("keys_in_market", 3), ("case_export_rows", 4), ("case_export_entities", 3), ("contact_export_rows", 6)}),
    # Contact 4 is deleted, contact 2 has a batch.
    (auditing.unbatched_contacts_by_market, {("Japan", 4, 3), ("Peru", 2, 2), ("Philippines", 1, 1), ("UAE", 1, 1)}),
    (auditing.batch_distribution, {("Japan", "Batch 9", 1), ("Japan", "Batch 2", 1), ("Peru", "Batch 2", 1),
                                   ("Philippines", "Batch 2", 1), ("UAE", "Batch 2", 1)}),
    (auditing.campaign_batch_coverage, {
        (1, "Japan 2024", 1, 1, "Batch 9"), (2, "JAPAN 2025", 1, 1, "Batch 2"), (3, "Peru 2024", 1, 1, "Batch 2"),
        (4, "philippines a", 1, 1, "Batch 2"), (5, "UAE 2024", 1, 1, "Batch 2")}),
]


@pytest.mark.parametrize("job,want", EXPECTED, ids=[job.__name__ for job, _ in EXPECTED])
def test_rows_worked_out_by_hand(spark, golden, job, want):
    rows = [tuple(r) for r in job(spark, golden).collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_reports_on_faulty_rows(spark, tmp_path):
    folder = write_golden_tables(spark, str(tmp_path))
    add = lambda name, *rows: spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(
        f"{folder}/{name}.parquet")
    # made-up faults: a case tagged Japan in an entity of the Philippines, keys that are missing, empty or padded
    add("model_tags", (900, "Case", 5, 1, None, None, None))
    add("approvals", *[(key, None, None, None, "b.xlsx", row) for row, key in enumerate([None, "", " 100#1", "100#1"], 2)])
    assert [tuple(r) for r in auditing.case_entity_country_mismatch(spark, folder).collect()] == [
        (5, "300#1", 3, "Japan", "Philippines")]
    found = {(r["sheet_file"], r["sheet_row"]): (r["status"], r["repeated_key"])
             for r in auditing.approvals_validation(spark, folder).collect()}
    assert found == {
        (BOOK, 2): ("ok", True), (BOOK, 3): ("ok", True), (BOOK, 4): ("ok", True), (BOOK, 5): ("ok", False),
        (BOOK, 6): ("deleted_only", False), (BOOK, 7): ("ok", False), (BOOK, 8): ("unknown", False),
        ("b.xlsx", 2): ("null_key", False), ("b.xlsx", 3): ("null_key", False), ("b.xlsx", 4): ("blank_padded", False),
        ("b.xlsx", 5): ("ok", True)}
