"""A small hand-worked CRM dataset whose expected export results were worked
out by hand. Names, e-mail addresses and phone numbers are made up for the
tests."""

import datetime as dt
import os

from batchwright.sources.tables import SCHEMAS

T0 = dt.datetime(2022, 1, 1)
DEL = dt.datetime(2023, 6, 1)

TAGS = [  # id, name, category, deleted
    (1, "Japan", 1, False), (2, "Peru", 1, False), (3, "Philippines", 1, False),
    (4, "UAE", 1, False), (11, "Kanto", 3, False), (21, "Batch 2", 2, False),
    (22, "Batch 9", 2, False), (23, "Batch 10", 2, False), (24, "Batch 99", 2, True),
    (31, "Reviewed", 4, False), (32, "Approved", 4, False), (41, "EDU", 5, False),
    (42, "GOV", 5, False), (43, "Investigation On-Hold", 5, False),
]
ENTITIES = [(1, False), (2, False), (3, False), (4, False), (5, True), (6, False)]
CAMPAIGNS = [(1, "Japan 2024", False), (2, "JAPAN 2025", False), (3, "Peru 2024", False),
             (4, "philippines a", False), (5, "UAE 2024", False), (6, "UAE 2025", True)]
TARGETS = [(1, 1, False), (2, 6, False), (3, 2, False), (3, 5, False), (4, 3, False),
           (4, 1, True), (5, 4, False), (6, 1, False)]
CASES = [(1, "100#1", 1, False), (2, "200#1", 2, False), (3, "500#1", 5, False),
         (4, "600#1", 6, True), (5, "300#1", 3, False), (6, "400#1", 4, False)]
CONTACTS = [(1, 1, False), (2, 1, False), (3, 1, False), (4, 1, True), (5, 2, False),
            (6, 5, False), (7, 6, False), (8, 3, False), (9, 4, False)]
# record type, record id, tag id, deleted
LINKS = (
    [("Entity", 1, t, False) for t in (1, 11, 22, 23, 31, 32, 41, 42, 43)]
    + [("Entity", 2, t, False) for t in (2, 21, 24)]
    + [("Entity", 3, t, False) for t in (3, 21)]
    + [("Entity", 4, 4, False), ("Entity", 4, 21, False), ("Entity", 4, 22, True)]
    + [("Entity", 5, 2, False), ("Entity", 5, 22, False)]
    + [("Entity", 6, 1, False), ("Entity", 6, 21, False)]
    + [("Case", 1, 1, False), ("Case", 1, 11, False), ("Case", 2, 1, False),
       ("Case", 2, 2, False), ("Case", 3, 2, False), ("Case", 4, 1, False),
       ("Case", 6, 4, False)]
    + [("Contact", 2, 21, False), ("Contact", 3, 21, True), ("Contact", 5, 24, False)]
)
APPROVALS = [("100#1", "2022", 3, 5), ("200#1", "2024", 1, 2), ("200#1", "2023", 4, 2),
             ("500#1", None, None, 1), ("600#1", "2021", 2, 2), ("300#1", "2020", 1, 1),
             ("999#9", "2024", 1, 1)]
MANAGERS = [("Japan", "Manager J", "j@crm.example.com", "+81 0"),
            ("Peru", "Manager P", "p@crm.example.com", "+51 0"),
            ("Philippines", "Manager H", "h@crm.example.com", "+63 0"),
            ("UAE", "Manager U", "u@crm.example.com", "+971 0"),
            ("Chile", "Manager C", "c@crm.example.com", None)]


def _d(flag):
    return DEL if flag else None


def write_golden_tables(spark, folder: str) -> str:
    rows = {
        "tags": [(i, n, c, T0, T0, _d(d)) for i, n, c, d in TAGS],
        "entities": [(i, f"Entity {i}", None, T0, T0, _d(d)) for i, d in ENTITIES],
        "campaigns": [(i, n, T0, T0, _d(d)) for i, n, d in CAMPAIGNS],
        "campaign_targets": [(k + 1, c, e, T0, _d(d)) for k, (c, e, d) in enumerate(TARGETS)],
        "cases": [(i, k, e, "Open", T0, T0, _d(d)) for i, k, e, d in CASES],
        "contacts": [(i, e, None, None, None, None, T0, T0, _d(d)) for i, e, d in CONTACTS],
        "model_tags": [(k + 1, t, m, g, T0, T0, _d(d)) for k, (t, m, g, d) in enumerate(LINKS)],
        "approvals": [(c, y, q, a, "approved_cases_0001.xlsx", k + 2)
                      for k, (c, y, q, a) in enumerate(APPROVALS)],
        "account_managers": MANAGERS,
    }
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
