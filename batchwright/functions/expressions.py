"""Column expressions shared by the export jobs.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchwright.constants import CASE_APPROVAL_TAG, FILE_SUFFIX, SCHEDULING_TAG


def is_live(col: str | Column = "deleted_at") -> Column:
    """A row is live while it carries no deletion time."""
    return (F.col(col) if isinstance(col, str) else col).isNull()


def batch_number(name: str | Column) -> Column:
    """Integer value of the run of digits that ends ``name``; NULL when the name
    does not end in a digit or the number does not fit an int.
    ``'Batch 007'`` gives 7, ``'Batch 12 '`` (trailing blank) gives NULL."""
    c = F.col(name) if isinstance(name, str) else name
    digits = F.regexp_extract(c, r"([0-9]+)\z", 1)
    return F.when(digits != "", digits.try_cast("int"))


def outreach_tag_string(country: str | Column, region: str | Column,
                        batch_no: str | Column | int) -> Column:
    """``country[,region],Batch <n>,Send Scheduled Emails``; NULL without a country.

    An empty region still contributes its element (and comma); a NULL region
    is left out."""
    country = F.col(country) if isinstance(country, str) else country
    region = F.col(region) if isinstance(region, str) else region
    n = F.lit(batch_no) if isinstance(batch_no, int) else (
        F.col(batch_no) if isinstance(batch_no, str) else batch_no)
    batch = F.concat(F.lit("Batch "), n.cast("string"))
    return F.when(country.isNotNull(),
                  F.concat_ws(",", country, region, batch, F.lit(SCHEDULING_TAG)))


def case_tag_string(batch_no: str | Column) -> Column:
    """``Client Approved,Batch <n>`` for the case rows of a batch."""
    n = F.col(batch_no) if isinstance(batch_no, str) else batch_no
    return F.concat(F.lit(f"{CASE_APPROVAL_TAG},Batch "), n.cast("string"))


def export_file_name(prefix: str, market: str | Column, batch_no: str | Column,
                     kind: str) -> Column:
    """Workbook name ``<prefix> - <market> - Batch <n> - <kind suffix>``."""
    market = F.col(market) if isinstance(market, str) else market
    n = F.col(batch_no) if isinstance(batch_no, str) else batch_no
    return F.concat(F.lit(f"{prefix} - "), market, F.lit(" - Batch "), n.cast("string"),
                    F.lit(f" - {FILE_SUFFIX[kind]}"))


def matching_markets(name: str | Column, markets: Iterable[str]) -> Column:
    """Array of the markets whose lower-cased name starts the lower-cased
    ``name`` (no trimming). Exploding it pairs each row with its markets
    without a nested-loop join."""
    c = F.col(name) if isinstance(name, str) else name
    lowered = F.lower(c)
    return F.filter(F.array(*[F.lit(m) for m in markets]),
                    lambda m: lowered.startswith(F.lower(m)))
