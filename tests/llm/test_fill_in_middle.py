"""Rearranged texts against a step-by-step version, and exact restoration."""

import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from batchwright.llm import fill_in_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _plain(doc_id, text, share):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= share:
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    form, output = (("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 80 else
                    ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}"))
    return doc_id, len(units), form, len(prefix), len(middle), output


def _odd_texts(rows):
    texts = [r[1] for r in rows]
    texts += ["a <P> mark", "almost <P a <S", " \t", "  ends in blanks \n\n", "\U0001F600 é́ 漢字 < > x", "<", "a\x85b c\x1cd"]
    return [(None if i == 3 else i, t) for i, t in enumerate(texts * 4)]


def test_texts_are_cut_and_rearranged(spark, rows):
    made = _odd_texts(rows)
    docs = spark.createDataFrame(made, "doc_id bigint, text string")
    for share in (50, 100):
        found = fill_in_middle.rearranged(docs, share=share).collect()
        assert Counter(map(tuple, found)) == Counter(_plain(*r, share) for r in made)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_every_text_is_restored(spark, rows):
    made = _odd_texts(rows)
    docs = spark.createDataFrame(made, "doc_id bigint, text string")
    back = fill_in_middle.rearranged(docs, share=100).select(
        "doc_id", fill_in_middle.restored(F.col("output"), F.col("form")))
    assert Counter(map(tuple, back.collect())) == Counter((i, t or "") for i, t in made)


def test_tables_with_other_columns_or_no_rows(docs, no_docs):
    extra = docs.withColumns({c: F.lit(1) for c in ("n", "form", "cut", "output")})
    assert extra.count() == fill_in_middle.rearranged(extra).count()
    assert fill_in_middle.rearranged(no_docs).count() == 0
