"""Fill-in-the-middle training texts: a document's middle part moved to its end.

A text is cut at two of its word borders into prefix, middle and suffix, which are
then written behind marks, suffix first or prefix first. Which documents are
rearranged, how, and where they are cut follow from a hash of seed and ``doc_id``, so
reruns agree. One match of a repeated group over the whole text finds all borders at
once: the regex engine keeps where every repetition ended.

Texts that are empty, NULL or hold one of the marks stay as they are. A NULL
``doc_id`` hashes as an empty one; repeated rows are treated alike. A task holds the
borders of one text at a time, about 100 bytes a word.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.llm.text import whole_text
from batchwright.session import ship_package

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
#: A word with the blanks before it, or the blanks that end a text.
UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
_UNITS = regex.compile(f"({UNIT})*")


def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Number of units, and the code points before the middle and before the suffix.
    The middle lies between the borders that ``first`` and ``second`` choose."""
    out = []
    for t, *chosen in zip(text.to_pylist(), first.to_pylist(), second.to_pylist()):
        ends = [0, *_UNITS.fullmatch(t).ends(1)]
        low, high = sorted(c % len(ends) for c in chosen)
        out.append((len(ends) - 1, ends[low], ends[high]))
    return pa.StructArray.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*out) if out else ((), (), ()), (pa.int64(), pa.int32(), pa.int32()))],
        ["n", "start", "end"])


def rearranged(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every document.

    ``share`` percent of the documents are rearranged, ``suffix_first`` percent of
    those in form ``spm`` (suffix, prefix, middle), the others in form ``psm``. The
    rest keep their text in form ``plain``, without character counts."""
    ship_package(docs.sparkSession)
    cuts = F.arrow_udf(_cuts, "struct<n: bigint, start: int, end: int>")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
    text = whole_text(F.col("text"))
    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | F.contains("text", F.lit(mark))
    form = (F.when((F.col("text") == "") | marked | (number(2) % 100 >= share), "plain")
            .when(number(3) % 100 < suffix_first, "spm").otherwise("psm"))
    cut = (docs.select("doc_id", text.alias("text"))
           .select("doc_id", "text", form.alias("form"), cuts("text", number(0), number(1)).alias("cut")))
    start, end = F.col("cut.start"), F.col("cut.end")
    prefix = F.substring("text", F.lit(1), start)
    middle = F.substring("text", start + 1, end - start)
    suffix = F.substring("text", end + 1, F.length("text"))
    moved = F.col("form") != "plain"
    return cut.select(
        "doc_id", "cut.n", "form", F.when(moved, start).cast("bigint").alias("prefix_chars"),
        F.when(moved, end - start).cast("bigint").alias("middle_chars"),
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    part = lambda i: F.get(F.split(output, "|".join(MARKS)), F.lit(i))
    return (F.when(form == "plain", output).when(form == "psm", F.concat(part(1), part(3), part(2)))
            .otherwise(F.concat(part(2), part(3), part(1))))
