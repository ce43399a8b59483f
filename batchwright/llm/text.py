"""Column helpers shared by the corpus operators.

A document table has at least ``doc_id`` and ``text``; every other column is
carried or ignored. A NULL text counts as the empty text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.session import run_dir

#: Runs of the six ASCII blanks that separate words.
GAP = r"[\x20\x09-\x0D]+"
_BLANKS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row. A plain column
    reference inside a lambda can be replaced by its whole expression when Spark
    merges projections, and would then be computed anew for each array element."""
    return F.transform(F.array(value), body)[0]


def whole_text(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of ``text`` in order, none for a NULL or blank text."""
    trimmed = F.btrim(whole_text(text), F.lit(_BLANKS))
    return F.when(trimmed != "", F.split(trimmed, GAP)).otherwise(F.array().cast("array<string>"))


def total(numbers: Column) -> Column:
    """Sum of an array of integers, as a long."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda a, x: a + x)


def sampled(docs: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` documents (all of a smaller table), chosen by a hash of the
    document so that reruns choose alike."""
    n = docs.count()
    if n <= rows:
        return docs
    slot = F.pmod(F.xxhash64(F.lit("sample"), "doc_id", F.length("text")), F.lit(1_000_000_007))
    return docs.where(slot < int(1_000_000_007 * rows / n))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back:
    later steps see the same rows even if an executor is lost, and do not repeat
    the work. The files go when the session's JVM ends."""
    spark = df.sparkSession
    path = run_dir(spark, purpose)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hpath)
    df.write.option("compression", "zstd").parquet(f"{path}/rows")
    return spark.read.schema(df.schema).parquet(f"{path}/rows")


def keep_rows(docs: DataFrame, survivors: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``survivors`` (``doc_id, text_hash, copies``) names
    by id and text hash, columns unchanged. Rows repeated with the same id and
    text are one document: one of them stays."""
    ids = survivors.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
                           F.col("copies").alias("_copies"))
    match = (docs["doc_id"].eqNullSafe(F.col("_id"))
             & (F.xxhash64(whole_text(docs["text"])) == F.col("_hash")))
    alone = docs.join(ids.where("_copies = 1"), match, "left_semi")
    if ids.where("_copies > 1").isEmpty():
        return alone
    repeated = docs.join(ids.where("_copies > 1"), match).dropDuplicates(["_id", "_hash"])
    return alone.unionByName(repeated.select(*docs.columns))
