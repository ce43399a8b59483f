"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of fixed size. The distinct blocks are sorted and
numbered, so equal blocks get one integer name and different blocks never share
one. Adjacent names are then paired and the distinct pairs named in the same way,
until each document is left with a single name: its identity. Two documents have
the same identity exactly when their texts are equal.

Blocks travel once to be told apart; after that only hashes and names do. A hash
that different blocks share is settled by comparing the blocks themselves.

Texts are equal when identical after lower-casing A-Z. NULL counts as empty, so
NULL and empty texts are duplicates of each other. Of equal texts the row with the
largest ``doc_id`` stays (NULL ids come last); among repeated ids, one row.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchwright.llm.text import keep_rows, let, saved, whole_text

BLOCK_BYTES = 16_384


def normalized(text: Column) -> Column:
    return F.translate(whole_text(text), string.ascii_uppercase, string.ascii_lowercase)


def _blocks(data: Column, size: int) -> Column:
    """``data`` (binary) in pieces of ``size`` bytes; one empty piece for no data."""
    last = F.floor(F.greatest(F.octet_length(data) - 1, F.lit(0)) / size).cast("int")
    return F.transform(F.sequence(F.lit(0), last),
                       lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _named(parts: DataFrame) -> DataFrame:
    """``parts`` with ``content`` replaced by its integer ``name``."""
    parts = parts.withColumn("h", F.xxhash64("content"))
    same_hash = Window.partitionBy("h")
    names = saved(
        parts.select("h", "content").distinct()
        .select("h", "content", F.row_number().over(same_hash.orderBy("content")).alias("nth"),
                F.count(F.lit(1)).over(same_hash).alias("sharing"))
        .select("h", F.monotonically_increasing_id().alias("name"),
                F.when(F.col("sharing") > 1, F.col("content")).alias("content")), "block-names")
    # Saved on its own so that Spark sees its size: nearly always no rows at all.
    settled = saved(names.where("content is not null")
                    .select("h", "content", F.col("name").alias("settled")), "block-names")
    plain = names.where("content is null").select("h", "name")
    return (parts.join(settled, ["h", "content"], "left").drop("content")
            .join(plain, "h", "left")
            .withColumn("name", F.coalesce("settled", "name")).drop("h", "settled"))


def document_identities(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``row, doc_id, text_hash, text_sha256, level, name``;
    equal texts have equal ``(level, name)``."""
    once = let(normalized(F.col("text")).cast("binary"), lambda data: F.struct(
        F.sha2(data, 256).alias("sha"), _blocks(data, block_bytes).alias("blocks")))
    parts = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                         F.xxhash64(whole_text(F.col("text"))).alias("text_hash"), once.alias("b"))
             .select("row", F.struct("doc_id", "text_hash", F.col("b.sha").alias("text_sha256")).alias("doc"),
                     F.size("b.blocks").alias("n"), F.posexplode("b.blocks").alias("pos", "content"))
             .withColumn("doc", F.when(F.col("pos") == 0, F.col("doc"))))
    level, done = 0, []
    while True:
        named = saved(_named(parts), "document-names")
        done.append(named.where("n = 1").select("row", "doc.*", F.lit(level).alias("level"), "name"))
        rest = named.where("n > 1")
        if rest.isEmpty():
            break
        pair = F.struct(F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))),
                        F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))))
        parts = (rest.groupBy("row", "n", F.floor(F.col("pos") / 2).cast("int").alias("half"))
                 .agg(F.first("doc", ignorenulls=True).alias("doc"), pair.alias("content"))
                 .select("row", "doc", F.ceil(F.col("n") / 2).cast("int").alias("n"),
                         F.col("half").alias("pos"), "content"))
        level += 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256,
    text_hash``."""
    found = document_identities(docs, block_bytes)
    groups = saved(found.groupBy("level", "name")
                   .agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                        F.count(F.lit(1)).alias("group_size")), "duplicate-groups")
    return (found.join(groups, ["level", "name"])
            .select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256", "text_hash"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each set of equal texts, columns unchanged."""
    found = saved(exact_duplicates(docs), "exact-duplicates")
    kept = found.where("kept").select("doc_id", "text_hash")
    copies = found.groupBy("doc_id", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    repeated = copies.where("copies > 1")
    survivors = (kept.alias("k").join(repeated.alias("r"), F.expr(
        "k.doc_id <=> r.doc_id and k.text_hash = r.text_hash"), "left")
        .select("k.doc_id", "k.text_hash", F.coalesce("copies", F.lit(1)).alias("copies")))
    return keep_rows(docs, saved(survivors, "survivors"))
