"""Corpus jobs over the ``documents`` table of a folder of Parquet tables.

Every job takes ``(spark, tables_dir)``, reads all documents with their whole
texts and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.llm import exact_duplicates as exact
from batchwright.llm import repeated_stretches, substring_duplicates, tokenization
from batchwright.llm import context_tree, fill_in_middle, mixing, near_duplicates, periodic_runs
from batchwright.llm import personal_data, quality
from batchwright.llm.nearest_vectors import nearest


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each set of equal texts stays."""
    return exact.exact_duplicates(documents(spark, tables_dir)).drop("text_hash")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each text holds personal data, with a digest of the checked formats."""
    docs = documents(spark, tables_dir)
    found = personal_data.personal_data(docs, personal_data.fit_span_model(docs))
    of_kind = lambda k: F.size(F.filter("checked", lambda s: s["kind"] == k)).cast("bigint")
    return found.select(
        "doc_id", *(of_kind(k).alias(f"n_{k}") for k in personal_data.KINDS),
        F.sha2(personal_data.span_text(F.col("checked")), 256).alias("base_sha256"),
        personal_data.span_text(F.concat("checked", "added")).alias("spans"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each text and whether it passes every rule. Measures that are
    not reported are only computed for texts that no earlier rule rejects."""
    docs = documents(spark, tables_dir)
    order = quality.rule_order(docs)
    measures = docs.select("doc_id", "text", quality.text_measures(F.col("text")).alias("m"))
    known = {name: F.col(name) for name in measures.schema["m"].dataType.names}
    measures = measures.select("doc_id", "text", "m.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measures.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & quality.first_failed_rule(quality.measured(F.col("text"), known), order).isNull()).alias("kept"))


def mix_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mixing.mixed_sizes(documents(spark, tables_dir))


def token_ids(spark: SparkSession, tables_dir: str,
              tokenizer_path: str | None = None) -> DataFrame:
    """Number and digest of each text's token ids, and of the text they decode to.
    The tokenizer defaults to the word vocabulary in ``TOKENIZER_DIR``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = documents(spark, tables_dir)
    tokens = docs.select("doc_id", tokenization.encoded_and_decoded(spark, F.col("text"), path).alias("t"))
    return tokens.select("doc_id", (F.octet_length("t.ids") / 4).cast("bigint").alias("n_tokens"),
                         F.sha2("t.ids", 256).alias("ids_sha256"), F.sha2("t.decoded", 256).alias("decoded_sha256"))


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each text remains once passages that documents share are cut."""
    return (substring_duplicates.without_repeated_passages(documents(spark, tables_dir))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(documents(spark, tables_dir)).drop("text_hash")


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each text is under models of the other documents."""
    return context_tree.scored(documents(spark, tables_dir))


def stretch_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each text remains once long repeated byte sequences are cut."""
    return (repeated_stretches.without_repeated_stretches(documents(spark, tables_dir))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def fill_in_middle_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each text is rearranged for fill-in-the-middle training, with digests of the
    result and of the text rebuilt from it."""
    docs = fill_in_middle.rearranged(documents(spark, tables_dir))
    return docs.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of periodic runs in each text, the one with most repetitions, and
    digests of all runs and of the text without repetitions."""
    found = periodic_runs.without_periodic_runs(docs)
    listed = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in periodic_runs.RUN)))
    most = periodic_runs.most_repeated(F.col("runs"))
    milli = 1000 * most["length"]
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), *(most[c].alias(c) for c in periodic_runs.RUN),
        ((milli - milli % most["period"]) / most["period"]).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda r: F.concat(r, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 50 == 0)
