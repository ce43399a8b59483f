"""From raw documents to a tokenized training mix.

Each stage is a function of ``(spark, docs, tables_dir)`` that works on what the one
before kept. ``run`` writes every stage's result as Parquet below the shared
checkpoint folder and reads it back for the next, so a lost executor costs one
stage's work at most. All stages but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.llm import exact_duplicates, mixing, near_duplicates, quality, tokenization
from batchwright.llm.text import saved


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.passing(docs)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return exact_duplicates.without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sources at their target weights; documents may repeat."""
    return mixing.mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds ``token_ids`` (packed 32-bit integers) and the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = docs.withColumn("_tokens", tokenization.encoded_and_decoded(spark, F.col("text"), path))
    return rows.withColumns({"token_ids": F.col("_tokens.ids"), "decoded": F.col("_tokens.decoded")}).drop("_tokens")


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
