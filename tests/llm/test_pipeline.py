"""The chain from raw documents to tokens on odd rows."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from batchwright.llm import near_duplicates
from batchwright.llm.text import saved

SCHEMA = "doc_id bigint, text string, source string, copies int, text_hash string, size bigint"


@pytest.fixture(scope="module")
def table_dir(spark, tmp_path_factory):
    """Made-up documents: distinct prose, a text with exact and near copies, NULL, empty
    and repeated rows, and columns named like those that the stages use."""
    prose = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    rows = [(i, prose(f"p{i}x", 80 + i), f"s{i % 3}") for i in range(40)]
    rows += [(100, prose("c", 200), "s1"), (101, "C" + prose("c", 200)[1:], "s1"), (102, prose("c", 199) + " end", "s2"),
             (103, None, None), (104, "", "s1"), (105, "too short", "s1"), (None, prose("n", 90), None)]
    rows += [rows[0], rows[0], rows[40]]
    folder = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame([(*r, 7, "x", 1) for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_every_stage_keeps_clean_documents(spark, table_dir):
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = saved(stage(spark, docs, table_dir), "stage")
        assert docs.dtypes == spark.read.parquet(f"{table_dir}/documents.parquet").dtypes
        left[name] = Counter(r["doc_id"] for r in docs.collect())
    prose = {*range(40), None}
    assert set(left["quality rules"]) == prose | {100, 101, 102}
    assert left["exact duplicates"] == Counter(prose | {101, 102})
    assert set(left["near duplicates"]) - prose in ({101}, {102}) and max(left["near duplicates"].values()) == 1
    assert set(left["source mix"]) <= set(left["near duplicates"])


def test_tokens_are_those_of_the_kept_texts(spark, table_dir):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = corpus_pipeline.run(spark, table_dir).collect()
    assert rows
    for r in rows:
        ids = library.encode(r["text"], add_special_tokens=False).ids
        assert bytes(r["token_ids"]) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_one_document_of_each_group_stays(spark, table_dir):
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").where(F.col("doc_id").isin(100, 101, 102, 3))
    assert {r["doc_id"] for r in near_duplicates.without_near_duplicates(docs).collect()} in ({100, 3}, {101, 3}, {102, 3})
