"""Corpus operators against plain versions, on odd rows and on an empty table."""

import hashlib
import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import plain
from batchwright.llm import (context_tree, exact_duplicates, mixing, near_duplicates, personal_data,
                             quality, repeated_stretches, secret_scan, substring_duplicates, tokenization)

FINDINGS = "doc_id bigint, start bigint, label int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _same(df, want):
    assert Counter(map(tuple, df.collect())) == Counter(want)


def test_quality_measures(docs, rows):
    found = docs.select("text", quality.text_measures(F.col("text")).alias("m")).select(
        "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words")
    _same(found, [plain.measures(r[1]) for r in rows])


def test_rule_order_does_not_change_the_verdict(docs):
    names = list(quality.RULES)
    kept = lambda order: sorted(r[0] or 0 for r in docs.where(quality.first_failed_rule(
        quality.measured(F.col("text")), order).isNull()).select("doc_id").collect())
    assert kept(names) == kept(names[::-1]) == sorted(r["doc_id"] or 0 for r in quality.passing(docs).collect())


def test_costly_rules_find_what_counts_miss(spark):
    # made-up texts: distinct words; the same with every third word alike; numbers; nothing
    plain_words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(120)]
    alike = [w if i % 3 else "same" for i, w in enumerate(plain_words)]
    texts = [" ".join(plain_words), " ".join(alike), " ".join(str(1000 + i) for i in range(90)), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    top = docs.select("doc_id", quality.MEASURES["n_top_word"](F.col("text")))
    _same(top, [(0, 1), (1, 40), (2, 1), (3, 0), (4, 0)])
    first = docs.select("doc_id", quality.first_failed_rule(quality.measured(F.col("text")), list(quality.RULES)))
    _same(first, [(0, None), (1, "monotonous"), (2, "few_letters"), (3, "too_short"), (4, "too_short")])


def test_personal_data_positions(docs, rows):
    found = docs.select(personal_data.span_text(personal_data.checked_spans(F.col("text"))))
    _same(found, [(",".join(f"{k}:{a}:{b}" for k, a, b in plain.personal(r[1])),) for r in rows])


def test_other_spellings_are_added(spark):
    # made-up addresses, numbers and times
    rows = [(i, f"write to user{i} (at) mail{i}.example.com or call 555-010-{1000 + i} soon, "
                f"host 2001:db8:0:0:0:0:0:{i:x} at 10:20:30:40:{i % 60:02d} order {10**10 + 7919 * i} x@{i}")
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = personal_data.fit_span_model(docs)
    found = personal_data.personal_data(docs, model).select("doc_id", "checked", "added.value").collect()
    assert all(r["checked"] == [] for r in found)
    want = lambda i: {f"user{i} (at) mail{i}.example.com", f"555-010-{1000 + i}", f"2001:db8:0:0:0:0:0:{i:x}"}
    assert all(set(r["value"]) == want(r["doc_id"]) for r in found)


def test_span_model_learns_from_every_document(spark, monkeypatch):
    # made-up addresses, one in each of more documents than would fit a small sample
    docs = spark.range(30_000).selectExpr("id AS doc_id", "concat('user', id, ' (at) mail.example.com') AS text")
    learned, saved = [], personal_data.saved
    monkeypatch.setattr(personal_data, "saved", lambda rows, purpose: learned.append(saved(rows, purpose)) or learned[-1])
    assert personal_data.fit_span_model(docs) is None  # all of them are personal data
    assert learned[0].agg(F.sum("n")).first()[0] == 30_000


def test_redaction_names_the_kind(spark):
    row = spark.createDataFrame([("to a@b.example.com now",)], "text string").select(
        personal_data.redacted(F.col("text"), personal_data.checked_spans(F.col("text")))).first()
    assert row[0] == "to <email> now"


@pytest.mark.parametrize("block", [16_384, 64])
def test_exact_duplicates(docs, rows, block):
    groups = {}
    for r in rows:
        groups.setdefault(plain.lowered(r[1]), []).append(-1 if r[0] is None else r[0])
    found = exact_duplicates.exact_duplicates(docs, block).collect()
    want = [(r[0], max(groups[t]), len(groups[t]), plain.sha(t)) for r in rows for t in [plain.lowered(r[1])]]
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == Counter(want)
    assert sum(r["kept"] for r in found) == len(groups)


def test_one_of_each_text_remains(docs, rows):
    kept = exact_duplicates.without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(plain.lowered(r["text"]) for r in kept.collect()) == Counter({plain.lowered(r[1]) for r in rows})


def test_near_duplicates_share_a_class(docs):
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect() if r["doc_id"] in (0, 2, 4, 5, 6)}
    assert found[0] == found[2]
    assert len({found[0], found[4], found[5], found[6]}) == 4


def test_near_duplicates_among_texts_of_one_template(spark):
    # made-up texts: all share a template (similarity 0.76), two and two are alike (0.83)
    words = lambda name, n: " ".join(f"{name}w{i}" for i in range(n))
    rows = [(2 * i + j, " ".join([words("t", 304), words(f"p{i}", 16), words(f"o{i}x{j}", 32)]))
            for i in range(150) for j in range(2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % 2 for i, _ in rows}


def test_mix_meets_its_targets(docs, rows):
    found = mixing.mixed_sizes(docs, block_words=4).collect()
    assert Counter(r["size"] for r in found) == Counter(len(plain.WORD.findall(r[1] or "")) for r in rows)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in found)
    targets = {r["source_size"]: r["target"] for r in found}
    assert math.isclose(sum(targets.values()), 1.5 * sum(targets))
    for size, target in targets.items():
        assert abs(sum(r["taken"] for r in found if r["source_size"] == size) - target) <= 12


def test_small_sources_get_their_share(spark):
    # made-up sources of very different sizes
    rows = [(100 * s + i, " ".join(["w"] * n), f"s{s}") for s, n in enumerate((1, 5, 60, 5000)) for i in range(10)]
    taken = {}
    for r in mixing.mixed_sizes(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect():
        size, target, words = taken.get(r["doc_id"] // 100, (0, 0, 0))
        taken[r["doc_id"] // 100] = (size + r["size"], r["target"], words + r["taken"])
    assert all(abs(words - target) <= max(10, 0.05 * target) for _, target, words in taken.values()), taken


def test_tokens_equal_the_library(spark, docs, rows):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(TOKENIZER)
    ids = docs.select(tokenization.encoded(spark, F.col("text"), TOKENIZER).alias("ids"))
    found = ids.select("ids", tokenization.decoded(spark, F.col("ids"), TOKENIZER))
    want = [library.encode(r[1] or "", add_special_tokens=False).ids for r in rows]
    want = [(b"".join(i.to_bytes(4, "little") for i in w).hex().upper(), library.decode(w, skip_special_tokens=False))
            for w in want]
    _same(found.select(F.hex("ids"), F.col(found.columns[1])), want)
    both = docs.select(tokenization.encoded_and_decoded(spark, F.col("text"), TOKENIZER).alias("t"))
    _same(both.select(F.hex("t.ids"), "t.decoded"), want)


def test_repeated_passages(docs, rows):
    words = [plain.WORD.findall(r[1] or "") for r in rows]
    want = [(r[0], len(w), sum(c), " ".join(x for x, gone in zip(w, c) if not gone))
            for r, w, c in zip(rows, words, plain.repeated_cover(words, 35))]
    _same(substring_duplicates.without_repeated_passages(docs), want)


def test_repeated_stretches(docs, rows):
    data = [(r[1] or "").encode() for r in rows]
    want = [(r[0], len(d), sum(c), len(re.findall("1+", "".join("01"[x] for x in c))),
             bytes(b for b, gone in zip(d, c) if not gone).hex().upper())
            for r, d, c in zip(rows, data, plain.repeated_cover(data, 400))]
    found = repeated_stretches.without_repeated_stretches(docs)
    _same(found.withColumn("kept", F.hex("kept")), want)


def test_language_scores(docs, rows):
    found = context_tree.scored(docs).collect()
    assert Counter(r["n_tokens"] for r in found) == Counter(len(plain.WORD.findall(r[1] or "")) + 1 for r in rows)
    assert all(r["score"] < 0 and r["base_score"] < 0 for r in found)


def test_secret_scan_learns_from_labels(spark):
    # made-up credentials and file paths
    secret = lambda i: f"password={hashlib.md5(str(i).encode()).hexdigest()[:18]}"
    rows = [(i, f"set {secret(i)} here") for i in range(60)]
    rows += [(100 + i, f"see /usr/share/documentation/volume{i}/chapter/index.html") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = secret_scan.candidates(docs)
    findings = found.where("doc_id % 2 = 0").select("doc_id", "start", (F.col("doc_id") < 100).cast("int").alias("label"))
    held_out = [r for r in secret_scan.scan(docs, findings).collect() if r["doc_id"] % 2]
    assert held_out and all(r["secret"] == (r["doc_id"] < 100) for r in held_out)


def test_empty_tables_give_empty_results(spark, no_docs):
    for job in (quality.passing, exact_duplicates.exact_duplicates, near_duplicates.near_duplicates,
                mixing.mixed, mixing.mixed_sizes, substring_duplicates.without_repeated_passages,
                repeated_stretches.without_repeated_stretches, context_tree.scored):
        assert job(no_docs).count() == 0, job
    assert personal_data.fit_span_model(no_docs) is None
    assert secret_scan.scan(no_docs, spark.createDataFrame([], FINDINGS)).count() == 0
