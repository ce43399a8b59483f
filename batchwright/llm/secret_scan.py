"""Credentials in texts: wide patterns, then a random forest that removes false alarms.

Patterns propose values after words such as "password" or "token", provider key
formats and any long unbroken string. The forest is trained on labelled findings
(``doc_id, start, label``; at most ``TRAINING_ROWS`` of them) and judges each
candidate by its length, character transitions, the share of it that common words
cover, whether it looks like a path, and the words beside it.

Positions count code points, ends are exclusive. Documents without candidates,
NULL and empty texts give no rows; repeated rows give repeated findings.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.llm.personal_data import matches
from batchwright.llm.text import saved, whole_text, words

TRAINING_ROWS = 50_000
_NAMES = r"pass(?:word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|credential"
CANDIDATES = {
    "named value": rf"(?i)(?<![A-Za-z])(?:{_NAMES}) ?[=:] ?[\"']?[^\s\"']{{6,}}+",
    "provider key": r"(?<!\w)(?:AKIA|ASIA|ghp_|gho_|xox[abp]-|sk_live_|AIza)[A-Za-z0-9_-]{12,}+",
    "long string": r"(?<![\w+/=-])[A-Za-z0-9+/_=-]{24,}+",
}
FEATURES = ("length", "runs", "digits", "uppers", "covered", "path", "named", "quoted", "word_before")


def common_words(docs: DataFrame, size: int = 400) -> list[str]:
    """The most frequent words of four letters or more in all documents."""
    word = F.explode(words(F.lower("text"))).alias("word")
    rows = (docs.select(word)
            .where(F.col("word").rlike(r"^\p{L}{4,}$")).groupBy("word").count()
            .orderBy(F.desc("count"), "word").limit(size).collect())
    return [r["word"] for r in rows]


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, kind, start, end, value, before, after`` for every pattern match; the
    long strings only where no other pattern begins at or covers them."""
    text = whole_text(F.col("text"))
    named, keys, long = (matches(text, kind, pattern) for kind, pattern in CANDIDATES.items())
    found = docs.select("doc_id", text.alias("text"), F.concat(named, keys).alias("sure"), long.alias("long"))
    apart = F.filter("long", lambda s: ~F.exists("sure", lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))
    start, end = F.col("s.start").cast("int"), F.col("s.end").cast("int")
    first = F.greatest(F.lit(0), start - 24)
    return (found.withColumn("s", F.explode(F.concat("sure", apart)))
            .select("doc_id", "s.*", F.substring("text", first + 1, start - first).alias("before"),
                    F.substring("text", end + 1, F.lit(24)).alias("after")))


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the columns that ``FEATURES`` names."""
    value = F.regexp_replace("value", rf"(?i)^(?:{_NAMES}) ?[=:] ?[\"']?", "")
    runs: Column = value
    for pattern, mark in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0")):
        runs = F.regexp_replace(runs, pattern, mark)
    share = lambda pattern: 1 - F.length(F.regexp_replace(value, pattern, "")) / F.greatest(F.length(value), F.lit(1))
    known = "(?i)" + "|".join(map(re.escape, sorted(dictionary, key=len, reverse=True))) if dictionary else "(?!)"
    columns = {
        "length": F.length(value), "runs": F.length(runs) / F.greatest(F.length(value), F.lit(1)),
        "digits": share("[0-9]+"), "uppers": share("[A-Z]+"), "covered": share(known),
        "path": value.rlike(r"^(?:[a-z]+:/)?/|/[A-Za-z]+/|\.[a-z]{2,4}$").cast("int"),
        "named": F.col("value").rlike(rf"(?i)^(?:{_NAMES}) ?[=:]").cast("int"),
        "quoted": F.col("after").rlike("^[\"']").cast("int"),
        "word_before": F.col("before").rlike(rf"(?i)(?:{_NAMES})\W*$").cast("int")}
    return found.withColumns({name: c.cast("double") for name, c in columns.items()})


def _vectors(found: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(found)


def fit_forest(labelled: DataFrame) -> RandomForestClassificationModel:
    """Train on candidates with features and a ``label`` of 0 or 1. Of more than
    ``TRAINING_ROWS``, those with the smallest hash are taken, so reruns agree. The copy
    leaves out the training summary, whose session cannot be sent to tasks once it has
    observed a metric."""
    rows = _vectors(labelled.orderBy(F.xxhash64("doc_id", "start"), "doc_id", "start").limit(TRAINING_ROWS))
    return RandomForestClassifier(numTrees=20, maxDepth=6, seed=11).fit(rows).copy()


def scan(docs: DataFrame, findings: DataFrame, reviewed: DataFrame | None = None,
         least: float = 0.5) -> DataFrame:
    """Every candidate with the forest's ``score`` and whether it is taken for a
    ``secret``. The findings lie in the ``reviewed`` documents, by default in ``docs``.
    Without labelled findings all candidates are kept, with no score."""
    dictionary = common_words(docs)
    found = with_features(saved(candidates(docs), "secret-candidates"), dictionary)
    judged = found if reviewed is None else with_features(candidates(reviewed), dictionary)
    known = findings.select(F.col("doc_id").alias("_id"), F.col("start").alias("_start"),
                            F.col("label").cast("double").alias("label"))
    labelled = saved(judged.join(known, judged["doc_id"].eqNullSafe(F.col("_id")) & (F.col("start") == F.col("_start")))
                     .select("doc_id", "start", "label", *FEATURES), "labelled-secrets")
    out = ["doc_id", "kind", "start", "end", F.sha2("value", 256).alias("value_sha256")]
    if labelled.isEmpty():
        return found.select(*out, F.lit(None).cast("double").alias("score"), F.lit(True).alias("secret"))
    model = fit_forest(labelled)
    score = vector_to_array("probability")
    score = F.when(F.size(score) > 1, F.get(score, F.lit(1))).otherwise(F.lit(0.0))
    return (model.transform(_vectors(found)).withColumn("score", score)
            .select(*out, "score", (F.col("score") >= least).alias("secret")))
