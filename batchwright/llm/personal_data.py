"""Personal data in texts: checked formats plus learned candidates.

Four formats are found by pattern and check: e-mail addresses, IPv4 addresses,
payment cards (Luhn) and international phone numbers. Wider generators propose
further candidates, such as addresses written with "(at)" or numbers without a
country code. Boosted trees score them by format and neighbouring text, and those
above a calibrated threshold that touch no checked span are added. The trees are
trained on the candidates of all documents, labelled by whether they hold a full format
once their spelling is normalized, and are then applied to the documents as one SQL
expression.

Positions count code points, ends are exclusive. NULL and empty texts have no spans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.llm.text import let, saved, total, whole_text

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and look-behinds only save time on long runs; what
# matches is what the plain patterns match from left to right.
_LOCAL = r"[A-Za-z0-9._%+-]"
_CHECKED = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_PROPOSED = {
    "email": r"(?<![^\s@])[^\s@]++ ?(?:@|\(at\)|\[at\]) ?[^\s@]++",
    "ip": r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){4,7}+(?![\w:])",
    "number": r"(?<!\w)(?<![0-9][ ().-])[0-9](?:[ ().-]{0,2}[0-9]){8,18}+(?!\w)",
}
_AT = r" ?(?:@|\(at\)|\[at\]) ?"
_GROUP = "[0-9A-Fa-f]{1,4}"
#: Whole formats of normalized candidates; cards are checked by their digits.
_WHOLE = {
    "email": rf"^[^\w]*{_LOCAL}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+[^\w]*$",
    "ip": rf"^(?:{_GROUP}:){{7}}{_GROUP}$|^(?!.*::.*::)(?=.*::)(?!(?:[^:]*:){{8}}){_GROUP}(?::{{1,2}}{_GROUP})*(?:::)?$",
    "phone": r"^(?:[0-9]{1,3}[ .-]{1,2})?\(?[0-9]{2,4}\)?[ .-]{1,2}[0-9]{3,4}[ .-][0-9]{3,4}$",
}
_SPAN = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"
_BESIDE = 24
_HINT = r"(?i)mail|contact|tel|phone|call|mobile|fax|card|visa|account|iban|address|host|ip\b"
FEATURES = ("length", "digits", "letters", "marks", "dots", "has_at", "plus", "luhn", "hint",
            "digits_before", "digits_after")


def _none() -> Column:
    return F.array().cast(_SPAN)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""
    def weight(d: Column) -> Column:
        def one(i: Column) -> Column:
            x = F.substring(d, F.length(d) - i, F.lit(1)).cast("int")
            twice = F.when(x > 4, 2 * x - 9).otherwise(2 * x)
            return F.when(i % 2 == 1, twice).otherwise(x)
        return total(F.transform(F.sequence(F.lit(0), F.length(d) - 1), one)) % 10 == 0
    return let(_digits(value), weight)


def _holds(kind: str, value: Column) -> Column:
    """What a match must satisfy beyond its pattern."""
    if kind == "ip":
        byte = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{byte}(?:\.{byte}){{3}}$")
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches with their positions. The text between matches comes from
    splitting by the same pattern; lengths are summed in blocks of 64, so a text
    with very many matches stays cheap."""
    def place(both: Column) -> Column:
        found, lengths = both["found"], both["lengths"]

        def located(sums: Column) -> Column:
            def span(j: Column) -> Column:
                block = F.floor(j / 64).cast("int")
                before = (total(F.slice(sums, F.lit(1), block))
                          + total(F.slice(lengths, block * 64 + 1, j % 64)))
                end = before + F.get(lengths, j)
                value = F.get(found, j)
                return F.struct(F.lit(kind).alias("kind"), (end - F.length(value)).alias("start"),
                                end.alias("end"), value.alias("value"))
            return F.transform(F.sequence(F.lit(0), F.size(found) - 1), span)

        blocks = F.sequence(F.lit(0), F.floor((F.size(found) - 1) / 64).cast("int"))
        return let(F.transform(blocks, lambda b: total(F.slice(lengths, b * 64 + 1, 64))), located)

    def parts(found: Column) -> Column:
        between = F.split(text, pattern, -1)
        lengths = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)),
                             lambda m, g: (F.length(m) + F.length(g)).cast("bigint"))
        return F.when(F.size(found) > 0, let(F.struct(found.alias("found"), lengths.alias("lengths")),
                                             place)).otherwise(_none())

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), parts)


def checked_spans(text: Column) -> Column:
    """Array of ``kind, start, end, value`` in the order of ``KINDS``, then start."""
    text = whole_text(text)

    def of(kind: str) -> Column:
        return F.filter(matches(text, kind, _CHECKED[kind]), lambda s: _holds(kind, s["value"]))
    return F.concat(*map(of, KINDS))


def proposed_spans(text: Column) -> Column:
    """Candidates of the wider generators; long numbers count as cards, others as phones."""
    text = whole_text(text)
    numbers = F.transform(matches(text, "phone", _PROPOSED["number"]), lambda s: F.struct(
        F.when(F.length(_digits(s["value"])) >= 13, "card").otherwise("phone").alias("kind"),
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
    return F.concat(matches(text, "email", _PROPOSED["email"]),
                    matches(text, "ip", _PROPOSED["ip"]), numbers)


def _is_personal(span: Column) -> Column:
    """Whether a candidate holds a full format, however it is spelled: "(at)" counts as
    "@", and a phone number may lack its country code if it is grouped like one."""
    kind, value = span["kind"], span["value"]
    return (F.when(kind == "email", F.regexp_replace(value, _AT, "@").rlike(_WHOLE["email"]))
            .when(kind == "ip", value.rlike(_WHOLE["ip"]))
            .when(kind == "card", _luhn(value)).otherwise(value.rlike(_WHOLE["phone"])))


def _touches(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _features(text: Column, span: Column) -> Column:
    """Format and context of a candidate as an array of doubles, as ``FEATURES`` names them."""
    value = span["value"]
    first = F.greatest(F.lit(0).cast("bigint"), span["start"] - _BESIDE).cast("int")
    before = F.substring(text, first + 1, span["start"].cast("int") - first)
    after = F.substring(text, span["end"].cast("int") + 1, F.lit(_BESIDE))
    kept = lambda chars: F.length(F.regexp_replace(value, f"[^{chars}]", ""))
    values = (F.length(value), kept("0-9"), kept("A-Za-z"), kept(" ()-"), kept("."),
              value.contains("@"), before.endswith("+"), _luhn(value), before.rlike(_HINT),
              before.rlike("[0-9]"), after.rlike("[0-9]"))
    return F.array(*(v.cast("int").cast("double") for v in values))


def _tree(node, features: Column) -> Column:
    """A fitted regression tree as a nested condition."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(F.get(features, F.lit(split.featureIndex())) <= split.threshold(),
                  _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


class SpanModel:
    """Boosted trees and the margin from which a candidate is taken."""

    def __init__(self, trees: list, weights: list[float], threshold: float):
        self.trees, self.weights, self.threshold = trees, weights, threshold

    def accepts(self, features: Column) -> Column:
        margin = lambda f: reduce(lambda a, b: a + b, (
            _tree(t, f) * w for t, w in zip(self.trees, self.weights)))
        return let(features, margin) >= self.threshold


def fit_span_model(docs: DataFrame, precision: float = 0.99) -> SpanModel | None:
    """Train on the candidates of all documents. Every fourth document is held out to set
    the threshold: the lowest margin from which at least ``precision`` of the candidates
    outside checked spans are personal data. None without candidates of both labels on
    both sides; nothing is then added."""
    text = whole_text(F.col("text"))
    found = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text", checked_spans(F.col("text")).alias("checked"),
                        F.explode(proposed_spans(F.col("text"))).alias("span"))
    rows = found.select((F.pmod("key", F.lit(4)) == 0).alias("held_out"),
                        _is_personal(F.col("span")).cast("double").alias("label"),
                        _touches(F.col("span"), F.col("checked")).alias("known"), _features(text, F.col("span")).alias("f"))
    # Candidates with the same features are one row that weighs as many.
    rows = saved(rows.select("held_out", "label", "known", *(F.get("f", F.lit(i)).alias(n) for i, n in enumerate(FEATURES)))
                 .groupBy("held_out", "label", "known", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("n")),
                 "span-features")
    seen = {(r["held_out"], r["label"]) for r in rows.select("held_out", "label").distinct().collect()}
    if len(seen) < 4:
        return None
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    # With this many bins, trees may split at any value that a feature takes.
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=7, weightCol="n", maxBins=1024).fit(vectors.where(~F.col("held_out")))
    margin = vector_to_array("rawPrediction")[1]
    levels = (model.transform(vectors.where("held_out and not known")).groupBy(F.round(margin, 6).alias("m"))
              .agg(F.sum(F.col("label") * F.col("n")).alias("good"), F.sum("n").alias("n"))
              .orderBy(F.desc("m")).collect())  # as many levels as the trees have leaf sums
    threshold, good, n = float("inf"), 0.0, 0
    for level in levels:
        good, n = good + level["good"], n + level["n"]
        if good >= precision * n:
            threshold = level["m"] - 1e-6
    trees = [t._call_java("rootNode") for t in model.trees]
    return SpanModel(trees, list(model.treeWeights), threshold)


def personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``docs`` with ``checked`` and ``added`` arrays of spans. Without a model
    nothing is added."""
    found = docs.withColumn("checked", checked_spans(F.col("text")))
    if model is None:
        return found.withColumn("added", _none())
    text = whole_text(F.col("text"))
    added = let(F.col("checked"), lambda checked: F.filter(
        proposed_spans(F.col("text")),
        lambda s: ~_touches(s, checked) & model.accepts(_features(text, s))))
    return found.withColumn("added", added)


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets. Of
    overlapping spans the one that starts first is named."""
    text = whole_text(text)

    def step(state: Column, s: Column) -> Column:
        at = state["at"]
        gap = F.substring(text, at + 1, F.greatest(F.lit(0), s["start"].cast("int") - at))
        name = F.when(s["start"] >= at, F.concat(F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(at, s["end"].cast("int")).alias("at"),
                        F.concat(state["out"], gap, name).alias("out"))

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(by_start, start, step, lambda s: F.concat(
        s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, by kind as ``KINDS`` lists them, then
    start, comma-joined."""
    order = F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"),
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(order, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
