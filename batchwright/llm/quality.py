"""Quality rules run as a short-circuit cascade.

Each rule needs a few measures of the text and says whether a document fails. The rules'
cost and rejection rate are measured on a sample, and the rule that rejects most
per second runs first, so most bad documents never reach the expensive rules.
The order never changes which documents are kept, only the time it takes.

NULL, empty and blank texts have no words and fail the length rule.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.llm.text import GAP, let, sampled, total, whole_text, words

Measure = Callable[[Column], Column]
Rule = Callable[[Callable[[str], Column]], Column]


def _joined(text: Column) -> Column:
    return F.regexp_replace(whole_text(text), GAP, "")


def _symbols(joined: Column) -> Column:
    return F.length(joined) - F.length(F.regexp_replace(joined, r"[#*$%&|<>]+", ""))


def _lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(whole_text(text), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))


def repeated_line_count(lines: Column) -> Column:
    """Elements of an array of lines that equal an earlier one."""
    return F.size(lines) - F.size(F.array_distinct(lines))


def repeated_word_count(w: Column) -> Column:
    """Words inside three-word windows that the array ``w`` holds at least twice.

    Where a 64-bit hash repeats, windows are sorted by it, so equal ones are
    neighbours; each repeated window then adds the words that the next one does
    not cover."""
    def starts(keyed: Column) -> Column:
        same = lambda k, other: F.get(keyed, k)["h"] == F.get(keyed, other)["h"]
        found = F.filter(F.sequence(F.lit(0), F.size(keyed) - 1),
                         lambda k: same(k, k - 1) | same(k, k + 1))
        return F.sort_array(F.transform(found, lambda k: F.get(keyed, k)["i"]))

    def covered(s: Column) -> Column:
        step = lambda j: F.least(F.lit(3), F.coalesce(F.get(s, j + 1) - F.get(s, j), F.lit(3)))
        return F.when(F.size(s) > 0, total(F.transform(
            F.sequence(F.lit(0), F.size(s) - 1), step))).otherwise(F.lit(0))

    def count(hashes: Column) -> Column:
        keyed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes),
                      let(let(F.sort_array(keyed), starts), covered)).otherwise(F.lit(0))

    hashes = F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                         lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    return F.when(F.size(w) >= 4, let(hashes, count)).otherwise(F.lit(0)).cast("bigint")


def top_word_count(w: Column) -> Column:
    """How often the most frequent element of an array of words occurs: the longest run
    of equal ones once they are sorted."""
    def longest(ranked: Column) -> Column:
        ends = F.filter(F.sequence(F.lit(1), F.size(ranked)),
                        lambda i: ~F.get(ranked, i).eqNullSafe(F.get(ranked, i - 1)))
        return let(ends, lambda e: F.array_max(F.transform(
            e, lambda end, i: end - F.coalesce(F.get(e, i - 1), F.lit(0)))))
    return F.when(F.size(w) > 0, let(F.sort_array(w), longest)).otherwise(F.lit(0)).cast("bigint")


def _word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


#: Long counts that the rules use, each computed from the text alone.
MEASURES: Mapping[str, Measure] = {
    "n_words": _word_count,
    "word_chars": lambda text: F.length(_joined(text)).cast("bigint"),
    "n_symbols": lambda text: _symbols(_joined(text)).cast("bigint"),
    "n_lines": lambda text: F.size(_lines(text)).cast("bigint"),
    "n_dup_lines": lambda text: repeated_line_count(_lines(text)).cast("bigint"),
    "n_repeat_words": lambda text: let(words(text), repeated_word_count),
    # One match a word: from its first letter to its end.
    "n_letter_words": lambda text: F.regexp_count(whole_text(text), F.lit(r"\p{L}[^\x20\x09-\x0D]*+")).cast("bigint"),
    "n_top_word": lambda text: let(words(text), top_word_count),
}

#: Whether a document fails, given a function from measure names to columns.
RULES: Mapping[str, Rule] = {
    "too_short": lambda m: m("n_words") < 50,
    "symbol_heavy": lambda m: 10 * m("n_symbols") > m("n_words"),
    "repeated_lines": lambda m: 2 * m("n_dup_lines") > m("n_lines"),
    "repetitive": lambda m: 100 * m("n_repeat_words") > 50 * m("n_words"),
    "few_letters": lambda m: 2 * m("n_letter_words") < m("n_words"),
    "monotonous": lambda m: 10 * m("n_top_word") > 3 * m("n_words"),
}


def text_measures(text: Column) -> Column:
    """Struct of the counts that are reported for every text, whatever the rules say, with
    the text split only once."""
    def of(w: Column) -> Column:
        return let(F.struct(F.array_join(w, "").alias("joined"), _lines(text).alias("lines")), lambda x: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(x["joined"]).cast("bigint").alias("word_chars"),
            _symbols(x["joined"]).cast("bigint").alias("n_symbols"),
            F.size(x["lines"]).cast("bigint").alias("n_lines"),
            repeated_line_count(x["lines"]).cast("bigint").alias("n_dup_lines"),
            repeated_word_count(w).alias("n_repeat_words")))
    return let(words(text), of)


def measured(text: Column, known: Mapping[str, Column] | None = None) -> Callable[[str], Column]:
    """Measures computed when a rule asks for them, unless they are ``known``."""
    return lambda name: known[name] if known and name in known else MEASURES[name](text)


def rule_order(docs: DataFrame, rules: Mapping[str, Rule] = RULES,
               sample_rows: int = 2000) -> list[str]:
    """Rule names by rejections per second on a sample of about ``sample_rows``
    documents, best first; names decide ties."""
    sample = sampled(docs.select("doc_id", "text"), sample_rows).persist()
    sample.count()
    scores = {}
    for name, fails in rules.items():
        began = time.monotonic()
        rejected = sample.select(F.count_if(fails(measured(F.col("text"))))).first()[0]
        scores[name] = rejected / max(time.monotonic() - began, 1e-6)
    sample.unpersist()
    return sorted(rules, key=lambda name: (-scores[name], name))


def first_failed_rule(measure: Callable[[str], Column], order: list[str],
                      rules: Mapping[str, Rule] = RULES) -> Column:
    """Name of the first rule in ``order`` that fails, NULL if all pass. Later
    rules, and measures that only they need, are not evaluated once one has failed."""
    verdict = F.when(rules[order[0]](measure), F.lit(order[0]))
    for name in order[1:]:
        verdict = verdict.when(rules[name](measure), F.lit(name))
    return verdict


def passing(docs: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """The documents that pass every rule, columns unchanged."""
    order = rule_order(docs, rules)
    return docs.where(first_failed_rule(measured(docs["text"]), order, rules).isNull())
