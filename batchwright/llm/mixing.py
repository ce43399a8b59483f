"""Mixing sources to target weights.

Each source gets a target from its weight, at most ``repeats`` times its size; what
exceeds that is shared again among the others. The mix is counted in blocks of
equal length, and blocks are allotted to sources by the Sainte-Laguë method: the
next block goes to the source with the highest ``target / (2 * blocks + 1)``. Small
sources, for which a block would be coarse, are allotted single words in the same way. A
source's documents are then put in a seeded random order and its blocks are taken
from the front of that order, after as many full passes as its quota allows.

Where the order is cut is found by narrowing a hash range, twelve bits at a time,
with sums per source and range: no source has to be sorted or gathered.

A document's size is its number of words; NULL texts have size 0 and are taken 0
times. NULL is a source of its own, after all others. Repeated rows count each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchwright.llm.text import saved, whole_text, words
from batchwright.operators.ordering import number_rows

WEIGHTS = (3, 1, 2)
#: Sources with a target of fewer blocks share blocks of one word among themselves.
SMALL = 16
_BITS, _STEP = 48, 12


def _place_in_order(seed: int) -> Column:
    """A document's place in the random order, 0 to 2**48 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), whole_text(F.col("text"))),
                                64 - _BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   repeats: int = 2) -> DataFrame:
    """Add ``weight`` and ``target`` to ``source, source_size``. Sources in code
    point order, NULL last, take ``weights`` in turn and share ``share`` times the
    total size; no target exceeds ``repeats`` times the source's size."""
    place = (F.col("place") - 1) % len(weights)
    ranked = saved(number_rows(sizes, [], ["source"], "place").withColumn(
        "weight", F.get(F.array(*map(F.lit, weights)), place).cast("double")), "source-weights")
    limit = F.col("source_size") * float(repeats)
    total = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    per_weight = 0.0
    while True:  # the share of a unit of weight only grows, so this ends
        above = limit < F.col("weight") * per_weight
        row = ranked.agg(F.sum(F.when(above, limit)).alias("full"),
                         F.sum(F.when(~above, F.col("weight"))).alias("open")).first()
        if not row["open"]:
            break
        now = (total - (row["full"] or 0.0)) / row["open"]
        if now <= per_weight * (1 + 1e-12):
            break
        per_weight = now
    return ranked.withColumn("target", F.least(limit, F.col("weight") * per_weight)).drop("place")


def block_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add ``blocks``: the Sainte-Laguë seats of each source in a mix of
    ``sum(target) / block_words`` blocks.

    Seats that a source wins at any divisor near the exact one are counted by
    rounding; only the few around it (about two a source) are ranked by quotient."""
    total, n = targets.agg(F.sum("target"), F.count(F.lit(1))).first()
    house = round((total or 0) / block_words)
    if not house:
        return targets.withColumn("blocks", F.lit(0).cast("bigint"))
    seats = lambda votes: F.floor(F.col("target") * votes / total + 0.5).cast("bigint")
    bounds = saved(targets.withColumn("sure", seats(max(0.0, house - n / 2 - 1)) if house > n / 2 + 1
                                      else F.lit(0).cast("bigint"))
                   .withColumn("most", seats(house + n / 2 + 1)), "source-quotas")
    left = house - bounds.agg(F.sum("sure")).first()[0]
    open_seats = (bounds.where("most > sure")
                  .select("source", "target", F.explode(F.sequence("sure", F.col("most") - 1)).alias("seat"))
                  .select("source", "seat", (-F.col("target") / (2 * F.col("seat") + 1)).alias("q")))
    won = (number_rows(open_seats, [], ["q", "source", "seat"], "nth").where(F.col("nth") <= left)
           .groupBy(F.col("source").alias("s")).agg(F.count(F.lit(1)).alias("more")))
    return (bounds.join(won, F.col("source").eqNullSafe(F.col("s")), "left")
            .withColumn("blocks", F.col("sure") + F.coalesce("more", F.lit(0))).drop("s", "more", "sure", "most"))


def _cuts(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """For each source, where its random order is cut so that the documents before
    hold ``part`` words: ``cut`` (a place in the order), the words ``before`` it and
    the words ``at`` it."""
    state = sources.select(F.col("source").alias("s"), "part", F.lit(0).cast("bigint").alias("cut"),
                           F.lit(0).cast("bigint").alias("before"), F.lit(0).cast("bigint").alias("at"))
    for shift in range(_BITS - _STEP, -1, -_STEP):
        inside = sized.join(state, F.col("source").eqNullSafe(F.col("s"))
                            & (F.shiftright("place", shift + _STEP) == F.col("cut")))
        sums = (inside.groupBy("s", "part", "before", F.shiftright("place", shift).alias("next"))
                .agg(F.sum("size").alias("here")))
        earlier = Window.partitionBy("s").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)
        start = F.col("before") + F.coalesce(F.sum("here").over(earlier), F.lit(0))
        state = saved(sums.withColumn("start", start)
                      .where("start <= part and part < start + here")
                      .select("s", "part", F.col("next").alias("cut"), F.col("start").alias("before"),
                              F.col("here").alias("at")), "source-cuts")
    return state.drop("part")


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
             repeats: int = 2, block_words: int = 256, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """``(sized, plan)``: every document's ``doc_id, source, size, place``, and one
    row per source with its ``target``, ``blocks``, full ``passes`` and cut."""
    sized = saved(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size"),
                              _place_in_order(seed).alias("place")), "document-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, repeats)
    small = F.col("target") < SMALL * block_words
    quotas = (block_quotas(targets.where(~small), block_words).withColumn("words", F.col("blocks") * block_words)
              .unionByName(block_quotas(targets.where(small), 1).withColumn("words", F.col("blocks"))))
    take = F.least("words", F.col("source_size") * repeats)
    passes = F.when(F.col("source_size") > 0, F.floor(take / F.col("source_size"))).otherwise(0).cast("bigint")
    plan = saved(quotas.withColumn("passes", passes)
                 .withColumn("part", take - F.col("passes") * F.col("source_size")), "mix-plan")
    cuts = _cuts(sized, plan.where("source_size > 0"))
    return sized, saved(plan.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").drop("s"), "mix-plan")


def _taken(size: Column, place: Column) -> Column:
    """Words taken from a document: whole passes, and the part of the cut pass."""
    at_cut = F.floor((F.col("part") - F.col("before")) * size / F.col("at"))
    last = F.when(place < F.col("cut"), size).when(place == F.col("cut"), at_cut).otherwise(0)
    return (F.col("passes") * size + F.coalesce(last, F.lit(0))).cast("bigint")


def mixed_sizes(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` of every document."""
    sized, plan = mix_plan(docs, **options)
    plan = plan.withColumnRenamed("source", "s")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("s")))
            .select("doc_id", "size", "source_size", "target", _taken(F.col("size"), F.col("place")).alias("taken")))


def mixed(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mix itself: each document as often as its words are taken, rounded to
    whole documents, columns unchanged."""
    _, plan = mix_plan(docs, seed=seed, **options)
    plan = plan.select(F.col("source").alias("_s"), "passes", "part", "cut", "before", "at")
    names = {c: f"_plan_{c}" for c in ("passes", "part", "cut", "before", "at")}
    place = _place_in_order(seed)
    last = ((F.col("_place") < F.col("_plan_cut"))
            | ((F.col("_place") == F.col("_plan_cut"))
               & (2 * (F.col("_plan_part") - F.col("_plan_before")) >= F.col("_plan_at"))))
    times = F.col("_plan_passes") + F.coalesce(last, F.lit(False)).cast("int")
    return (docs.withColumn("_place", place)
            .join(plan.withColumnsRenamed(names), F.col("source").eqNullSafe(F.col("_s")))
            .where(times > 0)
            .withColumn("_nth", F.explode(F.sequence(F.lit(1).cast("bigint"), times)))
            .select(*docs.columns))
