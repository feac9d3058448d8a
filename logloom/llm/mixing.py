"""Mixing sources to target weights by weighted fair queueing.

Every document of a source is given a virtual finish time: the words of its
source up to and including it, in a shuffled order, divided by the source's
target.  Sorted by that time, any prefix of the mixture holds the sources in
about their target shares, and the mixture ends where the budget is spent.  A
source with more target than words starts anew, up to a stated number of times.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.running import range_bits, running_total
from logloom.llm.storage import staged

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
# The search for the last finish time looks at so many intervals at once, and at
# single documents when no more than this many are left.
INTERVALS = 1024


@dataclass(frozen=True)
class Mixture:
    """What a corpus's mixture is made from: source targets, documents' sizes and the end of the queue."""

    sources: DataFrame
    sized: DataFrame
    bits: int
    end: float


def text_size(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], max_copies: int) -> DataFrame:
    """Each source's ``size``, and its ``target``: its weight's part of all words.

    Sources take the weights in turn, in the order of their names, null last.  No
    target exceeds ``max_copies`` times its source; what is cut there goes to the
    others by weight.  That is the level at which min(cap, weight * level) sums to
    the budget, found by going through the sources in the order they reach their
    caps.  Sources are few enough to be sorted together.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        F.col("source").alias("source_name"),
        "source_size",
        turn.alias("source_no"),
        F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).alias("weight"),
        (max_copies * F.col("source_size")).alias("cap"),
    )
    reached = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything)
        - F.sum("cap").over(reached.rowsBetween(Window.unboundedPreceding, 0))
        + F.col("cap")
    ) / F.sum("weight").over(reached.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    )
    target = F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight"))
    return levels.select("source_name", "source_no", "source_size", target.alias("target"))


def _order(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _queued(rows: DataFrame, mixture: Mixture) -> DataFrame:
    """``rows`` (size, place, source) with their source's figures and ``total``, the words up to them."""
    named = rows.join(mixture.sources, rows["source"].eqNullSafe(mixture.sources["source_name"]))
    counted = mixture.sized.join(
        mixture.sources, mixture.sized["source"].eqNullSafe(mixture.sources["source_name"])
    ).select("source_no", "place", "size")
    return running_total(named, counted, "source_no", "place", ["doc_id"], "size", mixture.bits)


def _finishes(max_copies: int) -> Column:
    """Virtual finish times of a document's copies; a round that would start after time 1 isn't queued."""
    times = F.transform(
        F.sequence(F.lit(0), F.lit(max_copies - 1)),
        lambda i: F.struct(
            ((i * F.col("source_size") + F.col("total")) / F.col("target")).alias("finish"),
            (i * F.col("source_size") / F.col("target")).alias("start"),
        ),
    )
    queued = F.filter(times, lambda t: t["start"] <= 1)
    return F.when(F.col("target") > 0, F.transform(queued, lambda t: t["finish"])).otherwise(F.array().cast("array<double>"))


def _last_finish(times: DataFrame, budget: int) -> float:
    """The latest finish time up to which all copies fit the budget.

    Sums over ever smaller intervals lead to it; only those sums, and at last a few
    single copies, come to this program.
    """
    low, high = times.agg(F.min("finish"), F.max("finish")).first()
    if low is None:
        return 0.0
    spent, end = 0, 0.0
    while True:
        inside = times.where(F.col("finish").between(low, high))
        width = (high - low) / INTERVALS
        if width <= abs(high) * 1e-15:
            size = inside.agg(F.sum("size")).first()[0]
            return high if spent + size <= budget else end
        slot = F.least(F.floor((F.col("finish") - low) / width), F.lit(INTERVALS - 1))
        parts = inside.groupBy(slot.alias("slot")).agg(
            F.sum("size").alias("size"), F.min("finish").alias("low"), F.max("finish").alias("high")
        )
        for part in sorted(parts.collect()):
            if spent + part["size"] > budget:
                low, high = part["low"], part["high"]
                break
            spent, end = spent + part["size"], part["high"]
        else:
            return end


def plan_mixture(docs: DataFrame, weights: Sequence[int], max_copies: int, seed: int) -> Mixture:
    """Measure ``docs`` and find where its mixture ends.  The budget is all their words."""
    sized = staged(
        docs.select("doc_id", "source", text_size(F.col("text")).alias("size"), _order(seed).alias("place")), "sizes"
    )
    sources = staged(source_targets(sized, weights, max_copies), "source-targets")
    mixture = Mixture(sources, sized, range_bits(sized.count()), 0.0)
    queued = _queued(sized.where(F.col("size") > 0), mixture)
    times = staged(queued.select("size", F.explode(_finishes(max_copies)).alias("finish")), "finish-times")
    budget = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    return Mixture(sources, sized, mixture.bits, _last_finish(times, budget))


def mixture_report(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 7
) -> DataFrame:
    """Every document with the words that the mixture takes from it, in mixture order.

    Returns doc_id, size, source_size, target, taken (size times copies) and
    ``finish``, the time of the first copy.  A null or empty text has size 0 and
    gives nothing; a null source is a source of its own; repeated rows are
    documents of their own; an empty table gives no rows.  The same rows, weights
    and seed give the same mixture.
    """
    mixture = plan_mixture(docs, weights, max_copies, seed)
    finishes = _finishes(max_copies)
    copies = F.size(F.filter(finishes, lambda t: t <= mixture.end))
    return (
        _queued(mixture.sized, mixture)
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * copies).alias("taken"),
            F.get(finishes, F.lit(0)).alias("finish"),
        )
        .orderBy("finish", "doc_id")
    )


def mixed_texts(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 7
) -> DataFrame:
    """The mixture itself: documents in the order of their finish times, copies repeated.

    All columns stay as they are.  Texts without words are left out, as they hold
    nothing to mix.
    """
    mixture = plan_mixture(docs, weights, max_copies, seed)
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", "source", text_size(F.col("text")).alias("size"), _order(seed).alias("place")
    ).where(F.col("size") > 0)
    copies = _queued(rows, mixture).select("row", "doc_id", F.explode(_finishes(max_copies)).alias("finish"))
    return copies.where(F.col("finish") <= mixture.end).orderBy("finish", "doc_id").select("row.*")
