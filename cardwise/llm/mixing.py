"""Mixing sources to target weights by weighted fair queueing.

Every document gets a virtual time: the words its source has served when half of
the document is out, divided by the source's target. At time t all sources together
have served t times the budget, so the mix ends at time 1. Measuring at half of a
document rounds each source to its nearest whole document; none is cut, and a very
long one does not push other sources off their targets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.llm.tables import WORD, small, staged, total_before

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_REPEATS = 2
SEED = 17


def word_count(text: str | Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source``, ``source_no``, ``source_size``, ``target``.

    Sources in code point order, null last, take the weights in turn. They share
    ``budget`` times all words, but none gets more than ``max_repeats`` times its own
    size; what it cannot take goes to the others by weight. With sources sorted by
    the level at which they fill up, that common level is the largest of the levels
    found when all earlier ones are full.
    """
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    fills = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    level = ((F.lit(budget) * F.sum("source_size").over(everything)
              - F.coalesce(F.sum("cap").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             / F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing)))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(by_source))
            .withColumn("weight", F.get(cycle, (F.col("source_no") - 1) % len(weights)))
            .withColumn("cap", F.lit(float(max_repeats)) * F.col("source_size"))
            .withColumn("level", level)
            .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_no", "source_size", "target"))


def _shuffled(doc_id: str) -> Column:
    return F.struct(F.xxhash64(F.lit(SEED), F.col(doc_id)).alias("at"), F.col(doc_id).alias("id"))


def mix_plan(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
             max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How far the mix goes into each source.

    ``sizes`` has ``doc_id``, ``source`` and ``size``. Returns the rows of
    ``source_targets`` and ``last``: for each pass over the source, the last place of
    its shuffled order that the mix takes (null: none).
    """
    targets = staged(source_targets(sizes, weights, budget, max_repeats), "mix-targets")
    t = small(targets).withColumnRenamed("source", "_source")
    docs = (sizes.join(t, F.col("source").eqNullSafe(F.col("_source")))
            .select("source_no", "source_size", "target", "size", _shuffled("doc_id").alias("place")))
    per_source = F.shiftright(F.col("place.at"), 52)
    served = total_before(docs, ["source_no"], per_source, ["place", "size"], "size", "served")
    first = F.coalesce(F.try_divide(F.col("served") + F.col("size") / 2, F.col("target")), F.lit(0.0))
    again = F.coalesce(F.try_divide(F.col("source_size"), F.col("target")), F.lit(0.0))
    queue = (served.select("source_no", "size", "place", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
                           .alias("pass"), first.alias("first"), again.alias("again"))
             .select("source_no", "size", "place", "pass", (F.col("first") + F.col("pass") * F.col("again")).alias("time")))
    taken = queue.where("time <= 1")
    last = (taken.groupBy("source_no", "pass").agg(F.max("place").alias("place"))
            .groupBy("source_no").agg(F.collect_list("place").alias("last")))
    return staged(targets.join(last, "source_no", "left"), "mix-plan")


def repeats(doc_id: str, size: Column) -> Column:
    """How often a document joined with its source's plan row is taken; one without
    words at most once."""
    passes = F.aggregate(F.coalesce("last", F.array()), F.lit(0),
                         lambda n, place: n + (_shuffled(doc_id) <= place).cast("int"))
    return F.when(size > 0, passes).otherwise(F.least(passes, F.lit(1)))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
        max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it, sorted over all
    partitions by virtual time, so that every part of it has the sources' proportions.

    The sort takes the time that a place in the shuffled order has on average.

    Null texts have no words; null sources form one source; rows that share a
    ``doc_id`` are taken together; an empty table gives an empty mix.
    """
    sizes = staged(docs.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    plan = small(mix_plan(sizes, weights, budget, max_repeats)).select(
        F.col("source").alias("_source"), "last", F.try_divide(F.col("source_size"), F.col("target")).alias("_pace"))
    rows = docs.select(F.struct("*").alias("_doc"), F.col("doc_id").alias("_id"), F.col("source").alias("_of"),
                       F.rlike(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("int").alias("_size"))
    taken = rows.join(plan, F.col("_of").eqNullSafe(F.col("_source"))).withColumn("_n", repeats("_id", F.col("_size")))
    share = _shuffled("_id")["at"] / F.lit(2.0 ** 64) + 0.5
    copies = taken.where("_n > 0").select("_doc", "_pace", share.alias("_share"), F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_pass"))
    time = (F.col("_pass") + F.col("_share")) * F.coalesce("_pace", F.lit(1.0))
    return copies.select("_doc", time.alias("_time")).repartitionByRange("_time").sortWithinPartitions("_time").select("_doc.*")


def mixed_words(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words taken."""
    sizes = staged(docs.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    plan = small(mix_plan(sizes)).withColumnRenamed("source", "_source")
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * repeats("doc_id", F.col("size"))).alias("taken"), "source"))
