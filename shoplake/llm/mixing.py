"""Mixing text sources to target weights by repeating or thinning documents.

Words are summed per source, each source gets a target, and target over words
is its repetition rate. A document appears ``floor(rate)`` times, plus once
more if a draw hashed from its id and a seed falls below the fraction. The draws
need no coordination, so a rerun on any number of machines gives the same mix.
Document lengths vary a lot, so one seed may miss a small source's target by far.
Each source therefore uses the one of ``SEEDS`` seeds that comes nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.expressions import words
from shoplake.operators.staging import staged

MAX_REPEATS = 3.0
SEEDS = 64


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """``(source, weight)``: weights repeat in code point order of the source, null last.

    ``sources`` has one row per source, which is all this orders in one task.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.array(*map(F.lit, cycle))[place % len(cycle)].alias("weight"))


def mixing_rates(totals: DataFrame, weights: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target, rate)`` for ``totals`` of ``(source, source_size)``.

    The sources share all words by weight, but none gets more than
    ``max_repeats`` times its own; what is above that goes to the others by
    weight. Raising one common level until the shares use up all words does
    this: a source is full if, at the level that fills it, all shares together
    still need no more words than there are. A source without words has rate 1.
    """
    cap, weight = F.col("cap"), F.col("weight")
    weights = weights.select(F.col("source").alias("weighed"), F.col("weight").cast("double").alias("weight"))
    rows = (totals.join(weights, F.col("source").eqNullSafe(F.col("weighed")))
            .select("source", "source_size", "weight", (F.col("source_size") * max_repeats).alias("cap"))
            .withColumn("level", cap / weight))
    upto = Window.orderBy("level", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    rows = (rows.withColumn("words", F.sum("source_size").over(everything))
            .withColumn("filled", F.sum("cap").over(upto))
            .withColumn("open_weight", F.sum("weight").over(everything) - F.sum("weight").over(upto))
            .withColumn("full", F.col("filled") + F.col("level") * F.col("open_weight") <= F.col("words")))
    left = F.col("words") - F.coalesce(F.sum(F.when(F.col("full"), cap)).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), weight)).over(everything)
    rows = rows.withColumn("target", F.when(F.col("full"), cap).otherwise(
        F.least(cap, left * weight / open_weight)))
    return rows.select("source", "source_size", "target", F.when(F.col("source_size") == 0, 1.0).when(
        F.col("target") >= cap, F.lit(max_repeats)).otherwise(F.col("target") / F.col("source_size")).alias("rate"))


def copies(rate: Column, key: Column, seed: Column) -> Column:
    """How often a document appears: ``floor(rate)`` and a seeded draw for the fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, key), 11) / float(1 << 53)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def nearest_seeds(sized: DataFrame, rates: DataFrame, seeds: int = SEEDS) -> DataFrame:
    """``rates`` with the ``seed`` per source whose draws take nearest to ``target`` words.

    ``sized`` has ``source``, ``key`` and ``size`` of every document. Each task sums
    its part of a source, so a source of any size sends one row a task and seed.
    """
    rated = rates.select(F.col("source").alias("rated"), "target", "rate")
    tried = (sized.select("source", "key", "size").join(rated, F.col("source").eqNullSafe(F.col("rated")))
             .withColumn("seed", F.explode(F.sequence(F.lit(1), F.lit(seeds)))))
    taken = tried.groupBy("rated", "target", "seed").agg(
        F.sum(copies(F.col("rate"), F.col("key"), F.col("seed")) * F.col("size")).alias("taken"))
    best = taken.groupBy("rated").agg(
        F.min(F.struct(F.abs(F.col("taken") - F.col("target")).alias("miss"), "seed")).alias("best"))
    return rates.join(best, F.col("source").eqNullSafe(F.col("rated"))).select(rates["*"], "best.seed")


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                max_repeats: float = MAX_REPEATS, seeds: int = SEEDS) -> DataFrame:
    """How often each row of ``docs`` appears in the mix.

    Returns the input row as struct ``doc``, its ``size`` in words (0 for a null
    text), ``source``, ``source_size``, ``target`` and ``rate`` of its source and its ``copies``.
    Documents without a source form a source of their own. Rows of size 0 follow
    their source's rate like any other. Rows of a source with equal keys get equal draws.
    An empty table gives an empty result.
    """
    sized = staged(docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"), F.col(key).alias("key"),
                               F.size(words(F.col(text))).cast("long").alias("size")), "mixing-sizes")
    totals = staged(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mixing-totals")
    rates = staged(mixing_rates(totals, cyclic_weights(totals), max_repeats), "mixing-rates")
    rates = staged(nearest_seeds(sized, rates, seeds), "mixing-seeds").withColumnRenamed("source", "rated")
    return (sized.join(rates, F.col("source").eqNullSafe(F.col("rated")))
            .select("doc", "size", "source", "source_size", "target", "rate",
                    copies(F.col("rate"), F.col("key"), F.col("seed")).alias("copies")))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as ``mix_sources`` says, with the input's columns."""
    return mixed.where("copies > 0").select(
        "doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
