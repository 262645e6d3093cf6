"""Mixing sources to target weights by Pareto order sampling.

Every source has a target in words. A document's whole copies that the target asks for in any
case are allocated first. The words still missing come from a sample of the source's documents:
each gets a rank, its random odds divided by its inclusion odds, and the lowest ranks are taken
until the words are reached. Only DataFrame functions are used.

The cut between taken and left documents is one rank per source. It is found by summing words
over ranges of ranks, then over ranges within the range that holds the cut, so a source with any
share of all documents is never gathered or sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.common import WORD_PATTERN
from feedloom.operators.joins import small
from feedloom.storage import materialize

# Ranks are whole numbers below 2^RANK_BITS, cut by LEVEL_BITS at a time.
RANK_BITS = 60
LEVEL_BITS = 10
LEVELS = 2


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """Words to take from each source: (source, source_size) -> + target.

    Sources in code point order, null last, take the weights in turn and share the sum of all
    sizes. A target stops at ``most_copies`` times its source's size; what exceeds that is shared
    by weight among the others, until none exceeds. One row per source is ordered in one task.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                        ((rank - 1) % len(weights) + 1).cast("int")))
    full = F.col("source_size") * float(most_copies)
    by_room = Window.orderBy(full / F.col("_weight"), F.col("source").asc_nulls_last())
    before, after = (Window.unboundedPreceding, -1), (0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(by_room.rowsBetween(*before)), F.lit(0.0)))
             / F.sum("_weight").over(by_room.rowsBetween(*after)))
    leveled = weighted.withColumn("_level", level)
    fits = F.when(F.col("_level") <= full / F.col("_weight"), F.struct(full / F.col("_weight"), F.col("_level")))
    common = F.coalesce(F.min(fits).over(everything)["_level"], F.lit(0.0))
    return (leveled.withColumn("target", F.least(full, common * F.col("_weight")))
            .select("source", "source_size", "target"))


def _random_rank(seed: int, odds: Column) -> Column:
    """Random odds over inclusion odds, kept in order as a whole number; equal rows get equal ranks."""
    u = (F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.col("_size"), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    ratio = u / (1 - u) / odds
    return F.least(F.floor(ratio / (1 + ratio) * float(1 << RANK_BITS)), F.lit((1 << RANK_BITS) - 1)).cast("long")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3, seed: int = 7,
        odds: Column | None = None) -> DataFrame:
    """Every document with the copies that the mix takes of it.

    Adds ``_size`` (words), ``_source_size``, ``_target`` (words wanted from its source) and
    ``_copies``. ``odds`` are the inclusion odds for the sampled copy, over ``_size``; by default
    they fall with the square root of the size, so that the sampled words come from more
    documents. A last document is chosen by its size, so the words taken come near the target.
    Null texts have size 0. Equal rows are taken together. Same input and seed, same mix. Columns
    of ``docs`` stay as they are; names starting with ``_`` are reserved.
    """
    odds = odds if odds is not None else 1 / F.sqrt(F.greatest(F.col("_size"), F.lit(1)))
    sized = docs.withColumn("_size", word_count(F.col("text"))).withColumn("_rank", _random_rank(seed, odds))
    ranks = materialize(sized.select("source", "_size", "_rank"))
    sizes = ranks.groupBy("source").agg(F.sum("_size").alias("source_size"))
    targets = materialize(source_targets(sizes, weights, most_copies).select(
        F.col("source").alias("_source"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"),
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
        .cast("long").alias("_whole")))
    cut = targets.select("_source", (F.col("_target") - F.col("_whole") * F.col("_source_size")).alias("_missing"),
                         F.lit(0).cast("long").alias("_from"))
    shift = RANK_BITS
    same = F.col("source").eqNullSafe(F.col("_source"))
    for _ in range(LEVELS):  # narrow the range of ranks that holds the cut
        width, shift = 1 << shift, shift - LEVEL_BITS
        inside = (ranks.join(small(cut), same)
                  .where((F.col("_rank") >= F.col("_from")) & (F.col("_rank") - F.col("_from") < width)))
        sums = (inside.groupBy("_source", "_missing", (F.shiftright("_rank", shift)).alias("_range"))
                .agg(F.sum("_size").alias("_words")))
        upto = F.sum("_words").over(Window.partitionBy("_source").orderBy("_range"))
        reached = (sums.withColumn("_upto", upto).where(F.col("_upto") > F.col("_missing") + 1e-6)
                   .groupBy("_source").agg(F.min(F.struct("_range", F.col("_missing") - F.col("_upto") + F.col("_words"))).alias("_cut")))
        cut = materialize(reached.select("_source", F.col("_cut")["col2"].alias("_missing"),
                                         F.shiftleft(F.col("_cut")["_range"], shift).alias("_from")))
    inside = (ranks.join(small(cut), same)
              .where((F.col("_rank") >= F.col("_from")) & (F.col("_rank") - F.col("_from") < (1 << shift))))
    by_rank = inside.groupBy("_source", "_missing", "_rank").agg(F.sum("_size").alias("_words"))
    upto = F.sum("_words").over(Window.partitionBy("_source").orderBy("_rank"))
    last = (by_rank.withColumn("_upto", upto).where(F.col("_upto") > F.col("_missing") + 1e-6).groupBy("_source")
            .agg(F.min(F.struct("_rank", (F.col("_missing") - F.col("_upto") + F.col("_words")).alias("gap"))).alias("_cut"))
            .select("_source", F.col("_cut")["_rank"].alias("_first_left"), F.col("_cut")["gap"].alias("_gap")))
    last = materialize(last)
    # One of the documents left, that whose size comes nearest to the words still missing, closes the gap.
    closer = F.abs(F.col("_size") - F.col("_gap"))
    closing = (ranks.join(small(last), same).where((F.col("_rank") >= F.col("_first_left")) & (closer < F.col("_gap")))
               .groupBy("_source").agg(F.min(F.struct(closer.alias("_off"), F.col("_rank"))).alias("_best"))
               .select(F.col("_source").alias("_s"), F.col("_best")["_rank"].alias("_closing")))
    # A source without a cut: all its documents' next copies are wanted, or none is.
    wanted = F.col("_target") > F.col("_whole") * F.col("_source_size") + 1e-6
    cuts = last.join(closing, F.col("_source").eqNullSafe(F.col("_s")), "left").select(
        F.col("_source").alias("_s"), "_first_left", "_closing")
    limits = materialize(targets.join(cuts, F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s")
                         .withColumn("_first_left", F.when(wanted, F.coalesce("_first_left", F.lit(1 << RANK_BITS)))
                                     .otherwise(F.lit(0)))
                         .withColumn("_closing", F.when(wanted, F.coalesce("_closing", F.lit(-1))).otherwise(F.lit(-1))))
    extra = ((F.col("_rank") < F.col("_first_left")) | (F.col("_rank") == F.col("_closing"))).cast("long")
    return (sized.join(small(limits), same)
            .withColumn("_copies", F.least(F.col("_whole") + extra, F.lit(most_copies).cast("long")))
            .drop("_source", "_whole", "_first_left", "_closing", "_rank"))


def repeat_documents(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: each document as often as it is taken."""
    return (mixed.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
            .select(*columns))
