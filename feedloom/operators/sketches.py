"""Bounded-memory estimates for very large catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.workers import ship_by_value

# Relative standard deviation asked of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Counters kept per partition by the heavy-hitter summary; the overestimate of any count
# is below (total occurrences) / (SUMMARY_SIZE + 1).
SUMMARY_SIZE = 1000


def approx_distinct(values: DataFrame, column: str, name: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct values of a column."""
    return values.agg(F.approx_count_distinct(column, rsd=DISTINCT_RSD).cast("bigint").alias(name))


def _summaries(batches):
    """Per-partition heavy hitters in SUMMARY_SIZE counters, whatever number of items there are.

    After each batch, the largest count without a counter is taken off all counts. The sum of
    these (the partition's bound) is emitted as one more row with a null item.
    """
    import pandas as pd

    counts, bound = pd.Series(dtype="int64"), 0
    for batch in batches:
        counts = counts.add(batch["item"].value_counts(), fill_value=0).astype("int64").sort_values(ascending=False, kind="stable")
        if len(counts) > SUMMARY_SIZE:
            over = int(counts.iloc[SUMMARY_SIZE])
            bound += over
            counts = counts.iloc[:SUMMARY_SIZE] - over
            counts = counts[counts > 0]
    if len(counts) or bound:
        yield pd.DataFrame({"item": [*counts.index.astype(object), None], "n": [*counts.values, bound]})


def approx_top(values: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The k most frequent values with overestimated counts, from mergeable per-partition summaries.

    Each partition keeps SUMMARY_SIZE counters and remembers by how much they may be too
    low (its bound). A value's estimate is the sum of its counters and of all bounds, so it
    is never below the exact count and
    exceeds it by at most N / (SUMMARY_SIZE + 1). Only the summaries are shuffled, in one
    aggregate: the bounds travel as rows with a null item, whose sum is the total bound.
    """
    items = values.select(F.col(column).alias("item")).where(F.col("item").isNotNull())
    summ = items.mapInPandas(_summaries, "item string, n bigint")
    summed = summ.groupBy("item").agg(F.sum("n").alias("excess"))
    bounds = (summed.where(F.col("item").isNull())
              .select(F.col("excess").alias("total_bound"), F.lit(1).alias("_one")))
    # Ranking by the summed excess equals ranking by the estimate: the bounds add a constant.
    top = (summed.where(F.col("item").isNotNull())
           .orderBy(F.col("excess").desc(), F.col("item").asc()).limit(k)
           .withColumn("_one", F.lit(1)))
    return (top.join(F.broadcast(bounds), "_one")
            .select(F.col("item").alias(column), (F.col("excess") + F.col("total_bound")).cast("bigint").alias("est_n")))


ship_by_value(__name__)
