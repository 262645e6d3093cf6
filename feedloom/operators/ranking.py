"""Consecutive ranks over a global sort without funnelling rows through one task.

A window with no PARTITION BY moves every row into a single task. Instead the rows are
range-partitioned and sorted by Spark, each row takes its position inside its sorted
partition from ``monotonically_increasing_id`` (whose low 33 bits count rows within a
partition), and the start offset of every partition is computed from the per-partition
row counts: one row per partition, a proven small side that is broadcast. The numbered
rows are stored once (checkpoint) before they are counted and joined, so that both uses
see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.storage import materialize

_LOW_BITS = (1 << 33) - 1


def with_global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                     total: str | None = None, within: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Add ``name``: 1 + the row's position in the total order ``order`` (which must be unique).

    With ``within``, the names of the leading ascending columns of ``order`` (a few
    distinct values, such as a section), positions restart at 1 for each value of those
    columns. With ``total``, also add the number of rows (of the row's group with
    ``within``) under that name.

    The offset of a row is the number of rows of its group in earlier partitions, less the
    rows of earlier groups in its own partition; both come from the per-(partition, group)
    counts, a table with one row per partition and group.
    """
    within = list(within)
    # Stored once: the row counts and the rows must see the same partitions, and each use
    # of an unstored sort could be coalesced into a different number of them.
    ranked = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    ranked = (ranked.withColumn("_part", F.shiftright("_mid", 33))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))))
    keys = ["_part", *within]
    sizes = ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.unboundedPreceding, -1)
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    same_group_before = F.coalesce(F.sum("_n").over(group.orderBy("_part").rowsBetween(*earlier)), F.lit(0))
    other_groups_first = (F.coalesce(F.sum("_n").over(Window.partitionBy("_part").orderBy(*within)
                                                      .rowsBetween(*earlier)), F.lit(0))
                          if within else F.lit(0))
    cols = [*keys, (same_group_before - other_groups_first).alias("_offset")]
    if total:
        cols.append(F.sum("_n").over(group).alias(total))
    offsets = sizes.select(*cols)
    # One row per partition is a proven small side; with groups, Spark's size check decides.
    out = (ranked.join(offsets if within else F.broadcast(offsets), keys)
           .withColumn(name, F.col("_offset") + F.col("_local") + 1))
    return out.drop("_mid", "_part", "_local", "_offset")
