"""Connected components of a graph given as a table of edges.

Alternates two steps until nothing changes: every node's larger neighbours are linked to its
smallest neighbour, then every node and its smaller neighbours are. The graph becomes a set of
stars around the smallest node of each component. Every step is an aggregate and a join over the
edges, stored in the shared folder; no component or neighbourhood is ever gathered in one place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.joins import spread_join
from feedloom.storage import shared_root, write_parquet


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each (node, other) with the smallest of node and all its others."""
    least = edges.groupBy("node").agg(F.min("other").alias("least")).select(
        F.col("node").alias("_node"), F.least("node", "least").alias("least"))
    return spread_join(edges, least, "node", "_node")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) edges; the component is its smallest node.

    Nodes are whole numbers or texts. Edges may repeat, point either way or be loops; nulls are left out.
    """
    edges = (edges.where("a IS NOT NULL AND b IS NOT NULL AND a != b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    # Read from files, edges have their real size. Spark multiplies the sizes that it expects of joined
    # tables, also over checkpoints, and the numbers would grow beyond all bounds over the rounds.
    folder = f"{shared_root(edges.sparkSession)}/feedloom/components/{uuid.uuid4().hex}"
    edges, before, rounds = write_parquet(edges, f"{folder}/0"), None, 0
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other") % (1 << 31))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        both = edges.union(edges.select("other", "node"))
        large = (_to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")))
        large = large.where("node != other").distinct()
        small = _to_smallest(large)
        small = (small.select("node", F.col("least").alias("other"))
                 .union(small.select(F.col("other").alias("node"), F.col("least").alias("other")))
                 .where("node != other").distinct())
        rounds += 1
        edges = write_parquet(small, f"{folder}/{rounds}")
    return edges.select("node", F.col("other").alias("component")).union(edges.select("other", "other").distinct())
