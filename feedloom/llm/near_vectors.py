"""Near-duplicate vectors by random-hyperplane sign hashing.

The signs of a vector's products with random hyperplanes are a bucket number; vectors at a small
angle often share it. Several tables of buckets make it near certain that they meet in one. Within
a bucket, all vectors are compared by their exact cosine, a block against a block at a time, so a
bucket of any size is dealt to many tasks. The tables' number follows from the wanted recall at the
threshold, the bits of a bucket from the number of vectors.

Equal vectors are compared once. A pair counts only in the first table where it meets, so links are
summed per vector and no list of pairs is made.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.components import connected_components
from feedloom.operators.joins import small, spread_join
from feedloom.storage import materialize

BUCKET_ROWS = 256  # vectors that a bucket holds if they are spread evenly
BLOCK_ROWS = 1024


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column) -> np.ndarray:
    """Vectors of one length as rows of doubles, scaled to length one."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # squares of extreme values would leave the range
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _components(linked: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Smallest name reachable from each row of a symmetric matrix of links."""
    root = names.copy()
    a, b = np.nonzero(linked)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        if (new == root).all():
            return root
        root = new


def near_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.995, seed: int = 23) -> DataFrame:
    """Links between (vec_id, embedding) vectors whose cosine is at least ``threshold``.

    Returns one row per vector: vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable) and kept (whether that is its own). A pair exactly at the threshold
    is found with chance ``recall``, closer ones more surely. Vectors that are null, zero or hold
    null or non-finite components link with nothing, nor do vectors of different lengths. Repeated
    rows count as vectors of their own.
    """
    rows = vectors.select("vec_id", F.when(usable(F.col("embedding")), F.col("embedding")).alias("embedding"))
    rows = rows.withColumn("same", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding")))
    classes = (rows.where("same IS NOT NULL").groupBy("same")
               .agg(F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("least")))
    classes = materialize(classes)
    bits = min(40, max(6, round(math.log2(max(1, classes.count()) / BUCKET_ROWS))))
    meet = (1 - math.acos(threshold) / math.pi) ** bits
    tables = math.ceil(math.log(1 - recall) / math.log(1 - meet))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column(1)], int)
            for dims in np.unique(lengths):
                some = batch.take(pa.array(np.flatnonzero(lengths == dims)))
                planes = np.random.default_rng([seed, dims]).normal(size=(int(dims), tables * bits))
                signs = (matrix(some.column(1)) @ planes > 0).reshape(-1, tables, bits)
                codes = signs @ (1 << np.arange(bits, dtype=np.int64))
                flat = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * tables, pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([*some.columns, flat], ["same", "embedding", "n", "codes"])

    signed = classes.select("same", "embedding", "n").mapInArrow(sign, "same long, embedding array<float>, n long, codes array<long>")
    in_tables = signed.select("*", F.posexplode("codes").alias("table", "bucket")).withColumn("dims", F.size("embedding"))
    crowded = (in_tables.groupBy("dims", "table", "bucket").count().where(F.col("count") > BLOCK_ROWS)
               .select(F.col("dims").alias("_d"), F.col("table").alias("_t"), F.col("bucket").alias("_b"),
                       F.ceil(F.col("count") / BLOCK_ROWS).alias("_blocks")))
    crowded = small(materialize(crowded))
    dealt = (in_tables.join(crowded, (F.col("dims") == F.col("_d")) & (F.col("table") == F.col("_t")) & (F.col("bucket") == F.col("_b")), "left")
             .withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("same", F.lit(1)), F.col("_blocks")))
             .withColumn("_with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
             .select("same", "embedding", "n", "codes", "table", "bucket", "dims", "block",
                     F.least("block", "_with").alias("one"), F.greatest("block", "_with").alias("two")))

    def compare(group: pa.Table) -> pa.Table:
        names, sizes = group.column("same").to_numpy(), group.column("n").to_numpy()
        unit, block = matrix(group.column("embedding")), group.column("block").to_numpy()
        near = unit @ unit.T >= threshold
        if group.column("one")[0].as_py() != group.column("two")[0].as_py():
            near &= block[:, None] != block
        np.fill_diagonal(near, False)
        table = group.column("table")[0].as_py()
        a, b = np.nonzero(near)
        codes = group.column("codes").combine_chunks().flatten().to_numpy().reshape(len(names), -1)[:, :table]
        new = np.ones(len(a), bool)
        for k in range(table):
            new &= codes[a, k] != codes[b, k]
        links = np.bincount(a[new], sizes[b[new]], len(names)).astype(np.int64)
        hit = near.any(1)
        return pa.table({"same": names[hit], "links": links[hit], "root": _components(near, names)[hit]})

    found = materialize(dealt.groupBy("dims", "table", "bucket", "one", "two").applyInArrow(compare, "same long, links long, root long"))
    components = connected_components(found.select(F.col("same").alias("a"), F.col("root").alias("b")))
    sums = found.groupBy("same").agg(F.sum("links").alias("links")).select(F.col("same").alias("_s"), "links")
    of = (spread_join(classes.select("same", "n", "least"), components, "same", "node", "left")
          .withColumn("component", F.coalesce("component", "same")).drop("node"))
    of = materialize(spread_join(of, sums, "same", "_s", "left").drop("_s"))
    first = of.groupBy("component").agg(F.min("least").alias("component_id")).withColumnRenamed("component", "_c")
    of = spread_join(of, first, "component", "_c").select(
        F.col("same").alias("_same"), (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links"), "component_id")
    joined = spread_join(rows.select("vec_id", "same"), of, "same", "_same", "left")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
