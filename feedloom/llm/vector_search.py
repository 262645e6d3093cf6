"""Approximate nearest neighbours by counting collisions on single projections.

Each block of vectors is indexed by sorted arrays, one for each random projection. A query takes a
window around its own projection in every array; a vector inside the window collides. Windows start
narrow and widen (virtual rehashing: the arrays stay as they are). Vectors that collide on enough
projections are verified by their exact cosine. A query is done with a block when it has verified
enough neighbours within the radius that the windows stand for. At the last radius the threshold falls
until a set share of the block is verified: those that collide most often.

Every query visits every block of vectors, and the best of all blocks are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.near_vectors import matrix, usable

BLOCK_ROWS = 8192
QUERY_ROWS = 1024
TOGETHER = 64  # queries whose collisions are counted at once

# Radii that the windows stand for, one after another; unit vectors at random are 1.41 apart.
RADII = (0.4, 1.0)
FIRST_LINES = 32  # projections that are enough to find vectors within the first radius

LEAST_VERIFIED = 512  # vectors of a block, for a query without near neighbours


def _counted(places: np.ndarray, low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Collisions of each query (row) with each vector, whose ``places`` in the sorted arrays are given by projection."""
    counts = np.zeros((low.shape[1], places.shape[1]), np.uint8)
    ahead, inside = np.empty(counts.shape, places.dtype), np.empty(counts.shape, bool)
    for place, a, b in zip(places, low[:, :, None], width[:, :, None], strict=True):
        np.subtract(place, a, out=ahead)
        np.less(ahead, b, out=inside)  # in unsigned numbers, a place before the window is far behind it
        counts += inside.view(np.uint8)
    return counts


def search_block(vectors: np.ndarray, queries: np.ndarray, k: int, projections: int = 128, share: float = 0.58,
                 enough: float = 0.1, seed: int = 29) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, cosine) of the ``k`` nearest verified unit vectors of each query, with all that tie with the last.

    Two vectors at distance r collide on a projection with chance erf(radius / r / sqrt 2), so those
    within the radius pass the threshold, ``share`` of the projections, nearly always. Blocks of a
    few vectors are verified whole. ``projections`` is at most 255.
    """
    lines = np.random.default_rng([seed, vectors.shape[1]]).normal(size=(vectors.shape[1], projections))
    spots, own = (vectors @ lines).T, (queries @ lines).T
    order = np.argsort(spots, axis=1)
    spots = np.take_along_axis(spots, order, 1)
    # Places in the sorted arrays and window ends are kept in 256ths of the array, for speed.
    step = len(vectors) / 256
    places = np.empty(order.shape, np.uint8)
    np.put_along_axis(places, order, (np.arange(len(vectors)) / step).astype(np.uint8)[None, :], 1)
    least = max(LEAST_VERIFIED, k, math.ceil(enough * len(vectors)))
    found = []
    for start in range(0, len(queries), TOGETHER):
        active = np.arange(start, min(start + TOGETHER, len(queries)))
        for radius in RADII:
            used = projections if radius == RADII[-1] else min(projections, FIRST_LINES)
            low, high = (np.stack([np.searchsorted(s, o) for s, o in zip(spots[:used], own[:used, active] + move, strict=True)]) / step
                         for move in (-radius, radius))
            low = np.minimum(low, 255).astype(np.uint8)
            counts = _counted(places[:used], low, np.minimum(np.ceil(high) - low, 255).astype(np.uint8))
            left = []
            for query, count in zip(active.tolist(), counts, strict=True):
                threshold = share * used
                if radius == RADII[-1]:
                    threshold = min(threshold, np.partition(count, -least)[-least]) if least < len(count) else 0
                passed = np.flatnonzero(count >= threshold)
                cosine = vectors[passed] @ queries[query]
                if radius != RADII[-1] and (cosine >= 1 - radius * radius / 2).sum() < k:
                    left.append(query)
                    continue
                last = np.partition(cosine, -k)[-k] if k < len(cosine) else -2
                passed = passed[cosine >= last - 1e-9]
                found.append((np.full(len(passed), query), passed))
            active = np.array(left, int)
            if not len(active):
                break
    q, v = (np.concatenate(c) for c in zip(*found, strict=True))
    # Summed alike for every pair, so that equal vectors tie.
    return q, v, np.clip(np.einsum("ij,ij->i", queries[q], vectors[v]), -1, 1)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows, by cosine, of each row of (vec_id, embedding) that ``is_query`` marks.

    Returns query_id, rank (from 1), vec_id and score, the exact cosine in double precision; ties go
    to the smaller vec_id. Vectors that are null, zero or hold null or non-finite components take no
    part, nor do vectors of another length than the query's. A query's own row is no candidate;
    rows repeating it are.
    """
    rows = (vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding", is_query.alias("_query"))
            .withColumn("_row", F.monotonically_increasing_id()).withColumn("dims", F.size("embedding")))
    sizes = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("_query").alias("q")).first()
    blocks, parts = math.ceil(max(1, sizes["n"]) / BLOCK_ROWS), math.ceil(max(1, sizes["q"]) / QUERY_ROWS)

    def dealt(df: DataFrame, own: int, others: int, own_name: str, other_name: str) -> DataFrame:
        return (df.withColumn(own_name, F.pmod(F.xxhash64("vec_id", "_row"), F.lit(own)))
                .withColumn(other_name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))
                .groupBy("dims", "block", "part"))

    def search(data: pa.Table, asked: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("_query_row", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not data.num_rows or not asked.num_rows:
            return schema.empty_table()
        unit, wanted = matrix(data.column("embedding")), matrix(asked.column("embedding"))
        ids, row = data.column("vec_id").to_numpy(), data.column("_row").to_numpy()
        query_ids, query_row = asked.column("vec_id").to_numpy(), asked.column("_row").to_numpy()
        q, v, score = search_block(unit, wanted, k + 1)
        keep = query_row[q] != row[v]
        q, v, score = q[keep], v[keep], score[keep]
        order = np.lexsort((ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < k
        return pa.table([query_ids[q[best]], query_row[q[best]], ids[v[best]], score[best]], schema=schema)

    found = (dealt(rows, blocks, parts, "block", "part").cogroup(dealt(rows.where("_query"), parts, blocks, "part", "block"))
             .applyInArrow(search, "query_id long, _query_row long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("_query_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
