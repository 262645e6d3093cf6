"""Approximate distinct counts and heavy hitters against exact answers."""

import collections
import random

from pyspark.sql import functions as F

from feedloom.operators import sketches


def _items(n, seed=3):
    rnd = random.Random(seed)
    # One hot value holding a third of all rows, a few warm ones, and a long tail of singletons.
    hot = ["hot"] * (n // 3)
    warm = [f"warm{rnd.randrange(5)}" for _ in range(n // 6)]
    tail = [f"t{i}" for i in range(n - len(hot) - len(warm))]
    rows = hot + warm + tail
    rnd.shuffle(rows)
    return rows


def test_approx_top_bounds_hold_when_partitions_drop_counts(spark, monkeypatch):
    monkeypatch.setattr(sketches, "SUMMARY_SIZE", 20)
    rows = _items(6000)
    df = spark.createDataFrame([(r,) for r in rows], "tag string").repartition(6)
    got = {r["tag"]: r["est_n"] for r in sketches.approx_top(df, "tag", k=6).collect()}
    exact = collections.Counter(rows)
    slack = len(rows) / (sketches.SUMMARY_SIZE + 1)
    assert len(got) == 6 and "hot" in got
    assert {f"warm{i}" for i in range(5)} <= set(got)
    for tag, est in got.items():
        assert exact[tag] <= est <= exact[tag] + slack, tag
    # The partitions did drop counts: their bounds (null-item rows) are positive.
    summ = df.select(F.col("tag").alias("item")).mapInPandas(sketches._summaries, "item string, n bigint")
    bounds = [r["n"] for r in summ.where(F.col("item").isNull()).collect()]
    assert len(bounds) == 6 and min(bounds) >= 1


def test_approx_top_is_exact_when_summaries_keep_everything(spark):
    rows = _items(900) + [None, None]
    df = spark.createDataFrame([(r,) for r in rows], "tag string").repartition(3)
    got = [(r["tag"], r["est_n"]) for r in sketches.approx_top(df, "tag", k=3).collect()]
    exact = collections.Counter(r for r in rows if r is not None)
    want = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    assert sorted(got, key=lambda kv: (-kv[1], kv[0])) == want


def test_approx_distinct_is_close(spark):
    df = spark.range(20000).select((F.col("id") % 5000).cast("string").alias("v"))
    n = sketches.approx_distinct(df, "v", "n").collect()[0]["n"]
    assert abs(n - 5000) <= 5000 * 4 * sketches.DISTINCT_RSD
