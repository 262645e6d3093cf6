"""Tag frequencies over the curated records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.ranking import with_global_rank


def tag_counts(curated: DataFrame) -> DataFrame:
    """Occurrences per exact tag string, repeats within a record included.

    A hash aggregate with map-side partial counts, so a tag carried by a large share of
    all records costs one counter per task before the shuffle.
    """
    return (curated.select(F.explode("tags").alias("tag"))
            .groupBy("tag").agg(F.count(F.lit(1)).alias("n")))


def distinct_tag_count(curated: DataFrame) -> DataFrame:
    """Exact number of distinct tag strings (0 without tags)."""
    return tag_counts(curated).agg(F.count(F.lit(1)).alias("n_tags"))


def sort_tags(counts: DataFrame) -> DataFrame:
    """Rank tag counts by n descending, then tag in binary order, from 1."""
    ranked = with_global_rank(counts, [F.col("n").desc(), F.col("tag").asc()], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "tag", "n")


def tag_line(n, tag):
    """The count right-aligned to width 5, a tab, the tag."""
    return F.format_string("%5d\t%s", n, tag)


def render_tag_lines(ranked: DataFrame) -> DataFrame:
    return ranked.select("rank", "tag", tag_line(F.col("n"), F.col("tag")).alias("line"))


def tag_report(curated: DataFrame) -> DataFrame:
    """Ranked tag listing with rendered lines and the number of distinct tags on every row."""
    ranked = with_global_rank(tag_counts(curated), [F.col("n").desc(), F.col("tag").asc()], "rank",
                              total="n_tags")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "tag", "n",
                         tag_line(F.col("n"), F.col("tag")).alias("line"), "n_tags")
