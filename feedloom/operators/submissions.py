"""Review of newly submitted records with what was known when they arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.dates import FRESH_MONTHS, SECONDS_PER_DAY, shift_months
from feedloom.operators.joins import spread_join

LEVELS = 61  # of time spans: from one microsecond to all time
ALWAYS = 1 << (LEVELS - 1)
FEW_VERSIONS = 32  # with the same index id or feed URL: an instant is compared with each of them


def episodes_until(episodes: DataFrame, asked: DataFrame) -> DataFrame:
    """Number, first and latest time of a feed's episodes up to each of the (index_id, t) instants asked for.

    Running totals are kept per day and, within a day, per second, so that no task goes through
    all episodes of a feed, and no instant is paired with single episodes.
    """
    seconds = (episodes.where(F.col("date_published") > 0).select("index_id", F.col("date_published").alias("t"), F.lit(1).alias("n"))
               .union(asked.select("index_id", "t", F.lit(0)))
               .groupBy("index_id", "t").agg(F.sum("n").alias("n"), F.min("n").alias("_least"))
               .withColumn("day", F.floor(F.col("t") / SECONDS_PER_DAY)).withColumn("at", F.when(F.col("n") > 0, F.col("t"))))
    totals = {"n": F.sum, "first": F.min, "latest": F.max}
    source = {"n": "n", "first": "at", "latest": "at"}
    before = Window.partitionBy("index_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (seconds.groupBy("index_id", "day").agg(*[f(source[c]).alias(c) for c, f in totals.items()])
            .select("index_id", "day", *[f(c).over(before).alias(f"_{c}") for c, f in totals.items()]))
    within = Window.partitionBy("index_id", "day").orderBy("t")
    found = (seconds.select("index_id", "day", "t", "_least", *[f(source[c]).over(within).alias(c) for c, f in totals.items()])
             .where("_least = 0").join(days, ["index_id", "day"]))
    return found.select("index_id", "t", (F.col("n") + F.coalesce("_n", F.lit(0))).alias("n_episodes"),
                        F.least("first", "_first").alias("first_published"), F.greatest("latest", "_latest").alias("latest_published"))


def _links(rows: DataFrame, *columns: str) -> DataFrame:
    """A row for the index id and one for the feed URL by which a record may be known already."""
    values = F.array(F.when(F.col("index_id") > 0, F.concat(F.lit("i"), F.col("index_id").cast("string"))),
                     F.when(F.col("rss_feed") != "", F.concat(F.lit("f"), F.col("rss_feed"))))
    return rows.select("record_key", *columns, F.explode(F.array_compact(values)).alias("link"))


def _spans(start: Column, end: Column) -> Column:
    """The fewest spans of 1, 2, 4, ... microseconds, each at a multiple of its length, that fill start to end."""
    def odd(x: Column) -> Column:
        return F.pmod(x, F.lit(2)) == 1

    def of_level(level: Column) -> Column:
        low = F.negative(F.call_function("shiftright", F.negative(start), level))
        high = F.call_function("shiftright", end, level)
        return F.array_compact(F.array(F.when((low < high) & odd(low), F.struct(level.alias("level"), low.alias("span"))),
                                       F.when((low < high) & odd(high), F.struct(level.alias("level"), (high - 1).alias("span")))))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), of_level))


def known_records(submitted: DataFrame, history: DataFrame) -> DataFrame:
    """(record_key, duplicate_of): the smallest other record in force at ``submitted_at`` with the same index id or feed URL.

    Where few versions share an id or URL, each instant is compared with all of them. For a common one,
    the time in which a version is in force is cut into spans whose lengths are powers of two. Every
    span keeps its two smallest records, and an instant looks at the one span of each length that holds
    it. So records that share a very common URL are never paired with each other.
    """
    # No side of a join is small here, though Spark may take it for that before links and spans become rows
    # of their own. Sorted joins keep them all off the driver.
    links = _links(history, "valid_from", "valid_to")
    shared = (links.groupBy("link").agg(F.min("record_key").alias("_low"), F.max("record_key").alias("_high"), F.count(F.lit(1)).alias("versions"))
              .where("_low != _high").select(F.col("link").alias("_link"), "versions").hint("merge"))
    known = spread_join(links.withColumnRenamed("record_key", "other"), shared, "link", "_link").drop("_link")
    asked = spread_join(_links(submitted, "submitted_at"), shared, "link", "_link").drop("_link")
    few = F.col("versions") <= FEW_VERSIONS
    near = (asked.where(few).drop("versions").join(known.where(few).drop("versions").hint("merge"), "link")
            .where("valid_from <= submitted_at AND (valid_to IS NULL OR valid_to > submitted_at)"))

    until = F.coalesce(F.unix_micros("valid_to"), F.lit(ALWAYS))
    least = Window.partitionBy("link", "level", "span").orderBy("other")
    spans = (known.where(~few).select("link", "other", F.inline(_spans(F.unix_micros("valid_from"), until)))
             .withColumn("_r", F.row_number().over(least)).where("_r <= 2").drop("_r"))
    instants = (asked.where(~few).withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
                .withColumn("span", F.call_function("shiftright", F.unix_micros("submitted_at"), F.col("level"))))
    common = instants.join(spans.hint("merge"), ["link", "level", "span"])
    return (near.select("record_key", "other").union(common.select("record_key", "other")).where("other != record_key")
            .groupBy("record_key").agg(F.min("other").alias("duplicate_of")))


def review_submissions(history: DataFrame, episodes: DataFrame) -> DataFrame:
    """Judge the first version of every record by the listing criteria at the time it arrived.

    ``history`` holds the versions of curated records, ``episodes`` the current episodes. A record
    is rejected without a feed URL, as a duplicate, with fewer than three episodes or in its first
    two months. Shows without a recent episode are to be checked by hand, and so are those that the
    feed index doesn't know, whose episodes can't be counted. What came later never changes a review.
    """
    first = history.where("version = 1").select("record_key", F.col("valid_from").alias("submitted_at"), "index_id", "rss_feed",
                                                F.unix_seconds("valid_from").alias("t"))
    indexed = first.where("index_id > 0")
    counted = episodes_until(episodes, indexed.select("index_id", "t").distinct())
    cutoff = shift_months(F.col("t"), FRESH_MONTHS)
    judged = (indexed.join(counted.hint("merge"), ["index_id", "t"])
              .select("record_key", "n_episodes", (F.col("n_episodes") >= 3).alias("enough_episodes"),
                      F.coalesce(F.col("first_published") <= cutoff, F.lit(False)).alias("old_enough"),
                      F.coalesce(F.col("latest_published") >= cutoff, F.lit(False)).alias("active")))
    reject = (F.col("rss_feed") == "") | F.col("duplicate_of").isNotNull() | ~F.col("enough_episodes") | ~F.col("old_enough")
    decision = F.when(reject, "reject").when(F.col("active"), "accept").otherwise("check")
    return (first.join(judged, "record_key", "left").join(known_records(first, history), "record_key", "left")
            .select("record_key", "submitted_at", "n_episodes", "enough_episodes", "old_enough", "active", "duplicate_of", decision.alias("decision")))
