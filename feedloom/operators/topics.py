"""How the topics of a directory developed: monthly counts of their shows and episodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.dates import ARCHIVE_MONTHS, SECONDS_PER_DAY, freshness, utc_date

STATUSES = ("green", "yellow", "red")


def _month(seconds: Column | int) -> Column:
    """Number of a UTC calendar month, counted without gaps."""
    date = utc_date(seconds)
    return F.year(date) * 12 + F.month(date) - 1


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def _status_changes(episodes: DataFrame, as_of: int) -> DataFrame:
    """Per feed and month in which something happens: episodes, whether the feed is new, and statuses entered and left.

    Only the latest episode of a month decides the statuses after it. A feed that falls silent is
    red once the dormancy limit has passed and stays so, so no later month needs a row.
    """
    by_feed = Window.partitionBy("index_id").orderBy("month")
    last = _month(as_of) - 1  # the last month that has ended
    months = (episodes.where(F.col("date_published") > 0).withColumn("month", _month(F.col("date_published"))).where(F.col("month") <= last)
              .groupBy("index_id", "month").agg(F.count(F.lit(1)).alias("n"), F.max("date_published").alias("latest"))
              .withColumn("_until", F.coalesce(F.lead("month").over(by_feed) - 1, last)))
    rows = months.select("index_id", F.col("month").alias("_own"), "n", "latest",
                         F.explode(F.sequence("month", F.least("_until", F.col("month") - ARCHIVE_MONTHS))).alias("month"))
    ended = F.unix_date(_first_day(F.col("month") + 1)).cast("bigint") * SECONDS_PER_DAY
    rows = rows.withColumn("status", freshness(F.col("latest"), ended)).withColumn("_before", F.lag("status").over(by_feed))
    moved = [((F.col("status") == s).cast("bigint") - F.coalesce(F.col("_before") == s, F.lit(False)).cast("bigint")).alias(s) for s in STATUSES]
    return (rows.select("index_id", "month", F.col("_before").isNull().cast("bigint").alias("n_new"),
                        F.when(F.col("month") == F.col("_own"), F.col("n")).otherwise(0).alias("n_episodes"), *moved)
            .where("n_episodes > 0 OR green != 0 OR yellow != 0 OR red != 0"))


def topic_history(catalog: DataFrame, episodes: DataFrame, as_of: int) -> DataFrame:
    """One row per tag and ended month since the tag's first episode, without gaps.

    ``n_new`` records published for the first time in the month, which brought ``n_episodes``.
    ``n_green``, ``n_yellow`` and ``n_red`` count the tag's records by how recent their latest
    episode was when the month ended. Records count one by one, also where they share a feed; a
    tag repeated within a record counts once. Future and undated episodes don't count.

    Feeds are reduced to the months in which their status changes before they meet the tags, and
    the standing counts are running sums over the months of a tag.
    """
    members = (catalog.where(F.col("index_id") > 0).select("index_id", F.explode(F.array_distinct("tags")).alias("tag"))
               .groupBy("index_id", "tag").agg(F.count(F.lit(1)).alias("_records")))
    counts = ("n_new", "n_episodes", *STATUSES)
    changes = (_status_changes(episodes, as_of).join(members, "index_id")
               .groupBy("tag", "month").agg(*[F.sum(F.col(c) * F.col("_records")).alias(c) for c in counts]))
    by_tag = Window.partitionBy("tag").orderBy("month")
    standing = changes.select("tag", F.col("month").alias("_own"), "n_new", "n_episodes",
                              *[F.sum(s).over(by_tag).alias(f"n_{s}") for s in STATUSES],
                              F.coalesce(F.lead("month").over(by_tag) - 1, _month(as_of) - 1).alias("_until"))
    own = F.col("month") == F.col("_own")
    return (standing.withColumn("month", F.explode(F.sequence("_own", "_until")))
            .select("tag", _first_day(F.col("month")).alias("month"), *[F.when(own, F.col(c)).otherwise(0).alias(c) for c in counts[:2]],
                    *[f"n_{s}" for s in STATUSES]))
