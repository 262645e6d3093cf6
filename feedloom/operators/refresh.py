"""Enrichment of indexed catalog records from the feed index.

Every step is an aggregate followed by a many-to-one equi-join: the feed state and the
latest episode time are reduced to one row per index id before they meet the catalog, so
records that share an index id all take the same values and no join multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.dates import archive_flag


def join_by_index_id(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join of records with one row per index id, whose other columns are added.

    Records that the index doesn't know share the id 0. They match nothing, and each gets a
    key of its own, so that they are spread over all tasks instead of meeting in one.
    """
    own = F.when(F.col("index_id") > 0, F.col("index_id")).otherwise(-F.abs(F.shiftright(F.xxhash64("record_key"), 1)) - 1)
    right = lookup.where(F.col("index_id") > 0).withColumnRenamed("index_id", "_id")
    return records.withColumn("_key", own).join(right, F.col("_key") == F.col("_id"), "left").drop("_key", "_id")


def filter_indexed(catalog: DataFrame) -> DataFrame:
    """Records that take part in a refresh: index_id > 0."""
    return catalog.where(F.col("index_id") > 0)


def enrich_from_feeds(catalog: DataFrame, feeds: DataFrame) -> DataFrame:
    """Apply the feed state to catalog rows.

    Adds ``feed_outcome`` ('skipped' for index_id <= 0, 'missing' without a lookup, else
    the decoded outcome) and ``artwork``. Found feeds overwrite episode_count and
    itunes_id, even with 0; other rows keep the stored values and get a null artwork.
    """
    f = feeds.select("index_id", F.col("outcome").alias("_outcome"),
                     F.col("episode_count").alias("_f_episode_count"),
                     F.col("itunes_id").alias("_f_itunes_id"), F.col("artwork").alias("_f_artwork"))
    j = join_by_index_id(catalog, f)
    outcome = (F.when(F.col("index_id") <= 0, F.lit("skipped"))
               .when(F.col("_outcome").isNull(), F.lit("missing"))
               .otherwise(F.col("_outcome")))
    found = F.col("feed_outcome") == "found"
    return (j.withColumn("feed_outcome", outcome)
            .withColumn("episode_count", F.when(found, F.col("_f_episode_count")).otherwise(F.col("episode_count")))
            .withColumn("itunes_id", F.when(found, F.col("_f_itunes_id")).otherwise(F.col("itunes_id")))
            .withColumn("artwork", F.when(found, F.col("_f_artwork")))
            .drop("_outcome", "_f_episode_count", "_f_itunes_id", "_f_artwork"))


def attach_latest(enriched: DataFrame, latest: DataFrame, as_of: int) -> DataFrame:
    """Found rows take the feed's latest episode time (0 without episodes) and a fresh archive flag.

    The new time replaces the stored one even when it is smaller. Other rows keep both.
    """
    lat = latest.select("index_id", F.col("latest_published").alias("_latest"))
    found = F.col("feed_outcome") == "found"
    new_latest = F.coalesce(F.col("_latest"), F.lit(0).cast("bigint"))
    return (join_by_index_id(enriched, lat)
            .withColumn("latest_published", F.when(found, new_latest).otherwise(F.col("latest_published")))
            .withColumn("archive", F.when(found, archive_flag(F.col("latest_published"), as_of))
                        .otherwise(F.col("archive")))
            .drop("_latest"))


def newest_episodes(episodes: DataFrame) -> DataFrame:
    """Per feed: latest_published (never below 0) and the id and title of its newest episode.

    The newest episode is the one with the largest publish time, then the largest id. One
    aggregate whose partial step runs before the shuffle, so a feed with a large share of
    all episodes is reduced on the map side.
    """
    newest = F.max_by(F.struct("episode_id", "title"), F.struct("date_published", "episode_id"))
    return (episodes.groupBy("index_id")
            .agg(F.greatest(F.max("date_published"), F.lit(0).cast("bigint")).alias("latest_published"),
                 newest.alias("_newest"))
            .select("index_id", "latest_published", F.col("_newest.episode_id").alias("episode_id"),
                    F.col("_newest.title").alias("episode_title")))


def archive_transitions(enriched: DataFrame, newest: DataFrame, as_of: int) -> DataFrame:
    """Records whose archive flag the refresh flips, with the direction and the newest episode.

    ``enriched`` is the output of :func:`enrich_from_feeds` (stored flag and time intact),
    ``newest`` that of :func:`newest_episodes`. The new flag comes from
    :func:`attach_latest`, so it follows the refresh exactly: only found feeds can flip.
    ``direction`` is 'archived' when the flag turns on and 'revived' when it turns off.
    """
    before = enriched.select("record_key", "index_id", "feed_outcome", "latest_published", "archive",
                             F.col("archive").alias("_was_archived"),
                             F.col("latest_published").alias("stored_latest"))
    after = attach_latest(before, newest.select("index_id", "latest_published"), as_of)
    flipped = after.where(F.col("archive") != F.col("_was_archived"))
    episode = newest.select("index_id", "episode_id", "episode_title")
    return (flipped.join(episode, "index_id", "left")
            .select("record_key", "index_id",
                    F.when(F.col("archive"), F.lit("archived")).otherwise(F.lit("revived")).alias("direction"),
                    "stored_latest", "latest_published", "episode_id", "episode_title"))


def refresh_from_documents(records: DataFrame, documents: DataFrame, as_of: int) -> DataFrame:
    """Episode count, latest time and archive flag of records from the decoded documents of their feed URLs.

    ``outcome`` is 'missing' without a document, 'error' if it has no format, else 'refreshed'.
    The latest time is never below 0 and may lie before the stored one. Other records keep
    their stored values.
    """
    times = F.transform("entries", lambda e: e["published"])
    found = documents.select(F.col("url").alias("rss_feed"), F.when(F.col("format").isNull(), "error").otherwise("refreshed").alias("_outcome"),
                             F.size("entries").cast("bigint").alias("_count"),
                             F.greatest(F.array_max(times), F.lit(0).cast("bigint")).alias("_latest"))
    new = F.col("outcome") == "refreshed"
    return (records.join(found, "rss_feed", "left").withColumn("outcome", F.coalesce("_outcome", F.lit("missing")))
            .select("record_key", "outcome", F.when(new, F.col("_count")).otherwise(F.col("episode_count")).alias("episode_count"),
                    F.when(new, F.col("_latest")).otherwise(F.col("latest_published")).alias("latest_published"),
                    F.when(new, archive_flag(F.col("_latest"), as_of)).otherwise(F.col("archive")).alias("archive")))


def with_outcomes(catalog: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Catalog rows with the episode count, latest time and archive flag of ``outcomes`` where they were refreshed."""
    fields = ["episode_count", "latest_published", "archive"]
    new = outcomes.where("outcome = 'refreshed'").select("record_key", F.struct(*fields).alias("_new"))
    joined = catalog.join(new, "record_key", "left")
    return joined.withColumns({c: F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)) for c in fields}).drop("_new")
