"""Decoding of feed-index lookups into one feed state per index id.

The index answers with a polymorphic ``feed`` member: an object when the feed exists,
an array (or nothing) when it was removed. The body is parsed once into a VARIANT and
classified by the type of that member before any field is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.sources.catalog import is_object, with_json
from feedloom.storage import write_version

FEED_COLUMNS = ["index_id", "lookup_id", "outcome", "title", "image", "artwork", "last_update_time",
                "itunes_id", "episode_count"]


def latest_lookups(feed_lookups: DataFrame) -> DataFrame:
    """The latest lookup per index id (largest fetched_at, then lookup_id); repeats count once."""
    order = F.struct("fetched_at", "lookup_id")
    row = F.struct("lookup_id", "fetched_at", "http_status", "body")
    return (feed_lookups.groupBy("index_id").agg(F.max_by(row, order).alias("r"))
            .select("index_id", "r.*"))


def decode_lookups(lookups: DataFrame, *keep: str) -> DataFrame:
    """Classify each lookup as found, removed or error and read the typed feed fields.

    Error rows also have the ``reason`` and the ``body`` that could not be decoded. Columns
    named in ``keep`` are carried along.
    """
    v = F.col("v")
    feed_map = F.try_variant_get(v, "$.feed", "map<string,variant>")
    feed_list = F.try_variant_get(v, "$.feed", "array<variant>")
    feed_any = F.try_variant_get(v, "$.feed", "variant")
    outcome = (F.when(F.col("http_status") != 200, F.lit("error"))
               .when(v.isNull(), F.lit("error"))
               .when(~is_object(v), F.lit("error"))
               .when(feed_map.isNotNull(), F.lit("found"))
               .when(feed_any.isNull() | feed_list.isNotNull(), F.lit("removed"))
               .otherwise(F.lit("error")))
    reason = (F.when(F.col("http_status") != 200, F.format_string("http status %d", "http_status"))
              .when(v.isNull(), F.lit("body is not valid JSON"))
              .when(~is_object(v), F.lit("body is not a JSON object"))
              .otherwise(F.lit("feed member is neither an object nor an array")))
    found = F.col("outcome") == "found"

    def text(path):
        return F.when(found, F.coalesce(F.try_variant_get("v", path, "string"), F.lit("")))

    def number(path):
        return F.when(found, F.coalesce(F.try_variant_get("v", path, "bigint"), F.lit(0).cast("bigint")))

    parsed = with_json(lookups.select("index_id", "lookup_id", "http_status", "body", *keep),
                       F.when(F.col("http_status") == 200, F.col("body")))
    return (parsed.select("index_id", "lookup_id", "v", "body", *keep, outcome.alias("outcome"), reason.alias("reason"))
            .select("index_id", "lookup_id", *keep, "outcome",
                    text("$.feed.title").alias("title"), text("$.feed.image").alias("image"),
                    text("$.feed.artwork").alias("artwork"),
                    number("$.feed.lastUpdateTime").alias("last_update_time"),
                    number("$.feed.itunesId").alias("itunes_id"),
                    number("$.feed.episodeCount").alias("episode_count"),
                    F.when(F.col("outcome") == "error", F.col("reason")).alias("reason"),
                    F.when(F.col("outcome") == "error", F.col("body")).alias("body")))


def decode_feeds(feed_lookups: DataFrame) -> DataFrame:
    """Feed state per index id from its latest lookup: found with typed fields, removed, or error."""
    return decode_lookups(latest_lookups(feed_lookups)).select(*FEED_COLUMNS)


def land_feeds(feed_lookups: DataFrame, root: str) -> DataFrame:
    """Write the decoded latest lookups as a new version and return the feed state per index id.

    The table also keeps the body of each lookup that can't be decoded, with the reason.
    """
    return write_version(decode_lookups(latest_lookups(feed_lookups)), root).select(*FEED_COLUMNS)


def feed_rejects(feed_lookups: DataFrame) -> DataFrame:
    """Latest lookups that decode to an error: (index_id, lookup_id, reason)."""
    return (decode_lookups(latest_lookups(feed_lookups)).where(F.col("outcome") == "error")
            .select("index_id", "lookup_id", "reason"))
