"""Fixed schemas of the typed tables."""

from pyspark.sql import types as T

WEEKLY = T.StructType([T.StructField("value", T.LongType()), T.StructField("updated", T.StringType())])

# Fields owned by the hand-written records, in catalog order.
CURATED_FIELDS = ["name", "website", "index_id", "rss_feed", "spotify", "description", "tags",
                  "weekly_downloads_avg"]
# Fields filled by the refresh from the feed index.
COLLECTED_FIELDS = ["episode_count", "latest_published", "archive", "itunes_id", "image"]

CURATED = T.StructType([
    T.StructField("record_key", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("website", T.StringType()),
    T.StructField("index_id", T.LongType()),
    T.StructField("rss_feed", T.StringType()),
    T.StructField("spotify", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("weekly_downloads_avg", WEEKLY),
])

CATALOG = T.StructType([
    T.StructField("record_key", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("slug", T.StringType()),
    T.StructField("website", T.StringType()),
    T.StructField("index_id", T.LongType()),
    T.StructField("rss_feed", T.StringType()),
    T.StructField("spotify", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("weekly_downloads_avg", WEEKLY),
    T.StructField("episode_count", T.LongType()),
    T.StructField("latest_published", T.LongType()),
    T.StructField("archive", T.BooleanType()),
    T.StructField("itunes_id", T.LongType()),
    T.StructField("image", T.StringType()),
])

CATALOG_COLUMNS = [f.name for f in CATALOG.fields]

# Field names of the stored JSON files, by catalog column.
CATALOG_FILE_FIELDS = {
    "name": "name", "slug": "slug", "website": "website", "index_id": "podcastIndexID",
    "rss_feed": "rssFeed", "spotify": "spotify", "description": "description", "tags": "tags",
    "weekly_downloads_avg": "weekly_downloads_avg", "episode_count": "episodeCount",
    "latest_published": "latestEpisodePublished", "archive": "archive", "itunes_id": "itunesID",
    "image": "image",
}
