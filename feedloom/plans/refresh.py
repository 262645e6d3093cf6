"""Jobs that enrich the catalog from the feed index: feeds, episodes, covers, freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import storage
from feedloom.functions.dates import ARCHIVE_MONTHS, archive_flag, freshness, parse_instant, shift_months
from feedloom.operators import audit, cadence, covers, refresh, submissions, topics
from feedloom.plans.catalog import catalog, curated_history
from feedloom.schemas import CATALOG_COLUMNS
from feedloom.sources import entries as entry_source
from feedloom.sources import episodes as episode_source
from feedloom.sources import feeds as feed_source

# Default run instant: the time the stored catalog was last published. Pass as_of to
# evaluate freshness and archive flags at any other instant.
DEFAULT_AS_OF = "2026-08-16 04:31:29"

# Episodes the index returns per feed.
EPISODES_PER_FEED = 1000


def feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_source.decode_feeds(storage.load(spark, tables_dir, "feed_lookups"))


def episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return episode_source.dedupe_episodes(storage.load(spark, tables_dir, "episode_items"))


def decode_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed state per index id from its latest lookup: found, removed or error.

    Writes it as a new version, with the bodies that can't be decoded and the reason.
    """
    return feed_source.land_feeds(storage.load(spark, tables_dir, "feed_lookups"), storage.snapshot_path(spark, "decode_feeds", tables_dir))


def dedupe_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current delivery of every episode."""
    return episodes(spark, tables_dir)


def cap_episodes(spark: SparkSession, tables_dir: str, n: int = EPISODES_PER_FEED) -> DataFrame:
    """The n newest episodes of every feed, numbered from 0."""
    return episode_source.cap_episodes(episodes(spark, tables_dir), n)


def latest_episode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest publish time per feed, never below 0."""
    return episode_source.latest_episode(episodes(spark, tables_dir))


def month_cutoffs(spark: SparkSession, tables_dir: str, months: int = ARCHIVE_MONTHS) -> DataFrame:
    """Every positive episode publish time shifted by calendar months."""
    e = episodes(spark, tables_dir).where(F.col("date_published") > 0)
    return e.select("episode_id", "date_published",
                    shift_months(F.col("date_published"), months).alias("shifted"))


def archive_flags(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Feeds whose latest episode lies before the six-month cutoff."""
    t = parse_instant(as_of)
    lat = latest_episode(spark, tables_dir)
    return lat.select("index_id", "latest_published", archive_flag(F.col("latest_published"), t).alias("archive"))


def freshness_status(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Green, yellow or red per catalog record from its stored latest episode time."""
    t = parse_instant(as_of)
    return catalog(spark, tables_dir).select("record_key", "latest_published",
                                             freshness(F.col("latest_published"), t).alias("status"))


def status_counts(statuses: DataFrame) -> DataFrame:
    """Exactly three rows (green, yellow, red) with their counts, from one aggregate."""
    counts = statuses.agg(*[F.count_if(F.col("status") == s).alias(s) for s in ("green", "yellow", "red")])
    return counts.select(F.expr("stack(3, 'green', green, 'yellow', yellow, 'red', red) as (status, n)"))


def current_latest(catalog_rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Each record's latest time: its feed's latest episode when indexed and known, else the stored time."""
    lat = latest.select("index_id", F.col("latest_published").alias("_latest"))
    j = refresh.join_by_index_id(catalog_rows, lat)
    t = F.when((F.col("index_id") > 0) & F.col("_latest").isNotNull(), F.col("_latest")) \
        .otherwise(F.col("latest_published"))
    return j.select("record_key", "index_id", t.alias("latest_published"))


def freshness_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many feeds are fresh, slowing or dormant, from the latest episode times."""
    t = parse_instant(as_of)
    cur = current_latest(catalog(spark, tables_dir), latest_episode(spark, tables_dir))
    return status_counts(cur.select(freshness(F.col("latest_published"), t).alias("status")))


def episode_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: episode count, span and quartiles of the days between consecutive episodes.

    ``slowing`` flags feeds whose gaps over their last six months are more than twice
    their usual gap, often the step before a feed goes dormant.
    """
    return cadence.episode_cadence(episodes(spark, tables_dir))


def episode_count_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Found feeds whose reported episode count differs from the episodes delivered."""
    return audit.episode_count_drift(feeds(spark, tables_dir), episodes(spark, tables_dir))


def listing_eligibility(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Indexed records against the listing criteria."""
    return audit.listing_eligibility(catalog(spark, tables_dir), episodes(spark, tables_dir), parse_instant(as_of))


def review_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every newly submitted record against the listing criteria, with what was known when it arrived."""
    return submissions.review_submissions(curated_history(spark, tables_dir), episodes(spark, tables_dir))


def topic_history(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per tag and month: how many shows started, published, slowed down or fell silent."""
    return topics.topic_history(catalog(spark, tables_dir), episodes(spark, tables_dir), parse_instant(as_of))


def filter_indexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog records that take part in a refresh."""
    return refresh.filter_indexed(catalog(spark, tables_dir)).select("record_key", "index_id")


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.enrich_from_feeds(catalog(spark, tables_dir), feeds(spark, tables_dir))


def enrich_from_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed outcome, count, store id and artwork per catalog record."""
    return enriched(spark, tables_dir).select("record_key", "index_id", "feed_outcome", "episode_count",
                                              "itunes_id", "artwork")


def attach_latest(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest episode time and archive flag after the refresh."""
    out = refresh.attach_latest(enriched(spark, tables_dir), latest_episode(spark, tables_dir), parse_instant(as_of))
    return out.select("record_key", "latest_published", "archive")


def archive_transitions(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Records whose stored archive flag the refresh at ``as_of`` would flip, with the newest episode."""
    newest = refresh.newest_episodes(episodes(spark, tables_dir))
    return refresh.archive_transitions(enriched(spark, tables_dir), newest, parse_instant(as_of))


def _found(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched(spark, tables_dir).where(F.col("feed_outcome") == "found")


def cover_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wanted cover file of each found feed."""
    return covers.with_cover_names(_found(spark, tables_dir)).select("record_key", "artwork", "file_name")


def match_asset_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Found records whose wanted cover file already exists."""
    wanted = covers.with_cover_names(_found(spark, tables_dir))
    return covers.match_asset_exact(wanted, storage.load(spark, tables_dir, "cover_assets")) \
        .select("record_key", "file_name")


def match_asset_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a stored image named record_key + '.' + anything + an image extension."""
    return covers.match_asset_prefix(catalog(spark, tables_dir), storage.load(spark, tables_dir, "cover_assets"))


def _resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return covers.resolve_covers(_found(spark, tables_dir), storage.load(spark, tables_dir, "cover_downloads"),
                                 storage.load(spark, tables_dir, "cover_assets"))


def resolve_covers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cover source and image of each found record."""
    return _resolved(spark, tables_dir).select("record_key", "cover_source", "image")


def cover_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Found records counted by how their cover was resolved."""
    return resolve_covers(spark, tables_dir).groupBy("cover_source").agg(F.count(F.lit(1)).alias("n"))


def upsert_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The asset store with this run's successful downloads, which are written as a new version.

    A version holds the changed files only; the others are read where they are.
    """
    changed = covers.changed_assets(_resolved(spark, tables_dir), storage.load(spark, tables_dir, "cover_downloads"))
    written = storage.write_version(changed, storage.snapshot_path(spark, "upsert_assets", tables_dir))
    return covers.upsert_assets(storage.load(spark, tables_dir, "cover_assets"), written)


def refreshed(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, fetched_dir: str | list[str] | None = None,
              records: DataFrame | None = None) -> DataFrame:
    """The refreshed catalog (all records) with outcome, cover_source and error, not yet written.

    ``records`` are refreshed in place of the stored catalog if given.
    """
    fetched_dir = fetched_dir or tables_dir
    e = refresh.enrich_from_feeds(catalog(spark, tables_dir) if records is None else records, feeds(spark, fetched_dir))
    e = refresh.attach_latest(e, latest_episode(spark, fetched_dir), parse_instant(as_of))
    # Covers are resolved for every row and used for found feeds, so the catalog isn't joined with itself.
    j = covers.resolve_covers(e.withColumn("_stored_image", F.col("image")), storage.load(spark, fetched_dir, "cover_downloads"),
                              storage.load(spark, tables_dir, "cover_assets"))
    fo = F.col("feed_outcome")
    cover_failed = F.col("cover_source") == "failed"
    outcome = (F.when(fo == "skipped", "skipped")
               .when(fo == "removed", "removed")
               .when((fo == "missing") | (fo == "error"), "error")
               .when(cover_failed, "error")
               .otherwise("refreshed"))
    error = (F.when(fo == "missing", F.lit("no feed lookup"))
             .when(fo == "error", F.lit("feed lookup failed"))
             .when((fo == "found") & cover_failed, F.lit("cover image not available")))
    image = F.when(fo == "found", F.col("image")).otherwise(F.col("_stored_image"))
    cols = [image.alias(c) if c == "image" else F.col(c) for c in CATALOG_COLUMNS]
    return j.select(*cols, outcome.alias("outcome"), F.when(fo == "found", F.col("cover_source")).alias("cover_source"),
                    error.alias("error"))


def refresh_catalog(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, strict: bool = False,
                    fetched_dir: str | list[str] | None = None) -> DataFrame:
    """Refresh every indexed record and return the new catalog.

    Writes one new version with the catalog and the cover files that changed. ``fetched_dir``
    names the folder of the fetched tables (lookups, episodes, covers) if they lie elsewhere
    than the catalog, such as one that ``land_responses`` wrote.
    """
    version = storage.new_version(spark, storage.snapshot_path(spark, "refresh_catalog", tables_dir, parse_instant(as_of)))
    result = storage.write_parquet(refreshed(spark, tables_dir, as_of, fetched_dir), version + "/catalog")
    if strict:
        bad = result.where(F.col("error").isNotNull()).limit(1).collect()
        if bad:
            raise RuntimeError(f"refresh of {bad[0]['record_key']} failed: {bad[0]['error']}")
    # The changed files follow from the written catalog's cover outcomes.
    downloads = storage.load(spark, fetched_dir or tables_dir, "cover_downloads")
    covers.changed_assets(covers.downloaded_covers(result), downloads).write.parquet(version + "/assets")
    storage.commit_version(spark, version)
    return result


def feed_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of the latest fetched document of every URL, in any of three formats.

    Writes them as a new version, with the documents that have no format and the reason.
    """
    responses = storage.load(spark, tables_dir, "fetched_responses")
    decoded = storage.materialize(entry_source.decode_documents(entry_source.latest_documents(responses)))
    version = storage.new_version(spark, storage.snapshot_path(spark, "feed_entries", tables_dir))
    written = storage.write_parquet(entry_source.entry_rows(decoded), f"{version}/entries")
    decoded.where(F.col("format").isNull()).select("response_id", "url", "reason").write.parquet(f"{version}/rejected")
    storage.commit_version(spark, version)
    return written


def refresh_unindexed(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Refresh the records that the feed index doesn't know from their own feed documents.

    Writes a new version of the whole catalog, in which only the refreshed records differ, and
    returns what became of the records without an index id.
    """
    rows = storage.materialize(catalog(spark, tables_dir))
    unknown = rows.where((F.col("index_id") <= 0) & (F.col("rss_feed") != ""))
    # Only documents of these records are decoded.
    urls = unknown.select(F.col("rss_feed").alias("url")).distinct()
    documents = entry_source.latest_documents(storage.load(spark, tables_dir, "fetched_responses")).join(urls, "url", "left_semi")
    out = refresh.refresh_from_documents(unknown, entry_source.decode_documents(documents), parse_instant(as_of))
    version = storage.new_version(spark, storage.snapshot_path(spark, "refresh_unindexed", tables_dir, parse_instant(as_of)))
    outcomes = storage.write_parquet(out, f"{version}/outcomes")
    refresh.with_outcomes(rows, outcomes).select(*CATALOG_COLUMNS).write.parquet(f"{version}/catalog")
    storage.commit_version(spark, version)
    return outcomes


def refresh_outcomes(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Catalog records counted by what the refresh did to them."""
    return refreshed(spark, tables_dir, as_of).groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
