"""Jobs about the raw inputs themselves: set-aside items and fetching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import storage
from feedloom.operators.covers import latest_downloads
from feedloom.operators.refresh import join_by_index_id
from feedloom.plans.catalog import catalog, catalog_decoded, curated_decoded
from feedloom.plans.contacts import documents
from feedloom.plans.refresh import feeds
from feedloom.sources import feeds as feed_source
from feedloom.sources import fetch, landing
from feedloom.sources import episodes as episode_source
from feedloom.sources.documents import latest_fetches


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every input file or fetched document a job had to set aside, with the reason."""
    cur = (curated_decoded(spark, tables_dir).where(F.col("error").isNotNull())
           .select(F.lit("curated").alias("source"), F.col("file_name").alias("item"), F.col("error").alias("reason")))
    cat = (catalog_decoded(spark, tables_dir).where(F.col("error").isNotNull())
           .select(F.lit("catalog").alias("source"), F.col("file_name").alias("item"), F.col("error").alias("reason")))
    look = (feed_source.feed_rejects(storage.load(spark, tables_dir, "feed_lookups"))
            .select(F.lit("feed_lookup").alias("source"), F.col("lookup_id").cast("string").alias("item"), "reason"))
    docs = (documents(spark, tables_dir).where(F.col("error").isNotNull())
            .select(F.lit("feed_document").alias("source"), F.col("doc_id").cast("string").alias("item"),
                    F.col("error").alias("reason")))
    return cur.unionByName(cat).unionByName(look).unionByName(docs)


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request that a full fetch run needs: (kind, index_id, record_key, url), one row per catalog record and request.

    Index requests are relative to the index's address. Episode lists and covers are only
    asked for where the feed's latest lookup found it. Only covers carry the record key, and
    only index requests the index id.
    """
    found = feeds(spark, tables_dir).where(F.col("outcome") == "found").select("index_id", "artwork")
    cat = join_by_index_id(catalog(spark, tables_dir).select("record_key", "index_id", "rss_feed"), found)
    no_id, no_key = F.lit(None).cast("bigint"), F.lit(None).cast("string")

    def request(kind: str, needed, url, index_id=no_id, record_key=no_key):
        return F.when(needed, F.struct(F.lit(kind).alias("kind"), index_id.alias("index_id"), record_key.alias("record_key"), url.alias("url")))

    index_id = F.col("index_id")
    per_record = F.array(
        request("feed", index_id > 0, F.format_string("podcasts/byfeedid?id=%d", index_id), index_id),
        request("episodes", F.col("artwork").isNotNull(), F.format_string("episodes/byfeedid?id=%d&max=1000", index_id), index_id),
        request("document", F.col("rss_feed") != "", F.col("rss_feed")),
        request("cover", F.col("artwork") != "", F.col("artwork"), record_key=F.col("record_key")),
    )
    return cat.select(F.inline_outer(per_record)).where(F.col("kind").isNotNull())


def plan_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request of a full fetch run once, with the number of catalog records that need it."""
    return requests(spark, tables_dir).groupBy("kind", "url").agg(F.count(F.lit(1)).alias("n_records"))


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage.load(spark, tables_dir, "fetched_responses")


def decode_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed episodes of every episode list that a fetch run received."""
    return episode_source.decode_episodes(_responses(spark, tables_dir))


def recorded_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers that the tables hold from earlier runs, the latest per request: (kind, key, fetched_at, http_status, body, error).

    Index requests are found by index id, documents by URL and covers by record key.
    """
    none = F.lit(None).cast("string").alias("error")
    lists = _responses(spark, tables_dir).where((F.col("kind") == "episodes") & F.col("index_id").isNotNull())
    newest = F.max_by(F.struct("fetched_at", "http_status", "body", "error"), F.struct("fetched_at", "response_id"))
    return (
        feed_source.latest_lookups(storage.load(spark, tables_dir, "feed_lookups"))
        .select(F.lit("feed").alias("kind"), F.col("index_id").cast("string").alias("key"), "fetched_at", "http_status",
                F.col("body").cast("binary").alias("body"), none)
        .union(lists.groupBy("index_id").agg(newest.alias("r")).select(F.lit("episodes"), F.col("index_id").cast("string"), "r.*"))
        .union(latest_fetches(storage.load(spark, tables_dir, "feed_documents"))
               .select(F.lit("document"), "rss_feed", "fetched_at", "http_status", F.col("content").cast("binary"), none))
        .union(latest_downloads(storage.load(spark, tables_dir, "cover_downloads"))
               .select(F.lit("cover"), "record_key", "fetched_at", "http_status", "content", "error")))


def fetch_responses(spark: SparkSession, tables_dir: str, make_transport=None) -> DataFrame:
    """Make every request of ``plan_requests`` once and return the written responses, ready for ``land_responses``.

    With ``make_transport`` (see ``feedloom.sources.fetch``) the requests go over the network.
    Without it, they are answered from what the tables hold of earlier runs; requests without
    an answer get status 0.
    """
    version = storage.new_version(spark, storage.snapshot_path(spark, "fetch_responses", tables_dir))
    wanted = storage.write_parquet(requests(spark, tables_dir), f"{version}/requests")
    if make_transport is not None:
        answers = storage.write_parquet(fetch.fetch_urls(wanted, make_transport), f"{version}/answers")
        responses = fetch.as_responses(wanted, answers, version)
    else:
        key = F.coalesce(F.col("record_key"), F.col("index_id").cast("string"), F.col("url"))
        answers = recorded_answers(spark, tables_dir)
        found = wanted.distinct().withColumn("key", key).join(answers, ["kind", "key"], "left")
        missing = F.when(F.col("http_status").isNull(), F.lit("no recorded answer")).otherwise(F.col("error"))
        responses = (found.withColumn("error", missing).withColumn("http_status", F.coalesce("http_status", F.lit(0)))
                     .withColumn("response_id", F.xxhash64("kind", "key", "url")).select(*fetch.RESPONSE_COLUMNS))
    written = storage.write_parquet(responses, storage.table_path(version, "fetched_responses"))
    storage.commit_version(spark, version)
    return written


def landing_root(spark: SparkSession, tables_dir: str) -> str:
    """Where ``land_responses`` keeps the landed tables of a folder's responses."""
    state = storage.table_state(spark, storage.table_path(tables_dir, "fetched_responses"))
    return storage.snapshot_path(spark, "land_responses", tables_dir, state)


def land_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the responses of a fetch run as typed tables and tell what became of each.

    ``landing.landed_folders`` of ``landing_root`` names the folders to pass on to
    ``refresh_catalog`` and ``extract_contacts`` as ``fetched_dir``.
    """
    log = landing.land_responses(_responses(spark, tables_dir), landing_root(spark, tables_dir))
    return log.select("response_id", "kind", "target", "outcome", "n_rows")
