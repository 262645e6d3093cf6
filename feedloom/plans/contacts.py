"""Jobs that extract contact addresses and authors from fetched feed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import storage
from feedloom.functions.emails import find_emails
from feedloom.operators import contacts as ops
from feedloom.operators.sketches import approx_distinct
from feedloom.plans.catalog import catalog
from feedloom.plans.refresh import episodes
from feedloom.sources import documents as doc_source


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return doc_source.decode_feed_documents(storage.load(spark, tables_dir, "feed_documents"))


def decode_feed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel contact fields and ordered items of the latest fetch of each feed URL."""
    return documents(spark, tables_dir).select(*doc_source.DOCUMENT_COLUMNS)


def head_items(spark: SparkSession, tables_dir: str, n: int = ops.CONTACT_ITEMS) -> DataFrame:
    """The first n items of each parsed feed document, in document order."""
    return doc_source.head_items(documents(spark, tables_dir), n)


def filter_with_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog records that get a contact row."""
    return ops.filter_with_feed(catalog(spark, tables_dir)).select("record_key", "rss_feed")


def attach_feed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with a feed URL paired with its document id or an error."""
    out = ops.attach_feed_documents(catalog(spark, tables_dir), documents(spark, tables_dir))
    return out.select("record_key", "rss_feed", "doc_id", "error")


def contact_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact address of each record's document with its source and position."""
    return ops.contact_candidates(catalog(spark, tables_dir), documents(spark, tables_dir))


def contacts(spark: SparkSession, tables_dir: str, fetched_dir: str | list[str] | None = None) -> DataFrame:
    return ops.extract_contacts(catalog(spark, tables_dir), documents(spark, fetched_dir or tables_dir))


def extract_contacts(spark: SparkSession, tables_dir: str, fetched_dir: str | list[str] | None = None) -> DataFrame:
    """Distinct addresses and named authors per record with a feed URL.

    Writes a new version holding the contact rows (Parquet), the per-record JSON report
    (one line per record) and the coverage totals, and returns the contact rows read back
    from it. The report and totals are computed from the written rows, so documents are
    parsed once per run. ``fetched_dir`` names the folder of the feed documents if they lie
    elsewhere than the catalog.
    """
    version = storage.new_version(spark, storage.snapshot_path(spark, "extract_contacts", tables_dir))
    written = storage.write_parquet(contacts(spark, tables_dir, fetched_dir), version + "/contacts")
    ops.contact_report_json(written).select("json").write.text(version + "/report")
    ops.contact_summary(written).write.json(version + "/summary")
    storage.commit_version(spark, version)
    return written.select("record_key", "rss_feed", "emails", "authors", "error")


def distinct_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct addresses per record that has at least one."""
    return contacts(spark, tables_dir).where(F.size("emails") > 0).select("record_key", "emails")


def resolve_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One author name per (record, address) from structured mentions, the last one winning."""
    return (contacts(spark, tables_dir).select("record_key", F.inline_outer("authors"))
            .where(F.col("email").isNotNull()).select("record_key", "email", "name"))


def contact_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses added and removed between the previous and the latest fetch of each record's feed document."""
    pairs = doc_source.fetch_pairs(storage.load(spark, tables_dir, "feed_documents"))
    previous = doc_source.parse_documents(pairs.select("rss_feed", "previous.*"))
    latest = doc_source.parse_documents(pairs.select("rss_feed", "latest.*"))
    return ops.contact_changes(catalog(spark, tables_dir), previous, latest)


def contact_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage totals of the contact extraction."""
    return ops.contact_summary(contacts(spark, tables_dir))


def contact_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog records by contact result: no URL, document error, no address, with addresses."""
    cat = catalog(spark, tables_dir)
    no_url = cat.agg(F.count_if(F.col("rss_feed") == "").alias("no_url"))
    rest = contacts(spark, tables_dir).agg(
        F.count_if(F.col("error").isNotNull()).alias("error"),
        F.count_if(F.col("error").isNull() & (F.size("emails") == 0)).alias("no_address"),
        F.count_if(F.col("error").isNull() & (F.size("emails") > 0)).alias("with_address"))
    counts = no_url.withColumn("_one", F.lit(1)).join(rest.withColumn("_one", F.lit(1)), "_one")
    return counts.select(F.expr("stack(4, 'no_url', no_url, 'error', error, 'no_address', no_address, "
                                "'with_address', with_address) as (branch, n)"))


def contact_report_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact JSON contact report per record, also written as JSON lines."""
    report = ops.contact_report_json(contacts(spark, tables_dir))
    return storage.write_document(report, "json", ["record_key"], storage.snapshot_path(spark, "contact_report_json", tables_dir))


def extract_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact addresses found in episode descriptions, with their number of matches per episode."""
    e = episodes(spark, tables_dir).where(F.col("description").isNotNull())
    found = (e.select("episode_id", F.explode_outer(find_emails(F.col("description"))).alias("email"))
             .where(F.col("email").isNotNull()))
    return found.groupBy("episode_id", "email").agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct contact addresses over all feed documents."""
    return approx_distinct(contact_candidates(spark, tables_dir), "email", "n_emails")
