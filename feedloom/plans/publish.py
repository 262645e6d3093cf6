"""Jobs that publish the catalog: tags report, Markdown directory, OPML subscription list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import storage
from feedloom.functions.dates import long_date, parse_instant, rfc1123_utc
from feedloom.functions.text import escape_listing, escape_xml, store_url, tag_list
from feedloom.operators import publish as ops
from feedloom.operators import sketches, tags
from feedloom.plans.catalog import catalog, curated
from feedloom.plans.refresh import DEFAULT_AS_OF

# Defaults of the OPML head; pass the directory's own title and owner.
OPML_TITLE = "Tech Podcast Directory"
OPML_OWNER_NAME = "Directory maintainers"
OPML_OWNER_EMAIL = "maintainers@example.org"


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every curated tag."""
    return tags.tag_counts(curated(spark, tables_dir))


def distinct_tag_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct curated tags."""
    return tags.distinct_tag_count(curated(spark, tables_dir))


def sort_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag counts ranked by frequency."""
    return tags.sort_tags(tag_counts(spark, tables_dir))


def render_tag_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered line per ranked tag."""
    return tags.render_tag_lines(sort_tags(spark, tables_dir))


def tag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked tag listing, also written as text lines in rank order."""
    report = tags.tag_report(curated(spark, tables_dir))
    return storage.write_document(report, "line", ["rank"], storage.snapshot_path(spark, "tag_report", tables_dir))


def approx_distinct_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct curated tags."""
    exploded = curated(spark, tables_dir).select(F.explode("tags").alias("tag"))
    return sketches.approx_distinct(exploded, "tag", "n_tags")


def approx_top_tags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent curated tags with bounded overestimates."""
    exploded = curated(spark, tables_dir).select(F.explode("tags").alias("tag"))
    return sketches.approx_top(exploded, "tag", k)


def tag_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's tags joined for display."""
    return catalog(spark, tables_dir).select("record_key", tag_list(F.col("tags")).alias("tag_list"))


def assign_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active or archived section of every record by its stored flag."""
    return ops.assign_section(catalog(spark, tables_dir)).select("record_key", "section")


def section_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of the active and archived sections."""
    return ops.section_counts(catalog(spark, tables_dir))


def sort_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records ranked within their section by case-folded name."""
    return ops.sort_by_name(catalog(spark, tables_dir).select("record_key", "name", "archive")).select("section", "rank", "record_key", "sort_key")


def display_dates(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Display date of each record's latest episode and the run's creation stamp."""
    t = parse_instant(as_of)
    return catalog(spark, tables_dir).select("record_key", long_date(F.col("latest_published")).alias("published_text"),
                                             rfc1123_utc(t).alias("created_text"))


def escape_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record names escaped for the listing and for XML."""
    return catalog(spark, tables_dir).select("record_key", escape_listing(F.col("name")).alias("listing_name"),
                                             escape_xml(F.col("name")).alias("xml_name"))


def store_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store page link of records with a store id."""
    return catalog(spark, tables_dir).select("record_key", store_url(F.col("itunes_id")).alias("store_url"))


def render_toc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table-of-contents lines of the directory."""
    return ops.render_toc(catalog(spark, tables_dir))


def render_entries(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Markdown block lines of every record."""
    return ops.render_entries(catalog(spark, tables_dir), parse_instant(as_of))


def publish_directory(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The Markdown directory as ordered lines, also written as ordered text parts."""
    lines = ops.publish_directory(catalog(spark, tables_dir), parse_instant(as_of))
    path = storage.snapshot_path(spark, "publish_directory", tables_dir, parse_instant(as_of))
    return storage.write_document(lines, "text", ops.directory_order(), path)


def project_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription-list fields of every record."""
    return ops.project_outlines(catalog(spark, tables_dir))


def render_opml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One OPML outline element per record."""
    return ops.render_opml(ops.project_outlines(catalog(spark, tables_dir)))


def publish_opml(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, title: str = OPML_TITLE,
                 owner_name: str = OPML_OWNER_NAME, owner_email: str = OPML_OWNER_EMAIL) -> DataFrame:
    """The OPML document as numbered lines, also written as ordered text parts."""
    t = parse_instant(as_of)
    lines = ops.publish_opml(catalog(spark, tables_dir), t, title, owner_name, owner_email)
    path = storage.snapshot_path(spark, "publish_opml", tables_dir, t, title, owner_name, owner_email)
    return storage.write_document(lines, "text", ["seq"], path)
