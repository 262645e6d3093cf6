"""Contact addresses and authors published by feed documents.

All candidates of one document are built inside its row with array functions (the
document is bounded: its channel fields and its first three items), so the per-document
results need no shuffle. Only pairing records with documents is a join, many records to
one document on the feed URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.emails import find_emails
from feedloom.operators.barrier import computed_once

# Items of a document searched for contacts.
CONTACT_ITEMS = 3

_CANDIDATE = "struct<item_pos:int,source_rank:int,author_pos:int,structured:boolean,email:string,name:string>"

_ADDR_NAME = r"^(\S+@\S+)\s+\((.*)\)$"
_NAME_ADDR = r"^(.*?)\s*<([^<>]*)>$"
_BARE_ADDR = r"^\S*@\S*$"


def filter_with_feed(catalog: DataFrame) -> DataFrame:
    """Records that get a contact row: rss_feed is not the empty string."""
    return catalog.where(F.col("rss_feed") != "")


def parse_author(a: Column) -> Column:
    """(email, name) of an author string 'addr (Name)', 'Name <addr>' or a bare 'addr'; null otherwise."""
    email = (F.when(a.rlike(_ADDR_NAME), F.regexp_extract(a, _ADDR_NAME, 1))
             .when(a.rlike(_NAME_ADDR), F.regexp_extract(a, _NAME_ADDR, 2))
             .when(a.rlike(_BARE_ADDR), a))
    name = (F.when(a.rlike(_ADDR_NAME), F.regexp_extract(a, _ADDR_NAME, 2))
            .when(a.rlike(_NAME_ADDR), F.regexp_extract(a, _NAME_ADDR, 1))
            .when(a.rlike(_BARE_ADDR), F.lit("")))
    return F.struct(email.alias("email"), name.alias("name"))


def _first_nonempty(*cols: Column) -> Column:
    out = F.lit("")
    for c in reversed(cols):
        out = F.when(F.coalesce(c, F.lit("")) != "", c).otherwise(out)
    return out


def _text_rows(text: Column, item_pos: Column | int, rank: int) -> Column:
    pos = item_pos if isinstance(item_pos, Column) else F.lit(item_pos)
    return F.transform(F.array_distinct(F.coalesce(find_emails(text), F.array().cast("array<string>"))),
                       lambda e: F.struct(pos.cast("int").alias("item_pos"), F.lit(rank).alias("source_rank"),
                                          F.lit(0).alias("author_pos"), F.lit(False).alias("structured"),
                                          e.alias("email"), F.lit(None).cast("string").alias("name")))


def _structured_rows(email: Column, name: Column, item_pos: Column | int, rank: int) -> Column:
    pos = item_pos if isinstance(item_pos, Column) else F.lit(item_pos)
    row = F.struct(pos.cast("int").alias("item_pos"), F.lit(rank).alias("source_rank"),
                   F.lit(0).alias("author_pos"), F.lit(True).alias("structured"),
                   email.alias("email"), name.alias("name"))
    return F.when(F.coalesce(email, F.lit("")) != "", F.array(row)).otherwise(F.array().cast(f"array<{_CANDIDATE}>"))


def candidates(documents: DataFrame) -> DataFrame:
    """Add ``candidates``: every address of a parsed document, tagged with source and position.

    Source ranks: 1 managingEditor and 2 webMaster (text); 3 the channel author (first
    non-empty of managingEditor, webMaster, itunes:author, read as an author); 5 the
    channel description (text); 6 the iTunes owner; 7 itunes:author (text); then for
    each of the first three items 8 its author (author, else itunes:author) and 10 its
    description (text). Channel rows have item_pos -1.
    """
    channel_author = parse_author(_first_nonempty(F.col("managing_editor"), F.col("web_master"),
                                                  F.col("itunes_author")))
    channel = F.concat(
        _text_rows(F.col("managing_editor"), -1, 1),
        _text_rows(F.col("web_master"), -1, 2),
        _structured_rows(channel_author.getField("email"), channel_author.getField("name"), -1, 3),
        _text_rows(F.col("description"), -1, 5),
        _structured_rows(F.col("owner_email"), F.col("owner_name"), -1, 6),
        _text_rows(F.col("itunes_author"), -1, 7),
    )

    def item_rows(it: Column, i: Column) -> Column:
        author = parse_author(_first_nonempty(it.getField("author"), it.getField("itunes_author")))
        return F.concat(_structured_rows(author.getField("email"), author.getField("name"), i, 8),
                        _text_rows(it.getField("description"), i, 10))

    items = F.flatten(F.transform(F.slice(F.col("items"), 1, CONTACT_ITEMS), item_rows))
    return documents.withColumn("candidates", F.when(F.col("error").isNull(), F.concat(channel, items)))


def summarize(docs_with_candidates: DataFrame) -> DataFrame:
    """Add ``emails`` (sorted distinct addresses) and ``authors`` (last structured mention per address).

    Both are computed inside each document's row. Authors are ordered by email; the
    name of the last structured candidate (by item_pos, source_rank, author_pos) wins,
    even when it is ''.
    """
    cand = F.col("candidates")
    emails = F.array_sort(F.array_distinct(F.transform(cand, lambda c: c.getField("email"))))
    structured = F.array_sort(F.filter(cand, lambda c: c.getField("structured")))
    addresses = F.array_sort(F.array_distinct(F.transform(structured, lambda c: c.getField("email"))))
    authors = F.transform(addresses, lambda e: F.struct(
        F.element_at(F.filter(structured, lambda c: c.getField("email") == e), -1).getField("name").alias("name"),
        e.alias("email")))
    empty_authors = F.array().cast("array<struct<name:string,email:string>>")
    return (docs_with_candidates
            .withColumn("emails", F.coalesce(emails, F.array().cast("array<string>")))
            .withColumn("authors", F.coalesce(authors, empty_authors)))


def attach_feed_documents(records: DataFrame, documents: DataFrame) -> DataFrame:
    """Pair each record with a feed URL with its document (left join on the exact URL).

    ``error`` is 'no document' without a fetch, else the document's error.
    """
    docs = documents.withColumnRenamed("error", "_doc_error").withColumn("_has_doc", F.lit(True))
    j = filter_with_feed(records).join(docs, "rss_feed", "left")
    error = F.when(F.col("_has_doc").isNull(), F.lit("no document")).otherwise(F.col("_doc_error"))
    return j.withColumn("error", error).drop("_doc_error", "_has_doc")


def contact_candidates(records: DataFrame, documents: DataFrame) -> DataFrame:
    """One row per candidate address of each record's parsed document."""
    per_doc = candidates(documents).select("rss_feed", "candidates")
    return (filter_with_feed(records).select("record_key", "rss_feed")
            .join(per_doc, "rss_feed")
            .select("record_key", F.inline_outer("candidates"))
            .where(F.col("email").isNotNull()))


def extract_contacts(records: DataFrame, documents: DataFrame) -> DataFrame:
    """Contact result per record with a feed URL: sorted distinct emails, authors, or an error."""
    per_doc = computed_once(summarize(candidates(documents)).select(
        "rss_feed", "emails", "authors", F.col("error").alias("_doc_error"), F.lit(True).alias("_has_doc")))
    j = filter_with_feed(records).select("record_key", "name", "rss_feed").join(per_doc, "rss_feed", "left")
    error = F.when(F.col("_has_doc").isNull(), F.lit("no document")).otherwise(F.col("_doc_error"))
    failed = error.isNotNull()
    return j.select("record_key", "name", "rss_feed",
                    F.when(failed, F.array().cast("array<string>")).otherwise(F.col("emails")).alias("emails"),
                    F.when(failed, F.array().cast("array<struct<name:string,email:string>>"))
                    .otherwise(F.col("authors")).alias("authors"),
                    error.alias("error"))


def contact_changes(records: DataFrame, previous_documents: DataFrame, latest_documents: DataFrame) -> DataFrame:
    """Addresses that the latest fetch of each record's feed document added and removed.

    Both inputs are parsed documents of the same feed URLs, one row per URL: the previous
    and the latest fetch. Only URLs whose two documents both parsed are compared, and only
    records whose address set changed are listed: (record_key, rss_feed, previous_doc_id,
    latest_doc_id, added, removed), both arrays sorted.
    """
    def addresses(docs: DataFrame, side: str) -> DataFrame:
        out = summarize(candidates(docs)).where(F.col("error").isNull())
        return computed_once(out.select("rss_feed", F.col("doc_id").alias(f"{side}_doc_id"),
                                        F.col("emails").alias(f"_{side}_emails")))

    both = addresses(previous_documents, "previous").join(addresses(latest_documents, "latest"), "rss_feed")
    added = F.array_except("_latest_emails", "_previous_emails")
    removed = F.array_except("_previous_emails", "_latest_emails")
    changed = (both.select("rss_feed", "previous_doc_id", "latest_doc_id", added.alias("added"),
                           removed.alias("removed"))
               .where((F.size("added") > 0) | (F.size("removed") > 0)))
    return (filter_with_feed(records).select("record_key", "rss_feed").join(changed, "rss_feed")
            .select("record_key", "rss_feed", "previous_doc_id", "latest_doc_id", "added", "removed"))


def contact_summary(contacts: DataFrame) -> DataFrame:
    """Coverage totals: records, records with an address, and the sum of per-record address counts."""
    return contacts.agg(F.count(F.lit(1)).alias("n_records"),
                        F.count_if(F.size("emails") > 0).alias("n_with_email"),
                        F.coalesce(F.sum(F.size("emails")), F.lit(0)).cast("bigint").alias("n_emails"))


def contact_report_json(contacts: DataFrame) -> DataFrame:
    """Compact JSON per record: podcastName, rssFeed, emails (always), authors and error when present."""
    authors = F.transform("authors", lambda a: F.struct(
        F.when(a.getField("name") != "", a.getField("name")).alias("name"), a.getField("email").alias("email")))
    doc = F.struct(F.col("name").alias("podcastName"), F.col("rss_feed").alias("rssFeed"),
                   F.col("emails").alias("emails"),
                   F.when(F.size("authors") > 0, authors).alias("authors"),
                   F.col("error").alias("error"))
    return contacts.select("record_key", F.to_json(doc, {"ignoreNullFields": "true"}).alias("json"))
