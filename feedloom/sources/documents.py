"""Decoding of fetched RSS feed documents into channel contact fields and ordered items.

Only the latest fetch per URL is parsed.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.workers import ship_by_value
from feedloom.sources import markup

DOCUMENT_COLUMNS = ["rss_feed", "doc_id", "managing_editor", "web_master", "description",
                    "itunes_author", "owner_name", "owner_email", "items", "error"]
_FIELDS = ("managing_editor string, web_master string, description string, itunes_author string, owner_name string, owner_email string, "
           "items array<struct<author:string,itunes_author:string,description:string>>, error string")


def latest_fetches(feed_documents: DataFrame) -> DataFrame:
    """The latest fetch per feed URL (largest fetched_at, then doc_id)."""
    order = F.struct("fetched_at", "doc_id")
    row = F.struct("doc_id", "fetched_at", "http_status", "content")
    return (feed_documents.groupBy("rss_feed").agg(F.max_by(row, order).alias("r"))
            .select("rss_feed", "r.*"))


def fetch_pairs(feed_documents: DataFrame) -> DataFrame:
    """Per feed URL fetched at least twice: its ``previous`` and ``latest`` fetch (by fetched_at, then doc_id).

    One pass over the documents: the latest order key per URL (read from the key columns
    alone) is joined back, and one aggregate takes the row at that key and the row at the
    largest key below it; ``max_by`` skips rows whose ordering is null. Both aggregates
    reduce on the map side, so a URL fetched very often is never gathered in one place.
    Each side is a struct of doc_id, fetched_at, http_status and content.
    """
    order = F.struct("fetched_at", "doc_id")
    latest = feed_documents.groupBy("rss_feed").agg(F.max(order).alias("_latest"))
    row = F.struct("doc_id", "fetched_at", "http_status", "content")
    pairs = (feed_documents.join(latest, "rss_feed").groupBy("rss_feed")
             .agg(F.max_by(row, F.when(order < F.col("_latest"), order)).alias("previous"),
                  F.max_by(row, F.when(order == F.col("_latest"), order)).alias("latest")))
    return pairs.where(F.col("previous").isNotNull())


def _channel_fields(text: str) -> tuple:
    """The channel's contact fields and items of one RSS document, in the order of ``_FIELDS``."""
    channel = markup.rss_channel(markup.parse_xml(text))
    owner = channel.find(markup.ITUNES + "owner")
    items = [{"author": markup.text_of(i, "author"), "itunes_author": markup.text_of(i, markup.ITUNES + "author"),
              "description": markup.text_of(i, "description")} for i in channel.findall("item")]
    return (*[markup.text_of(channel, name) for name in ("managingEditor", "webMaster", "description", markup.ITUNES + "author")],
            markup.text_of(owner, markup.ITUNES + "name"), markup.text_of(owner, markup.ITUNES + "email"), items)


def parse_documents(fetches: DataFrame) -> DataFrame:
    """Parse fetched documents; ``error`` is null for a well-formed RSS document with a channel.

    Element names match exactly, those of iTunes by their namespace.
    """

    def parse(batches: Iterator) -> Iterator:
        import pyarrow as pa

        text = pa.string()
        types = [text] * 6 + [pa.list_(pa.struct([(n, text) for n in ("author", "itunes_author", "description")])), text]
        for batch in batches:
            rows = []
            for status, content in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                try:
                    if status != 200:
                        raise markup.NotAFeed(f"http status {status}")
                    rows.append((*_channel_fields(content or ""), None))
                except markup.NotAFeed as exc:
                    rows.append((*[None] * 7, str(exc)))
            columns = zip(*rows, strict=True) if rows else [()] * 8
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
                                             DOCUMENT_COLUMNS)

    fetches = fetches.select("rss_feed", "doc_id", "http_status", "content")
    return fetches.mapInArrow(parse, T.StructType([*fetches.schema[:2], *T._parse_datatype_string(_FIELDS)]))


def decode_feed_documents(feed_documents: DataFrame) -> DataFrame:
    """Channel contact fields and ordered items of the latest fetch of each feed URL."""
    return parse_documents(latest_fetches(feed_documents))


def head_items(documents: DataFrame, n: int = 3) -> DataFrame:
    """The first n items of each parsed document in document order, numbered from 0."""
    return (documents.select("rss_feed", F.posexplode_outer(F.slice("items", 1, n)).alias("item_pos", "it"))
            .where(F.col("item_pos").isNotNull())
            .select("rss_feed", F.col("item_pos").cast("int").alias("item_pos"), "it.author",
                    "it.itunes_author", "it.description"))


ship_by_value(__name__)
