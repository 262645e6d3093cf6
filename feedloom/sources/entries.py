"""Entries of fetched feed documents in any of three formats: RSS, Atom and JSON Feed."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.workers import ship_by_value
from feedloom.operators.barrier import computed_once
from feedloom.operators.contacts import parse_author
from feedloom.sources import markup

_ENTRY = "array<struct<entry_id:string,title:string,description:string,published:bigint,author:string,email:string>>"


def latest_documents(responses: DataFrame) -> DataFrame:
    """The latest 'document' response per URL (largest fetched_at, then response_id)."""
    latest = F.max_by(F.struct("response_id", "http_status", "body"), F.struct("fetched_at", "response_id"))
    return responses.where(F.col("kind") == "document").groupBy("url").agg(latest.alias("r")).select("url", "r.*")


def decode_documents(documents: DataFrame) -> DataFrame:
    """(url, response_id, format, entries, reason) of each document; ``reason`` tells why one has no format.

    A byte order mark, comments, stylesheet lines and a DOCTYPE make no difference.
    """

    def decode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        names = ("entry_id", "title", "description", "published", "author", "email")
        entry = pa.list_(pa.struct([(n, pa.int64() if n == "published" else pa.string()) for n in names]))
        for batch in batches:
            formats, entries, reasons = [], [], []
            for status, body in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                found = (None, None)
                reason = None
                try:
                    if status != 200:
                        raise markup.NotAFeed(f"http status {status}")
                    found = markup.feed_entries((body or b"").decode())
                except (markup.NotAFeed, UnicodeDecodeError) as exc:
                    reason = str(exc)
                formats.append(found[0])
                entries.append(found[1] and [dict(zip(names, e, strict=True)) for e in found[1]])
                reasons.append(reason)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(formats, pa.string()), pa.array(entries, entry),
                                              pa.array(reasons, pa.string())], ["url", "response_id", "format", "entries", "reason"])

    return (documents.select("url", "response_id", "http_status", "body")
            .mapInArrow(decode, f"url string, response_id bigint, format string, entries {_ENTRY}, reason string"))


def entry_rows(decoded: DataFrame) -> DataFrame:
    """One row per entry of the decoded documents, numbered from 0 in document order."""
    rows = (decoded.where(F.col("format").isNotNull()).select("url", "format", F.posexplode_outer("entries").alias("pos", "e"))
            .where(F.col("pos").isNotNull()).select("url", "format", "pos", "e.*"))
    address = F.coalesce("email", parse_author(F.col("author"))["email"], F.lit(""))
    return computed_once(rows).select("url", "format", "pos", "entry_id", "title", "description", "published", address.alias("author_email"))


ship_by_value(__name__)
