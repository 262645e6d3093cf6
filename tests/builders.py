"""Small raw input tables for job tests, written as a folder of Parquet tables."""

import datetime as dt
import json
import os
import tempfile

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 1, tzinfo=UTC)

SCHEMAS = {
    "curated_files": "file_name string, content string, modified timestamp",
    "catalog_files": "file_name string, content string, modified timestamp",
    "feed_lookups": "lookup_id bigint, index_id bigint, fetched_at timestamp, http_status int, body string",
    "episode_items": ("episode_id bigint, index_id bigint, fetched_at timestamp, title string, link string, "
                      "description string, date_published bigint, duration bigint, episode bigint, season bigint, "
                      "image string"),
    "feed_documents": "doc_id bigint, rss_feed string, fetched_at timestamp, http_status int, content string",
    "cover_downloads": ("download_id bigint, record_key string, url string, fetched_at timestamp, http_status int, "
                        "content binary, error string"),
    "cover_assets": "file_name string, content binary, modified timestamp",
    "fetched_responses": ("response_id bigint, kind string, index_id bigint, record_key string, url string, fetched_at timestamp, "
                          "http_status int, body binary, error string"),
    "curated_deliveries": "delivery_id bigint, arrived_at timestamp, file_name string, content string, modified timestamp",
}


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_tables(spark, folder=None, **tables) -> str:
    """Write every input table (missing ones empty) to ``folder`` as <name>.parquet single files."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = folder or new_folder()
    for name, ddl in SCHEMAS.items():
        rows = tables.get(name, [])
        schema = spark.createDataFrame([], ddl).schema
        arrow_fields = []
        for f in schema.fields:
            typ = {"StringType()": pa.string(), "LongType()": pa.int64(), "IntegerType()": pa.int32(),
                   "TimestampType()": pa.timestamp("us", tz="UTC"), "BinaryType()": pa.binary()}[repr(f.dataType)]
            arrow_fields.append(pa.field(f.name, typ))
        arrow_schema = pa.schema(arrow_fields)
        cols = {f.name: [r.get(f.name) for r in rows] for f in arrow_schema}
        pq.write_table(pa.table(cols, schema=arrow_schema), os.path.join(folder, f"{name}.parquet"))
    return folder


def yaml_file(key, text, ext=".yml", modified=T0):
    return {"file_name": key + ext, "content": text, "modified": modified}


def catalog_file(key, modified=T0, **fields):
    """A stored catalog file with the given JSON fields (file field names)."""
    return {"file_name": key + ".json", "content": json.dumps(fields, indent=1), "modified": modified}


def lookup(lookup_id, index_id, feed, status=200, at=T0):
    body = feed if isinstance(feed, str) else json.dumps({"status": "true", "feed": feed})
    return {"lookup_id": lookup_id, "index_id": index_id, "fetched_at": at, "http_status": status, "body": body}


def episode(episode_id, index_id, published, at=T0, description=None):
    return {"episode_id": episode_id, "index_id": index_id, "fetched_at": at, "title": f"e{episode_id}",
            "link": "", "description": description, "date_published": published, "duration": 60,
            "episode": None, "season": None, "image": ""}


def response(response_id, kind, body, index_id=None, record_key=None, url="u", status=200, at=T0, error=None):
    """A raw answer of a fetch run; text bodies are encoded, other values written as JSON."""
    if body is not None and not isinstance(body, bytes):
        body = (body if isinstance(body, str) else json.dumps(body)).encode()
    return {"response_id": response_id, "kind": kind, "index_id": index_id, "record_key": record_key, "url": url,
            "fetched_at": at, "http_status": status, "body": body, "error": error}


def rss(channel_xml="", items=()):
    """A small RSS 2.0 document with the iTunes namespace."""
    body = "".join(f"<item>{i}</item>" for i in items)
    return ('<?xml version="1.0" encoding="UTF-8"?>\n'
            '<rss version="2.0" xmlns:itunes="http://www.itunes.com/dtds/podcast-1.0.dtd"><channel>'
            f"<title>t</title>{channel_xml}{body}</channel></rss>")


def document(doc_id, url, content, status=200, at=T0):
    return {"doc_id": doc_id, "rss_feed": url, "fetched_at": at, "http_status": status, "content": content}
