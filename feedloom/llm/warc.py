"""WARC archives with an index: write once, then read only the byte ranges that are wanted.

Writing gives one archive per task and a table of its records: archive, offset, length, URL and
digest. Reading starts from any selection of that table. The selected records are sorted by archive
and offset, neighbours are joined to one read, and only these bytes are fetched.

Records are compressed one by one, so each can be read alone. Equal payloads are stored once: the
others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.storage import shared_root, write_parquet

INDEX = "page_id long, archive string, offset long, length long, url string, digest string, record_type string"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "payload string")
SPAN = 8 << 20  # bytes of an archive that one read covers at most, and that one task reads together
GAP = 64 << 10  # unwanted bytes that are cheaper to read than to skip


def _record_id(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _page_of(record_id: str) -> int | None:
    number = record_id[len("<urn:page:"):-1]
    return int(number) if number else None


def encode_record(page: int | None, url: str | None, payload: bytes, kind: str, refers_to: int | None) -> bytes:
    """One compressed record: an HTTP response, or for a revisit only its headers."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if kind == "response" else http
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {_record_id(page)}", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}", f"WARC-Payload-Digest: {digest}"]
    if kind == "revisit":
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {_record_id(refers_to)}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def decode_record(data: bytes) -> dict:
    """Headers, HTTP length and payload of one compressed record; a damaged payload raises an error."""
    raw = zlib.decompress(data, wbits=31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    if headers["WARC-Type"] == "response" and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"payload of {headers['WARC-Record-ID']} does not match its digest")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    return {"page_id": _page_of(headers["WARC-Record-ID"]), "url": headers["WARC-Target-URI"],
            "record_type": headers["WARC-Type"], "payload_bytes": size, "payload_digest": digest.hex(),
            "refers_to": _page_of(headers["WARC-Refers-To"]) if "WARC-Refers-To" in headers else None,
            "payload": payload.decode("utf-8", "replace") if headers["WARC-Type"] == "response" else None}


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 1000) -> DataFrame:
    """Write (page_id, url, html) pages as archives under ``folder`` and return the index table.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the largest page_id
    (each of them, if several rows have it) is stored and the others are revisits of it. Null
    html is an empty payload, a null URL an empty one. ``folder`` may be a path or any URI that
    pyarrow opens; by default it is a new one in the shared folder. An archive belongs to the
    table only once its task has ended, so files of lost tasks do no harm.
    """
    folder = folder or f"{shared_root(pages.sparkSession)}/feedloom/archives/{uuid.uuid4().hex}"
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"))
    key = F.sha1(F.encode("html", "UTF-8"))
    copies = (pages.where(F.octet_length("html") >= least_bytes).groupBy(key.alias("_key"))
              .agg(F.max("page_id").alias("_kept"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    marked = (pages.join(copies, (key == F.col("_key")) & (F.octet_length("html") >= least_bytes), "left")
              .select("page_id", "url", "html", F.when(F.coalesce(F.col("page_id") < F.col("_kept"),
                                                                 F.col("page_id").isNull() & F.col("_kept").isNotNull()),
                                                       F.col("_kept")).alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, stream, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for k in range(batch.num_rows):
                page, url, text, refers_to = (c[k].as_py() for c in batch.columns)
                kind = "response" if refers_to is None else "revisit"
                payload = text.encode()
                data = encode_record(page, url, payload, kind, refers_to)
                if stream is None:
                    store.create_dir(root, recursive=True)
                    stream = store.open_output_stream(f"{root}/{name}", compression=None)
                stream.write(data)
                rows.append((page, name, offset, len(data), url, hashlib.sha1(payload).hexdigest(), kind))
                offset += len(data)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _INDEX_TYPES, strict=True)],
                                                 _INDEX_NAMES)
        if stream is not None:
            stream.close()

    index = write_parquet(marked.mapInArrow(write, INDEX), f"{folder.rstrip('/')}/index")
    return index.withColumn("archive", F.concat(F.lit(folder.rstrip("/") + "/"), "archive"))


_INDEX_NAMES = [c.split()[0] for c in INDEX.split(", ")]
_INDEX_TYPES = [pa.int64() if c.endswith("long") else pa.string() for c in INDEX.split(", ")]


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records that rows of an index table point to.

    Tasks get stretches of an archive in order of their offsets, and read neighbouring records at
    once. ``payload`` is null for revisits and without ``with_payload``; its size and digest are
    always those of the full payload. Rows that are selected twice are read once and returned twice.
    """
    stretch = F.floor(F.col("offset") / SPAN)
    wanted = (index.select("archive", "offset", "length").repartition("archive", stretch)
              .sortWithinPartitions("archive", "offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            archives, offsets, lengths = (c.to_pylist() for c in batch.columns)
            k = 0
            while k < len(offsets):
                end, last = offsets[k] + lengths[k], k + 1
                while (last < len(offsets) and archives[last] == archives[k] and offsets[last] <= end + GAP
                       and offsets[last] + lengths[last] - offsets[k] <= SPAN):
                    end = max(end, offsets[last] + lengths[last])
                    last += 1
                store, path = fs.FileSystem.from_uri(archives[k])
                with store.open_input_file(path) as file:
                    data = file.read_at(end - offsets[k], offsets[k])
                rows = []
                for j in range(k, last):
                    at = offsets[j] - offsets[k]
                    row = decode_record(data[at:at + lengths[j]])
                    rows.append(row if with_payload else row | {"payload": None})
                yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                k = last

    return wanted.mapInArrow(read, RECORDS)


_RECORDS = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (c.split() for c in RECORDS.split(", "))])
