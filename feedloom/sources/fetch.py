"""Fetching the requests of a run: index lookups, episode lists, feed documents and covers.

Each distinct (kind, url) is fetched once, by many tasks, however many records need it. The
answers are written before anything reads them, so a retry of a later step never repeats a
network call. They have the columns of the table of fetched responses, which
``feedloom.sources.landing`` turns into typed tables.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.workers import ship_by_value

RESPONSE_COLUMNS = ["response_id", "kind", "index_id", "record_key", "url", "fetched_at", "http_status", "body", "error"]

# Seconds allowed per request kind.
TIMEOUTS = {"feed": 60.0, "episodes": 60.0, "document": 30.0, "cover": 45.0}

# Requests that one task makes, one after another.
TASK_REQUESTS = 200

# Bytes of answers that a task holds before it passes them on.
CHUNK_BYTES = 8 << 20

Transport = Callable[[str, str], tuple]


def http_transport(index_url: str, headers: Callable[[str], dict] | None = None) -> Transport:
    """A transport over HTTP(S): (kind, url) -> (status, body, error); status 0 means no response.

    Requests to the index are relative to ``index_url``. ``headers`` gives those of a kind,
    such as the index's signature.
    """
    import urllib.error
    import urllib.request

    def fetch(kind: str, url: str) -> tuple:
        if kind in ("feed", "episodes"):
            url = f"{index_url.rstrip('/')}/{url}"
        try:
            request = urllib.request.Request(url, headers=headers(kind) if headers else {})
            with urllib.request.urlopen(request, timeout=TIMEOUTS.get(kind, 30.0)) as answer:
                return answer.status, answer.read(), None
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read(), f"http status {exc.code}"
        except Exception as exc:
            return 0, None, f"{type(exc).__name__}: {exc}"

    return fetch


def fetch_urls(requests: DataFrame, make_transport: Callable[[], Transport], task_requests: int = TASK_REQUESTS) -> DataFrame:
    """(kind, url, fetched_at, http_status, body, error) of each distinct (kind, url), fetched on the executors.

    ``make_transport`` is called once per task. Write the result before using it: every
    evaluation fetches again.
    """
    distinct = requests.select("kind", "url").distinct()
    tasks = max(1, math.ceil(distinct.count() / task_requests))

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        schema = pa.schema([("kind", pa.string()), ("url", pa.string()), ("fetched_at", pa.timestamp("us", tz="UTC")),
                            ("http_status", pa.int32()), ("body", pa.binary()), ("error", pa.string())])
        fetch = make_transport()
        rows, size = [], 0
        for batch in batches:
            for kind, url in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                status, body, error = fetch(kind, url)
                rows.append((kind, url, dt.datetime.now(dt.timezone.utc), status, None if body is None else bytes(body), error))
                size += len(body or b"")
                if size > CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    # An explicit number of partitions, which adaptive execution doesn't merge.
    return (distinct.repartition(tasks, F.xxhash64("kind", "url"))
            .mapInArrow(run, "kind string, url string, fetched_at timestamp, http_status int, body binary, error string"))


def as_responses(requests: DataFrame, answers: DataFrame, run: str) -> DataFrame:
    """Answers in the form of the table of fetched responses, one row for each (kind, index_id, record_key, url) request.

    ``run`` names the fetch run; it makes the response ids of different runs differ.
    """
    wanted = requests.select("kind", "index_id", "record_key", "url").distinct()
    response_id = F.xxhash64(F.lit(run), "kind", "url", F.coalesce("record_key", F.lit("")))
    return wanted.join(answers, ["kind", "url"]).withColumn("response_id", response_id).select(*RESPONSE_COLUMNS)


ship_by_value(__name__)
