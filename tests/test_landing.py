"""Landing of fetched responses as typed tables, and jobs that run from them."""

import json
from collections import Counter

from feedloom.plans import contacts, inputs, refresh
from feedloom.sources import landing
from tests.builders import T0, catalog_file, response, rss, write_tables

# Raw answers made up for the test: good ones, failures, cut-off and undecodable bodies.
ROWS = [
    response(1, "feed", {"status": "true", "feed": {"title": "A", "artwork": "https://img.example/a.png", "episodeCount": 7, "itunesId": 5}}, 1),
    response(2, "feed", None, 2, status=0, error="timeout"),
    response(3, "feed", {"feed": []}),
    response(4, "episodes", {"items": [{"id": 10, "datePublished": 100}, {"id": 11, "datePublished": 300}, {"id": 11, "datePublished": 300}]}, 1),
    response(5, "episodes", {"items": []}, 3),
    response(6, "episodes", '{"items": [{"id": 1', 3),
    response(7, "episodes", {"items": []}, 4, status=500),
    response(8, "document", rss("<managingEditor>x@y.example (X)</managingEditor>"), url="https://f.example/a"),
    response(9, "document", b"\xff\xfe<rss/>", url="https://f.example/b"),
    response(10, "document", None, url="https://f.example/c", status=0),
    response(11, "cover", b"\xff\xd8 image", record_key="a", url="https://img.example/a.png"),
    response(12, "cover", b"no", record_key="b", status=404, error="http status 404"),
    response(13, "cover", b"lost"),
    response(14, "Feed", {"feed": {}}, 1),
]
COPIES = [ROWS[0], ROWS[3]]


def plain_answer(rows):
    out = {}
    for r in rows:
        kind, body, n = r["kind"], r["body"], 1
        target = {"feed": "feed_lookups", "episodes": "episode_items", "document": "feed_documents", "cover": "cover_downloads"}.get(kind)
        bad = (target is None or (kind in ("feed", "episodes") and r["index_id"] is None) or (kind == "cover" and r["record_key"] is None))
        if not bad and kind != "cover" and body is not None:
            try:
                body.decode()
            except UnicodeDecodeError:
                bad = True
        if not bad and kind == "episodes":
            try:
                answer = json.loads(body) if r["http_status"] == 200 else None
                items = answer.get("items") or [] if isinstance(answer, dict) else None
                bad = not isinstance(items, list) or not all(isinstance(i, dict) for i in items)
                n = 0 if bad else len(items)
            except (ValueError, TypeError):
                bad = True
        out[r["response_id"]] = (kind, target, "rejected" if bad else "landed", 0 if bad else n)
    return out


def answers(df):
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len({g[0] for g in got})
    return {g[0]: g[1:] for g in got}


def test_every_response_lands_or_is_kept_with_a_reason(spark):
    folder = write_tables(spark, fetched_responses=ROWS + COPIES)
    assert answers(inputs.land_responses(spark, folder)) == plain_answer(ROWS)
    root = inputs.landing_root(spark, folder)
    first, = landing.landed_folders(spark, root)
    rejected = {r.response_id: r.reason for r in spark.read.parquet(f"{first}/rejected").collect()}
    assert set(rejected) == {3, 6, 7, 9, 13, 14} and all(rejected.values())

    # Landing again gives the same answer and adds no rows.
    assert answers(inputs.land_responses(spark, folder)) == plain_answer(ROWS)
    folders = landing.landed_folders(spark, root)
    for name, n in {"feed_lookups": 2, "episode_items": 3, "feed_documents": 2, "cover_downloads": 2}.items():
        rows = spark.read.parquet(*[f"{f}/{name}.parquet" for f in folders])
        assert rows.count() == n and rows.columns == spark.read.parquet(f"{folder}/{name}.parquet").columns
    failed = spark.read.parquet(f"{first}/feed_lookups.parquet").where("lookup_id = 2").first()
    assert (failed.http_status, failed.body) == (0, "")


def test_jobs_run_from_landed_responses(spark):
    folder = write_tables(spark, fetched_responses=ROWS, catalog_files=[
        catalog_file("a", name="A", podcastIndexID=1, rssFeed="https://f.example/a"), catalog_file("b", name="B", podcastIndexID=2)])
    inputs.land_responses(spark, folder)
    fetched = landing.landed_folders(spark, inputs.landing_root(spark, folder))
    rows = {r.record_key: r for r in refresh.refresh_catalog(spark, folder, as_of=int(T0.timestamp()), fetched_dir=fetched).collect()}
    assert (rows["a"].outcome, rows["a"].episode_count, rows["a"].latest_published, rows["a"].image) == ("refreshed", 7, 300, "images/a.png")
    assert rows["b"].outcome == "error"
    found = {r.record_key: r.emails for r in contacts.extract_contacts(spark, folder, fetched_dir=fetched).collect()}
    assert found == {"a": ["x@y.example"]}


def test_landing_matches_a_plain_answer_on_given_tables(spark, sf001):
    rows = [r.asDict() for r in spark.read.parquet(f"{sf001}/fetched_responses.parquet").collect()]
    got = answers(inputs.land_responses(spark, sf001))
    assert got == plain_answer(r | {"body": r["body"] and bytes(r["body"])} for r in rows)
    assert Counter(g[2] for g in got.values())["landed"] > 600
