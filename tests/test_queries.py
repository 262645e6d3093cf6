"""Queries checked against exact Python answers, batch counterparts or small built tables."""

import collections

from pyspark.sql import functions as F

from feedloom.operators import sketches
from feedloom.plans import catalog, contacts, inputs, publish
from feedloom.sources import fetch
from tests.builders import catalog_file, document, lookup, rss, write_tables, yaml_file


def test_tag_queries_match_python_counts(spark, sf001):
    tags = [t for r in catalog.read_curated(spark, sf001).collect() if r["tags"] for t in r["tags"]]
    exact = collections.Counter(tags)
    assert {r["tag"]: r["n"] for r in publish.tag_counts(spark, sf001).collect()} == exact
    assert publish.distinct_tag_count(spark, sf001).collect()[0]["n_tags"] == len(exact)

    order = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    ranked = sorted((r["rank"], r["tag"], r["n"]) for r in publish.sort_tags(spark, sf001).collect())
    assert ranked == [(i + 1, tag, n) for i, (tag, n) in enumerate(order)]
    lines = sorted((r["rank"], r["line"]) for r in publish.render_tag_lines(spark, sf001).collect())
    assert lines == [(i + 1, f"{n:5d}\t{tag}") for i, (tag, n) in enumerate(order)]

    slack = len(tags) / (sketches.SUMMARY_SIZE + 1)
    for r in publish.approx_top_tags(spark, sf001).collect():
        assert exact[r["tag"]] <= r["est_n"] <= exact[r["tag"]] + slack
    approx = publish.approx_distinct_tags(spark, sf001).collect()[0]["n_tags"]
    assert abs(approx - len(exact)) <= max(1, 4 * sketches.DISTINCT_RSD * len(exact))


def test_distinct_address_estimate_is_close(spark, sf001):
    exact = contacts.contact_candidates(spark, sf001).select("email").distinct().count()
    approx = contacts.approx_distinct_emails(spark, sf001).collect()[0]["n_emails"]
    assert abs(approx - exact) <= max(1, 4 * sketches.DISTINCT_RSD * exact)


def test_document_heads_and_contact_outcomes(spark):
    # Feeds and addresses below are made up for the test.
    items = [f"<author>a{i}@x.example (Author {i})</author><description>item {i}</description>" for i in range(5)]
    folder = write_tables(
        spark,
        catalog_files=[catalog_file("five", rssFeed="https://f.example/5"),
                       catalog_file("quiet", rssFeed="https://f.example/quiet"),
                       catalog_file("down", rssFeed="https://f.example/down"),
                       catalog_file("unfetched", rssFeed="https://f.example/none"),
                       catalog_file("nofeed", rssFeed=""), catalog_file("nofeed2")],
        feed_documents=[document(1, "https://f.example/5", rss("", items)),
                        document(2, "https://f.example/quiet", rss("<description>no address</description>")),
                        document(3, "https://f.example/down", "gone", status=410)],
    )
    heads = sorted((r["rss_feed"], r["item_pos"], r["author"], r["description"])
                   for r in contacts.head_items(spark, folder).collect())
    assert heads == [("https://f.example/5", i, f"a{i}@x.example (Author {i})", f"item {i}") for i in range(3)]
    outcomes = {r["branch"]: r["n"] for r in contacts.contact_outcomes(spark, folder).collect()}
    assert outcomes == {"no_url": 2, "error": 2, "no_address": 1, "with_address": 1}


def test_sync_side_queries(spark):
    folder = write_tables(
        spark,
        curated_files=[yaml_file("a", "name: A new\n"), yaml_file("b", "name: B\n"), yaml_file("c", "name: C\n",
                                                                                              ext=".yaml"),
                       yaml_file("_draft", "name: D\n"), yaml_file(".hidden", "name: H\n"),
                       yaml_file("upper", "name: U\n", ext=".YML"), yaml_file("bak", "name: K\n", ext=".yml.bak")],
        catalog_files=[catalog_file("a", name="A", episodeCount=3), catalog_file("b", name="B"),
                       catalog_file("d", name="D", podcastIndexID=9)],
        cover_assets=[{"file_name": "a.png", "content": b"p", "modified": None},
                      {"file_name": "b.old.jpg", "content": b"j", "modified": None},
                      {"file_name": "notes.txt", "content": b"t", "modified": None}],
    )
    merged = {r["record_key"]: (r["action"], r["changed"]) for r in catalog.merge_curated(spark, folder).collect()}
    assert merged == {"a": ("updated", True), "b": ("updated", False), "c": ("inserted", False),
                      "d": ("kept", False)}
    assert [tuple(r) for r in catalog.orphan_records(spark, folder).collect()] == [("d", "D", 9)]
    scanned = sorted(tuple(r) for r in catalog.scan_files(spark, folder).collect())
    assert scanned == [("a.json", "a", ".json"), ("a.png", "a", ".png"), ("a.yml", "a", ".yml"),
                       ("b.json", "b", ".json"), ("b.old.jpg", "b.old", ".jpg"), ("b.yml", "b", ".yml"),
                       ("c.yaml", "c", ".yaml"), ("d.json", "d", ".json")]
    once = catalog.normalize_records(spark, folder)
    assert sorted(map(tuple, once.collect()), key=repr) == \
        sorted(map(tuple, catalog.read_curated(spark, folder).collect()), key=repr)


def test_fetching_asks_each_distinct_request_once(spark):
    folder = write_tables(
        spark,
        catalog_files=[catalog_file("a", podcastIndexID=1, rssFeed="https://f.example/shared"),
                       catalog_file("b", podcastIndexID=1, rssFeed="https://f.example/shared"),
                       catalog_file("c", podcastIndexID=0, rssFeed="")],
        feed_lookups=[lookup(1, 1, {"artwork": "https://img.example/a.png"})],
    )

    asked = spark.sparkContext.accumulator(0)

    def transport():
        # A stand-in for the network, made up for the test.
        def fetch(kind, url):
            asked.add(1)
            return (200, f"{kind}:{url}".encode(), None) if kind != "cover" else (404, None, "http status 404")
        return fetch

    fetched = inputs.fetch_responses(spark, folder, transport)
    got = sorted((r["kind"], r["index_id"], r["record_key"], r["url"], r["http_status"], r["body"] and bytes(r["body"]), r["error"])
                 for r in fetched.collect())
    cover, document = "https://img.example/a.png", "https://f.example/shared"
    feed, episodes = "podcasts/byfeedid?id=1", "episodes/byfeedid?id=1&max=1000"
    assert got == [
        ("cover", None, "a", cover, 404, None, "http status 404"), ("cover", None, "b", cover, 404, None, "http status 404"),
        ("document", None, None, document, 200, f"document:{document}".encode(), None),
        ("episodes", 1, None, episodes, 200, f"episodes:{episodes}".encode(), None),
        ("feed", 1, None, feed, 200, f"feed:{feed}".encode(), None),
    ]
    assert asked.value == 4  # a shared cover is fetched once, and reading the result again fetches nothing
    assert fetched.select("response_id").distinct().count() == 5
    replayed = {r["kind"]: r["http_status"] for r in inputs.fetch_responses(spark, folder).collect()}
    assert replayed == {"feed": 200, "episodes": 0, "document": 0, "cover": 0}


def test_requests_are_spread_over_tasks(spark):
    requests = spark.createDataFrame([("document", f"https://f.example/{k % 90}") for k in range(100)], "kind string, url string")
    answers = fetch.fetch_urls(requests, lambda: lambda kind, url: (200, url.encode(), None), task_requests=10)
    assert answers.count() == 90
    assert answers.select(F.spark_partition_id()).distinct().count() > 5


def test_a_fetch_run_plans_each_request_once(spark):
    folder = write_tables(
        spark,
        catalog_files=[catalog_file("a", podcastIndexID=1, rssFeed="https://f.example/1"),
                       catalog_file("b", podcastIndexID=1, rssFeed="https://f.example/1"),
                       catalog_file("gone", podcastIndexID=2), catalog_file("plain", podcastIndexID=0, rssFeed="")],
        feed_lookups=[lookup(1, 1, {"artwork": "https://img.example/a.png"}), lookup(2, 2, []), lookup(3, 0, {"artwork": "x"})],
    )
    assert {tuple(r) for r in inputs.plan_requests(spark, folder).collect()} == {
        ("feed", "podcasts/byfeedid?id=1", 2), ("feed", "podcasts/byfeedid?id=2", 1),
        ("episodes", "episodes/byfeedid?id=1&max=1000", 2), ("document", "https://f.example/1", 2),
        ("cover", "https://img.example/a.png", 2)}
