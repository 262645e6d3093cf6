"""Shows, record histories, feed entries and record folders against plain Python answers."""

import datetime as dt
import email.utils
import json
import os
import re
from collections import Counter, defaultdict
from xml.etree import ElementTree as ET

import pytest

from feedloom import storage
from feedloom.functions.dates import parse_instant
from feedloom.plans import catalog, refresh
from feedloom.sources import markup
from feedloom.sources.curated import RecordError, decode_record
from feedloom.sources.files import read_file_folder, write_file_folder
from tests.builders import T0, catalog_file, lookup, new_folder, response, rss, write_tables


def by_key(df, *keys):
    rows = df.collect()
    out = {tuple(r[k] for k in keys): r for r in rows}
    assert len(out) == len(rows)
    return out


def plain_shows(records):
    values = {r["record_key"]: [(f, r[f]) for f in ("index_id", "rss_feed", "spotify", "itunes_id") if r[f] and (f != "index_id" or r[f] > 0)]
              for r in records}
    show, before = {k: k for k in values}, None
    while show != before:
        before, least = show, {}
        for k, own in values.items():
            for v in own:
                least[v] = min(least.get(v, show[k]), show[k])
        show = {k: min([show[k], *[least[v] for v in own]]) for k, own in values.items()}
    sizes = Counter(show.values())
    return {k: (v, sizes[v]) for k, v in show.items()}


def test_shows_are_found_through_chains_of_links(spark, sf001):
    # Made up: a chain of mixed links, a feed URL that many records share, zero and empty values that link nothing.
    files = [catalog_file("c", podcastIndexID=5, rssFeed="https://f.example/1"), catalog_file("B", podcastIndexID=5, spotify="s"),
             catalog_file("a", spotify="s", itunesID=9), catalog_file("d", itunesID=9), catalog_file("e", podcastIndexID=0, rssFeed=""),
             catalog_file("f", podcastIndexID=-1), catalog_file("g", podcastIndexID=-1), catalog_file("ü", rssFeed="https://F.example/1")]
    files += [catalog_file(f"hot{k}", rssFeed="https://f.example/hot") for k in range(50)]
    for folder in (write_tables(spark, catalog_files=files), sf001):
        records = [r.asDict() for r in catalog.read_catalog(spark, folder).collect()]
        got = {k[0]: (r.show_key, r.n_records) for k, r in by_key(catalog.unify_shows(spark, folder), "record_key").items()}
        assert got == plain_shows(records)
    assert catalog.unify_shows(spark, write_tables(spark)).count() == 0


FIELDS = ["name", "website", "index_id", "rss_feed", "spotify", "description", "tags", "weekly_downloads_avg"]


def plain_history(rows):
    """Versions and rejected deliveries, one delivery after another."""
    events, rejected = defaultdict(dict), set()
    for r in sorted(rows, key=lambda r: r["delivery_id"]):
        name = re.fullmatch(r"([^_.].*)\.ya?ml", r["file_name"], re.S)
        if not name or r["content"] == "":
            continue
        fields = None
        if r["content"] is not None:
            try:
                fields = decode_record(r["content"])
            except RecordError:
                rejected.add(r["delivery_id"])
                continue
            week = fields["weekly_downloads_avg"] or {}
            fields = [fields[f] if f == "tags" else (week.get("value") or 0, week.get("updated") or "") if f == "weekly_downloads_avg"
                      else fields[f] or (0 if f == "index_id" else "") for f in FIELDS]
        events[name[1]][r["arrived_at"]] = fields
    out = {}
    for key, times in events.items():
        versions, held = [], None
        for at in sorted(times):
            if times[at] == held:
                continue
            if held is not None:
                versions[-1][1] = at
            held = times[at]
            if held is not None:
                versions.append([at, None, held])
        out |= {(key, k + 1): tuple(v) for k, v in enumerate(versions)}
    return out, rejected


def test_history_keeps_every_version_once(spark, sf001):
    week = dt.timedelta(days=7)
    # Deliveries made up for the test: repeats, deletions, one stem under two extensions, unreadable and empty files.
    contents = [("a.yml", "name: A"), ("a.yml", "# note\nname: 'A'"), ("a.yaml", "name: A\ntags: []"), ("a.yml", None), ("a.yml", None),
                ("a.yml", "name: A"), ("a.yml", "name: ["), ("a.yml", ""), ("_b.yml", "name: B"), ("b.YML", "name: B"), ("c.yml", None)]
    rows = [{"delivery_id": k, "arrived_at": T0 + k * week, "file_name": n, "content": c, "modified": T0} for k, (n, c) in enumerate(contents)]
    rows += [{"delivery_id": 20 + k, "arrived_at": T0, "file_name": "d.yml", "content": f"name: D{k}", "modified": T0 - k * week} for k in range(3)]
    for folder in (write_tables(spark, curated_deliveries=rows), sf001):
        given = [r.asDict() for r in spark.read.parquet(f"{folder}/curated_deliveries.parquet").collect()]
        want, rejected = plain_history(given)
        got = by_key(catalog.curated_history(spark, folder), "record_key", "version")
        assert {k: (r.valid_from, r.valid_to, [tuple(r[f]) if f == "weekly_downloads_avg" else r[f] for f in FIELDS]) for k, r in got.items()} == want
        version = storage.committed_versions(spark, storage.snapshot_path(spark, "curated_history", folder))[-1]
        assert {r.delivery_id for r in spark.read.parquet(f"{version}/rejected").collect()} == rejected


ATOM = """<?xml version="1.0"?>
<a:feed xmlns:a="http://www.w3.org/2005/Atom" xmlns="urn:other"><title>t</title>
<a:entry><a:id> one </a:id><title>not this</title><a:title>x &amp; y</a:title><a:published>2026-01-01T02:00:00+02:00</a:published>
<a:author><a:name>N</a:name><a:email>n@x.example</a:email></a:author></a:entry><a:entry/></a:feed>"""
JSON = {"version": "https://jsonfeed.org/version/1.1", "items": [
    {"id": 7, "title": None, "summary": " s ", "date_published": "2026-01-01T00:00:00.5Z", "authors": [{"name": "N <n@x.example>"}]}, {}]}
PLAIN = rss(items=["<guid>g</guid><title><![CDATA[<b>]]></title><pubDate>Thu, 01 Jan 2026 00:00:00 +0000</pubDate><author>n@x.example (N)</author>",
                   "<Title>no</Title><description>d</description><pubDate>soon</pubDate>"])


def test_entries_of_three_formats(spark):
    second = int(T0.timestamp())
    # Made-up documents; the last ones have no format.
    bodies = {"atom": ATOM, "json": "﻿" + json.dumps(JSON), "rss": PLAIN, "doctype": PLAIN.replace(
        "<rss", '<!DOCTYPE rss [<!ENTITY who "me">]>\n<!-- c -->\n<rss', 1).replace("<description>d", "<description>&who;"),
        "none": "<feed><entry/></feed>", "html": "<html/>", "cut": PLAIN[:-9], "bare": '{"items": []}', "bytes": b"\xff", "null": None}
    rows = [response(k, "document", b, url=u) for k, (u, b) in enumerate(bodies.items())]
    rows += [response(50, "document", PLAIN, url="late", at=T0), response(51, "document", PLAIN, url="late", status=500, at=T0), response(52, "feed", PLAIN)]
    folder = write_tables(spark, fetched_responses=rows)
    got = {k: tuple(r)[1:2] + tuple(r)[3:] for k, r in by_key(refresh.feed_entries(spark, folder), "url", "pos").items()}
    first = ("rss", "g", "<b>", "", second, "n@x.example")
    assert got == {("atom", 0): ("atom", "one", "x & y", "", second, "n@x.example"), ("atom", 1): ("atom", "", "", "", None, ""),
                   ("json", 0): ("json", "7", "", "s", second, "n@x.example"), ("json", 1): ("json", "", "", "", None, ""),
                   ("rss", 0): first, ("rss", 1): ("rss", "", "", "d", None, ""),
                   ("doctype", 0): first, ("doctype", 1): ("rss", "", "", "me", None, "")}
    version = storage.committed_versions(spark, storage.snapshot_path(spark, "feed_entries", folder))[-1]
    rejected = {r.url: r.reason for r in spark.read.parquet(f"{version}/rejected").collect()}
    assert set(rejected) == {"none", "html", "cut", "bare", "bytes", "null", "late"} and all(rejected.values())


def test_entries_of_given_documents_match_a_plain_parser(spark, sf001):
    latest = {}
    for r in spark.read.parquet(f"{sf001}/fetched_responses.parquet").where("kind = 'document'").collect():
        if r.url not in latest or (r.fetched_at, r.response_id) > (latest[r.url].fetched_at, latest[r.url].response_id):
            latest[r.url] = r
    want = {}
    for url, r in latest.items():
        text = (r.body or b"").decode().removeprefix("﻿")
        if r.http_status != 200:
            continue
        if text.startswith("{"):
            try:
                feed = json.loads(text)
            except ValueError:
                continue
            if "jsonfeed.org" in feed.get("version", ""):
                for k, i in enumerate(feed["items"]):
                    want[url, k] = (i.get("id", ""), i.get("title", "").strip(), i.get("date_published") and
                                    int(dt.datetime.fromisoformat(i["date_published"]).timestamp()))
            continue
        try:
            root = ET.fromstring(text.encode())
        except ET.ParseError:
            continue
        a = markup.ATOM
        for k, i in enumerate(root.iter(a + "entry")):
            at = i.findtext(a + "published")
            want[url, k] = (i.findtext(a + "id") or "", (i.findtext(a + "title") or "").strip(), at and int(dt.datetime.fromisoformat(at).timestamp()))
        for k, i in enumerate(root.iter("item")):
            at = i.findtext("pubDate")
            want[url, k] = (i.findtext("guid") or "", (i.findtext("title") or "").strip(), at and int(email.utils.parsedate_to_datetime(at).timestamp()))
    got = by_key(refresh.feed_entries(spark, sf001), "url", "pos")
    assert {k: (r.entry_id, r.title, r.published) for k, r in got.items()} == want and len(want) > 300


def test_unindexed_records_follow_their_documents(spark):
    old = int(T0.timestamp()) - 400 * 86400
    files = [catalog_file(k, rssFeed=f"https://f.example/{u}", podcastIndexID=i, episodeCount=9, latestEpisodePublished=old, archive=True)
             for k, u, i in (("a", "rss", 0), ("b", "rss", -3), ("c", "html", 0), ("d", "never", 0), ("e", "rss", 4), ("f", "empty", 0))]
    files.append(catalog_file("g", rssFeed=""))
    folder = write_tables(spark, catalog_files=files, fetched_responses=[
        response(1, "document", PLAIN, url="https://f.example/rss"), response(2, "document", "<html/>", url="https://f.example/html"),
        response(3, "document", rss(), url="https://f.example/empty")])
    as_of, now = parse_instant("2026-02-01 00:00:00"), int(T0.timestamp())
    got = {k[0]: tuple(r)[1:] for k, r in by_key(refresh.refresh_unindexed(spark, folder, as_of), "record_key").items()}
    assert got == {"a": ("refreshed", 2, now, False), "b": ("refreshed", 2, now, False), "c": ("error", 9, old, True),
                   "d": ("missing", 9, old, True), "f": ("refreshed", 0, 0, True)}
    version = storage.committed_versions(spark, storage.snapshot_path(spark, "refresh_unindexed", folder, as_of))[-1]
    new = by_key(spark.read.parquet(f"{version}/catalog"), "record_key")
    before = by_key(catalog.read_catalog(spark, folder), "record_key")
    assert set(new) == set(before) and {k[0] for k in new if new[k] != before[k]} == {"a", "b", "f"}


def test_record_folders_are_read_as_they_are(spark):
    root = new_folder()
    names = ["a.yml", "b.yaml", "b.YML", "_c.yml", ".d.yml", "e.yml.bak", "ö #1 100%.yml", "x/y.yml", "k=v.yml", "empty.yml"]
    files = [(n, "" if n == "empty.yml" else f"name: {n}  \r\n\n \n") for n in names]
    assert write_file_folder(spark.createDataFrame(files, "file_name string, content string"), f"{root}/curated") == len(names) - 1
    write_file_folder(spark.createDataFrame([("a.json", '{"name": "A"}'), ("b.json", "{")], "file_name string, content string"), f"{root}/catalog")
    os.makedirs(f"{root}/curated/k=1.yml")
    for sub in ("k=1.yml", "."):
        with open(f"{root}/curated/{sub}/inner.yml" if sub != "." else f"{root}/curated/late.yml", "w") as out:
            out.write("name: I")
    os.utime(f"{root}/curated/late.yml", (1_000_000_000, 1_000_000_000))
    got = {(r.folder, r.file_name): (r.record_key, r.content) for r in catalog.load_record_folders(
        spark, {"curated": f"{root}/curated", "catalog": f"{root}/catalog"}, f"{root}/tables").collect()}
    kept = {n: c for n, c in files if n in ("a.yml", "b.yaml", "ö #1 100%.yml", "k=v.yml")} | {"late.yml": "name: I"}
    assert got == {("curated", n): (n.rsplit(".", 1)[0], c) for n, c in kept.items()} | {
        ("catalog", "a.json"): ("a", '{"name": "A"}'), ("catalog", "b.json"): ("b", "{")}
    tables = storage.committed_versions(spark, f"{root}/tables")[-1]
    assert {r.record_key for r in catalog.sync_catalog(spark, tables).collect()} == {"a", "ö #1 100%", "late"} | {"k=v"} - {"b"}
    times = {r.file_name: r.modified.timestamp() for r in read_file_folder(spark, f"{root}/curated").collect()}
    assert times["late.yml"] == 1_000_000_000 and "inner.yml" not in times


def test_first_result_survives_a_second_run(spark):
    folder = write_tables(spark, catalog_files=[catalog_file("a", name="A")])
    first = catalog.sync_catalog(spark, folder)
    root = storage.snapshot_path(spark, "sync_catalog", folder)
    stopped = storage.new_version(spark, root)
    storage.write_parquet(first.limit(0), f"{stopped}/data")  # a run that ended before its marker was written
    write_tables(spark, folder, catalog_files=[catalog_file("b", name="B")])
    second = catalog.sync_catalog(spark, folder)
    assert [r.record_key for r in first.collect()] == ["a"] and [r.record_key for r in second.collect()] == ["b"]
    done = storage.committed_versions(spark, root)
    assert len(done) == 2 and stopped not in done


def test_undecodable_lookups_keep_their_bodies(spark):
    # Made-up answers of the feed index.
    folder = write_tables(spark, feed_lookups=[lookup(1, 1, {"title": "A"}), lookup(2, 2, "<html>busy", 503), lookup(3, 3, '{"feed": 4}'), lookup(4, 4, [])])
    assert {r.index_id: r.outcome for r in refresh.decode_feeds(spark, folder).collect()} == {1: "found", 2: "error", 3: "error", 4: "removed"}
    version = storage.committed_versions(spark, storage.snapshot_path(spark, "decode_feeds", folder))[-1]
    kept = {r.lookup_id: (r.body, r.reason is None) for r in spark.read.parquet(f"{version}/data").collect()}
    assert kept == {1: (None, True), 2: ("<html>busy", False), 3: ('{"feed": 4}', False), 4: (None, True)}


def test_strict_reading_fails_on_a_bad_file(spark):
    folder = write_tables(spark, catalog_files=[catalog_file("a"), {"file_name": "b.json", "content": "{", "modified": T0}],
                          curated_files=[{"file_name": "a.yml", "content": "[", "modified": T0}])
    assert catalog.read_catalog(spark, folder).count() == 1 and catalog.read_curated(spark, folder).count() == 0
    for read in (catalog.read_catalog, catalog.read_curated):
        with pytest.raises(catalog.RejectedInput):
            read(spark, folder, strict=True)
