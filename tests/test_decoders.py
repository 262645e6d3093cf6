"""What the decoders take for one valid document; all rows are made up for the tests."""

import pytest
from feedloom.sources.catalog import decode_catalog
from feedloom.sources.documents import parse_documents
from feedloom.sources.episodes import decode_episodes
from feedloom.sources.feeds import decode_lookups
from tests.builders import rss

GOOD = {
    "plain": rss("<webMaster>a@b.cd</webMaster>"),
    "stylesheet": rss().replace("<rss", '<?xml-stylesheet type="text/xsl" href="a.xsl"?>\n<!-- note -->\n<rss', 1),
    "byte order mark": "\ufeff" + rss(),
    "doctype": rss().replace("<rss", '<!DOCTYPE rss [\n<!ELEMENT rss (channel)>\n]>\n<rss', 1),
    "comment after": rss() + "\n<!-- made by hand -->\n",
}
BAD = {"text after": rss() + " trailing", "second root": rss() + "<p>x</p>", "cut off": rss()[:-20], "no feed": "<html><rss></rss></html>"}


def test_valid_feeds_with_any_prologue(spark):
    rows = [(k, k, 200, v) for k, v in (GOOD | BAD).items()]
    fetches = spark.createDataFrame(rows, "rss_feed string, doc_id string, http_status int, content string")
    got = {r.rss_feed: r.error for r in parse_documents(fetches).collect()}
    assert {k for k, error in got.items() if error is None} == set(GOOD), got


@pytest.mark.parametrize(("text", "valid"), [
    ('{"name":"A"}', True), (' {"name":"A"}\n', True), ('{"name":"A"} trailing', False), ('{"name":"A"}{"name":"B"}', False),
    ('{"name":"A"},"x":1', False), ('{"name":', False), ("[]", False)])
def test_catalog_file_is_one_json_object(spark, text, valid):
    row = decode_catalog(spark.createDataFrame([("a.json", text)], "file_name string, content string")).first()
    assert (row.error is None) == valid and (not valid or row.name == "A")


def test_lookup_body_is_one_json_value(spark):
    rows = [(1, 1, 200, '{"feed":{"id":1}}'), (2, 2, 200, '{"feed":{"id":1}} <html>'), (3, 3, 200, '{"feed":[]}'), (4, 4, 500, "{}")]
    lookups = spark.createDataFrame(rows, "index_id long, lookup_id long, http_status int, body string")
    assert [r.outcome for r in decode_lookups(lookups).orderBy("index_id").collect()] == ["found", "error", "removed", "error"]


def test_episode_lists_give_rows_in_order_and_tell_failures_from_empty_lists(spark):
    two = b'{"items": [{"id": 9, "title": "<b>x</b>", "datePublished": 5, "more": 1}, {"id": 8, "title": null}]}'
    bodies = {1: (200, two), 2: (200, b'{"items": []}'), 3: (200, b'{"items": null}'), 4: (200, b"{}"), 5: (500, two),
              6: (200, None), 7: (200, b'{"items": [1]}'), 8: (200, b'{"items": {}}'), 9: (200, two + b"x"), 10: (200, b"[]"),
              11: (200, b'{"items": [null]}'), 12: (200, b'{"items": [{"title": "\xff"}]}'), 13: (None, two)}
    rows = [(k, "episodes", 70 + k, status, body) for k, (status, body) in bodies.items()]
    rows += [rows[0], (99, "feed", 1, 200, two)]
    responses = spark.createDataFrame(rows, "response_id long, kind string, index_id long, http_status int, body binary")
    got = decode_episodes(responses).orderBy("response_id", "pos").collect()
    assert [(r["pos"], r["episode_id"], r["title"], r["date_published"], r["image"]) for r in got[:2]] == [
        (0, 9, "<b>x</b>", 5, ""), (1, 8, "", 0, "")]
    assert {r["response_id"]: r["outcome"] for r in got} == {1: "items", 2: "empty", 3: "empty", 4: "empty"} | dict.fromkeys(range(5, 14), "error")
    assert len(got) == 14 and all(r["pos"] is None and r["title"] is None and r["season"] is None for r in got[2:])
