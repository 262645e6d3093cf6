"""The asset store after a refresh, over small tables built here, odd rows included."""

import datetime as dt

from feedloom.plans import refresh
from tests.builders import T0, catalog_file, lookup, write_tables


def download(download_id, key, url, status, content, at):
    return {"download_id": download_id, "record_key": key, "url": url, "fetched_at": at, "http_status": status,
            "content": content, "error": None if status == 200 else f"http status {status}"}


def test_upsert_assets_replaces_only_this_runs_downloads(spark):
    later = T0 + dt.timedelta(hours=1)
    # Image bytes below are made up for the test.
    folder = write_tables(
        spark,
        catalog_files=[
            catalog_file("a", name="A", podcastIndexID=1), catalog_file("a.png", name="A dot", podcastIndexID=2),
            catalog_file("b", name="B", podcastIndexID=3), catalog_file("c", name="C", podcastIndexID=4),
        ],
        feed_lookups=[lookup(1, 1, {"artwork": "https://img.example/a.png"}),
                      lookup(2, 2, {"artwork": "https://img.example/noext"}),
                      lookup(3, 3, {"artwork": "https://img.example/b.jpg"}),
                      lookup(4, 4, {"artwork": "https://img.example/c.jpg"})],
        cover_downloads=[
            # 'a' and 'a.png' both want the file 'a.png'; the larger record key wins it.
            download(1, "a", "https://img.example/a.png", 200, b"A-old", T0),
            download(2, "a", "https://img.example/a.png", 200, b"A-new", later),
            download(3, "a.png", "https://img.example/noext", 200, b"ADOT", T0),
            # 'b' succeeded before, but its latest attempt failed: its stored file stays.
            download(4, "b", "https://img.example/b.jpg", 200, b"B-new", T0),
            download(5, "b", "https://img.example/b.jpg", 404, None, later),
        ],
        cover_assets=[{"file_name": "b.jpg", "content": b"B-stored", "modified": T0},
                      {"file_name": "a.png", "content": b"A-stored", "modified": T0},
                      {"file_name": "unrelated.png", "content": b"U", "modified": T0}],
    )
    got = {r["file_name"]: (bytes(r["content"]), r["replaced"])
           for r in refresh.upsert_assets(spark, folder).collect()}
    assert got == {"a.png": (b"ADOT", True), "b.jpg": (b"B-stored", False), "unrelated.png": (b"U", False)}
    covers = {r["record_key"]: r["cover_source"] for r in refresh.resolve_covers(spark, folder).collect()}
    assert covers == {"a": "downloaded", "a.png": "downloaded", "b": "existing", "c": "failed"}
