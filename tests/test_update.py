"""The whole update: what changed, what is written, and repeated runs."""

import glob

from feedloom import storage
from feedloom.plans import catalog, refresh, update
from feedloom.schemas import CATALOG_COLUMNS
from tests.builders import catalog_file, episode, lookup, write_tables, yaml_file


def text_of(value):
    if isinstance(value, list):
        return ", ".join(value)
    return value if value is None else str(value).lower() if isinstance(value, bool) else str(value)


def flat(row):
    out = {c: row[c] for c in CATALOG_COLUMNS[1:] if c != "weekly_downloads_avg"}
    weekly = row["weekly_downloads_avg"]
    return out | {f"weekly_downloads_avg.{p}": weekly and weekly[p] for p in ("value", "updated")}


def plain_changes(old, new):
    old, new = ({r.record_key: flat(r) for r in rows} for rows in (old, new))
    out = {(k, "added" if k in new else "removed", "", None, None) for k in old.keys() ^ new.keys()}
    return out | {(k, "changed", f, text_of(old[k][f]), text_of(new[k][f])) for k in old.keys() & new.keys() for f in old[k] if old[k][f] != new[k][f]}


def document(folder):
    return "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{folder}/part-*")))


def test_update_reports_changes_and_publishes_the_new_version(spark, sf001):
    earlier = storage.committed_versions(spark, update.update_root(spark, sf001))
    got = [tuple(r) for r in update.update_directory(spark, sf001).collect()]
    version = storage.committed_versions(spark, update.update_root(spark, sf001))[-1]
    new = spark.read.parquet(f"{version}/catalog")
    assert set(got) == plain_changes(catalog.read_catalog(spark, sf001).collect(), new.collect()) and len(set(got)) == len(got) > 0
    synced = catalog.sync_catalog(spark, sf001).drop("action")
    assert sorted(map(repr, refresh.refreshed(spark, sf001, records=synced).select(*CATALOG_COLUMNS).collect())) == sorted(map(repr, new.collect()))
    assert document(f"{version}/opml").count("<outline ") == document(f"{version}/directory").count(" Website](") == new.count()

    again = update.update_directory(spark, sf001, stored=new)
    assert again.where("change = 'changed'").count() == 0
    assert new.count() and len(storage.committed_versions(spark, update.update_root(spark, sf001))) == len(earlier) + 2


def test_single_changes(spark):
    # Made-up records: a new one, null tags against none, a changed name, an unchanged one, and one with a broken curated file.
    folder = write_tables(
        spark, curated_files=[yaml_file("new", "name: N"), yaml_file("a", "name: B\ntags: []"), yaml_file("bad", "name: [cut off")],
        catalog_files=[catalog_file("a", name="A", slug="a", tags=None, podcastIndexID=0), catalog_file("kept", name="K", tags=["x", "y"]),
                       catalog_file("bad", name="C"), catalog_file("i", podcastIndexID=4, latestEpisodePublished=9)],
        feed_lookups=[lookup(1, 4, {"episodeCount": 2})], episode_items=[episode(1, 4, 50)])
    got = {tuple(r) for r in update.update_directory(spark, folder).collect()}
    assert {g for g in got if g[0] != "i"} == {("new", "added", "", None, None), ("bad", "removed", "", None, None), ("a", "changed", "name", "A", "B"),
                                               ("a", "changed", "slug", "a", "b"), ("a", "changed", "tags", None, "")}
    assert {g[2:] for g in got if g[0] == "i"} >= {("episode_count", "0", "2"), ("latest_published", "9", "50"), ("archive", "false", "true")}
    assert update.update_directory(spark, write_tables(spark)).count() == 0
