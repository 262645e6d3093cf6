"""Slug collisions and archive transitions over small tables built here, odd rows included."""

import collections
import math
import datetime as dt

from feedloom.plans import catalog, refresh
from tests.builders import UTC, catalog_file, episode, lookup, write_tables

AS_OF = "2026-08-16 04:31:29"


def ts(y, m, d):
    return int(dt.datetime(y, m, d, tzinfo=UTC).timestamp())


def test_archive_transitions(spark):
    old, recent = ts(2025, 1, 1), ts(2026, 8, 1)
    folder = write_tables(
        spark,
        catalog_files=[
            catalog_file("goes_dormant", name="A", podcastIndexID=1, archive=False, latestEpisodePublished=recent),
            catalog_file("shares_feed", name="A2", podcastIndexID=1, archive=False),
            catalog_file("comes_back", name="B", podcastIndexID=2, archive=True, latestEpisodePublished=old),
            catalog_file("stays", name="C", podcastIndexID=3, archive=False, latestEpisodePublished=recent),
            catalog_file("removed", name="D", podcastIndexID=4, archive=False, latestEpisodePublished=old),
            catalog_file("no_episodes", name="E", podcastIndexID=5, archive=False, latestEpisodePublished=recent),
            catalog_file("not_indexed", name="F", archive=True),
        ],
        feed_lookups=[lookup(1, 1, {"title": "A"}), lookup(2, 2, {"title": "B"}), lookup(3, 3, {"title": "C"}),
                      lookup(4, 4, []), lookup(5, 5, {"title": "E"})],
        episode_items=[
            episode(10, 1, old), episode(11, 1, old - 86400),
            # Episode 20 delivered twice: the later delivery's title counts.
            episode(20, 2, recent, at=dt.datetime(2026, 1, 1, tzinfo=UTC)),
            {**episode(20, 2, recent, at=dt.datetime(2026, 2, 1, tzinfo=UTC)), "title": "renamed"},
            episode(30, 3, recent), episode(40, 4, recent),
        ],
    )
    got = {r["record_key"]: r.asDict() for r in refresh.archive_transitions(spark, folder, as_of=AS_OF).collect()}
    assert set(got) == {"goes_dormant", "shares_feed", "comes_back", "no_episodes"}
    assert got["goes_dormant"] == {"record_key": "goes_dormant", "index_id": 1, "direction": "archived",
                                   "stored_latest": recent, "latest_published": old, "episode_id": 10,
                                   "episode_title": "e10"}
    assert got["shares_feed"]["direction"] == "archived" and got["shares_feed"]["stored_latest"] == 0
    assert got["comes_back"]["direction"] == "revived"
    assert (got["comes_back"]["episode_id"], got["comes_back"]["episode_title"]) == (20, "renamed")
    assert got["no_episodes"]["latest_published"] == 0 and got["no_episodes"]["episode_id"] is None

    # Same answer as comparing the stored flags with the refreshed catalog.
    stored = {r["record_key"]: r["archive"] for r in catalog.read_catalog(spark, folder).collect()}
    after = {r["record_key"]: r["archive"] for r in refresh.attach_latest(spark, folder, as_of=AS_OF).collect()}
    assert {k for k in stored if stored[k] != after[k]} == set(got)


def _rank_quantile(values, p):
    """The smallest value whose share of values at or below it reaches p."""
    v = sorted(values)
    return v[max(0, math.ceil(p * len(v)) - 1)]


def test_episode_cadence_matches_a_brute_force(spark):
    from feedloom.operators.cadence import episode_cadence, episode_gaps
    from feedloom.sources.episodes import dedupe_episodes

    day = 86400
    base = ts(2025, 1, 1)
    rows = []
    # Feed 1: weekly, then monthly in its last months; two episodes share a time; several per day.
    t = base
    for i in range(40):
        t += 7 * day if i < 30 else 30 * day
        rows.append(episode(100 + i, 1, t))
    rows.append(episode(99, 1, rows[5]["date_published"]))
    rows += [episode(200, 1, base + 3600), episode(201, 1, base + 7200)]
    # Feed 2: one episode; feed 3: only non-positive times; feed 4: a re-delivery that moves an episode.
    rows.append(episode(300, 2, base))
    rows += [episode(400, 3, 0), episode(401, 3, -5)]
    rows += [episode(500, 4, base), episode(501, 4, base + 2 * day),
             episode(501, 4, base + 5 * day, at=dt.datetime(2026, 3, 1, tzinfo=UTC))]
    folder = write_tables(spark, episode_items=rows)
    eps = dedupe_episodes(spark.read.parquet(f"{folder}/episode_items.parquet"))

    current = {}
    for r in sorted(rows, key=lambda r: r["fetched_at"]):
        current[r["episode_id"]] = r
    by_feed = {}
    for r in current.values():
        if r["date_published"] > 0:
            by_feed.setdefault(r["index_id"], []).append((r["date_published"], r["episode_id"]))
    want_gaps = {}
    for feed, eps_ in by_feed.items():
        eps_.sort()
        for (t0, _), (t1, eid) in zip(eps_, eps_[1:]):
            want_gaps[eid] = (feed, (t1 - t0) / day)
    got_gaps = {r["episode_id"]: (r["index_id"], r["gap_days"]) for r in episode_gaps(eps).collect()}
    assert got_gaps == want_gaps

    got = {r["index_id"]: r.asDict() for r in episode_cadence(eps).collect()}
    assert set(got) == {1, 2, 4}
    for feed, eps_ in by_feed.items():
        gaps = [g for e, (f, g) in want_gaps.items() if f == feed]
        row = got[feed]
        assert row["n_episodes"] == len(eps_) and row["latest_published"] == max(t for t, _ in eps_)
        if not gaps:
            assert row["median_gap_days"] is None and row["slowing"] is False
            continue
        assert row["p25_gap_days"] == _rank_quantile(gaps, 0.25)
        assert row["median_gap_days"] == _rank_quantile(gaps, 0.5)
        assert row["p75_gap_days"] == _rank_quantile(gaps, 0.75)
    assert got[1]["recent_median_gap_days"] == 30.0 and got[1]["slowing"] is True
    assert got[4]["median_gap_days"] == 5.0 and got[4]["slowing"] is False


def test_contact_changes_between_the_previous_and_the_latest_fetch(spark):
    from feedloom.plans import contacts
    from tests.builders import document, rss

    def editor(*addresses):
        # Addresses below are made up for the test.
        return rss("".join(f"<managingEditor>{a}</managingEditor>" for a in addresses[:1]) +
                   "".join(f"<webMaster>{a}</webMaster>" for a in addresses[1:2]))

    hour = dt.timedelta(hours=1)
    t0 = dt.datetime(2026, 1, 1, tzinfo=UTC)
    docs = [
        document(1, "https://f.example/1", editor("a@x.example"), at=t0),
        document(2, "https://f.example/1", editor("b@x.example", "a@x.example"), at=t0 + hour),
        document(3, "https://f.example/2", editor("same@x.example"), at=t0),
        document(4, "https://f.example/2", editor("same@x.example"), at=t0 + hour),
        document(5, "https://f.example/3", editor("once@x.example"), at=t0),
        document(6, "https://f.example/4", "busy", status=500, at=t0),
        document(7, "https://f.example/4", editor("new@x.example"), at=t0 + hour),
        document(8, "https://f.example/5", editor("c@x.example"), at=t0),
        document(9, "https://f.example/5", editor("d@x.example"), at=t0 + hour),
        document(10, "https://f.example/5", editor("e@x.example", "d@x.example"), at=t0 + 2 * hour),
        # Equal fetch times: the larger doc_id is the later fetch.
        document(12, "https://f.example/6", editor("late@x.example"), at=t0),
        document(11, "https://f.example/6", editor("early@x.example"), at=t0),
    ]
    records = [catalog_file(k, name=k, rssFeed=u) for k, u in [
        ("one", "https://f.example/1"), ("one-twin", "https://f.example/1"), ("two", "https://f.example/2"),
        ("three", "https://f.example/3"), ("four", "https://f.example/4"), ("five", "https://f.example/5"),
        ("six", "https://f.example/6"), ("nofeed", "")]]
    folder = write_tables(spark, catalog_files=records, feed_documents=docs)
    got = {r["record_key"]: (r["previous_doc_id"], r["latest_doc_id"], r["added"], r["removed"])
           for r in contacts.contact_changes(spark, folder).collect()}
    assert got == {
        "one": (1, 2, ["b@x.example"], []),
        "one-twin": (1, 2, ["b@x.example"], []),
        "five": (9, 10, ["e@x.example"], []),
        "six": (11, 12, ["late@x.example"], ["early@x.example"]),
    }

    # Each side equals the contact extraction run on that fetch alone.
    prev_only = write_tables(spark, catalog_files=records, feed_documents=[d for d in docs if d["doc_id"] in (1, 9, 11)])
    last_only = write_tables(spark, catalog_files=records, feed_documents=[d for d in docs if d["doc_id"] in (2, 10, 12)])
    before = {r["record_key"]: set(r["emails"]) for r in contacts.extract_contacts(spark, prev_only).collect()}
    after = {r["record_key"]: set(r["emails"]) for r in contacts.extract_contacts(spark, last_only).collect()}
    for key, (_, _, added, removed) in got.items():
        assert set(added) == after[key] - before[key] and set(removed) == before[key] - after[key]
