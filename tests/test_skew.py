"""Operators over a table where one feed holds more than a third of all rows."""

import datetime as dt
import random

from feedloom.operators.cadence import episode_gaps
from feedloom.sources.episodes import cap_episodes, dedupe_episodes, latest_episode
from tests.builders import UTC, episode, write_tables

BASE = int(dt.datetime(2025, 1, 1, tzinfo=UTC).timestamp())


def _rows():
    rnd = random.Random(11)
    rows = []
    # Feed 1 is hot: 3,000 episodes over ten days, many at the same second, each delivered once or twice.
    for i in range(3000):
        t = BASE + rnd.randrange(10) * 86400 + rnd.randrange(40) * 60
        rows.append(episode(i, 1, t))
        if i % 3 == 0:
            rows.append(episode(i, 1, t, at=dt.datetime(2026, 2, 1, tzinfo=UTC)))
    # Forty small feeds with a few episodes each.
    for f in range(2, 42):
        for j in range(rnd.randrange(1, 8)):
            rows.append(episode(10000 + f * 100 + j, f, BASE + rnd.randrange(400) * 86400))
    return rows


def test_hot_feed_results_match_a_brute_force(spark):
    rows = _rows()
    folder = write_tables(spark, episode_items=rows)
    eps = dedupe_episodes(spark.read.parquet(f"{folder}/episode_items.parquet"))

    current = {}
    for r in sorted(rows, key=lambda r: r["fetched_at"]):
        current[r["episode_id"]] = r
    by_feed = {}
    for r in current.values():
        by_feed.setdefault(r["index_id"], []).append((r["date_published"], r["episode_id"]))
    assert eps.count() == len(current)

    latest = {r["index_id"]: r["latest_published"] for r in latest_episode(eps).collect()}
    assert latest == {f: max(t for t, _ in v) for f, v in by_feed.items()}

    capped = {}
    for r in cap_episodes(eps, 25).collect():
        capped.setdefault(r["index_id"], []).append((r["pos"], r["episode_id"]))
    for f, v in by_feed.items():
        newest = sorted(v, reverse=True)[:25]
        assert sorted(capped[f]) == [(i, e) for i, (_, e) in enumerate(newest)], f

    want = {}
    for f, v in by_feed.items():
        v = sorted(v)
        for (t0, _), (t1, e) in zip(v, v[1:]):
            want[e] = (t1 - t0) / 86400
    got = {r["episode_id"]: r["gap_days"] for r in episode_gaps(eps).collect()}
    assert got == want
