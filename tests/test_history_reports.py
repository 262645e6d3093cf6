"""Topic history and submission reviews against plain Python answers."""

import datetime as dt
import random
from collections import Counter, defaultdict

from feedloom.functions.dates import parse_instant
from feedloom.plans import catalog, refresh
from tests.builders import UTC, catalog_file, episode, write_tables


def shifted(t, months):
    at = dt.datetime.fromtimestamp(t, UTC)
    month = at.year * 12 + at.month - 1 + months
    first = dt.datetime(month // 12, month % 12 + 1, 1, at.hour, at.minute, at.second, tzinfo=UTC)
    return int(first.timestamp()) + (at.day - 1) * 86400


def status(latest, t):
    if latest < shifted(t, -6):
        return "red"
    return "yellow" if shifted(t, -6) < latest < shifted(t, -2) else "green"


def month_start(n):
    return int(dt.datetime(n // 12, n % 12 + 1, 1, tzinfo=UTC).timestamp())


def plain_topics(records, episodes, as_of):
    times = defaultdict(list)
    for e in episodes:
        if 0 < e.date_published <= as_of:
            times[e.index_id].append(e.date_published)
    members = defaultdict(list)
    for r in records:
        if r.index_id > 0 and times[r.index_id]:
            for tag in set(r.tags or []):
                members[tag].append(sorted(times[r.index_id]))
    out = set()
    for tag, shows in members.items():
        start = dt.datetime.fromtimestamp(min(s[0] for s in shows), UTC)
        n = start.year * 12 + start.month - 1
        while month_start(n + 1) <= as_of:
            a, b = month_start(n), month_start(n + 1)
            of = Counter(status(max(t for t in s if t < b), b) for s in shows if s[0] < b)
            out.add((tag, dt.datetime.fromtimestamp(a, UTC).date(), sum(a <= s[0] < b for s in shows), sum(a <= t < b for s in shows for t in s),
                     of["green"], of["yellow"], of["red"]))
            n += 1
    return out


def test_topics_by_month(spark, sf001):
    # Made up: an episode in the first second of a month, undated and future ones, a shared feed, repeated and missing tags.
    start = month_start(2025 * 12)
    files = [catalog_file("a", podcastIndexID=1, tags=["x", "x", "y"]), catalog_file("b", podcastIndexID=1, tags=["x"]),
             catalog_file("c", podcastIndexID=2, tags=["x", "X"]), catalog_file("d", podcastIndexID=3, tags=["new"]),
             catalog_file("e", podcastIndexID=0, tags=["x"]), catalog_file("f", podcastIndexID=2)]
    times = [(1, start), (1, start - 1), (1, start + 400 * 86400), (2, start + 99), (2, 0), (2, start * 2), (3, parse_instant(refresh.DEFAULT_AS_OF) - 5)]
    made = write_tables(spark, catalog_files=files, episode_items=[episode(k, i, t) for k, (i, t) in enumerate(times)])
    for folder in (made, sf001):
        records, episodes = catalog.read_catalog(spark, folder).collect(), refresh.dedupe_episodes(spark, folder).collect()
        for as_of in (parse_instant(refresh.DEFAULT_AS_OF), month_start(2026 * 12 + 3)):
            got = [tuple(r) for r in refresh.topic_history(spark, folder, as_of).collect()]
            assert set(got) == plain_topics(records, episodes, as_of) and len(set(got)) == len(got) > 0
    assert refresh.topic_history(spark, write_tables(spark)).count() == 0


def plain_reviews(history, episodes):
    times = defaultdict(list)
    for e in episodes:
        if e.date_published > 0:
            times[e.index_id].append(e.date_published)
    out = {}
    for r in (h for h in history if h.version == 1):
        t, judged = int(r.valid_from.timestamp()), (None,) * 4
        if r.index_id > 0:
            own = [x for x in times[r.index_id] if x <= t]
            c2 = shifted(t, -2)
            judged = (len(own), len(own) >= 3, bool(own) and min(own) <= c2, bool(own) and max(own) >= c2)
        same = [h.record_key for h in history if h.record_key != r.record_key and h.valid_from <= r.valid_from
                and (h.valid_to is None or h.valid_to > r.valid_from)
                and (h.index_id == r.index_id > 0 or h.rss_feed == r.rss_feed != "")]
        copy = min(same, default=None, key=str.encode)
        bad = r.rss_feed == "" or copy is not None or judged[1] is False or judged[2] is False
        out[r.record_key] = (r.valid_from, *judged, copy, "reject" if bad else "accept" if judged[3] else "check")
    return out


def test_submissions_are_judged_by_what_was_known(spark, sf001):
    rng = random.Random(5)
    # Made-up deliveries: shared feeds and ids, deletions, changes of the feed, several records at the same time.
    base = dt.datetime(2026, 3, 1, 12, tzinfo=UTC)
    files = []
    for k in range(300):
        text = f"name: n\npodcastIndexID: {rng.choice((0, -1, 1, 2, 3, k + 10))}\nrssFeed: '{rng.choice(('', 'f1', 'f2', f'g{k}', f'h{k}'))}'"
        files.append({"delivery_id": k, "arrived_at": base + dt.timedelta(hours=rng.randrange(90), microseconds=rng.choice((0, 1))),
                      "file_name": f"r{rng.randrange(120)}.yml", "content": rng.choice((text, text, text, None)), "modified": base})
    days = [int(base.timestamp()) + 3600 * rng.randrange(-2500, 100) for _ in range(600)]
    made = write_tables(spark, curated_deliveries=files, episode_items=[episode(k, rng.randrange(60), t) for k, t in enumerate(days + [0, -5])])
    seen = Counter()
    for folder in (made, sf001):
        want = plain_reviews(catalog.curated_history(spark, folder).collect(), refresh.dedupe_episodes(spark, folder).collect())
        rows = refresh.review_submissions(spark, folder).collect()
        assert {r.record_key: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)
        seen.update(r.decision for r in rows)
    assert len(seen) == 3
    assert refresh.review_submissions(spark, write_tables(spark)).count() == 0
