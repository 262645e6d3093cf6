"""Episode search and tag suggestions against plain Python answers."""

import math
import re
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from feedloom import storage
from feedloom.operators import search
from feedloom.plans import catalog, discovery, refresh
from feedloom.functions.words import words
from tests.builders import catalog_file, episode, response, write_tables


def plain_words(text):
    text = re.sub("<[^>]*>", " ", text)
    return re.findall(r"[^\W_]+", unicodedata.normalize("NFC", text.casefold().replace("i̇", "i")))


def plain_search(episodes, queries, k):
    texts = {e.episode_id: Counter(plain_words(f"{e.title or ''} {e.description or ''}")) for e in episodes}
    size = {i: sum(c.values()) for i, c in texts.items()}
    mean = sum(size.values()) / len(size)
    held = Counter(w for c in texts.values() for w in c)
    out = set()
    for q in queries:
        scores = []
        for i, c in texts.items():
            own = [w for w in set(plain_words(q)) if w in c]
            if own:
                scores.append((-round(sum(math.log(1 + (len(texts) - held[w] + 0.5) / (held[w] + 0.5)) * 2.2 * c[w]
                                          / (c[w] + 1.2 * (0.25 + 0.75 * size[i] / mean)) for w in own), 6), i))
        out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])}
    return out


def test_search_ranks_like_a_plain_scan(spark, sf001):
    given = refresh.dedupe_episodes(spark, sf001).collect()
    queries = ["Kernel Compiler", "gespräch sensor", "GESPRÄCH kernel kernel", "no such wörd"]
    got = {tuple(r) for r in discovery.search_episodes(spark, sf001, queries, 7).collect()}
    want = plain_search(given, queries, 7)
    assert {g[:2] for g in got} == {w[:2] for w in want} and len(want) == 21
    scores = {w[:2]: w[3] for w in want}
    assert all(abs(g[3] - scores[g[:2]]) < 2e-6 for g in got)
    assert len({g[:3] for g in got} ^ {w[:3] for w in want}) <= 2  # scores that round apart may swap


def test_new_queries_read_only_the_index(spark):
    # Made-up episodes: markup, composed and combining accents, capitals of special letters, nulls.
    texts = [None, "große Ähre", "GROSSE Ähre", "<b title='kernel'>no</b> match", "kernel < 3 kernel", "İstanbul ΟΔΟΣ", ""]
    folder = write_tables(spark, episode_items=[episode(k, 1, 5, description=t) | {"title": None} for k, t in enumerate(texts)])
    discovery.search_episodes(spark, folder, [])
    index = storage.committed_versions(spark, storage.snapshot_path(spark, "episode_index", folder))[-1]
    found = search.search(spark, index, ["Grosse", "ähre", "Kernel", "istanbul", "οδος", "title"])
    assert all(index in f for f in found.inputFiles())
    hits = defaultdict(list)
    for r in found.orderBy("query", "rank").collect():
        hits[r["query"]].append(r.episode_id)
    assert hits == {"Grosse": [1, 2], "ähre": [1, 2], "Kernel": [4], "istanbul": [5], "οδος": [5]}


def test_words_fold_case_and_accents(spark):
    rows = spark.createDataFrame([("Ab-c1 dé",), ("AB-C1 DÉ",), (None,)], "t string").select(words(F.col("t")).alias("w")).collect()
    assert [r.w for r in rows] == [["ab", "c1", "dé"]] * 2 + [None]


def test_suggested_tags_beat_the_commonest_tag(spark):
    import random

    rng = random.Random(3)
    topics = {"Funk": "antenne relais morsen", "no": "gericht urteil gesetz", "1.10": "release version build"}
    files, lists = [], []
    for k in range(400):
        own = [t for t in topics if rng.random() < (0.7 if t == "Funk" else 0.4)] or ["Funk"]
        said = [w for t in own for w in topics[t].split()] + "heute kanal neue folge wieder daten".split()
        lists.append(response(k, "episodes", {"items": [{"id": k * 10 + j, "description": " ".join(rng.choices(said, k=12))} for j in range(4)]}, k + 1))
        files.append((own, catalog_file(f"r{k:03d}", podcastIndexID=k + 1, tags=own if k % 4 else rng.choice((None, [])))))
    files += [(None, catalog_file("silent", podcastIndexID=9999)), (None, catalog_file("plain"))]
    folder = write_tables(spark, catalog_files=[f for _, f in files], fetched_responses=lists)
    rows = discovery.suggest_tags(spark, folder).collect()
    got = {(r.record_key, r.tag) for r in rows}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in rows)
    true = {(f"r{k:03d}", t) for k, (own, _) in enumerate(files[:400]) if k % 4 == 0 for t in own}
    f1 = lambda pairs: 2 * len(pairs & true) / (len(pairs) + len(true))
    assert {k for k, _ in got} <= {k for k, _ in true} and f1(got) > f1({(k, "Funk") for k, _ in true}) + 0.1
    assert sorted(map(tuple, discovery.suggest_tags(spark, folder).collect())) == sorted(map(tuple, rows))
    model = storage.committed_versions(spark, storage.snapshot_path(spark, "tag_model", folder))[-1]
    quality = spark.read.parquet(f"{model}/quality").first()
    assert quality.f1 > 0.7 and quality.learned_records > 150
    assert discovery.suggest_tags(spark, write_tables(spark)).count() == 0


def test_suggestions_for_given_records(spark, data_root):
    tables = f"{data_root}/sf0.1"
    curated = {r.record_key: r.tags for r in catalog.read_curated(spark, tables).collect() if r.tags}
    common = Counter(t for r in catalog.read_catalog(spark, tables).collect() for t in set(r.tags or [])).most_common(1)[0][0]
    texts = {r.index_id for r in discovery.decode_episodes(spark, tables).where("pos IS NOT NULL").select("index_id").distinct().collect()}
    due = {r.record_key for r in catalog.read_catalog(spark, tables).collect() if not r.tags and r.index_id in texts and r.record_key in curated}
    true = {(k, t) for k in due for t in curated[k]}
    got = {(r.record_key, r.tag) for r in discovery.suggest_tags(spark, tables).collect() if r.record_key in due}
    f1 = lambda pairs: 2 * len(pairs & true) / (len(pairs) + len(true))
    print(f1(got), f1({(k, common) for k in due}))
    assert f1(got) >= f1({(k, common) for k in due}) + 0.1


def test_a_larger_index_is_built_by_more_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(search, "TASK_WORDS", 500)
    # Made-up episodes of ten words each, one of which all have.
    texts = [(k, "all", " ".join(f"w{k * i % 997}" for i in range(1, 10))) for k in range(1, 401)]
    search.write_index(spark.createDataFrame(texts, "episode_id long, title string, description string"), f"{tmp_path}/index")
    postings = spark.read.parquet(f"{tmp_path}/index/postings")
    files = [r["count"] for r in postings.groupBy(F.input_file_name()).count().collect()]
    assert max(files) <= 1000 and sum(files) == sum(len({d, *t.split()}) for _, d, t in texts)
    assert {r.episode_id for r in search.search(spark, f"{tmp_path}/index", ["ALL"], 500).collect()} == set(range(1, 401))
