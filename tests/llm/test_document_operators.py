"""Exact copies, fill-in-the-middle examples and source divergence, against plain Python answers."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedloom.llm import exact_copies, infilling, queries, source_divergence

LOWER = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")

# Made-up rows: nulls, empty texts, white space, one very long word, characters of two to four bytes, marks of examples.
TEXTS = [None, "", " ", "\n\t ", "one  two", "one two", "one\x0btwo", "ONE two", "x" * 100_000, "é" * 9, "a😀b 中文 Ünḯ", "a <P> b", "<M>",
         "long text, " * 3000, "a\x1cb", "it's 3-4 words"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    rows = [(k, t, rng.choice(("en", "de", "")), rng.choice(("a", "B", "ä"))) for k, t in enumerate(TEXTS)]
    rows += [(k, " ".join(rng.choice("sun moon Star été naïve internationalisation misunderstandings x y z".split())
                          for _ in range(rng.choice((1, 4, 40)))), rng.choice(("en", "de")), rng.choice("abcd")) for k in range(100, 400)]
    rows += [(1000 + k, "the hot text", "en", "a") for k in range(300)]
    return rows + [(5000, "only here", "fr", "a"), (5001, "alone", None, None)]


@pytest.fixture(scope="module")
def tables(rows, tmp_path_factory):
    folder = tmp_path_factory.mktemp("documents")
    ids, texts, langs, sources = zip(*rows, strict=True)
    more = {"digest": ["x"] * len(rows), "term": [1] * len(rows)}  # columns whose names the operators use themselves
    pq.write_table(pa.table({"doc_id": pa.array(ids, pa.int64()), "text": texts, "lang": langs, "source": sources, **more}),
                   folder / "documents.parquet")
    return str(folder)


def same(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_copies_of_whole_texts(spark, rows, tables):
    got = {r.doc_id: tuple(r)[1:] for r in queries.document_copies(spark, tables).collect()}
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[same(text)].append(doc_id)
    assert got == {d: (min(g), len(g), d == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g}


def test_index_remembers_deliveries(spark, tmp_path):
    schema = "doc_id long, text string"
    folder = str(tmp_path / "digests")

    def deliver(name, rows):
        index = exact_copies.DigestIndex(spark, folder, 4)
        found = exact_copies.exact_copies(spark.createDataFrame(rows, schema), index, name)
        return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()), key=repr)

    one = [(5, "a"), (3, "a"), (7, "b"), (7, "b"), (None, "c"), (None, "d"), (8, "d")]
    first = deliver("one", one)
    assert first == sorted([(5, 3, 2, False), (3, 3, 2, True), (7, 7, 2, True), (7, 7, 2, True), (None, None, 1, True),
                            (None, 8, 2, False), (8, 8, 2, True)], key=repr)
    # A smaller doc_id that comes later gives way to the text that is already there.
    assert deliver("two", [(1, "a"), (2, " e"), (9, " e")]) == [(1, 3, 1, False), (2, 2, 2, True), (9, 2, 2, False)]
    assert deliver("one", one) == first  # a repeated delivery replaces itself
    assert deliver("none", []) == []
    index = exact_copies.DigestIndex(spark, folder, 4)
    assert index.entries().count() == index.entries().select("digest").distinct().count() == 5
    plan = index.entries().select("digest").hint("merge").join(index.entries().select("digest"), "digest")._jdf.queryExecution().toString()
    assert "Exchange" not in plan  # both sides lie in buckets


def brute_example(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    name = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    one, two, plain, first = (int(name[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or plain % 100 >= 90 or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form, parts = ("spm", ("<S>", suffix, "<P>", prefix)) if first % 100 < 20 else ("psm", ("<P>", prefix, "<S>", suffix))
    return len(units), form, len(prefix), len(middle), "".join((*parts, "<M>", middle))


def test_examples_match_cuts_over_code_points(spark, rows, tables):
    sha = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    got = {r.doc_id: tuple(r)[1:] for r in queries.infilled_documents(spark, tables).collect()}
    want = {d: brute_example(d, t) for d, t, *_ in rows}
    assert got == {d: (*want[d][:4], sha(want[d][4]), sha(t)) for d, t, *_ in rows}
    assert {w[1] for w in want.values()} == {"plain", "spm", "psm"}


def test_examples_cut_between_characters():
    text = "aé中😀" * 50 + "end"
    for k in range(200):
        n, form, prefix, middle, output = infilling.infill(text.encode(), str(k), by_char=True)
        assert n == len(text) and infilling.restore(output, form).decode() == text
        if form != "plain":
            assert output.decode().endswith("<M>" + text[prefix:prefix + middle])


def test_examples_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string")
    a, b, c = infilling.fill_in_middle(docs.coalesce(1)).collect()
    assert a == b and c.form == "plain" and c.output == ""
    assert infilling.restore_texts(infilling.fill_in_middle(docs.limit(0))).count() == 0


def brute_divergence(rows, top):
    uses, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", LOWER(text)))
        uses[lang or "", source or ""].update(terms)
        held[lang or ""].update(terms.keys())
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= 3]
        of = {s: c for (own, s), c in uses.items() if own == lang}
        shares = lambda c: {t: 1 + 10 ** 9 * (c[t] + 1) // (sum(c[u] for u in kept) + len(kept)) for t in kept}
        share, whole = {s: shares(c) for s, c in of.items()}, shares(sum(of.values(), Counter()))
        apart = lambda p, q: (p - q) ** 2 // q
        for s in of:
            pairs = [(-sum(apart(share[s][t], share[o][t]) for t in kept), o.encode()) for o in of if o != s]
            terms = [(-apart(share[s][t], whole[t]), t.encode()) for t in kept if of[s][t] and share[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(items)}
    return out


def test_divergence_of_sources(spark, rows, tables, monkeypatch):
    got = [tuple(r) for r in queries.document_divergence(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_divergence(rows, 200)
    docs = spark.read.parquet(f"{tables}/documents.parquet").repartition(3)
    assert {tuple(r) for r in source_divergence.source_divergence(docs, top=2).collect()} == brute_divergence(rows, 2)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_long_texts_count_once(monkeypatch):
    monkeypatch.setattr(source_divergence, "HELD", 4)
    texts = ["word " * 500_000 + "last", "word last", "averyverylongwordindeed " * 2]
    held = source_divergence._Held()
    for part_rows, starts, data in source_divergence.blocks(texts):
        held.add(part_rows, starts, data)
    got = {t: (n, d) for _, terms, count, docs in held.merged(source_divergence.np.zeros(3, "uint32"))
           for t, n, d in zip(terms.to_pylist(), count.tolist(), docs.tolist(), strict=True)}
    assert got == {"word": (500_001, 2), "last": (2, 2), "averyverylongwordindeed": (2, 1)}
