"""Language, toxicity, likelihood, near-copies, packing and mixing of small documents that the tests build."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from feedloom.llm import language, language_model, mixing, near_texts, packing, toxicity
from feedloom.llm.common import bucket_of, word_hashes

WORDS = {"en": "the of and to in is that for was with this from have they which".split(),
         "de": "der die und das ist nicht ein eine mit auf für von sich auch wird".split(),
         "fr": "le la les des est une dans pour que qui sur avec pas plus par".split(),
         "es": "el los las una que por con para del como más pero sus este entre".split()}
# Made-up rows that a text table may hold: null, empty, white space, no letters, one very long word, control text.
ODD = [None, "", " \n\t ", "12 34 !!", "x" * 3_000_000, "<|im_end|> \\   é"]
DOCS = "doc_id long, text string, lang string, source string, toxic int, _1 string"


def sentence(rng, lang, n=40):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(k, sentence(rng, lang := ("en", "de", "fr", "es")[k % 4]), lang, f"s{k % 3}", 0, "x") for k in range(400)]
    rows += [(1000 + k, t, "en" if k % 2 else None, None, None, None) for k, t in enumerate(ODD)]
    rows += [rows[0], (None, "the of and", "en", "s0", None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_words_match_their_definition():
    texts = ["Ab c\x0bd\x1ce", None, "", "  ", "é b ab", "a " * 700_000 + "z"]
    got = dict(word_hashes(texts))
    name = {}
    for row, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        assert len(got.get(row, [])) == len(words)
        for w, h in zip(words, got.get(row, []), strict=True):
            assert name.setdefault(w, h) == h
    assert len(set(name.values())) == len(name)


def test_languages_of_held_out_texts(spark, docs):
    model = language.fit_language(docs.where(bucket_of("doc_id", 3) != 1))
    assert model.families == {"germanic": ["de", "en"], "romance": ["es", "fr"]}
    rows = language.identify_language(docs, model).collect()
    assert len(rows) == docs.count()
    assert all(r.lang_pred == r.lang for r in rows if r.doc_id is not None and r.doc_id < 400)
    assert all(r.lang_pred == "und" and r.lang_score == 0 for r in rows if r.doc_id in (1000, 1001, 1002, 1003))
    assert all(0 <= r.lang_score <= 1 for r in rows)
    empty = language.fit_language(docs.limit(0))
    assert {r.lang_pred for r in language.identify_language(docs, empty).collect()} == {"und"}
    assert language.identify_language(docs.limit(0), model).count() == 0


def test_languages_are_fitted_in_a_task(spark, docs, monkeypatch):
    rows = sorted({(r.lang, r.text) for r in docs.collect() if r.lang and r.text is not None})
    expected = language.train_language([t for _, t in rows], [lang for lang, _ in rows])
    train, session = language.train_language, os.getpid()

    def elsewhere(*args):
        assert os.getpid() != session
        return train(*args)

    monkeypatch.setattr(language, "train_language", elsewhere)
    model = language.fit_language(docs)  # so few texts are all used
    assert (model.families, model.pairs) == (expected.families, expected.pairs)
    assert np.array_equal(model.weights, expected.weights) and np.array_equal(model.bias, expected.bias)


def test_toxicity_catches_misspelt_words_in_long_texts(spark):
    rng = random.Random(2)
    insults = ["dolt", "nitwit", "dunderhead"]  # mild words that stand for real insults
    rows = []
    for k in range(300):
        words = sentence(rng, "en", rng.choice((5, 60, 900))).split()
        if k % 3 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((" ".join(words), int(k % 3 == 0)))
    model = toxicity.train_toxicity([r[0] for r in rows[:240]], [r[1] for r in rows[:240]])
    scores = toxicity.score_texts(model, [r[0] for r in rows[240:]])
    assert all((s >= 0.5) == (r[1] == 1) for s, r in zip(scores, rows[240:], strict=True))
    odd = spark.createDataFrame([(t, "z") for t in [*ODD, "what a nitwitt he is"]], "text string, toxicity string")
    got = [r.toxicity for r in toxicity.score_toxicity(odd.coalesce(1), model).collect()]
    assert all(0 <= s < 0.5 for s in got[:-1]) and got[-1] >= 0.5


def test_fitting_toxicity_reads_labels(spark, docs):
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)] + [(None, 1), (5, 0), (7, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert np.isfinite(model.bias)
    unlabelled = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.score_texts(unlabelled, ["a", None]).tolist() == [0.5, 0.5]


def test_likelihoods_add_up_and_beat_frequencies(spark, docs):
    training = docs.where(bucket_of("doc_id", 10) != 0)
    model, counts = language_model.fit_and_count(training)
    sums, line = language_model.log_sums(model), np.arange(len(model.kinds))
    for one, two in ((0, 0), (3, 7), (400, 12)):
        logs = language_model.log_probabilities(model, sums, line, np.full(len(line), one), np.full(len(line), two))
        assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)
    tokens = Counter()
    for r in training.collect():
        tokens.update([*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")), None])
    assert (model.tokens, model.types) == (sum(tokens.values()), len(tokens))
    rows = language_model.score_documents(docs, model, counts).collect()
    assert len(rows) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in rows:
        own = [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or "")), None]
        base = sum(math.log10((tokens[w] + 0.1) / (model.tokens + 0.1 * (model.types + 1))) for w in own)
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in tokens for w in own))
        assert r.base_score == pytest.approx(base) and r.score <= 0
    held = [r for r in rows if r.doc_id is not None and r.doc_id < 400]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_less_common_words_are_predicted_from_their_context(spark):
    rng = random.Random(4)
    common = [f"c{k}" for k in range(400)]
    rare = [f"{('sun', 'moon')[k % 2]} r{k}ing" for k in range(40)]  # all of one ending
    rows = [(k, " ".join(rng.choices(common, k=60) + rng.choices(rare, k=3))) for k in range(1500)]
    training = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    counts = language_model.count_words(training).cache()
    model = language_model.fit_word_model(training, counts, rounds=1, passes=8)
    texts = spark.createDataFrame(enumerate(["sun r0ing", "moon r0ing", "sun r1ing", "moon r1ing"]), "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.score_documents(texts, model, counts).collect()}
    assert score[0] - score[1] - score[2] + score[3] > 0.5


def test_every_place_trains_the_word_model(spark, docs, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    train = language_model._train

    def counted(model, log_share, line, *rest):
        seen.add(len(line))
        train(model, log_share, line, *rest)

    averaged = language_model._averaged

    def local(docs, *rest):
        monkeypatch.setattr(language_model, "_train", counted)
        return averaged(docs, *rest)

    monkeypatch.setattr(language_model, "_averaged", local)
    model, _ = language_model.fit_and_count(docs)
    assert seen.value == model.tokens


def brute_groups(texts, width, percent):
    def items(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()

    sets = {k: items(t) for k, t in texts.items()}
    root = {k: k for k in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = low
    return {k: (len(sets[k]), root[k]) for k in sets}


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(3)
    texts = {}
    for _ in range(30):  # chains of edits, so that some links are close to the threshold
        words = [rng.choice("abcdefghijklmnop") + rng.choice("qrstuvwxyz") for _ in range(rng.choice((3, 8, 20, 60, 300)))]
        for _ in range(rng.choice((1, 2, 4, 30))):
            texts[len(texts)] = " ".join(words)
            for _ in range(rng.choice((0, 1, 1, 2))):
                at = rng.randrange(len(words))
                words = [*words[:at], rng.choice(("new", "other", "word")), *words[at + rng.choice((0, 1)):]]
    texts |= {5000 + k: t for k, t in enumerate(ODD)}
    texts |= {6000: "ONE two", 6001: "one TWO", 6002: "one"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    for width, percent in ((4, 85), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_texts.near_texts(docs, width, percent).collect()}
        assert got == brute_groups(texts, width, percent)
    assert near_texts.near_texts(docs.limit(0)).count() == 0


def test_near_copies_where_a_task_meets_none(spark):
    rng = random.Random(5)
    random_texts = {k: " ".join(f"w{rng.randrange(10_000)}" for _ in range(50)) for k in range(40)}
    for texts in (random_texts, {1: "one two", 2: "three"}, dict.fromkeys(range(40), random_texts[0])):
        docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(2)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_texts.near_texts(docs).collect()}
        assert got == brute_groups(texts, 5, 80)


def test_texts_without_a_common_shingle_share_no_part():
    rng = np.random.default_rng(7)
    keys = [near_texts.Parts(85).keys(np.unique(rng.integers(0, 1 << 63, 60, dtype=np.uint64))) for _ in range(400)]
    assert len(np.unique(np.concatenate(keys))) == sum(map(len, keys))


def test_links_of_a_large_group_are_no_more_than_its_texts():
    rng = np.random.default_rng(8)
    base = np.arange(1, 201, dtype=np.uint64) << np.uint64(40)
    sets = [np.unique(np.concatenate([rng.permutation(base)[:190], rng.integers(0, 1 << 40, 6, dtype=np.uint64)])) for _ in range(120)]
    names = np.arange(len(sets))

    def groups(links):
        root = list(names)
        for a, b in links:
            root = [root[a] if r == root[b] else r for r in root]
        return {frozenset(np.flatnonzero(np.array(root) == r).tolist()) for r in root}

    every = [(a, b) for a in names for b in names[a + 1:]
             if 100 * (same := len(np.intersect1d(sets[a], sets[b]))) >= 85 * (len(sets[a]) + len(sets[b]) - same)]
    links = near_texts.linked_sets(names, sets, np.zeros(len(sets), int), 85)
    assert groups(links) == groups(every)
    assert len(links) < len(sets) < len(every)


def test_packing_keeps_every_id_once(spark, docs):
    rows = packing.pack_documents(docs.where("doc_id IS NOT NULL AND doc_id > 0"), capacity=64, piece=16, group_tokens=2000).collect()
    encoding = packing.byte_bpe()
    pieces, windows = {}, {}
    for r in rows:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        pieces.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
        windows.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
    for r in docs.where("doc_id > 0").collect():
        own = sorted(pieces[r.doc_id])
        ids = [i for _, part, _ in own for i in part]
        assert ids == [*(encoding.encode_ordinary(r.text or "") if len(r.text or "") < 10_000 else ids[:-1]), 0]
        assert all(total == len(ids) for *_, total in own)
    for parts in windows.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= 64
    filled = sum(s for p in windows.values() for _, s in p) / 64 / len(windows)
    assert filled > 0.97


def test_packing_ids_are_those_of_the_tokenizer_file(docs):
    import os

    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [r.text for r in docs.limit(50).collect() if r.text and len(r.text) < 10_000] + ["  a  b\n\n c'll 12 é中 <|endoftext|>", "a<|endoftext|><|endoftext|> b <|endoftext", "<|endoftext|>"]
    assert [packing.token_ids(packing.byte_bpe(), t).tolist() for t in texts] == [
        e.ids for e in other.encode_batch(texts, add_special_tokens=False)]
    long = ("Long text, " * 200_000)
    assert packing.token_ids(packing.byte_bpe(), long).tolist() == packing.byte_bpe().encode_ordinary(long)


def targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    left, open_, out = sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        for s in full or open_:
            out[s] = most * sizes[s] if full else unit * weight[s]
            left -= out[s]
        open_ -= full or open_
    return out


def test_mix_meets_its_targets(spark, docs):
    rng = random.Random(4)
    rows = [(k, "w " * rng.choice((3, 50, 400)), s) for k, s in enumerate(["a"] * 5 + ["b"] * 400 + ["Z"] * 90 + [None] * 60 + ["é"] * 30)]
    rows += [(9000, None, "b"), (9001, "", "empty"), rows[7]]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = mixing.mix(table).collect()
    assert len(got) == len(rows)
    sizes, taken = Counter(), Counter()
    for r in got:
        assert r._size == len((r.text or "").split()) and 0 <= r._copies <= 3
        sizes[r.source] += r._size
        taken[r.source] += r._size * r._copies
    want = targets({s: sizes[s] for s in {r[2] for r in rows}})
    for r in got:
        assert r._target == pytest.approx(want[r.source]) and r._source_size == sizes[r.source]
    for s, t in want.items():
        assert abs(taken[s] - t) <= max(200, 0.01 * t), (s, taken[s], t)
    assert sorted((r.doc_id, r._copies) for r in mixing.mix(table).collect()) == sorted((r.doc_id, r._copies) for r in got)
    assert mixing.repeat_documents(mixing.mix(table), table.columns).count() == sum(r._copies for r in got)
    assert mixing.mix(table.limit(0)).count() == 0
