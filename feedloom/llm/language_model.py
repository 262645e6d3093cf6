"""Scoring texts with a log-bilinear neural model trained by noise-contrastive estimation.

The model predicts each word from the two before it. Every word seen often enough to learn from has a
vector of its own as a candidate; their number grows about with the square root of the corpus. All other
words are one candidate for each class of last letters, and within it a word is predicted by its share.
Words of a class also share a vector, which carries what is known of their ending to the less common ones.

As context, the most frequent words are symbols of their own, and every other word stands for its class.
The number of these symbols grows with the fourth root of the corpus, so that the normalising sums of all
pairs of them fit in a table: the sum over all candidates is a matrix product of the two places' factors.
The probabilities of all continuations of a text so add up to one.

Word counts cover every training text and are joined, not broadcast; only words that make up at
least a 2^-20th of all tokens or have a vector of their own are sent to the tasks. Each task trains on
its own texts, and the models are averaged with the number of examples as weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.common import blocks, mix, words_of
from feedloom.storage import materialize

SINGLES = 384  # least number of context symbols of single words, with the end of a text as the first
CLASSES = 128
END = 0
DIMS = 32
NOISE = 64
BATCH = 4096
FREQUENT = 1 << 20
LEARNED = 64  # a word has its own vector if it occurs at least sqrt(tokens) / LEARNED times
DAMPING = 30.0  # squared slopes that every parameter starts with
PRIOR = 0.1  # added to every count; an unseen word counts as one more word of its class
CHUNK_BYTES = 4 << 20


@dataclass
class WordModel:
    """Frequent words by hash with counts and candidates, corpus totals, and the network's parameters.

    The first candidates are the context symbols: single words, then classes. ``kinds`` has the symbol
    that stands for each candidate as context; ``floor`` is the least count of a frequent word.
    """

    words: np.ndarray
    counts: np.ndarray
    candidates: np.ndarray
    kinds: np.ndarray
    singles: int
    floor: float
    tokens: int
    types: int
    texts: int
    class_mass: np.ndarray
    params: np.ndarray

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Vectors of the symbol before, of the one before that, of each symbol's and each candidate's own; biases."""
        symbols, n = self.singles + CLASSES, len(self.kinds)
        *shared, own, bias = np.split(self.params, np.cumsum([symbols * DIMS] * 3 + [n * DIMS]))
        return *(t.reshape(symbols, DIMS) for t in shared), own.reshape(n, DIMS), bias


def _chunks(texts: pa.Array) -> Iterator[tuple[int, list]]:
    """(first row, texts) of stretches that hold about CHUNK_BYTES, or one longer text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + CHUNK_BYTES, "right")))
        yield start, texts.slice(start, end - start).to_pylist()
        start = end


def _tokens(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash, class) of every word of the texts, in order."""
    row, word, group = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for rows, starts, data in blocks(texts):
        first, ends, hashes = words_of(data)
        if len(first):
            row.append(rows[np.searchsorted(starts, first, "right") - 1])
            word.append(hashes)
            letters = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
            last = letters[ends - 1] * np.uint64(256) + np.where(ends - first > 1, letters[ends - 2], 0).astype(np.uint64)
            group.append((mix(last) % np.uint64(CLASSES)).astype(np.int64))
    return np.concatenate(row), np.concatenate(word), np.concatenate(group)


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every word of the texts: (word, class, n), words as 64-bit hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = []
            for _, texts in _chunks(batch.column(0)):
                _, word, group = _tokens(texts)
                distinct, at, n = np.unique(word, return_index=True, return_counts=True)
                seen.append((distinct, group[at], n))
            if seen:
                word, group, n = (np.concatenate(c) for c in zip(*seen, strict=True))
                distinct, at, which = np.unique(word, return_index=True, return_inverse=True)
                n = np.bincount(which, n, len(distinct)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(group[at]), pa.array(n)],
                                                 ["word", "class", "n"])

    partial = docs.select("text").mapInArrow(count, "word long, class long, n long")
    return partial.groupBy("word", "class").agg(F.sum("n").alias("n"))


def _sequence(model: WordModel, texts: list):
    """Candidates of all texts in a row, each text closed by END, with the two context symbols before each."""
    row, word, group = _tokens(texts)
    at = np.minimum(np.searchsorted(model.words, word), max(0, len(model.words) - 1))
    frequent = model.words[at] == word if len(model.words) else np.zeros(len(word), bool)
    candidate = model.singles + group
    if len(model.words):
        candidate = np.where(frequent, model.candidates[at], candidate)
    line = np.full(len(word) + len(texts), END)
    line[np.arange(len(word)) + row] = candidate
    one = np.concatenate([[END], model.kinds[line[:-1]]])
    two = np.where(one == END, END, np.concatenate([[END], one[:-1]]))
    return row, word, at, frequent, line, one, two


def _places(line: np.ndarray) -> np.ndarray:
    """Place of each candidate in its own text, from 0."""
    place = np.arange(len(line))
    first = np.concatenate([[True], line[:-1] == END])[: len(line)]
    return place - np.maximum.accumulate(np.where(first, place, 0))


def _sums(ids: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows of ``values`` for each id."""
    places = (ids[:, None] * DIMS + np.arange(DIMS)).ravel()
    return np.bincount(places, values.ravel(), size * DIMS).reshape(size, DIMS).astype(np.float32)


def _train(model: WordModel, log_share: np.ndarray, line, one, two, squares: WordModel, rng, rate: float) -> None:
    """Noise-contrastive steps over the given examples; changes the parameters and their squared slopes in place."""
    before, earlier, shared, own, bias = tables = model.tables()
    seen = squares.tables()
    upto = np.cumsum(np.exp(log_share, dtype=np.float64))
    shift = (np.log(NOISE) + log_share).astype(np.float32)

    def climb(k: int, rows, slope: np.ndarray) -> None:
        total = seen[k][rows] + slope * slope
        seen[k][rows] = total
        tables[k][rows] += rate * slope / np.sqrt(total)

    for k in range(0, len(line), BATCH):
        w, a, b = line[k:k + BATCH], one[k:k + BATCH], two[k:k + BATCH]
        noise = np.minimum(np.searchsorted(upto, rng.random(NOISE) * upto[-1]), len(upto) - 1)
        guess = before[a] + earlier[b]
        real_vectors, vectors = own[w] + shared[model.kinds[w]], own[noise] + shared[model.kinds[noise]]
        real = np.einsum("ij,ij->i", guess, real_vectors) + bias[w] - shift[w]
        fake = guess @ vectors.T + (bias[noise] - shift[noise])
        up = 1 / (1 + np.exp(np.clip(real, -30, 30)))
        down = -1 / (1 + np.exp(-np.clip(fake, -30, 30)))
        pull = up[:, None] * real_vectors + down @ vectors
        met, which = np.unique(np.concatenate([w, noise]), return_inverse=True)
        slope = _sums(which, np.concatenate([up[:, None] * guess, down.T @ guess]), len(met))
        climb(0, slice(None), _sums(a, pull, len(before)))
        climb(1, slice(None), _sums(b, pull, len(before)))
        climb(2, slice(None), _sums(model.kinds[met], slope, len(before)))
        climb(3, met, slope)
        climb(4, met, np.bincount(which, np.concatenate([up, down.sum(0)]), len(met)).astype(np.float32))


def fit_word_model(docs: DataFrame, counts: DataFrame, rounds: int = 2, passes: int = 1, rate: float = 0.1,
                   seed: int = 17) -> WordModel:
    """Fit on all texts. ``counts`` are their words, stored. In each pass every place of every text is a
    training example once; the places of a pass are dealt over ``rounds`` rounds, and the models averaged after each."""
    total = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).first()
    texts = docs.count()
    tokens, types = (total["n"] or 0) + texts, total["v"] + (texts > 0)
    learned = tokens**0.5 / LEARNED
    floor = min(tokens / FREQUENT, learned)
    frequent = counts.where(F.col("n") >= floor).toArrow()  # at most FREQUENT rows, or LEARNED * sqrt(tokens)
    word, group, n = (frequent.column(c).to_numpy().copy() for c in ("word", "class", "n"))
    order = np.argsort(word.view(np.uint64))
    word, group, n = word.view(np.uint64)[order], group[order], n[order]
    singles = max(SINGLES, round(8 * tokens**0.25))
    order = np.lexsort((word, -n))
    top, others = order[: singles - 1], order[singles - 1:]
    others = others[n[others] >= learned]
    own = np.concatenate([top, others])
    candidates = singles + group
    candidates[top] = 1 + np.arange(len(top))
    candidates[others] = singles + CLASSES + np.arange(len(others))
    kinds = np.concatenate([np.arange(singles + CLASSES), singles + group[others]])
    mass = np.full(CLASSES, PRIOR)
    for r in counts.groupBy("class").agg(F.sum(F.col("n") + PRIOR).alias("mass")).collect():
        mass[r["class"]] += r["mass"]
    np.subtract.at(mass, group[own], n[own] + PRIOR)
    mass = np.maximum(mass, PRIOR)
    share_of = np.concatenate([[texts + PRIOR], n[top], np.full(singles - 1 - len(top), 1e-9), mass, n[others]])
    log_share = np.log(share_of / share_of.sum())
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.05, 3 * (singles + CLASSES) * DIMS)
    params = np.concatenate([vectors, np.zeros(len(kinds) * DIMS), log_share]).astype(np.float32)
    model = WordModel(word, n, candidates, kinds, singles, floor, tokens, types, texts, mass, params)
    for turn in range(rounds * passes if texts else 0):
        model = replace(model, params=_averaged(docs, model, log_share, turn, rounds, rate / (turn + 1), seed + turn))
    return model


def _averaged(docs: DataFrame, model: WordModel, log_share: np.ndarray, turn: int, rounds: int, rate: float,
              seed: int) -> np.ndarray:
    """Parameters after one round in every task, averaged in two steps so that few copies meet anywhere.

    The number of tasks grows with the square root of the partitions: more copies of the model would have
    to be moved otherwise, each trained by fewer steps.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        own = WordModel(**shared.value | {"params": shared.value["params"].copy()})
        squares, seen = replace(own, params=np.full(len(own.params), DAMPING, np.float32)), 0
        for batch in batches:
            for _, texts in _chunks(batch.column(0)):
                *_, line, one, two = _sequence(own, texts)
                drawn = rng.permutation(np.flatnonzero(_places(line) % rounds == turn % rounds))
                _train(own, log_share, line[drawn], one[drawn], two[drawn], squares, rng, rate)
                seen += len(drawn)
        if seen:
            yield _row(own.params, seen)

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(len(shared.value["params"])), 0
        for batch in batches:
            for params, n in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                total += np.frombuffer(params.as_py(), np.float32) * float(n)
                seen += n
        if seen:
            yield _row((total / seen).astype(np.float32), seen)

    def _row(params: np.ndarray, seen: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([params.tobytes()], pa.binary()), pa.array([seen], pa.int64())], ["params", "seen"])

    schema = "params binary, seen long"
    texts = docs.select("text")
    tasks = 2 * math.ceil(texts.rdd.getNumPartitions() ** 0.5)
    found = (texts.coalesce(tasks).mapInArrow(train, schema).repartition(max(1, round(tasks**0.5)))
             .mapInArrow(average, schema).repartition(1).mapInArrow(average, schema).first())
    return np.frombuffer(found["params"], np.float32) if found else model.params


def log_sums(model: WordModel) -> np.ndarray:
    """Log of the sum over all candidates for each pair of the symbol before and the one before that."""
    before, earlier, shared, own, bias = model.tables()
    parts = [slice(k, k + BATCH) for k in range(0, len(bias), BATCH)]

    def scores(part: slice) -> tuple[np.ndarray, np.ndarray]:
        vectors = (own[part] + shared[model.kinds[part]]).T
        return before @ vectors + bias[part], earlier @ vectors

    near, far = (np.max(tops, axis=0)[:, None] for tops in zip(*([s.max(1) for s in scores(p)] for p in parts), strict=True))
    total = np.zeros((len(before), len(before)), np.float32)
    for part in parts:
        one, two = scores(part)
        total += np.exp(one - near) @ np.exp(two - far).T
    return np.log(total) + near + far.T


def log_probabilities(model: WordModel, sums: np.ndarray, line, one, two) -> np.ndarray:
    """Log probability of each candidate of ``line`` after the symbol before and the one before that."""
    before, earlier, shared, own, bias = model.tables()
    out = np.empty(len(line), np.float32)
    for k in range(0, len(line), BATCH):
        w, a, b = line[k:k + BATCH], one[k:k + BATCH], two[k:k + BATCH]
        scores = np.einsum("ij,ij->i", before[a] + earlier[b], own[w] + shared[model.kinds[w]])
        out[k:k + BATCH] = scores + bias[w] - sums[a, b]
    return out


def score_documents(docs: DataFrame, model: WordModel, counts: DataFrame) -> DataFrame:
    """Log10 probability of every whole text, by the model and by word frequency alone.

    Takes (doc_id, text); null text is empty, which leaves the end alone. Returns doc_id, n_tokens
    (words and the end), n_known (tokens seen in training), base_score and score, one row for each
    input row. Words that are not frequent find their counts in a join.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((vars(model), log_sums(model)))
    schema = ("row long, word long, times long, "
              "doc struct<doc_id:long,n_tokens:long,n_known:long,base:double,model:double>")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields, sums = shared.value
        own = WordModel(**fields)
        log_counts = np.log10(own.counts + PRIOR)
        log_mass = np.log10(own.class_mass)
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start, texts in _chunks(batch.column(1)):
                n = len(texts)
                row, word, at, frequent, line, one, two = _sequence(own, texts)
                logs = log_probabilities(own, sums, line, one, two) / np.log(10)
                end = np.cumsum(np.bincount(row, minlength=n) + 1)
                network = np.add.reduceat(logs, np.concatenate([[0], end[:-1]]), dtype=np.float64)
                known = log_counts[at] * frequent if len(log_counts) else np.zeros(len(word))
                group = line[np.arange(len(word)) + row] - own.singles
                grouped = (group >= 0) & (group < CLASSES)
                in_class = np.where(grouped, known - log_mass[np.where(grouped, group, 0)], 0)
                ids = number + np.arange(n)
                number += n
                doc = pa.StructArray.from_arrays(
                    [batch.column(0).slice(start, n), pa.array(np.bincount(row, minlength=n) + 1),
                     pa.array(np.bincount(row, frequent, n).astype(np.int64) + (own.texts > 0)),
                     pa.array(np.bincount(row, known, n) + np.log10(own.texts + PRIOR)),
                     pa.array(network + np.bincount(row, in_class, n))],
                    ["doc_id", "n_tokens", "n_known", "base", "model"])
                # A text's own row meets no word: its key is spread like a hash, and it counts no times.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(mix(ids.astype(np.uint64)).view(np.int64)), pa.array(np.zeros(n, np.int64)), doc],
                    ["row", "word", "times", "doc"])
                rare = ~frequent
                order = np.lexsort((word[rare], row[rare]))
                r, w = row[rare][order], word[rare][order]
                new = np.flatnonzero(np.concatenate([[True], (r[1:] != r[:-1]) | (w[1:] != w[:-1])])) if len(r) else np.zeros(0, int)
                if len(new):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[r[new]]), pa.array(w[new].view(np.int64)), pa.array(np.diff(np.append(new, len(r)))),
                         pa.nulls(len(new), doc.type)], ["row", "word", "times", "doc"])

    rows = docs.select("doc_id", "text").mapInArrow(score, schema)
    rare = counts.where(F.col("n") < model.floor).select(F.col("word").alias("_word"), "n")
    logs = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + PRIOR)
    unit = float(np.log10(model.tokens + PRIOR * (model.types + 1)))
    return (rows.join(rare, F.col("word") == F.col("_word"), "left")
            .select("row", "doc.*", logs.alias("logs"), F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("found"))
            .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
                                (F.sum("n_known") + F.sum("found")).alias("n_known"),
                                (F.sum("base") + F.sum("logs") - F.sum("n_tokens") * unit).alias("base_score"),
                                (F.sum("model") + F.sum("logs")).alias("score"))
            .drop("row"))


def fit_and_count(training: DataFrame) -> tuple[WordModel, DataFrame]:
    """Word counts of all training texts, stored, and the model fitted on them."""
    counts = materialize(count_words(training))
    return fit_word_model(training, counts), counts
