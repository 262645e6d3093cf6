"""Toxicity scores from subword-bag embeddings and a linear softmax, trained jointly in numpy.

A text is read in passages of a fixed number of words. A passage is the mean of the embeddings of
the letter n-grams of its distinct words, so a misspelt word shares most of its vectors with the word
it stands for. A
linear softmax over that mean gives the passage's chance to be toxic, and a text is toxic if any
passage is: one insult counts as much in a long text as in a short one. Labels are only known for
whole texts; the chance that no passage is toxic carries them to the passages in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.common import letter_blocks, letter_grams, mix, words_of

GRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 18
PASSAGE_WORDS = 48
LEAST_TEXTS = 8

# n-grams of an ordinary passage: shorter ones count as filled up with neutral text.
PASSAGE_GRAMS = 400


@dataclass
class ToxicityModel:
    """``pull``: what each n-gram adds to the softmax's log odds; the embeddings times the layer above them."""

    pull: np.ndarray
    bias: float


def fit_toxicity(labelled: DataFrame, labels: DataFrame, per_label: int = 2500) -> ToxicityModel:
    """Fit on the texts of (doc_id, text) rows that ``labels`` (doc_id, toxic) marks 0 or 1.

    About ``per_label`` documents of each label are used, drawn by a hash of their id. A document
    with several labels is toxic if one says so.
    """
    labelled = labelled.select("doc_id", "text")
    labels = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    labels = labels.join(labelled.select("doc_id").distinct(), "doc_id", "left_semi")
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("toxic") == 1, per_label / max(1, sizes.get(1, 0))).otherwise(per_label / max(1, sizes.get(0, 0)))
    sample = labels.where(draw < share).withColumnRenamed("doc_id", "_id")  # bounded by per_label
    texts = labelled.join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).where("text IS NOT NULL").select("text", "toxic")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        model = train_toxicity([r[0] for r in rows], [r[1] for r in rows])
        yield pa.RecordBatch.from_arrays([pa.array([model.pull.tobytes()], pa.binary()), pa.array([model.bias])], ["pull", "bias"])

    # The sample is bounded, so one task trains on it; the driver only gets the model.
    found = texts.repartition(1).mapInArrow(train, "pull binary, bias double").first()
    return ToxicityModel(np.frombuffer(found["pull"], np.float32), found["bias"]) if found else train_toxicity([], [])


def _bags(texts: list[str]):
    """Passages of the texts as bags of distinct words, and the n-grams of each distinct word."""
    number: dict[bytes, int] = {}
    words, word_starts, text_of = [], [], []
    total = 0
    for rows, starts, data in letter_blocks(texts):
        for row, a, b in zip(rows.tolist(), starts.tolist(), [*starts[1:].tolist(), len(data)], strict=True):
            own = [number.setdefault(w, len(number)) for w in data[a:b].tobytes().split()]
            for k in range(0, len(own), PASSAGE_WORDS):
                text_of.append(row)
                word_starts.append(total + k)
            words += own
            total += len(own)
    stream = np.frombuffer(b" " + b" ".join(number) + b" ", np.uint8)
    word_at = np.cumsum(stream == 32) - 1
    of, ids = [], []
    for bucket, valid in letter_grams(stream, GRAM_LENGTHS, BUCKET_BITS):
        of.append(word_at[: len(bucket)][valid])
        ids.append(bucket[valid])
    of, ids = np.concatenate([*of, [0]])[:-1].astype(int), np.concatenate([*ids, [0]])[:-1].astype(int)
    return np.array(words, int), np.array(word_starts, int), np.array(text_of, int), of, ids, len(number)


def _texts_with(gram, word, words, text, n_grams: int, n_words: int) -> np.ndarray:
    """About how many texts hold each n-gram: the sum over its distinct words."""
    pairs = np.unique(text.astype(np.int64) * n_words + words)
    return np.bincount(gram, np.bincount(pairs % n_words, minlength=n_words)[word], n_grams)


def train_toxicity(texts: list[str], toxic: list[int], dims: int = 2, steps: int = 80, rate: float = 0.8) -> ToxicityModel:
    """Train embeddings and softmax together by gradient steps over all passages."""
    size = 1 << BUCKET_BITS
    words, starts, text_of, word, gram, n_words = _bags(texts)
    if len(set(toxic)) < 2 or not len(gram):  # nothing to tell apart: the share of toxic texts
        share = (sum(toxic) + 1) / (len(toxic) + 2)
        return ToxicityModel(np.zeros(size, np.float32), float(np.log(share / (1 - share))))
    used, gram = np.unique(gram, return_inverse=True)
    passage = np.repeat(np.arange(len(starts)), np.diff([*starts, len(words)]))
    passage, words = np.divmod(np.unique(passage * n_words + words), n_words)
    # n-grams of a few texts say more about these than about toxicity
    texts_with = _texts_with(gram, word, words, text_of[passage], len(used), n_words)
    kept = texts_with >= LEAST_TEXTS
    word_grams = np.bincount(word, minlength=n_words).astype(float)
    grams = np.maximum(np.bincount(passage, word_grams[words], len(starts)), PASSAGE_GRAMS)
    label = np.array(toxic, float)
    weight = np.where(label == 1, 0.5 / label.sum(), 0.5 / (1 - label).sum())
    rng = np.random.default_rng(3)
    params = [rng.normal(0, 0.1, (dims, len(used))) * kept, rng.normal(0, 1, (dims, 2)), np.array([0.0, -4.0])]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        table, layer, bias = params
        bag = np.stack([np.bincount(passage, np.bincount(word, row[gram], n_words)[words], len(starts)) / grams
                        for row in table])
        logits = layer.T @ bag + bias[:, None]
        chance = 1 / (1 + np.exp(np.clip(logits[0] - logits[1], -30, 30)))
        none_toxic = np.bincount(text_of, np.log1p(-np.minimum(chance, 1 - 1e-9)), len(label))
        any_toxic = np.maximum(-np.expm1(none_toxic), 1e-6)
        slope = chance * (1 - label / any_toxic)[text_of] * weight[text_of]
        slopes = np.stack([-slope, slope])
        back = layer @ slopes / grams
        grads = [np.stack([np.bincount(gram, np.bincount(words, row[passage], n_words)[word], len(used)) for row in back]) * kept,
                 bag @ slopes.T, slopes.sum(1)]
        for k, g in enumerate(grads):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            params[k] = params[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    table, layer, bias = params
    pull = np.zeros(size, np.float32)
    pull[used] = (layer[:, 1] - layer[:, 0]) @ table
    return ToxicityModel(pull, float(bias[1] - bias[0]))


def score_texts(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    """Chance that any passage of a whole text is toxic; empty texts score as an empty passage."""
    calm = np.zeros(len(texts))
    seen = np.zeros(len(texts), bool)
    for rows, starts, data in letter_blocks(texts):
        first, _, word = words_of(data)
        if not len(first):
            continue
        heads = first - 1  # the space before each word
        piece = np.searchsorted(starts, heads, "right") - 1
        place = np.arange(len(heads)) - np.searchsorted(heads, starts)[piece]
        cut = place % PASSAGE_WORDS == 0
        row, passage = rows[piece[cut]], np.cumsum(cut) - 1
        pull, count = np.zeros(len(data), np.float32), np.zeros(len(data), np.int32)
        for bucket, valid in letter_grams(data, GRAM_LENGTHS, BUCKET_BITS):
            pull[: len(bucket)] += model.pull[bucket] * valid
            count[: len(bucket)] += valid
        _, distinct = np.unique(mix(word + passage.astype(np.uint64)), return_index=True)
        of = passage[distinct]
        sums = np.bincount(of, np.add.reduceat(pull, heads)[distinct], len(row))
        grams = np.bincount(of, np.add.reduceat(count, heads)[distinct], len(row))
        odds = sums / np.maximum(grams, PASSAGE_GRAMS) + model.bias
        np.add.at(calm, row, np.logaddexp(0, odds))
        seen[row] = True
    calm[~seen] = np.logaddexp(0, model.bias)
    return -np.expm1(-calm)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to documents, from the whole text alone; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("double")
    def scored(texts):
        import pandas as pd

        return pd.Series(score_texts(ToxicityModel(**shared.value), [t if isinstance(t, str) else None for t in texts]))

    return docs.withColumn("toxicity", scored(F.col(text)))
