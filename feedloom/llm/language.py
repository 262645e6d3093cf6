"""Language identification in two steps: the family first, then the language within it.

Both steps are linear support vector machines, one for every two classes, over the shares of
hashed letter n-grams. Closely related languages are only ever compared with each other, on the
n-grams that separate them.

The machines are fitted in numpy on a sample of labelled texts whose expected size is a parameter.
A text's margin is the mean of the weights of its n-grams, so whole texts of any length are scored
in one pass and in bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.common import letter_blocks, letter_grams
from feedloom.operators.joins import small

# Families of common written languages; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "baltic": ("lt", "lv"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
UNDETERMINED = "und"

GRAM_LENGTHS = range(2, 5)
BUCKET_BITS = 15


@dataclass
class LanguageModel:
    """Column k of ``weights`` separates ``pairs[k]``, two families or two languages of one family."""

    families: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray


def _shares(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams of each text and their shares."""
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0))] * len(texts)
    for rows, starts, data in letter_blocks(texts):
        grams = list(letter_grams(data, GRAM_LENGTHS, BUCKET_BITS))
        for row, a, b in zip(rows, starts, [*starts[1:], len(data)], strict=True):
            # Counted piece by piece: the n-grams themselves take several times the memory.
            ids, counts = np.unique(np.concatenate([found[row][0], *(bucket[a:b][valid[a:b]] for bucket, valid in grams)]), return_counts=True)
            counts = counts.astype(float)
            before = np.searchsorted(ids, found[row][0])
            counts[before] += found[row][1] - 1
            found[row] = ids, counts
    return [(ids, counts / max(1, counts.sum())) for ids, counts in found]


def _separate(rows: list[tuple[np.ndarray, np.ndarray]], sides: np.ndarray, cost: float = 10.0,
              epochs: int = 15) -> tuple[np.ndarray, float]:
    """Linear support vector machine by dual coordinate descent; ``sides`` are 1 and -1."""
    size = 1 << BUCKET_BITS
    mean = np.zeros(size)
    for ids, shares in rows:
        mean[ids] += shares
    scale = 1 / np.sqrt(mean / len(rows) + 1e-5)  # common n-grams would drown the others
    rows = [(ids, shares * scale[ids]) for ids, shares in rows]
    norms = np.array([v @ v + 1.0 for _, v in rows])
    costs = np.where(sides > 0, cost / max(1, (sides > 0).sum()), cost / max(1, (sides < 0).sum())) * len(rows) / 2
    weights, bias, alpha, rng = np.zeros(size), 0.0, np.zeros(len(rows)), np.random.default_rng(5)
    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            ids, values = rows[k]
            slope = sides[k] * (weights[ids] @ values + bias) - 1
            new = min(max(alpha[k] - slope / norms[k], 0.0), costs[k])
            if new != alpha[k]:
                step = (new - alpha[k]) * sides[k]
                weights[ids] += step * values
                bias += step
                alpha[k] = new
    return weights * scale, bias


def fit_language(labelled: DataFrame, per_language: int = 800,
                 families: dict[str, tuple[str, ...]] | None = None) -> LanguageModel:
    """Fit on (text, lang) rows with a language and a text; about ``per_language`` of each are used.

    The rows are drawn by a hash of the text, in one pass over the labels and one over the texts. Equal
    texts count once, so copies neither exceed the bound nor dominate the fit. One task trains on them,
    and only the model leaves it.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    counts = labelled.groupBy("lang").count()
    share = small(counts.select(F.col("lang").alias("_lang"), (F.lit(float(per_language)) / F.col("count")).alias("_share")))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    sample = labelled.join(share, F.col("lang") == F.col("_lang")).where(draw < F.col("_share")).select("lang", "text").distinct()

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        model = train_language([r[1] for r in rows], [r[0] for r in rows], families)
        yield pa.RecordBatch.from_arrays([
            pa.array([list(model.families.items())], pa.map_(pa.string(), pa.list_(pa.string()))),
            pa.array([model.pairs], pa.list_(pa.list_(pa.string()))),
            pa.array([model.weights.tobytes()], pa.binary()),
            pa.array([model.bias], pa.list_(pa.float64()))], ["families", "pairs", "weights", "bias"])

    # The sample is bounded by per_language for each language.
    found = sample.repartition(1).mapInArrow(
        train, "families map<string, array<string>>, pairs array<array<string>>, weights binary, bias array<double>").first()
    if not found:
        return train_language([], [], families)
    weights = np.frombuffer(found["weights"], np.float32).reshape(1 << BUCKET_BITS, len(found["pairs"]))
    return LanguageModel(found["families"], [tuple(p) for p in found["pairs"]], weights, np.array(found["bias"], float))


def train_language(texts: list[str], langs: list[str], families: dict[str, tuple[str, ...]] | None = None) -> LanguageModel:
    """Fit one machine for every two families and for every two languages of a family."""
    of = {lang: name for name, group in (families or FAMILIES).items() for lang in group}
    shares = _shares(texts)
    rows = [(lang, r) for lang, r in zip(langs, shares, strict=True) if len(r[0])]
    groups: dict[str, list[str]] = {}
    for lang in sorted({lang for lang, _ in rows}):
        groups.setdefault(of.get(lang, lang), []).append(lang)
    tasks = [(a, b, set(groups[a]), set(groups[b])) for a, b in combinations(sorted(groups), 2)]
    tasks += [(a, b, {a}, {b}) for group in groups.values() for a, b in combinations(group, 2)]
    pairs, weights, bias = [], [], []
    for a, b, one, other in tasks:
        own = [(1 if lang in one else -1, r) for lang, r in rows if lang in one | other]
        w, c = _separate([r for _, r in own], np.array([s for s, _ in own]))
        pairs.append((a, b))
        weights.append(w)
        bias.append(c)
    table = np.array(weights).T if weights else np.zeros((1 << BUCKET_BITS, 0))
    return LanguageModel(groups, pairs, np.ascontiguousarray(table, np.float32), np.array(bias))


def _choose(names: list[str], pairs: list[tuple[str, str]], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winner of the votes of all pairs, ties by summed chances, and its mean chance against the others."""
    if len(names) == 1:
        return np.zeros(len(margins), int), np.ones(len(margins))
    votes = np.zeros((len(margins), len(names)))
    chances = np.zeros_like(votes)
    for k, (a, b) in enumerate(pairs):
        if a in names and b in names:
            chance = 1 / (1 + np.exp(-np.clip(4 * margins[:, k], -30, 30)))
            i, j = names.index(a), names.index(b)
            votes[:, i] += chance >= 0.5
            votes[:, j] += chance < 0.5
            chances[:, i] += chance
            chances[:, j] += 1 - chance
    mean = chances / (len(names) - 1)
    best = np.argmax(votes + mean / 2, axis=1)
    return best, mean[np.arange(len(mean)), best]


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and score of whole texts."""
    n, k = len(texts), len(model.pairs)
    sums, counts = np.zeros((n, k)), np.zeros(n)
    for rows, starts, data in letter_blocks(texts):
        for bucket, valid in letter_grams(data, GRAM_LENGTHS, BUCKET_BITS):
            kept = np.append(valid, np.zeros(len(data) - len(valid), bool))
            weights = np.zeros((len(data), k), np.float32)
            weights[: len(valid)] = model.weights[bucket]
            weights[~kept] = 0
            np.add.at(sums, rows, np.add.reduceat(weights, starts, axis=0, dtype=np.float64))
            np.add.at(counts, rows, np.add.reduceat(kept, starts, dtype=np.int64))
    margins = sums / np.maximum(counts, 1)[:, None] + model.bias
    names = sorted(model.families)
    out, score = np.full(n, UNDETERMINED, object), np.zeros(n)
    if not names:
        return out.tolist(), score
    family, sure = _choose(names, model.pairs[: len(names) * (len(names) - 1) // 2], margins)
    lettered = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
    for f, name in enumerate(names):
        own = np.flatnonzero((family == f) & lettered)
        langs = model.families[name]
        best, chance = _choose(langs, model.pairs, margins[own])
        out[own] = np.array(langs, object)[best]
        score[own] = sure[own] * chance
    return out.tolist(), score


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to documents, predicted from the whole text alone.

    Texts that are null or have no letter are ``und`` with score 0, and so is every text if the
    model was fitted on no row. Columns of those two names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("lang string, score double")
    def scored(texts):
        import pandas as pd

        lang, score = predict(LanguageModel(**shared.value), [t if isinstance(t, str) else None for t in texts])
        return pd.DataFrame({"lang": lang, "score": score})

    found: Column = scored(F.col(text))
    return (docs.withColumn("_found", found).withColumn("lang_pred", F.col("_found.lang"))
            .withColumn("lang_score", F.col("_found.score")).drop("_found"))
