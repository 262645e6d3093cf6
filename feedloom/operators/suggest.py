"""Tags for shows that have none, learned from what tagged shows talk about.

For every tag, each word has a weight: how much more often shows with the tag use it than the others
(naive Bayes). A show's score for a tag sums the weights of its words. Words that no show with the tag
uses all have the same weight, so only words that go with a tag are stored. Weights are whole numbers,
so the same input gives the same sums in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.words import without_markup, words
from feedloom.operators.joins import small
from feedloom.storage import materialize

SMOOTHING = 50.0  # words of average use that are added to those of each tag
UNITS = 1_000_000  # of a weight
STEPS = 20  # thresholds that are tried for each unit of the score

# Tenths of the tagged records that are kept from learning: to set the threshold, and to report the quality.
THRESHOLD_PARTS = (0, 1)
REPORT_PARTS = (2, 3)


def word_uses(texts: DataFrame) -> DataFrame:
    """(index_id, word, n): uses of a word in all (index_id, text) texts of a show."""
    return (texts.where(F.col("index_id").isNotNull()).select("index_id", F.explode(words(without_markup(F.col("text")))).alias("word"))
              .groupBy("index_id", "word").agg(F.count(F.lit(1)).alias("n")))


def _scores(records: DataFrame, uses: DataFrame, weights: DataFrame, tags: DataFrame) -> DataFrame:
    """(record_key, tag, score) for every tag of which a record uses a word; scores above 0 lean towards the tag."""
    known = uses.join(small(weights.select("word").distinct()), "word", "left_semi")
    sums = known.join(small(weights), "word").groupBy("index_id", "tag").agg(F.sum(F.col("n") * F.col("weight")).alias("total"))
    sizes = known.groupBy("index_id").agg(F.sum("n").alias("size"))
    size = F.sqrt("size")
    score = F.col("total") / UNITS / size + F.col("unused") * size + F.col("prior")
    scored = sums.join(sizes, "index_id").join(small(tags), "tag").select("index_id", "tag", score.alias("score"))
    return records.select("record_key", "index_id").join(scored, "index_id").select("record_key", "tag", "score")


def _quality(scores: DataFrame, records: DataFrame) -> tuple[int, list]:
    """Number of (record, tag) pairs to find, and (step, scored pairs, right ones) by score step, highest first."""
    true = records.select("record_key", F.explode("tags").alias("tag"))
    step = F.greatest(F.least(F.floor(F.col("score") * STEPS), F.lit(100 * STEPS)), F.lit(-100 * STEPS)).cast("int")
    rows = (scores.join(true.withColumn("right", F.lit(1)), ["record_key", "tag"], "left").groupBy(step.alias("step"))
            .agg(F.count(F.lit(1)).alias("n"), F.count("right").alias("right")).orderBy(F.desc("step")).collect())
    return true.count(), rows


def fit_tags(records: DataFrame, uses: DataFrame, folder: str) -> None:
    """Learn from (record_key, index_id, tags) records with tags and save the model in a new folder.

    ``uses`` is the output of :func:`word_uses`. The folder gets the tables 'weights' and 'tags', and
    'quality': the threshold and its F1 on records that neither weights nor threshold have seen.
    """
    spark = records.sparkSession
    part = F.pmod(F.xxhash64("record_key"), F.lit(10))
    tagged = records.where(F.size("tags") > 0).join(uses.select("index_id").distinct(), "index_id", "left_semi")
    tagged = materialize(tagged.select("record_key", "index_id", F.array_distinct("tags").alias("tags"), part.alias("part")))
    learned = tagged.where(~F.col("part").isin(*THRESHOLD_PARTS, *REPORT_PARTS))

    of_word = learned.select("index_id").join(uses, "index_id").groupBy("word").agg(F.sum("n").alias("word_n"))
    of_pair = (learned.select("index_id", F.explode("tags").alias("tag")).groupBy("index_id", "tag").agg(F.count(F.lit(1)).alias("records"))
               .join(uses, "index_id").groupBy("tag", "word").agg(F.sum(F.col("n") * F.col("records")).alias("n")))
    of_word, of_pair = materialize(of_word), materialize(of_pair)
    total = of_word.agg(F.sum("word_n")).first()[0] or 0
    n_records = learned.count()
    sizes = of_pair.groupBy("tag").agg(F.sum("n").alias("tag_n"))
    with_tag = learned.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("records"))
    rest = F.lit(float(total)) - F.col("tag_n") + SMOOTHING
    unused = F.log(F.lit(SMOOTHING) / (F.col("tag_n") + SMOOTHING) * rest / (total + SMOOTHING))
    prior = F.log((F.col("records") + 0.5) / (F.lit(n_records) - F.col("records") + 0.5))
    tags = sizes.join(with_tag, "tag").select("tag", "tag_n", unused.alias("unused"), prior.alias("prior"))
    tags.write.parquet(f"{folder}/tags")
    tags = spark.read.parquet(f"{folder}/tags")

    usual = F.lit(SMOOTHING) * F.col("word_n") / F.lit(float(max(total, 1)))
    weight = F.log((F.col("n") + usual) / (F.col("tag_n") + SMOOTHING) * rest / (F.col("word_n") - F.col("n") + usual)) - F.col("unused")
    (of_pair.join(of_word, "word").join(small(tags), "tag")
     .select("tag", "word", F.round(weight * UNITS).cast("bigint").alias("weight")).write.parquet(f"{folder}/weights"))
    weights = spark.read.parquet(f"{folder}/weights")

    def held(parts):
        rows = tagged.where(F.col("part").isin(*parts))
        return _quality(_scores(rows, uses, weights, tags), rows)

    def f1(pairs, rows, least):
        chosen = [r for r in rows if r["step"] >= least]
        return 2 * sum(r["right"] for r in chosen) / max(1, pairs + sum(r["n"] for r in chosen))

    pairs, rows = held(THRESHOLD_PARTS)
    least = max((r["step"] for r in rows), key=lambda s: (f1(pairs, rows, s), s), default=0)
    pairs, rows = held(REPORT_PARTS)
    quality = [(least / STEPS, f1(pairs, rows, least), pairs, n_records)]
    spark.createDataFrame(quality, "threshold double, f1 double, pairs bigint, learned_records bigint").write.parquet(f"{folder}/quality")


def suggest_tags(spark: SparkSession, folder: str, records: DataFrame, uses: DataFrame) -> DataFrame:
    """(record_key, tag, score) for each tag that a saved model finds likely; scores run from 0.5 to 1."""
    threshold = spark.read.parquet(f"{folder}/quality").first()["threshold"]
    scores = _scores(records, uses, spark.read.parquet(f"{folder}/weights"), spark.read.parquet(f"{folder}/tags"))
    above = F.col("score") - threshold
    return scores.where(above >= 0).select("record_key", "tag", F.round(1 / (1 + F.exp(-above)), 6).alias("score"))
