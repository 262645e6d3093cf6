"""Full-text search over episodes by an inverted index that is stored as a table.

The index has a row for every word of every episode: how often it occurs and how long the episode
is. Rows lie in folders by a hash of the word, sorted by word, so a query reads the folders of its
own words and within them little else. Nothing but the index is needed to answer a query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.words import without_markup, words
from feedloom.storage import materialize

# Episodes for which a further folder of words pays off.
BUCKET_EPISODES = 100_000

# Words that one task counts and sorts.
TASK_WORDS = 2_000_000

# How soon repeated uses of a word add less, and how much long texts are held back.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def write_index(episodes: DataFrame, folder: str) -> None:
    """Index (episode_id, title, description) episodes, one row each, in a new folder.

    Markup doesn't count as text; null title and description count as empty.
    """
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")))
    worded = materialize(episodes.select("episode_id", words(without_markup(text)).alias("words")).withColumn("n_words", F.size("words")))
    totals = worded.agg(F.count(F.lit(1)).alias("episodes"), F.avg("n_words").alias("mean_words"))
    totals.write.parquet(f"{folder}/totals")
    total = episodes.sparkSession.read.parquet(f"{folder}/totals").first()
    buckets = 1 + total["episodes"] // BUCKET_EPISODES
    # As many tasks as the words need, so that none counts or sorts more of them in a larger index.
    tasks = 1 + int(total["episodes"] * (total["mean_words"] or 0) / TASK_WORDS)
    postings = (worded.repartition(tasks, "episode_id").select("episode_id", "n_words", F.explode("words").alias("word"))
                .groupBy("episode_id", "n_words", "word").agg(F.count(F.lit(1)).alias("uses"))
                .withColumn("bucket", _bucket(buckets)))
    # A common word may need several files, so rows are dealt by word and episode.
    (postings.repartitionByRange(tasks, "bucket", "word", "episode_id").sortWithinPartitions("bucket", "word", "episode_id")
     .write.partitionBy("bucket").parquet(f"{folder}/postings"))
    episodes.sparkSession.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(f"{folder}/layout")


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("word"), F.lit(buckets)).cast("int")


def search(spark: SparkSession, folder: str, queries: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` best episodes for each query: (query, rank, episode_id, score), ties to the smaller id.

    A word counts more the fewer episodes hold it and the more an episode uses it for its
    length. Repeated words of a query count once. Episodes without any of the words don't appear.
    """
    buckets = spark.read.parquet(f"{folder}/layout").first()["buckets"]
    asked = (spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
             .select("query", F.explode(F.array_distinct(words(F.col("query")))).alias("word")).withColumn("bucket", _bucket(buckets)))
    terms = asked.collect()  # the words of the given queries
    wanted, places = sorted({t["word"] for t in terms}), sorted({t["bucket"] for t in terms})
    asked = spark.createDataFrame([(t["query"], t["word"]) for t in terms], "query string, word string")
    found = spark.read.parquet(f"{folder}/postings").where(F.col("bucket").isin(places) & F.col("word").isin(wanted))
    holding = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    total = spark.read.parquet(f"{folder}/totals").first()
    rare = F.log(1 + (F.lit(total["episodes"]) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    long = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("n_words") / F.lit(total["mean_words"])
    score = rare * (SATURATION + 1) * F.col("uses") / (F.col("uses") + SATURATION * long)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "episode_id")
    # One row for each word of the queries: small sides whatever the index holds.
    return (found.join(F.broadcast(holding), "word").join(F.broadcast(asked), "word")
            .groupBy("query", "episode_id").agg(F.round(F.sum(score), 6).alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query", "rank", "episode_id", "score"))
