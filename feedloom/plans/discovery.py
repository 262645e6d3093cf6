"""Jobs that help readers and editors find things: episode search and tag suggestions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import storage
from feedloom.operators import search, suggest
from feedloom.plans.catalog import catalog
from feedloom.plans.inputs import decode_episodes
from feedloom.plans.refresh import episodes

DEFAULT_QUERIES = ("Kernel Compiler", "gespräch sensor")


def search_episodes(spark: SparkSession, tables_dir: str, queries: Sequence[str] = DEFAULT_QUERIES, k: int = 10) -> DataFrame:
    """Index all episodes as a new version and answer the queries from it.

    To answer others later, pass the version's folder to ``feedloom.operators.search.search``.
    """
    version = storage.new_version(spark, storage.snapshot_path(spark, "episode_index", tables_dir))
    search.write_index(episodes(spark, tables_dir).select("episode_id", "title", "description"), version)
    storage.commit_version(spark, version)
    return search.search(spark, version, queries, k)


def suggest_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags for catalog records that have none, learned from the episode texts of tagged records.

    Saves the model as a new version, with its quality on records kept out of learning.
    """
    texts = decode_episodes(spark, tables_dir).where(F.col("pos").isNotNull()).select("index_id", F.col("description").alias("text"))
    uses = storage.materialize(suggest.word_uses(texts))
    records = storage.materialize(catalog(spark, tables_dir).select("record_key", "index_id", "tags"))
    version = storage.new_version(spark, storage.snapshot_path(spark, "tag_model", tables_dir))
    suggest.fit_tags(records, uses, version)
    storage.commit_version(spark, version)
    return suggest.suggest_tags(spark, version, records.where(F.coalesce(F.size("tags"), F.lit(0)) <= 0), uses)
