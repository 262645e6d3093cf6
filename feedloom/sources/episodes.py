"""Episode deliveries: the current row per episode and per-feed reductions over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.joins import one_per_key
from feedloom.sources.catalog import is_object, with_json

EPISODE_COLUMNS = ["episode_id", "index_id", "fetched_at", "title", "link", "description",
                   "date_published", "duration", "episode", "season", "image"]

# Buckets each feed's episodes are spread over before its newest rows are chosen, so
# that a feed holding a large share of all rows is ranked by many tasks.
CAP_SPREAD = 64


# Fields of an index item, by column.
_ITEM_TEXTS = {"title": "title", "link": "link", "description": "description", "image": "image"}
_ITEM_NUMBERS = {"episode_id": "id", "date_published": "datePublished", "duration": "duration",
                 "episode": "episode", "season": "season"}


def decode_episodes(responses: DataFrame, *keep: str) -> DataFrame:
    """One typed row per episode of the index's episode lists, in the order the index returned them.

    ``responses`` are raw answers; those of kind 'episodes' are read, copies of a
    response_id once. See ``decode_lists`` for the result.
    """
    return decode_lists(one_per_key(responses.where(F.col("kind") == "episodes"), "response_id"), *keep)


def decode_lists(lists: DataFrame, *keep: str) -> DataFrame:
    """Typed episodes of episode lists, one row for each response_id.

    ``outcome`` is 'items', 'empty' for a list without episodes or
    'error' for an answer that holds no readable list. The last two give one row without
    an episode, so a failed request never looks like a feed without episodes. Columns named
    in ``keep`` are carried along.
    """
    lists = lists.select("response_id", "index_id", "http_status", "body", *keep)
    text = F.col("body").cast("string")
    parsed = with_json(lists, F.when((F.col("http_status") == 200) & F.is_valid_utf8(text), text))
    member = F.try_variant_get("v", "$.items", "variant")
    items = F.try_variant_get("v", "$.items", "array<variant>")
    outcome = (F.when(F.col("v").isNull() | ~is_object(F.col("v")), F.lit("error"))
               .when(member.isNull() | F.is_variant_null(member) | (F.size(items) == 0), F.lit("empty"))
               .when(F.forall(items, lambda i: F.coalesce(is_object(i), F.lit(False))), F.lit("items"))
               .otherwise(F.lit("error")))
    rows = (parsed.select("response_id", "index_id", *keep, outcome.alias("outcome"), items.alias("items"))
            .select("response_id", "index_id", *keep, "outcome",
                    F.posexplode_outer(F.when(F.col("outcome") == "items", F.col("items"))).alias("pos", "item")))

    def field(column: str):
        if column in _ITEM_TEXTS:
            value = F.coalesce(F.try_variant_get("item", f"$.{_ITEM_TEXTS[column]}", "string"), F.lit(""))
        else:
            value = F.coalesce(F.try_variant_get("item", f"$.{_ITEM_NUMBERS[column]}", "bigint"), F.lit(0).cast("bigint"))
        return F.when(F.col("pos").isNotNull(), value).alias(column)

    return rows.select("response_id", "index_id", *keep, "outcome", "pos",
                       *[field(c) for c in EPISODE_COLUMNS if c not in ("index_id", "fetched_at")])


def dedupe_episodes(episode_items: DataFrame) -> DataFrame:
    """One row per episode_id: the delivery with the largest fetched_at.

    Rows equal in (episode_id, fetched_at) are copies, so every column can take its own
    ``max_by`` and still come from one delivery. Separate aggregates let Spark drop the
    ones a query does not use, so a job that needs only publish times never reads the
    descriptions.
    """
    aggs = [F.max("fetched_at").alias("fetched_at") if c == "fetched_at"
            else F.max_by(c, "fetched_at").alias(c)
            for c in EPISODE_COLUMNS if c != "episode_id"]
    return episode_items.groupBy("episode_id").agg(*aggs)


def latest_episode(episodes: DataFrame) -> DataFrame:
    """Latest publish time per feed, never below 0 (no or only non-positive times give 0)."""
    return (episodes.groupBy("index_id")
            .agg(F.greatest(F.max("date_published"), F.lit(0).cast("bigint")).alias("latest_published")))


def cap_episodes(episodes: DataFrame, n: int = 1000) -> DataFrame:
    """The n newest episodes of each feed (date_published, then episode_id, descending), numbered from 0.

    Ranked in two rounds: first within (feed, bucket) so that no task ranks a whole hot
    feed, then within the feed over at most ``CAP_SPREAD * n`` survivors.
    """
    order = [F.col("date_published").desc(), F.col("episode_id").desc()]
    bucket = F.pmod(F.xxhash64("episode_id"), F.lit(CAP_SPREAD))
    first = (episodes.select("index_id", "episode_id", "date_published", bucket.alias("bucket"))
             .withColumn("r", F.row_number().over(Window.partitionBy("index_id", "bucket").orderBy(*order)))
             .where(F.col("r") <= n))
    ranked = first.withColumn("r", F.row_number().over(Window.partitionBy("index_id").orderBy(*order)))
    return (ranked.where(F.col("r") <= n)
            .select("index_id", (F.col("r") - 1).cast("int").alias("pos"), "episode_id", "date_published"))
