"""Catalog records that are the same show, found through shared ids and links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.components import connected_components
from feedloom.operators.joins import spread_join
from feedloom.storage import materialize


def shared_values(catalog: DataFrame) -> DataFrame:
    """(record_key, value) of everything that links a record to others: index id, feed URL, player link and store id."""
    def value(kind: str, given, column: str):
        return F.when(given, F.concat(F.lit(f"{kind} "), F.col(column).cast("string")))

    return catalog.select("record_key", F.explode(F.array_compact(F.array(
        value("index", F.col("index_id") > 0, "index_id"), value("feed", F.col("rss_feed") != "", "rss_feed"),
        value("spotify", F.col("spotify") != "", "spotify"), value("itunes", F.col("itunes_id") != 0, "itunes_id")))).alias("value"))


def unify_shows(catalog: DataFrame) -> DataFrame:
    """Every record with its show: the smallest record key that chains of shared values reach, and the show's size.

    A value that many records share links each of them to the smallest one only, so a
    value gives as many links as records, not pairs.
    """
    values = materialize(shared_values(catalog))
    first = values.groupBy("value").agg(F.min("record_key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = spread_join(values, first.select(F.col("value").alias("_value"), "first"), "value", "_value")
    shows = connected_components(links.select(F.col("record_key").alias("a"), F.col("first").alias("b")))
    rows = (spread_join(catalog.select("record_key"), shows, "record_key", "node", "left")
            .select("record_key", F.coalesce("component", "record_key").alias("show_key")))
    rows = materialize(rows)
    sizes = rows.groupBy("show_key").agg(F.count(F.lit(1)).alias("n_records")).withColumnRenamed("show_key", "_show")
    return spread_join(rows, sizes, "show_key", "_show").select("record_key", "show_key", "n_records")
