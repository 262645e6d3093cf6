"""Landing the raw responses of a fetch run as the typed tables that refreshes and contact runs read.

Every landing adds a version with four tables, a log with one row per response, and the
rejected responses with the reason. Responses that an earlier version has landed are left out,
so landing them again adds no rows. A version counts once all its tables are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import storage
from feedloom.operators.joins import one_per_key, small
from feedloom.sources.episodes import EPISODE_COLUMNS, decode_lists

# Table that each kind of response belongs to.
TARGETS = {"feed": "feed_lookups", "episodes": "episode_items", "document": "feed_documents", "cover": "cover_downloads"}

LOG = "response_id bigint, kind string, target string, outcome string, n_rows bigint, reason string"


def _reason() -> Column:
    """Why a response can't be landed; null if it can. Episode lists are judged by their decoder as well."""
    kind, text = F.col("kind"), F.col("body").cast("string")
    return (F.when(~kind.isin(*TARGETS), F.lit("unknown kind"))
            .when(kind.isin("feed", "episodes") & F.col("index_id").isNull(), F.lit("no index id"))
            .when((kind == "cover") & F.col("record_key").isNull(), F.lit("no record key"))
            .when((kind != "cover") & ~F.coalesce(F.is_valid_utf8(text), F.lit(True)), F.lit("body is not UTF-8")))


def typed_tables(responses: DataFrame) -> dict[str, DataFrame]:
    """The rows that landable responses give, by target table. Failed requests land with their status."""
    text = F.coalesce(F.col("body").cast("string"), F.lit(""))
    of = {kind: responses.where(F.col("kind") == kind) for kind in TARGETS}
    return {
        "feed_lookups": of["feed"].select(F.col("response_id").alias("lookup_id"), "index_id", "fetched_at", "http_status", text.alias("body")),
        "episode_items": decode_lists(of["episodes"], "fetched_at").where(F.col("pos").isNotNull()).select(*EPISODE_COLUMNS),
        "feed_documents": of["document"].select(F.col("response_id").alias("doc_id"), F.col("url").alias("rss_feed"), "fetched_at",
                                                "http_status", text.alias("content")),
        "cover_downloads": of["cover"].select(F.col("response_id").alias("download_id"), "record_key", "url", "fetched_at", "http_status",
                                              F.when(F.col("http_status") == 200, F.col("body")).alias("content"), "error"),
    }


def landing_log(responses: DataFrame) -> DataFrame:
    """One row per response: its target table, outcome ('landed' or 'rejected'), number of rows and reason."""
    judged = responses.withColumn("reason", _reason())
    counted = (decode_lists(judged.where("kind = 'episodes' AND reason IS NULL"))
               .groupBy("response_id").agg(F.count("pos").alias("n_rows"), F.bool_or(F.col("outcome") == "error").alias("failed")))
    reason = F.coalesce("reason", F.when(F.col("failed"), F.lit("no readable episode list")))
    target = F.create_map(*[F.lit(x) for pair in TARGETS.items() for x in pair])[F.col("kind")]
    return (judged.select("response_id", "kind", "reason").join(counted, "response_id", "left")
            .withColumn("reason", reason)
            .select("response_id", "kind", target.alias("target"),
                    F.when(F.col("reason").isNull(), F.lit("landed")).otherwise(F.lit("rejected")).alias("outcome"),
                    F.when(F.col("reason").isNotNull(), F.lit(0)).otherwise(F.coalesce("n_rows", F.lit(1))).cast("bigint").alias("n_rows"),
                    "reason"))


def landed_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of all complete landings under ``root``; jobs take them as the folders of their fetched tables."""
    return storage.committed_versions(spark, root)


def landed_log(spark: SparkSession, root: str) -> DataFrame:
    """The log of all complete landings."""
    done = landed_folders(spark, root)
    return spark.read.parquet(*[f"{v}/log" for v in done]) if done else spark.createDataFrame([], LOG)


def land_responses(responses: DataFrame, root: str) -> DataFrame:
    """Land the responses that ``root`` doesn't have yet and return the log of all given ones.

    Rows with equal response_id are copies and count once.
    """
    spark = responses.sparkSession
    known = landed_log(spark, root).select("response_id")
    # Found by the ids alone, so that the bodies stay where they are.
    again = small(storage.materialize(responses.select("response_id").join(known, "response_id", "left_semi").distinct()))
    new = one_per_key(responses.join(again, "response_id", "left_anti"), "response_id")
    version = storage.new_version(spark, root)
    log = storage.write_parquet(landing_log(new), f"{version}/log")
    rejected = log.where("outcome = 'rejected'").select("response_id", "reason")
    new.join(rejected, "response_id").write.parquet(f"{version}/rejected")
    for name, rows in typed_tables(new.join(rejected, "response_id", "left_anti")).items():
        rows.write.parquet(storage.table_path(version, name))
    storage.commit_version(spark, version)
    return landed_log(spark, root).join(responses.select("response_id"), "response_id", "left_semi")
