"""Checks of the catalog against its documented formats and listing criteria."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.dates import FRESH_MONTHS, shift_months

_URL = r"^https?://"
_YMD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _rule(name: str, broken, value) -> F.Column:
    return F.when(broken, F.struct(F.lit(name).alias("rule"), value.cast("string").alias("value")))


def catalog_audit(catalog: DataFrame) -> DataFrame:
    """One row per (record_key, rule) broken, with the offending value as text."""
    def url_rule(col):
        c = F.col(col)
        return _rule(f"{col}_url", (c != "") & ~c.rlike(_URL), c)

    updated = F.col("weekly_downloads_avg.updated")
    valid_date = updated.rlike(_YMD) & F.try_to_date(updated, "yyyy-MM-dd").isNotNull()
    rules = F.array(
        _rule("name_empty", F.col("name") == "", F.col("name")),
        _rule("description_empty", F.col("description") == "", F.col("description")),
        url_rule("website"), url_rule("rss_feed"), url_rule("spotify"),
        _rule("rss_feed_empty", F.col("rss_feed") == "", F.col("rss_feed")),
        _rule("index_id_negative", F.col("index_id") < 0, F.col("index_id")),
        _rule("updated_format", (updated != "") & ~valid_date, updated),
        _rule("tags_missing", F.col("tags").isNull() | (F.size("tags") == 0), F.lit("")),
    )
    return (catalog.select("record_key", F.explode_outer(F.filter(rules, lambda r: r.isNotNull())).alias("r"))
            .where(F.col("r").isNotNull())
            .select("record_key", "r.rule", "r.value"))


def shared_values(catalog: DataFrame, column: str, where) -> DataFrame:
    """Values of ``column`` held by two or more records, with their sorted record keys."""
    return (catalog.where(where).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("record_key")).alias("record_keys"))
            .where(F.col("n") >= 2))


def duplicate_index_ids(catalog: DataFrame) -> DataFrame:
    return shared_values(catalog, "index_id", F.col("index_id") > 0)


def duplicate_feed_urls(catalog: DataFrame) -> DataFrame:
    return shared_values(catalog, "rss_feed", F.col("rss_feed") != "")


def slug_collisions(catalog: DataFrame) -> DataFrame:
    """Records whose slug another record also holds: (slug, n, record_key, name).

    Such records get the same anchor in the directory, so links to all but one of them
    land on the wrong entry. Slugs are counted with a partial aggregate first, then only
    the records of colliding slugs are joined back, one row each: a slug held by very
    many records (the empty slug of nameless records, say) is never gathered into one
    row or one array, and Spark's skew handling splits it in the join.
    """
    rows = catalog.select("slug", "record_key", "name")
    counts = rows.groupBy("slug").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return rows.join(counts, "slug").select("slug", "n", "record_key", "name")


def orphan_records(catalog: DataFrame, curated: DataFrame) -> DataFrame:
    """Stored records without a curated record: a sync keeps them but never updates them."""
    return catalog.select("record_key", "name", "index_id").join(
        curated.select("record_key"), "record_key", "left_anti")


def duplicate_record_keys(scanned: DataFrame) -> DataFrame:
    """Record keys claimed by two or more counted files, with the file names sorted."""
    return (scanned.groupBy("record_key")
            .agg(F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("file_name")).alias("file_names"))
            .where(F.col("_n") >= 2).drop("_n"))


def unreferenced_assets(assets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored cover files that no record's image points to, with their size in bytes."""
    refs = catalog.select(F.col("image").alias("_image")).distinct()
    return (assets.select("file_name", F.octet_length("content").cast("bigint").alias("n_bytes"))
            .join(refs, F.concat(F.lit("images/"), F.col("file_name")) == F.col("_image"), "left_anti"))


def listing_eligibility(catalog: DataFrame, episodes: DataFrame, as_of: int) -> DataFrame:
    """Indexed records against the listing criteria: 3+ episodes, 2+ months old, an episode within 2 months.

    Episodes are those published after 0 and not after as_of.
    """
    c2 = shift_months(as_of, FRESH_MONTHS)
    stats = (episodes.where((F.col("date_published") > 0) & (F.col("date_published") <= as_of))
             .groupBy("index_id")
             .agg(F.count(F.lit(1)).alias("n_episodes"), F.min("date_published").alias("first_published"),
                  F.max("date_published").alias("latest_published")))
    j = catalog.where(F.col("index_id") > 0).select("record_key", "index_id").join(stats, "index_id", "left")
    return j.select("record_key", "index_id",
                    F.coalesce("n_episodes", F.lit(0)).cast("bigint").alias("n_episodes"),
                    "first_published", "latest_published",
                    (F.coalesce("n_episodes", F.lit(0)) >= 3).alias("enough_episodes"),
                    F.coalesce(F.col("first_published") <= c2, F.lit(False)).alias("old_enough"),
                    F.coalesce(F.col("latest_published") >= c2, F.lit(False)).alias("active"))


def episode_count_drift(feeds: DataFrame, episodes: DataFrame) -> DataFrame:
    """Found feeds whose reported episode count differs from the current (deduplicated) episode rows."""
    counted = episodes.groupBy("index_id").agg(F.count(F.lit(1)).alias("counted"))
    j = (feeds.where(F.col("outcome") == "found").select("index_id", F.col("episode_count").alias("reported"))
         .join(counted, "index_id", "left")
         .withColumn("counted", F.coalesce("counted", F.lit(0)).cast("bigint")))
    return (j.where(F.col("reported") != F.col("counted"))
            .select("index_id", "reported", "counted", (F.col("counted") - F.col("reported")).alias("diff")))
