"""Cover images: wanted file names, matches against the asset store, and the chosen image."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Extensions a stored image may have to be found by a record-key prefix search.
PREFIX_IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png")

IMAGE_FOLDER = "images/"


def cover_file_name(record_key, artwork):
    """record_key plus the artwork URL's extension.

    The extension is the URL's final run that starts with '.' and holds no further '.'
    or '/', cut before its first '?'. '/a.png?t=1' gives '.png', '/a.png?v=1.2' gives
    '.2', '/a' and '/a.png?u=b/c' give ''.
    """
    ext = F.substring_index(F.regexp_extract(artwork, r"(\.[^./]*)$", 1), "?", 1)
    return F.concat(record_key, F.coalesce(ext, F.lit("")))


def with_cover_names(found: DataFrame) -> DataFrame:
    """Add ``file_name``, the wanted cover file of each found record."""
    return found.withColumn("file_name", cover_file_name(F.col("record_key"), F.coalesce("artwork", F.lit(""))))


def match_asset_exact(wanted: DataFrame, assets: DataFrame) -> DataFrame:
    """Wanted rows whose file_name exists exactly (case-sensitive) in the asset store."""
    return wanted.join(assets.select("file_name").distinct(), "file_name", "left_semi")


def prefix_candidates(assets: DataFrame) -> DataFrame:
    """For each possible record key, the smallest image named key + '.' + anything + an image extension.

    Turns the prefix search into an equi-join: every asset name is split at each '.' and
    each prefix before a dot is a key it could belong to. One row per prefix.
    """
    named = assets.select("file_name").where(
        F.greatest(*[F.col("file_name").endswith(e) for e in PREFIX_IMAGE_EXTENSIONS]))
    parts = F.split(F.col("file_name"), r"\.", -1)
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts) - 1),
                           lambda i: F.array_join(F.slice(parts, 1, i), "."))
    return (named.where(F.size(parts) > 1)
            .select("file_name", F.explode(prefixes).alias("record_key"))
            .groupBy("record_key").agg(F.min("file_name").alias("file_name")))


def match_asset_prefix(records: DataFrame, assets: DataFrame) -> DataFrame:
    """(record_key, file_name) of records with a prefix-matching stored image."""
    return records.select("record_key").join(prefix_candidates(assets), "record_key")


def latest_downloads(downloads: DataFrame) -> DataFrame:
    """The latest download attempt per record (largest fetched_at, then download_id).

    The ordering is unique, so each column takes its own ``max_by`` and still comes from
    one attempt; a query that needs only the status never reads the image bytes.
    """
    order = F.struct("fetched_at", "download_id")
    return (downloads.groupBy("record_key")
            .agg(F.max("fetched_at").alias("fetched_at"),
                 *[F.max_by(c, order).alias(c) for c in ("download_id", "url", "http_status", "content", "error")]))


def resolve_covers(found: DataFrame, downloads: DataFrame, assets: DataFrame) -> DataFrame:
    """Choose the cover of each found record.

    ``found`` has record_key, artwork and the stored image. Artwork present: a latest
    download with status 200 gives 'downloaded', else an asset with the wanted name
    'existing', else 'failed'. Artwork empty: an asset named exactly record_key gives
    'exact', else a prefix match 'prefix', else 'failed'. image is 'images/' plus the
    chosen name; a failed cover keeps the stored image. Adds cover_source, image, file_name.
    """
    wanted = with_cover_names(found)
    dl = latest_downloads(downloads).select("record_key", (F.col("http_status") == 200).alias("_dl_ok"))
    have = assets.select("file_name").distinct().withColumn("_exists", F.lit(True))
    prefix = prefix_candidates(assets).withColumnRenamed("file_name", "_prefix_file")
    j = (wanted.join(dl, "record_key", "left")
         .join(have, "file_name", "left")
         .join(prefix, "record_key", "left"))
    has_art = F.coalesce(F.col("artwork"), F.lit("")) != ""
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    source = (F.when(has_art & F.coalesce(F.col("_dl_ok"), F.lit(False)), F.lit("downloaded"))
              .when(has_art & exists, F.lit("existing"))
              .when(has_art, F.lit("failed"))
              .when(exists, F.lit("exact"))
              .when(F.col("_prefix_file").isNotNull(), F.lit("prefix"))
              .otherwise(F.lit("failed")))
    chosen = (F.when(F.col("cover_source") == "prefix", F.col("_prefix_file"))
              .otherwise(F.col("file_name")))
    image = F.when(F.col("cover_source") == "failed", F.col("image")) \
        .otherwise(F.concat(F.lit(IMAGE_FOLDER), chosen))
    return (j.withColumn("cover_source", source)
            .withColumn("image", image)
            .drop("_dl_ok", "_exists", "_prefix_file"))


def downloaded_covers(refreshed: DataFrame) -> DataFrame:
    """(record_key, file_name, cover_source) of the refreshed records whose cover was downloaded.

    Read from a refreshed catalog: a downloaded cover's image is the image folder plus the
    wanted file name, so the file name is recovered without resolving covers again.
    """
    return (refreshed.where(F.col("cover_source") == "downloaded")
            .select("record_key", F.substring("image", len(IMAGE_FOLDER) + 1, 1 << 30).alias("file_name"),
                    "cover_source"))


def changed_assets(covers: DataFrame, downloads: DataFrame) -> DataFrame:
    """(file_name, content) of the files that this run's downloads add or replace.

    ``covers`` holds (record_key, file_name, cover_source). Each 'downloaded' record's
    file takes the content of its latest status-200 download.

    The winning download of each file is chosen from names and ids alone; image bytes
    are joined in once at the end by download id, so they cross at most one shuffle (none
    when the winners are few enough to broadcast).
    """
    ok = downloads.where(F.col("http_status") == 200)
    latest_ok = (ok.groupBy("record_key")
                 .agg(F.max_by("download_id", F.struct("fetched_at", "download_id")).alias("download_id")))
    winners = (covers.where(F.col("cover_source") == "downloaded").select("record_key", "file_name")
               .join(latest_ok, "record_key")
               .groupBy("file_name").agg(F.max_by("download_id", "record_key").alias("download_id")))
    return winners.join(ok.select("download_id", "content"), "download_id").select("file_name", "content")


def upsert_assets(assets: DataFrame, changed: DataFrame) -> DataFrame:
    """The asset store with the changed files in place of those of the same names; others stay.

    One row per file name; ``replaced`` marks the changed files. Stored images that stay are
    only filtered by name.
    """
    old = assets.select("file_name", "content").join(changed.select("file_name"), "file_name", "left_anti")
    return changed.withColumn("replaced", F.lit(True)).unionByName(old.withColumn("replaced", F.lit(False)))
