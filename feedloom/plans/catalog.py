"""Jobs over the curated record files and the stored catalog: decode, sync, audit."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import storage
from feedloom.functions.text import slugify
from feedloom.operators import audit, history, shows, sync
from feedloom.schemas import CATALOG_COLUMNS, CATALOG_FILE_FIELDS
from feedloom.sources import catalog as catalog_source
from feedloom.sources import curated as curated_source
from feedloom.sources.files import read_file_folder, scan_files as scan


class RejectedInput(RuntimeError):
    """Raised in strict mode when an input file does not fit the fixed schema."""


def _check_strict(rejects: DataFrame, what: str) -> None:
    first = rejects.limit(1).collect()
    if first:
        row = first[0]
        raise RejectedInput(f"{what} {row['file_name']}: {row['reason']}")


def curated_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curated_source.decode_curated(storage.load(spark, tables_dir, "curated_files"))


def catalog_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_source.decode_catalog(storage.load(spark, tables_dir, "catalog_files"))


def curated(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Typed curated records of a folder of tables."""
    files = storage.load(spark, tables_dir, "curated_files")
    if strict:
        _check_strict(curated_source.curated_rejects(files), "curated file")
    return curated_source.read_curated(files)


def catalog(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Typed stored catalog rows of a folder of tables."""
    files = storage.load(spark, tables_dir, "catalog_files")
    if strict:
        _check_strict(catalog_source.catalog_rejects(files), "catalog file")
    return catalog_source.read_catalog(files)


def read_curated(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Decode the YAML record files into one zero-filled curated record per record key.

    Bad files are left out (see ``quarantine_report``); with ``strict`` the first one fails the run.
    """
    return curated(spark, tables_dir, strict)


def read_catalog(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Decode the stored JSON catalog files into typed catalog rows; ``strict`` as for ``read_curated``."""
    return catalog(spark, tables_dir, strict)


def normalize_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-fill the decoded curated records (the decoder's output before filling)."""
    decoded = curated_decoded(spark, tables_dir).where(F.col("error").isNull())
    return curated_source.normalize_records(decoded)


# Extensions scanned per file table.
SCAN_EXTENSIONS = {"curated_files": curated_source.CURATED_EXTENSIONS,
                   "catalog_files": catalog_source.CATALOG_EXTENSIONS,
                   "cover_assets": (".jpg", ".jpeg", ".png", ".webp")}


def scan_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the counted files of the record, catalog and cover tables with their record keys."""
    parts = [scan(storage.load(spark, tables_dir, t).select("file_name", "content"), exts)
             .select("file_name", "record_key", "extension")
             for t, exts in SCAN_EXTENSIONS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unify_shows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with the show it belongs to, so that a show kept under several records can be listed once."""
    return shows.unify_shows(catalog(spark, tables_dir))


def curated_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each curated record with the time it was in force.

    Writes the history as a new version, with the deliveries that are no readable record and the reason.
    """
    decoded = storage.materialize(history.decode_deliveries(storage.load(spark, tables_dir, "curated_deliveries")))
    version = storage.new_version(spark, storage.snapshot_path(spark, "curated_history", tables_dir))
    written = storage.write_parquet(history.record_history(decoded), f"{version}/history")
    decoded.where(F.col("error").isNotNull()).select("delivery_id", "file_name", F.col("error").alias("reason")).write.parquet(f"{version}/rejected")
    storage.commit_version(spark, version)
    return written


# Folders of record files by name, with the file table each one fills.
RECORD_FOLDERS = {"curated": ("curated_files", curated_source.CURATED_EXTENSIONS), "catalog": ("catalog_files", catalog_source.CATALOG_EXTENSIONS)}


def load_record_folders(spark: SparkSession, folders: dict[str, str], root: str) -> DataFrame:
    """Read folders of record files into the file tables that ``sync_catalog`` and publishing start from.

    ``folders`` gives the place of the folders 'curated' and 'catalog'. The tables are written as a
    new version under ``root``, whose folder can be passed to the jobs as their folder of tables; they
    carry the files' modification times. Returns (folder, file_name, record_key, content), contents as
    they are in the files.
    """
    version = storage.new_version(spark, root)
    out = []
    for name, place in folders.items():
        table, extensions = RECORD_FOLDERS[name]
        files = read_file_folder(spark, place).withColumn("content", F.col("content").cast("string"))
        written = storage.write_parquet(scan(files, extensions).select("file_name", "content", "modified"), storage.table_path(version, table))
        out.append(scan(written, extensions).select(F.lit(name).alias("folder"), "file_name", "record_key", "content"))
    storage.commit_version(spark, version)
    return functools.reduce(DataFrame.unionByName, out)


def slugify_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL slug of every curated record's name."""
    return curated(spark, tables_dir).select("record_key", "name", slugify(F.col("name")).alias("slug"))


def merge_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each record key as inserted, updated or kept, and whether an update changes a field."""
    merged = sync.merge_records(curated_decoded(spark, tables_dir), catalog_decoded(spark, tables_dir))
    return merged.select("record_key", "action", "changed")


def sync_catalog(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Upsert the curated records into the stored catalog and write the result as a new snapshot."""
    cur, sto = curated_decoded(spark, tables_dir), catalog_decoded(spark, tables_dir)
    if strict:
        _check_strict(cur.where(F.col("error").isNotNull()).withColumnRenamed("error", "reason"), "curated file")
        _check_strict(sto.where(F.col("error").isNotNull()).withColumnRenamed("error", "reason"), "catalog file")
    merged = sync.sync_records(cur, sto)
    return storage.write_version(merged, storage.snapshot_path(spark, "sync_catalog", tables_dir))


def to_catalog_json(catalog_rows: DataFrame) -> DataFrame:
    """(record_key, json) with every field under its file name, null tags written as null."""
    fields = [F.col(c).alias(CATALOG_FILE_FIELDS[c]) for c in CATALOG_COLUMNS[1:]]
    return catalog_rows.select("record_key", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
                               .alias("json"))


def write_catalog_snapshot(catalog_rows: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Persist catalog rows at ``path`` (a new location) and return them read back.

    ``fmt`` 'parquet' keeps the typed columns; 'json' writes JSON Lines with record_key
    and every field under the file field names, null tags as null.
    """
    spark = catalog_rows.sparkSession
    rows = catalog_rows.select(*CATALOG_COLUMNS)
    if fmt == "parquet":
        return storage.write_parquet(rows, path)
    if fmt != "json":
        raise ValueError(f"unknown snapshot format {fmt!r}")
    fields = [F.col("record_key")] + [F.col(c).alias(CATALOG_FILE_FIELDS[c]) for c in CATALOG_COLUMNS[1:]]
    rows.select(*fields).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    from feedloom.schemas import CATALOG
    file_schema = ", ".join(
        ["record_key string"] + [f"{CATALOG_FILE_FIELDS[f.name]} {f.dataType.simpleString()}" for f in CATALOG.fields[1:]])
    back = spark.read.schema(file_schema).json(path)
    return back.select("record_key", *[F.col(CATALOG_FILE_FIELDS[c]).alias(c) for c in CATALOG_COLUMNS[1:]])


def write_catalog(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the decoded catalog as a new snapshot and read it back unchanged."""
    version = storage.new_version(spark, storage.snapshot_path(spark, "write_catalog", tables_dir, fmt))
    written = write_catalog_snapshot(catalog(spark, tables_dir), f"{version}/data", fmt)
    storage.commit_version(spark, version)
    return written


def catalog_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog records that break the documented field formats, one row per broken rule."""
    return audit.catalog_audit(catalog(spark, tables_dir))


def duplicate_index_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index ids held by several catalog records."""
    return audit.duplicate_index_ids(catalog(spark, tables_dir))


def duplicate_feed_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed URLs held by several catalog records."""
    return audit.duplicate_feed_urls(catalog(spark, tables_dir))


def slug_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the synced catalog whose slugs collide, so their directory anchors would clash.

    Runs the sync merge (without writing a snapshot): curated records take freshly derived
    slugs, stored-only records keep theirs.
    """
    merged = sync.sync_records(curated_decoded(spark, tables_dir), catalog_decoded(spark, tables_dir))
    return audit.slug_collisions(merged)


def orphan_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored records without a curated record."""
    return audit.orphan_records(catalog(spark, tables_dir), curated(spark, tables_dir))


def duplicate_record_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys claimed by more than one counted curated file."""
    files = storage.load(spark, tables_dir, "curated_files").select("file_name", "content")
    return audit.duplicate_record_keys(scan(files, curated_source.CURATED_EXTENSIONS))


def unreferenced_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cover files that no catalog record points to."""
    return audit.unreferenced_assets(storage.load(spark, tables_dir, "cover_assets"), catalog(spark, tables_dir))
