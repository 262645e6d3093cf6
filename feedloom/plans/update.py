"""The directory's whole update as one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import storage
from feedloom.functions.dates import parse_instant
from feedloom.operators import changes, covers, publish, sync
from feedloom.plans.catalog import catalog_decoded, curated_decoded
from feedloom.plans.publish import OPML_OWNER_EMAIL, OPML_OWNER_NAME, OPML_TITLE
from feedloom.plans.refresh import DEFAULT_AS_OF, refreshed
from feedloom.schemas import CATALOG_COLUMNS


def update_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder of all versions that updates from these tables have written."""
    return storage.snapshot_path(spark, "update_directory", tables_dir)


def update_directory(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, stored: DataFrame | None = None) -> DataFrame:
    """Sync and refresh the catalog, publish it, and return what changed.

    Starts from the stored catalog files, or from the catalog rows ``stored``, such as the catalog of
    an earlier version. Writes one new version with ``catalog``, ``outcomes`` (with the errors of
    single records), ``assets`` (downloaded cover files only), the documents ``directory`` and
    ``opml``, and ``changes``, the result.
    """
    t = parse_instant(as_of)
    # Files that can't be read are left out of the sync, and of both sides of the comparison.
    before = catalog_decoded(spark, tables_dir) if stored is None else stored.select(*CATALOG_COLUMNS, F.lit(None).cast("string").alias("error"))
    before = storage.materialize(before)
    version = storage.new_version(spark, update_root(spark, tables_dir))
    synced = sync.sync_records(curated_decoded(spark, tables_dir), before).select(*CATALOG_COLUMNS)
    outcomes = storage.write_parquet(refreshed(spark, tables_dir, t, records=synced), f"{version}/outcomes")
    new = storage.write_parquet(outcomes.select(*CATALOG_COLUMNS), f"{version}/catalog")
    downloads = storage.load(spark, tables_dir, "cover_downloads")
    covers.changed_assets(covers.downloaded_covers(outcomes), downloads).write.parquet(f"{version}/assets")
    publish.publish_directory(new, t).orderBy(*publish.directory_order()).select("text").write.text(f"{version}/directory")
    opml = publish.publish_opml(new, t, OPML_TITLE, OPML_OWNER_NAME, OPML_OWNER_EMAIL)
    opml.orderBy("seq").select("text").write.text(f"{version}/opml")
    found = storage.write_parquet(changes.catalog_changes(before.where("error IS NULL"), new), f"{version}/changes")
    storage.commit_version(spark, version)
    return found
