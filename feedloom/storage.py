"""Table loading and versioned snapshots.

Jobs never update a table in place. Every result that must persist is written as a new
version under a shared folder, at a place derived from the job's inputs and parameters.
A version counts once its marker is written, as the last step. So earlier results stay
readable after later runs, and a run that was stopped leaves a version without a marker,
which no reader sees and the next run supersedes.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Tables the jobs read, by name.
TABLES = ("curated_files", "catalog_files", "feed_lookups", "episode_items", "feed_documents",
          "cover_downloads", "cover_assets", "fetched_responses", "curated_deliveries")

_MARKER = "_COMMITTED"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str | Sequence[str], name: str) -> DataFrame:
    """Read one input table of a folder of Parquet tables, or of several folders that each hold a part of it."""
    folders = [tables_dir] if isinstance(tables_dir, str) else tables_dir
    return spark.read.parquet(*[table_path(f, name) for f in folders])


def shared_root(spark: SparkSession) -> str:
    """Shared folder for snapshots and stream checkpoints.

    The cluster names it in ``spark.checkpoint.dir``. In a local session without that
    setting, the warehouse folder is used; on a cluster it could be local to the driver,
    so a missing setting is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def snapshot_path(spark: SparkSession, job: str, *inputs: object) -> str:
    """Deterministic location of a job's output for the given inputs and parameters."""
    digest = hashlib.sha256("\x1f".join(map(str, inputs)).encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/feedloom/{job}/{digest}"


def _folder(spark: SparkSession, path: str):
    """Hadoop's file system and path object of a location."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def table_state(spark: SparkSession, path: str) -> str:
    """Digest of the names, sizes and times of a table's files; another one once the table is replaced."""
    fs, at = _folder(spark, path)
    files, found = fs.listFiles(at, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of the complete versions under ``root``, oldest first."""
    fs, at = _folder(spark, root)
    if not fs.exists(at):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(at) if s.isDirectory() and s.getPath().getName().startswith("v="))
    return [f"{root}/{name}" for name in names if fs.exists(_folder(spark, f"{root}/{name}/{_MARKER}")[1])]


def new_version(spark: SparkSession, root: str) -> str:
    """Folder for the version after the last complete one.

    A run that was stopped may have left a version of the same number. It has another name,
    so nothing is deleted; folders without a marker can be cleared whenever no job runs.
    """
    done = committed_versions(spark, root)
    number = int(done[-1].rsplit("v=", 1)[1].split("-")[0]) + 1 if done else 1
    return f"{root}/v={number:08d}-{uuid.uuid4().hex[:8]}"


def commit_version(spark: SparkSession, version: str) -> None:
    """Make a version visible, once everything in it is written."""
    fs, at = _folder(spark, f"{version}/{_MARKER}")
    fs.create(at).close()


def write_version(df: DataFrame, root: str) -> DataFrame:
    """Write a table as a new version under ``root`` and read it back."""
    version = new_version(df.sparkSession, root)
    out = write_parquet(df, f"{version}/data")
    commit_version(df.sparkSession, version)
    return out


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a table at a path of this run's own and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_document(lines: DataFrame, text_col: str, order_cols: list[str], root: str) -> DataFrame:
    """Write a document as a new version and return its lines read back.

    The version holds the lines as a table and as text, globally ordered: the text's part
    files concatenated in name order give the document.
    """
    version = new_version(lines.sparkSession, root)
    written = write_parquet(lines, f"{version}/data")
    written.orderBy(*order_cols).select(text_col).write.text(f"{version}/document")
    commit_version(lines.sparkSession, version)
    return written


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back, cutting its lineage.

    Needed where rows carry values that depend on how they were partitioned (such as
    ``monotonically_increasing_id``) and the DataFrame is used more than once: each use
    would recompute it, and adaptive execution may coalesce each use's shuffle into a
    different number of partitions. Uses Spark's reliable checkpoint in the folder the
    cluster names in ``spark.checkpoint.dir``; without one, writes a table under the
    shared folder. Either survives the loss of executors.
    """
    spark = df.sparkSession
    if has_checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    return write_parquet(df, f"{shared_root(spark)}/feedloom/materialized/{uuid.uuid4().hex}")


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether the SparkContext has a folder for reliable checkpoints."""
    return bool(spark.sparkContext._jsc.sc().getCheckpointDir().isDefined())
