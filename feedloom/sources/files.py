"""Folders of record files: writing and reading them, and scanning tables of files the way a folder is scanned."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.workers import ship_by_value


def named_like_a_record(file_name: Column) -> Column:
    """Names starting with '_' or '.' don't count as record files."""
    return ~file_name.startswith("_") & ~file_name.startswith(".")


def file_extension(file_name: Column) -> Column:
    """The last extension with its dot; '' without one."""
    return F.regexp_extract(file_name, r"(\.[^.]*)$", 1)


def counted_file(file_name: Column, content: Column) -> Column:
    """A file counts unless its name starts with '_' or '.' or its content is empty."""
    return named_like_a_record(file_name) & (F.length(content) > 0)


def scan_files(files: DataFrame, extensions: Sequence[str]) -> DataFrame:
    """Files whose last extension is one of ``extensions`` (case-sensitive), with their record keys.

    Adds ``record_key`` (the name without the extension) and ``extension``; every other
    column of ``files`` is carried along. '.yml.bak' has the last extension '.bak', so it
    does not count as '.yml'.
    """
    out = (files
           .where(counted_file(F.col("file_name"), F.col("content")))
           .withColumn("extension", file_extension(F.col("file_name")))
           .where(F.col("extension").isin(list(extensions))))
    key = F.expr("substring(file_name, 1, length(file_name) - length(extension))")
    return out.withColumn("record_key", key)


def read_file_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files that lie directly in a folder, as a (file_name, content, modified) table.

    Contents are bytes. Subfolders and their files are left out, whatever their names.
    """
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(at).toString()
    name = F.element_at(F.split("path", "/"), -1)
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .where(F.col("path") == F.concat(F.lit(root.rstrip("/") + "/"), name))
            .select(name.alias("file_name"), "content", F.col("modificationTime").alias("modified")))


def write_file_folder(files: DataFrame, folder: str) -> int:
    """Write every (file_name, content) row as a file of a new folder and return their number.

    ``folder`` is a path or URI that pyarrow opens on every executor. Text is written as
    UTF-8. Rows whose name can't name a file there, such as those with '/', are left out.
    """
    nameable = ~F.col("file_name").rlike(r"[/\x00]") & ~F.col("file_name").isin("", ".", "..") & (F.octet_length("file_name") <= 255)

    def write(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        for batch in batches:
            for name, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                    out.write(content)
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    rows = files.where(nameable).select("file_name", F.coalesce(F.col("content").cast("binary"), F.lit(b"")).alias("content"))
    return rows.mapInArrow(write, "n bigint").agg(F.sum("n")).first()[0] or 0


ship_by_value(__name__)
