"""Exact copies of texts, found by a digest index that outlives the run.

The index is a table of one row per distinct text: its digest and the document that stays. Its files
are bucketed and sorted by digest. New documents are reduced to their distinct digests and joined with
the index by a sort-merge anti-join, which reads the index as it lies, without moving it; what is left
is new and appended as one more delivery. A delivery that is added again replaces itself, so a stopped
run can be repeated.

Only DataFrame and SQL functions are used.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.storage import materialize

SPACE_RUN = r"[\x20\x09-\x0D]+"

# Digests that one bucket is meant for, about 100 MB.
BUCKET_ROWS = 2_000_000

# A text with more than this share of all rows is joined by broadcast; there are at most 1 / share of them.
HOT_SHARE = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in which every run of ASCII white space is one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " "), 256))


class DigestIndex:
    """The digests of all texts seen so far, in a folder of their own.

    ``buckets`` is fixed when the folder is new; size it for the texts expected over the years
    (see ``BUCKET_ROWS``). To open an existing folder, name the same number.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.table = "text_digests_" + hashlib.sha256(folder.encode()).hexdigest()[:16]
        # Only a delivery's own files are replaced when it is written.
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, delivery STRING) USING parquet
                      OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (delivery)
                      CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS
                      LOCATION '{folder.replace("'", "''")}'""")
        if spark.conf.get("spark.sql.catalogImplementation") == "hive":  # which doesn't look for deliveries by itself
            spark.catalog.recoverPartitions(self.table)

    def entries(self) -> DataFrame:
        """(digest, keep_id, delivery), one row per distinct text."""
        return self.spark.table(self.table)

    def add(self, digests: DataFrame, delivery: str) -> None:
        """Append the texts of (doc_id, digest) rows that no other delivery has brought, with their smallest doc_id."""
        first = digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id")).repartition(self.buckets, "digest")
        known = self.entries().where(F.col("delivery") != delivery).select("digest").hint("merge")
        new = first.join(known, "digest", "left_anti").withColumn("delivery", F.lit(delivery))
        new.select("digest", "keep_id", "delivery").write.insertInto(self.table, overwrite=True)

    def find(self, digests: DataFrame) -> DataFrame:
        """What became of each (doc_id, digest) row whose text was added: + keep_id, group_size, kept.

        ``group_size`` counts the given rows with that text.
        """
        sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), F.min("doc_id").alias("_first"))
        # A text on one row that is its own first needs no join.
        groups = materialize(sizes.join(self.entries().select("digest", "keep_id").hint("merge"), "digest")
                             .where("group_size > 1 OR NOT keep_id <=> _first")
                             .select(F.col("digest").alias("_digest"), "keep_id", "group_size"))
        many = max(2.0, digests.count() * HOT_SHARE)
        hot = groups.where(F.col("group_size") > many).select("_digest", F.struct("keep_id", "group_size").alias("_hot"))
        rest = groups.where(F.col("group_size") <= many).select("_digest", F.struct("keep_id", "group_size").alias("_rest"))
        rows = digests.join(F.broadcast(hot), F.col("digest") == F.col("_digest"), "left").drop("_digest")
        # Rows of hot texts are done; each gets a key of its own, so that they don't meet in one task.
        key = F.when(F.col("_hot").isNull(), F.col("digest")).otherwise(F.coalesce(F.col("doc_id"), F.lit(0)).cast("string").cast("binary"))
        rows = rows.withColumn("_key", key).join(rest, F.col("_key") == F.col("_digest"), "left")
        group = F.coalesce("_hot", "_rest", F.struct(F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")))
        return (rows.select("doc_id", "digest", group.alias("_group")).select("doc_id", "digest", "_group.*")
                .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest) of every document, whole texts read once."""
    return docs.select("doc_id", text_digest(F.col("text")).alias("digest"))


def exact_copies(docs: DataFrame, index: DigestIndex, delivery: str) -> DataFrame:
    """Add (doc_id, text) documents to the index and tell which of them stay.

    Returns one row per document: doc_id, digest, keep_id (the document that stays, maybe of an
    earlier delivery), group_size (its copies in this delivery, itself included) and kept. Texts are
    equal when they differ in the length and kind of ASCII white space at most. Null and empty texts
    are equal. Rows that repeat a doc_id and its text are one document and share its fate. A row without
    a doc_id gives way to any copy that has one; if none has, all of them stay. Other columns of
    ``docs`` play no part.
    """
    digests = materialize(text_digests(docs))
    index.add(digests, delivery)
    return index.find(digests)


def copies_by_age(docs: DataFrame, folder: str, deliveries: int = 2) -> DataFrame:
    """``exact_copies`` of a whole table in a new index, the documents with smaller doc_ids delivered first.

    So the smallest doc_id of each text stays, and only the digests of one delivery are in motion at a time.
    """
    spark = docs.sparkSession
    digests = materialize(text_digests(docs))
    index = DigestIndex(spark, folder, max(8, digests.count() // BUCKET_ROWS))
    shares = [k / deliveries for k in range(1, deliveries)]
    cuts = digests.agg(F.percentile_approx("doc_id", F.array(*[F.lit(s) for s in shares]), 1000)).first()[0] or []
    part = F.lit(0)
    for cut in cuts:
        part = part + F.coalesce(F.col("doc_id") > cut, F.lit(True)).cast("int")  # those without a doc_id come last
    for k in range(deliveries):
        index.add(digests.where(part == k), f"{k:06d}")
    return index.find(digests)
