"""The versions of curated records over time, from record files in order of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.schemas import CURATED_FIELDS
from feedloom.sources.curated import CURATED_EXTENSIONS, decode_texts, normalized_columns
from feedloom.sources.files import file_extension, named_like_a_record


def decode_deliveries(deliveries: DataFrame) -> DataFrame:
    """Decoded deliveries of record files: record_key, delivery_id, arrived_at, deleted, the curated fields and error.

    Null content is a deletion. Empty files and names that aren't those of record files are left out.
    """
    extension = file_extension(F.col("file_name"))
    counted = deliveries.where(named_like_a_record(F.col("file_name")) & extension.isin(list(CURATED_EXTENSIONS))
                               & (F.col("content").isNull() | (F.length("content") > 0)))
    key = F.expr("substring(file_name, 1, length(file_name) - length(_extension))")
    files = counted.withColumn("_extension", extension).select(
        key.alias("record_key"), "delivery_id", "arrived_at", "file_name", F.col("content").isNull().alias("deleted"), "content",
        F.when(F.col("content").isNull(), F.lit("deleted")).alias("rejected"))
    decoded = decode_texts(files)
    error = F.when(~F.col("deleted"), F.col("error"))
    return decoded.withColumn("error", error)


def record_history(decoded: DataFrame) -> DataFrame:
    """One row per version of a record, with the time from which and until which it was in force.

    ``decoded`` is the output of :func:`decode_deliveries`. Rows with an error change nothing.
    Of a record's other deliveries that arrive together, the one with the largest delivery_id
    counts. A version starts when a field differs from the version in force, or when none is
    in force; it ends with the next version or a deletion.
    """
    good = decoded.where(F.col("error").isNull())
    # The fields as one value, null for a deletion; null tags differ from an empty list.
    state = F.when(~F.col("deleted"), F.struct(*normalized_columns()))
    rows = good.select("record_key", "arrived_at", "delivery_id", state.alias("state"))
    together = Window.partitionBy("record_key").orderBy("arrived_at", "delivery_id")
    by_time = Window.partitionBy("record_key").orderBy("arrived_at")
    last = rows.withColumn("_next", F.lead("arrived_at").over(together)).where(~F.col("_next").eqNullSafe(F.col("arrived_at")))
    changes = (last.withColumn("_before", F.lag("state").over(by_time))
               .where(~F.col("state").eqNullSafe(F.col("_before"))))
    versions = (changes.withColumn("valid_to", F.lead("arrived_at").over(by_time))
                .withColumn("version", F.count("state").over(by_time)).where(F.col("state").isNotNull()))
    return versions.select("record_key", "version", F.col("arrived_at").alias("valid_from"), "valid_to",
                           *[F.col("state")[c].alias(c) for c in CURATED_FIELDS])
