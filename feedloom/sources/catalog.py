"""Decoding of the stored catalog: one multi-line JSON object per file.

Each file is parsed once into a VARIANT with ``try_parse_json`` (invalid JSON, including
duplicate keys, gives null) and the fields are read from it by exact, case-sensitive path.
The parsed value is kept behind ``computed_once`` so that filters on the error or on any
field read the VARIANT instead of parsing the file again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.barrier import computed_once
from feedloom.schemas import CATALOG_FILE_FIELDS
from feedloom.sources.files import scan_files

CATALOG_EXTENSIONS = (".json",)

_ZERO = {"string": "", "bigint": 0, "boolean": False}
_TYPES = {"name": "string", "slug": "string", "website": "string", "index_id": "bigint",
          "rss_feed": "string", "spotify": "string", "description": "string",
          "episode_count": "bigint", "latest_published": "bigint", "archive": "boolean",
          "itunes_id": "bigint", "image": "string"}


def is_object(v: Column) -> Column:
    """True when a VARIANT holds a JSON object."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def with_json(df: DataFrame, text: Column, name: str = "v") -> DataFrame:
    """Add the VARIANT of a text that is one whole JSON value; null for anything else.

    The JSON parser stops at the end of the first value. The text is parsed as a member between
    a brace and another member, so whatever follows its value breaks the object or adds a key.
    """
    wrapped = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit(',"e":1}')))
    parsed = computed_once(df.withColumn("_json", wrapped))
    keys = F.map_keys(F.try_variant_get("_json", "$", "map<string,variant>"))
    whole = F.when(F.size(keys) == 2, F.try_variant_get("_json", "$.v", "variant"))
    return computed_once(parsed.withColumn(name, whole).drop("_json"))


def _field(v: Column, path: str, typ: str) -> Column:
    return F.try_variant_get(v, path, typ)


def catalog_columns(v: Column) -> list[Column]:
    """Typed catalog columns read from a parsed catalog object, zero-filled."""
    cols = []
    for col, file_field in CATALOG_FILE_FIELDS.items():
        path = f"$.{file_field}"
        if col == "tags":
            cols.append(_field(v, path, "array<string>").alias("tags"))
        elif col == "weekly_downloads_avg":
            cols.append(F.struct(
                F.coalesce(_field(v, path + ".value", "bigint"), F.lit(0).cast("bigint")).alias("value"),
                F.coalesce(_field(v, path + ".updated", "string"), F.lit("")).alias("updated"),
            ).alias(col))
        else:
            typ = _TYPES[col]
            cols.append(F.coalesce(_field(v, path, typ), F.lit(_ZERO[typ]).cast(typ)).alias(col))
    return cols


def decode_catalog(catalog_files: DataFrame) -> DataFrame:
    """Decode every counted catalog file; ``error`` is null for one valid JSON object."""
    files = scan_files(catalog_files.select("file_name", "content"), CATALOG_EXTENSIONS)
    parsed = with_json(files, F.col("content").cast("string")).select("file_name", "record_key", "v")
    error = (F.when(F.col("v").isNull(), F.lit("invalid JSON"))
             .when(~is_object(F.col("v")), F.lit("not a JSON object")))
    return parsed.select("file_name", "record_key", *catalog_columns(F.col("v")), error.alias("error"))


def read_catalog(catalog_files: DataFrame) -> DataFrame:
    """Typed catalog rows, one per stored record file that holds one valid JSON object."""
    return decode_catalog(catalog_files).where(F.col("error").isNull()).drop("file_name", "error")


def catalog_rejects(catalog_files: DataFrame) -> DataFrame:
    """Counted catalog files that were set aside: (file_name, record_key, reason)."""
    return (decode_catalog(catalog_files).where(F.col("error").isNotNull())
            .select("file_name", "record_key", F.col("error").alias("reason")))
