"""Decoding of the hand-written YAML record files.

YAML has no Spark reader, so each file's text is parsed on the executors with PyYAML's
composer inside ``mapInArrow``: batches of (file_name, content) go in as Arrow record
batches and typed rows come out. Composing (instead of loading) keeps every scalar as
written, so tags such as ``no``, ``on`` or ``1.10`` stay text, while still telling an
explicit null from an empty string. Everything else (scanning, duplicate detection, zero
filling, joins) runs as Spark SQL.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.workers import ship_by_value

from feedloom.operators.joins import small
from feedloom.schemas import CURATED, CURATED_FIELDS as _FIELDS
from feedloom.sources.files import scan_files

CURATED_EXTENSIONS = (".yml", ".yaml")

# YAML keys of a record, by column.
_STRING_KEYS = {"name": "name", "website": "website", "rssFeed": "rss_feed", "spotify": "spotify",
                "description": "description"}
_INT_KEYS = {"podcastIndexID": "index_id"}

_DECODED_DDL = ("name string, website string, index_id bigint, rss_feed string, spotify string, description string, "
                "tags array<string>, weekly_downloads_avg struct<value:bigint,updated:string>, error string")

_INT_TEXT = re.compile(r"[-+]?[0-9]+")
_INT64 = (-(2 ** 63), 2 ** 63 - 1)


class RecordError(ValueError):
    """A record file that does not fit the fixed schema."""


def _yaml():
    import yaml
    loader = getattr(yaml, "CSafeLoader", yaml.SafeLoader)
    return yaml, loader


def _is_null(node, yaml) -> bool:
    return isinstance(node, yaml.ScalarNode) and node.tag == "tag:yaml.org,2002:null"


def _text(node, key, yaml):
    if _is_null(node, yaml):
        return None
    if not isinstance(node, yaml.ScalarNode):
        raise RecordError(f"{key}: expected a scalar")
    return node.value


def _int(node, key, yaml):
    if _is_null(node, yaml):
        return None
    if not isinstance(node, yaml.ScalarNode) or node.style not in (None, "") \
            or not _INT_TEXT.fullmatch(node.value):
        raise RecordError(f"{key}: expected an integer")
    value = int(node.value)
    if not _INT64[0] <= value <= _INT64[1]:
        raise RecordError(f"{key}: integer out of range")
    return value


def _mapping_items(node, key, yaml):
    seen = set()
    for k, v in node.value:
        if not isinstance(k, yaml.ScalarNode):
            continue
        if k.value in seen:
            raise RecordError(f"{key}: key {k.value!r} appears twice")
        seen.add(k.value)
        yield k.value, v


def decode_record(text: str) -> dict:
    """Decode one YAML record into column values; raises RecordError on a bad file."""
    yaml, loader = _yaml()
    try:
        root = yaml.compose(text, Loader=loader)
    except yaml.YAMLError as exc:
        first = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
        raise RecordError(f"invalid YAML: {first}") from None
    if not isinstance(root, yaml.MappingNode):
        raise RecordError("not a YAML mapping")
    out: dict = {"name": None, "website": None, "index_id": None, "rss_feed": None, "spotify": None,
                 "description": None, "tags": None, "weekly_downloads_avg": None}
    for key, node in _mapping_items(root, "record", yaml):
        if key in _STRING_KEYS:
            out[_STRING_KEYS[key]] = _text(node, key, yaml)
        elif key in _INT_KEYS:
            out[_INT_KEYS[key]] = _int(node, key, yaml)
        elif key == "tags":
            if _is_null(node, yaml):
                continue
            if not isinstance(node, yaml.SequenceNode):
                raise RecordError("tags: expected a list")
            tags = []
            for item in node.value:
                value = _text(item, "tags", yaml)
                tags.append("" if value is None else value)
            out["tags"] = tags
        elif key == "weekly_downloads_avg":
            if _is_null(node, yaml):
                continue
            if not isinstance(node, yaml.MappingNode):
                raise RecordError("weekly_downloads_avg: expected a mapping")
            stat = {"value": None, "updated": None}
            for sub, sub_node in _mapping_items(node, key, yaml):
                if sub == "value":
                    stat["value"] = _int(sub_node, "weekly_downloads_avg.value", yaml)
                elif sub == "updated":
                    stat["updated"] = _text(sub_node, "weekly_downloads_avg.updated", yaml)
            out["weekly_downloads_avg"] = stat
    return out


def decode_texts(files: DataFrame) -> DataFrame:
    """Decode the ``content`` of record files; the other columns are carried along.

    ``error`` says why a text is no record. A text whose ``rejected`` column is not null
    isn't read; it fails with that reason.
    """
    kept = files.drop("content", "rejected")
    width = len(kept.columns)
    names = [*kept.columns, *_FIELDS, "error"]

    def decode(batches):
        import pyarrow as pa

        text, number = pa.string(), pa.int64()
        types = [text, text, number, text, text, text, pa.list_(text), pa.struct([("value", number), ("updated", text)])]
        for batch in batches:
            rows, errors = [], []
            for content, error in zip(batch.column(width).to_pylist(), batch.column(width + 1).to_pylist()):
                row = {}
                if error is None:
                    try:
                        row = decode_record(content or "")
                    except RecordError as exc:
                        error = str(exc)
                rows.append(row)
                errors.append(error)
            fields = [pa.array([r.get(name) for r in rows], typ) for name, typ in zip(_FIELDS, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *fields, pa.array(errors, text)], names=names)

    rejected = F.col("rejected") if "rejected" in files.columns else F.lit(None).cast("string")
    schema = T.StructType([*kept.schema, *T._parse_datatype_string(_DECODED_DDL)])
    return files.select(*kept.columns, F.col("content").cast("string"), rejected.alias("rejected")).mapInArrow(decode, schema)


def decode_curated(curated_files: DataFrame) -> DataFrame:
    """Decode every counted record file; ``error`` is null for good files and says why otherwise.

    A record key claimed by two counted files (``x.yml`` and ``x.yaml``) fails both files.
    Only names are grouped to find such keys; the texts are decoded where they lie.
    Values are not zero-filled yet (see :func:`normalize_records`).
    """
    files = scan_files(curated_files.select("file_name", "content"), CURATED_EXTENSIONS).drop("extension")
    claims = files.groupBy("record_key").agg(F.count(F.lit(1)).alias("_claims")).where("_claims > 1")
    reason = F.when(F.col("_claims").isNotNull(), F.format_string("record key '%s' is claimed by %d files", "record_key", "_claims"))
    files = files.join(small(claims), "record_key", "left").withColumn("rejected", reason)
    return decode_texts(files.select("file_name", "record_key", "content", "rejected"))


def _explain_batches(batches):
    import pyarrow as pa

    for batch in batches:
        reasons = []
        for text in batch.column("content").to_pylist():
            try:
                decode_record(text or "")
                reasons.append(None)
            except RecordError as exc:
                reasons.append(str(exc))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reasons, pa.string())], names=[*batch.schema.names, "reason"])


def explain_files(curated_files: DataFrame) -> DataFrame:
    """(file_name, content, modified) files with ``reason``: why the text of one is no record, else null."""
    files = curated_files.select("file_name", F.col("content").cast("string").alias("content"), "modified")
    return files.mapInArrow(_explain_batches, "file_name string, content string, modified timestamp, reason string")


def normalized_columns() -> list:
    """Zero-filled expressions of the eight curated fields (tags stay null when null)."""
    w = F.col("weekly_downloads_avg")
    cols = []
    for field in CURATED.fields[1:]:
        name = field.name
        if name == "tags":
            cols.append(F.col("tags"))
        elif name == "weekly_downloads_avg":
            cols.append(F.struct(F.coalesce(w.getField("value"), F.lit(0).cast("bigint")).alias("value"),
                                 F.coalesce(w.getField("updated"), F.lit("")).alias("updated"))
                        .alias(name))
        elif name == "index_id":
            cols.append(F.coalesce(F.col(name), F.lit(0).cast("bigint")).alias(name))
        else:
            cols.append(F.coalesce(F.col(name), F.lit("")).alias(name))
    return cols


def normalize_records(records: DataFrame) -> DataFrame:
    """Fill zero values: null strings become '', a null id 0, a null weekly struct (0, '').

    Tags stay null when null. Only the curated columns are kept, so unknown fields are
    dropped. Applying it twice equals applying it once.
    """
    return records.select("record_key", *normalized_columns())


def read_curated(curated_files: DataFrame) -> DataFrame:
    """Typed curated records, one per record key, with zero values filled in."""
    return normalize_records(decode_curated(curated_files).where(F.col("error").isNull()))


def curated_rejects(curated_files: DataFrame) -> DataFrame:
    """Counted record files that were set aside: (file_name, record_key, reason)."""
    return (decode_curated(curated_files).where(F.col("error").isNotNull())
            .select("file_name", "record_key", F.col("error").alias("reason")))


ship_by_value(__name__)
