"""Order-insensitive comparison of Spark results with DuckDB results."""

import datetime as dt
import decimal

from pyspark.sql import Row

TABLES = ("curated_files", "catalog_files", "feed_lookups", "episode_items", "feed_documents",
          "cover_downloads", "cover_assets")


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.timestamp()
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    return v


def rows_of(df):
    return sorted((norm(r) for r in df.collect()), key=repr)


def duckdb_rows(tables_dir, sql):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return sorted((norm(r) for r in con.execute(sql).fetchall()), key=repr)
