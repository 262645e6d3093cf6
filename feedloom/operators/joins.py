"""Joins for tables in which one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedloom.storage import materialize

# Most rows of a table that is sent to every executor.
BROADCAST_ROWS = 100_000


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Ask for a broadcast of ``df`` if it has at most ``rows`` rows; leave the choice to Spark beyond."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def spread_join(left: DataFrame, right: DataFrame, key: str, right_key: str, how: str = "inner") -> DataFrame:
    """Equi-join on text or whole-number keys of which one may hold a large share of the rows.

    Rows that an aggregate has left partitioned by the key would stay so, and Spark splits a hot
    key only in a shuffle that the join itself asks for. Joining on the inverted keys asks for one.
    """
    invert = F.reverse if isinstance(left.schema[key].dataType, StringType) else F.bitwise_not
    return left.join(right, invert(F.col(key)) == invert(F.col(right_key)), how)


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row for each value of ``key``, where rows with equal keys are copies.

    Only the keys are counted, and only rows whose key repeats are reduced, so wide rows
    without a copy are not shuffled.
    """
    again = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)
    again = small(materialize(again))
    return df.join(again, key, "left_anti").unionByName(df.join(again, key, "left_semi").dropDuplicates([key]))
