"""Keep expensive per-row decodes from running more than once per row.

Catalyst pushes a filter through projections by substituting each column with the
expression that defines it. Over a decode (XML, JSON, regular expressions inside
higher-order functions) that copies the decode into the filter condition, where it is
not shared with the projection that computes it again, so each row is decoded twice or,
through nested definitions, hundreds of times.

Columns that come out of a generator are new attributes with no defining expression to
substitute. Passing the rows through a one-element ``inline_outer`` therefore stops later
filters right there: they test the already computed values. The generator emits exactly
one row per input row and stays inside the same whole-stage code, so it adds no shuffle
and no copy of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, with later filters kept above the expressions that made them."""
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.inline_outer(F.array(row)))
