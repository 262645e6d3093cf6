"""What differs between two versions of the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import tag_list
from feedloom.schemas import CATALOG_COLUMNS

_PARTS = {"weekly_downloads_avg": ("value", "updated")}


def _text(column: str, value: Column) -> Column:
    return F.when(value.isNotNull(), tag_list(value)) if column == "tags" else value.cast("string")


def catalog_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per difference: (record_key, change, field, old_value, new_value).

    ``change`` is 'added' or 'removed' for a whole record, whose field is then empty, and 'changed'
    for every field that differs. Values are compared exactly, null tags differ from an empty
    list, and both are given as text.
    """
    fields = [(c, None) for c in CATALOG_COLUMNS[1:] if c not in _PARTS] + [(c, p) for c, parts in _PARTS.items() for p in parts]
    before, after = (df.select("record_key", F.struct(*CATALOG_COLUMNS[1:]).alias(side)) for df, side in ((old, "_old"), (new, "_new")))

    def difference(column: str, part: str | None) -> Column:
        one, two = (F.col(side)[column] if part is None else F.col(side)[column][part] for side in ("_old", "_new"))
        name = column if part is None else f"{column}.{part}"
        return F.when(~one.eqNullSafe(two), F.struct(F.lit("changed").alias("change"), F.lit(name).alias("field"),
                                                    _text(column, one).alias("old_value"), _text(column, two).alias("new_value")))

    def whole(change: str) -> Column:
        none = F.lit(None).cast("string")
        return F.array(F.struct(F.lit(change).alias("change"), F.lit("").alias("field"), none.alias("old_value"), none.alias("new_value")))

    rows = (F.when(F.col("_old").isNull(), whole("added")).when(F.col("_new").isNull(), whole("removed"))
            .otherwise(F.array_compact(F.array(*[difference(*f) for f in fields]))))
    return before.join(after, "record_key", "full_outer").select("record_key", F.inline(rows))
