"""Words of free text, the same for every spelling of case and accents."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.workers import ship_by_value


def without_markup(text: Column) -> Column:
    """A '<' and all up to the next '>' becomes a space."""
    return F.regexp_replace(text, "<[^>]*>", " ")


def _composed(text: Column) -> Column:
    """Letters with combining accents as single characters, as far as Unicode has them.

    Spark has no function for it. Only texts that hold a combining mark go to Python.
    """

    @F.pandas_udf("string")
    def compose(texts):
        return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))

    return F.coalesce(compose(F.when(text.rlike(r"\p{M}"), text)), text)


def words(text: Column) -> Column:
    """The runs of letters and digits of a text, in order, case folded and accents composed."""
    # Letters with two small forms or a longer capital form fold to one spelling.
    folded = F.replace(F.translate(F.lower(F.translate(text, "İ", "i")), "ς", "σ"), F.lit("ß"), F.lit("ss"))
    return F.regexp_extract_all(_composed(folded), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


ship_by_value(__name__)
