"""Contact address matching in free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address shape: local part, '@', domain labels, '.', a top-level label of 2+ letters.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

# A match may only start where the previous match ended or where the preceding character
# cannot belong to a local part. This never changes which addresses are found (a match
# inside a run of local-part characters extends to the start of that run), but it keeps
# the JVM regex engine linear on long tokens instead of retrying every offset.
_GUARDED_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))" + EMAIL_PATTERN

# Punctuation stripped from both ends of each match.
_TRIM_PATTERN = r"^[.,;!?]+|[.,;!?]+$"


def find_emails(text: Column) -> Column:
    """All non-overlapping address matches in text, in order, with punctuation trimmed.

    Returns an array (empty for text without addresses, null for null text).
    """
    matches = F.regexp_extract_all(text, F.lit(_GUARDED_PATTERN), 0)
    return F.transform(matches, lambda m: F.regexp_replace(m, _TRIM_PATTERN, ""))
