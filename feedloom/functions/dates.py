"""Calendar arithmetic and display formats on epoch seconds, independent of the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Months back from the run instant after which a feed counts as dormant (archived, red).
ARCHIVE_MONTHS = -6
# Months back from the run instant within which a feed counts as fresh (green).
FRESH_MONTHS = -2

# Status icons of the listing, keyed by freshness status.
STATUS_ICONS = {"green": ":green_circle:", "yellow": ":yellow_circle:", "red": ":red_circle:"}


def parse_instant(as_of: str | _dt.datetime | int) -> int:
    """Epoch seconds of an instant given as 'YYYY-MM-DD HH:MM:SS' (UTC), datetime or seconds."""
    if isinstance(as_of, int):
        return as_of
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of.replace("T", " ").rstrip("Z"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    return int(as_of.timestamp())


def _to_col(x: Column | int) -> Column:
    return x if isinstance(x, Column) else F.lit(x).cast("bigint")


def utc_date(seconds: Column | int) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    s = _to_col(seconds)
    return F.date_from_unix_date(F.floor(s / SECONDS_PER_DAY).cast("int"))


def shift_months(seconds: Column | int, months: int) -> Column:
    """Shift an epoch-seconds instant by calendar months, keeping day of month and time of day.

    A day that does not exist in the target month rolls forward into the next month, so
    31 August minus six months is 3 March (2 March in a leap year).
    """
    s = _to_col(seconds)
    days = F.floor(s / SECONDS_PER_DAY)
    secs = s - days * SECONDS_PER_DAY
    date = F.date_from_unix_date(days.cast("int"))
    target_month = F.add_months(F.trunc(date, "month"), months)
    shifted = F.date_add(target_month, F.dayofmonth(date) - 1)
    return F.unix_date(shifted).cast("bigint") * SECONDS_PER_DAY + secs


def freshness(latest: Column, as_of: int) -> Column:
    """'red' before the six-month cutoff, 'yellow' strictly between it and the two-month cutoff, else 'green'."""
    c6 = shift_months(as_of, ARCHIVE_MONTHS)
    c2 = shift_months(as_of, FRESH_MONTHS)
    return (F.when(latest < c6, F.lit("red"))
            .when((latest > c6) & (latest < c2), F.lit("yellow"))
            .otherwise(F.lit("green")))


def archive_flag(latest: Column, as_of: int) -> Column:
    """True when the latest episode lies strictly before the six-month cutoff."""
    return latest < shift_months(as_of, ARCHIVE_MONTHS)


def _utc_wall_clock(seconds: Column | int) -> Column:
    s = _to_col(seconds)
    days = F.floor(s / SECONDS_PER_DAY)
    secs = s - days * SECONDS_PER_DAY
    midnight = F.date_from_unix_date(days.cast("int")).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))


def long_date(seconds: Column | int) -> Column:
    """English long date in UTC with a two-digit day, e.g. 'Monday, 29 April 2024'."""
    return F.date_format(_utc_wall_clock(seconds), "EEEE, dd MMMM yyyy")


def rfc1123_utc(seconds: Column | int) -> Column:
    """RFC 1123 stamp in UTC, e.g. 'Sun, 16 Aug 2026 04:31:29 UTC'."""
    return F.date_format(_utc_wall_clock(seconds), "EEE, dd MMM yyyy HH:mm:ss 'UTC'")
