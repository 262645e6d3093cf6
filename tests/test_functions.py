"""Column functions on small hand-built inputs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from feedloom.functions.dates import archive_flag, freshness, long_date, parse_instant, rfc1123_utc, shift_months
from feedloom.functions.emails import EMAIL_PATTERN, find_emails
from feedloom.operators.covers import cover_file_name


def one_column(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_display_dates(spark):
    assert one_column(spark, [1714382760], long_date, "bigint") == ["Monday, 29 April 2024"]
    t = parse_instant("2026-08-16 04:31:29")
    assert one_column(spark, [t], rfc1123_utc, "bigint") == ["Sun, 16 Aug 2026 04:31:29 UTC"]
    assert one_column(spark, [0], long_date, "bigint") == ["Thursday, 01 January 1970"]


def _epoch(s):
    return parse_instant(s)


@pytest.mark.parametrize("start,months,want", [
    ("2026-08-31 00:00:00", -6, "2026-03-03 00:00:00"),
    ("2024-08-31 00:00:00", -6, "2024-03-02 00:00:00"),
    ("2026-04-30 12:34:56", -2, "2026-03-02 12:34:56"),
    ("2026-08-16 04:31:29", -6, "2026-02-16 04:31:29"),
    ("2026-01-31 00:00:00", 1, "2026-03-03 00:00:00"),
])
def test_month_shift_rolls_overflowing_days_forward(spark, start, months, want):
    assert one_column(spark, [_epoch(start)], lambda c: shift_months(c, months), "bigint") == [_epoch(want)]


def test_archive_flag_and_freshness_at_cutoffs(spark):
    as_of = _epoch("2026-08-16 04:31:29")
    six = _epoch("2026-02-16 04:31:29")
    two = _epoch("2026-06-16 04:31:29")
    flags = one_column(spark, [six - 1, six, 0], lambda c: archive_flag(c, as_of), "bigint")
    assert flags == [True, False, True]
    status = one_column(spark, [six - 1, six, six + 1, two, two - 1, as_of + 86400],
                        lambda c: freshness(c, as_of), "bigint")
    assert status == ["red", "green", "yellow", "green", "yellow", "green"]


@pytest.mark.parametrize("text,want", [
    ("..a@example.org, A@example.org; x@y", ["a@example.org", "A@example.org"]),
    ("müller@example.org", ["ller@example.org"]),
    ("a@example.org+b@example.org", ["a@example.org", "+b@example.org"]),
    ("mail: <info@Example.COM>.", ["info@Example.COM"]),
    ("no address here", []),
])
def test_find_emails_vectors(spark, text, want):
    assert one_column(spark, [text], find_emails) == [want]


def test_find_emails_null_text(spark):
    assert one_column(spark, [None], find_emails) == [None]


def _plain_matches(s):
    trim = re.compile(r"^[.,;!?]+|[.,;!?]+$")
    return [trim.sub("", m) for m in re.findall(EMAIL_PATTERN, s)]


def test_guarded_pattern_finds_what_the_plain_pattern_finds(spark):
    rng = random.Random(7)
    alphabet = "aZ9._%+-@.com x;,!?"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["a" * 5000 + "@b.cd", "x" * 20000, "a.b.c@d.e.fg" * 50]
    got = one_column(spark, texts, find_emails)
    assert got == [_plain_matches(t) for t in texts]


def test_long_token_stays_fast(spark):
    import time

    start = time.perf_counter()
    one_column(spark, ["k" * 200000 + " end@example.org"], find_emails)
    assert time.perf_counter() - start < 20


@pytest.mark.parametrize("artwork,want", [
    ("https://x.org/a.png?t=1", "show.png"),
    ("https://x.org/a.png?v=1.2", "show.2"),
    ("https://x.org/a", "show"),
    ("https://x.org/a.png?u=b/c", "show"),
    ("", "show"),
])
def test_cover_file_name(spark, artwork, want):
    assert one_column(spark, [artwork], lambda c: cover_file_name(F.lit("show"), c)) == [want]
