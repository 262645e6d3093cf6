"""Publishing rhythm of feeds: the days between consecutive episodes.

A feed's episodes are ordered by publish time (then episode id). A window over the whole
feed would put a feed holding a large share of all episodes into one task, so the order
is taken apart. Episodes sharing a publish time are 0 days apart, so only the distinct
times of a feed need ordering: they are counted with a map-side aggregate, then ranked
per (feed, day), at most 86,400 rows each. The first time of a day takes its predecessor
from the last time of the feed's previous day with episodes, a window over one row per
(feed, day). The gap of each time is joined back to its episodes, many to one, which
Spark's skew handling splits when one time holds very many episodes. Quartiles come from
``percentile_approx``, whose partial sketches are merged after the shuffle, so no feed's
gaps are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.dates import ARCHIVE_MONTHS, SECONDS_PER_DAY, shift_months

# Relative rank accuracy of the quartiles: the returned value's rank is within
# n / QUANTILE_ACCURACY of the exact one.
QUANTILE_ACCURACY = 10000

# A feed is slowing when its recent median gap exceeds its overall median by this factor.
SLOWING_FACTOR = 2.0


def episode_gaps(episodes: DataFrame) -> DataFrame:
    """(index_id, episode_id, date_published, gap_days) for every episode after a feed's first.

    Only episodes with a positive publish time count. Of the episodes sharing a time, the
    one with the smallest id is the gap from the feed's previous time; the others are 0.
    The first episode of a feed has no gap and no row.
    """
    e = episodes.where(F.col("date_published") > 0).select("index_id", "episode_id", "date_published")
    times = (e.groupBy("index_id", "date_published").agg(F.min("episode_id").alias("_first_id"))
             .withColumn("day", F.floor(F.col("date_published") / SECONDS_PER_DAY)))
    in_day = Window.partitionBy("index_id", "day").orderBy("date_published")
    times = times.withColumn("_prev", F.lag("date_published").over(in_day))
    days = times.groupBy("index_id", "day").agg(F.max("date_published").alias("_day_last"))
    days = days.select("index_id", "day", F.lag("_day_last").over(
        Window.partitionBy("index_id").orderBy("day")).alias("_prev_day_last"))
    times = (times.join(days, ["index_id", "day"])
             .select("index_id", "date_published", "_first_id",
                     F.coalesce(F.col("_prev"), F.col("_prev_day_last")).alias("_prev_time")))
    first = F.col("episode_id") == F.col("_first_id")
    gap = F.when(first, (F.col("date_published") - F.col("_prev_time")) / F.lit(SECONDS_PER_DAY)) \
        .otherwise(F.lit(0.0))
    return (e.join(times, ["index_id", "date_published"])
            .where(~first | F.col("_prev_time").isNotNull())
            .select("index_id", "episode_id", "date_published", gap.alias("gap_days")))


def episode_cadence(episodes: DataFrame, recent_months: int = ARCHIVE_MONTHS,
                    slowing_factor: float = SLOWING_FACTOR) -> DataFrame:
    """Per feed with a positive publish time: episode count, span and the quartiles of its gaps.

    ``recent_median_gap_days`` takes only the gaps of episodes published after the feed's
    latest episode shifted by ``recent_months`` calendar months. ``slowing`` is true when
    that recent median exceeds ``slowing_factor`` times the overall median, the sign of a
    feed drifting towards dormancy. Quartiles are null for a feed with one episode.
    """
    e = episodes.where(F.col("date_published") > 0)
    stats = e.groupBy("index_id").agg(F.count(F.lit(1)).alias("n_episodes"),
                                      F.min("date_published").alias("first_published"),
                                      F.max("date_published").alias("latest_published"))
    gaps = episode_gaps(episodes).join(stats.select("index_id", "latest_published"), "index_id")
    recent = F.when(F.col("date_published") > shift_months(F.col("latest_published"), recent_months),
                    F.col("gap_days"))
    quartiles = gaps.groupBy("index_id").agg(
        F.percentile_approx("gap_days", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("_q"),
        F.percentile_approx(recent, 0.5, QUANTILE_ACCURACY).alias("recent_median_gap_days"))
    median = F.col("_q").getItem(1)
    return (stats.join(quartiles, "index_id", "left")
            .select("index_id", "n_episodes", "first_published", "latest_published",
                    F.col("_q").getItem(0).alias("p25_gap_days"), median.alias("median_gap_days"),
                    F.col("_q").getItem(2).alias("p75_gap_days"), "recent_median_gap_days",
                    F.coalesce(F.col("recent_median_gap_days") > median * F.lit(slowing_factor),
                               F.lit(False)).alias("slowing")))
