"""Windowed counts of valid tweets per place, and the views built on them.

Grouping is by exact place text: case, spaces and Unicode form all matter.
Windows are tumbling, ``[start, end)``, aligned to 1970-01-01 00:00 UTC, so
they do not depend on the session zone. Every count is a partial (map-side)
plus final hash aggregate, so a popular place is combined inside each task
before the shuffle and cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetally.functions.eventtime import utc_date

COUNT_COLUMNS = ("country", "window_start", "window_end", "count")


def assign_window(tweets: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Add window_start and window_end of the tumbling window of ``event_time``."""
    win = F.window("event_time", width)
    return tweets.withColumn("_window", win).select(
        *tweets.columns,
        F.col("_window.start").alias("window_start"),
        F.col("_window.end").alias("window_end"),
    )


def count_by_place(tweets: DataFrame, width: str = "5 minutes", lateness: str | None = None) -> DataFrame:
    """country, window_start, window_end, count over valid ``tweets``.

    With ``lateness`` the input gets an event-time watermark, which a stream
    needs to finalize windows in append mode and to evict their state; it then
    groups by Spark's window struct, which carries the watermark. A batch
    backfill leaves the watermark out, so that every window appears, and
    groups by (place, window_start, window_end) columns: the result is then
    hash-partitioned on exactly the key later joins and lookups use.
    """
    if lateness:
        return count_windows(tweets.withWatermark("event_time", lateness).withColumn("window", F.window("event_time", width)))
    windowed = assign_window(tweets.select("place", "event_time"), width)
    return windowed.groupBy(
        F.col("place").alias("country"), "window_start", "window_end"
    ).agg(F.count(F.lit(1)).alias("count"))


def count_windows(tweets: DataFrame) -> DataFrame:
    """country, window_start, window_end, count over a stream whose ``window`` carries its watermark."""
    return tweets.groupBy("window", "place").count().select(
        F.col("place").alias("country"),
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col("count"),
    )


def place_totals(tweets: DataFrame) -> DataFrame:
    """country, total: valid tweets per exact place text over all time."""
    return tweets.groupBy(F.col("place").alias("country")).agg(F.count(F.lit(1)).alias("total"))


def window_totals(counts: DataFrame) -> DataFrame:
    """window_start, window_end, tweets, places from per-place window counts.

    Built on the per-place counts, so the distinct count of places is a
    second aggregate over an already reduced table rather than a distinct
    aggregate over the raw tweets.
    """
    return counts.groupBy("window_start", "window_end").agg(
        F.sum("count").cast("bigint").alias("tweets"),
        F.count(F.lit(1)).alias("places"),
    )


def top_places(counts: DataFrame, k: int = 10) -> DataFrame:
    """window_start, window_end, rank, country, count: the k busiest places per window.

    Ranked by count descending, ties by place text in code-point order
    (Spark compares strings byte-wise in UTF-8, which is code-point order).
    A ``row_number() <= k`` filter lets Spark keep only k rows per window in
    each task before the shuffle (window group limit).
    """
    order = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("country").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "window_start", "window_end", F.col("rank").cast("int").alias("rank"), "country", "count"
    )


# '#' and the letters, marks, decimal digits and underscores after it; a mark can't come first.
HASHTAG = r"#([\p{L}\p{Nd}_][\p{L}\p{M}\p{Nd}_]*)"


def top_hashtags(tweets: DataFrame, limit: int = 10) -> DataFrame:
    """country, day, rank, tag, tweets: the hashtags that most tweets of a place use on a UTC day.

    Tags are compared in lower case and count once per tweet; ties go to the
    tag that comes first in code-point order.
    """
    tags = F.array_distinct(F.transform(F.regexp_extract_all("msg", F.lit(HASHTAG), F.lit(1)), F.lower))
    used = tweets.select(F.col("place").alias("country"), utc_date(F.col("event_time")).alias("day"), F.explode(tags).alias("tag"))
    counts = used.groupBy("country", "day", "tag").agg(F.count(F.lit(1)).alias("tweets"))
    order = Window.partitionBy("country", "day").orderBy(F.col("tweets").desc(), "tag")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    return ranked.select("country", "day", "rank", "tag", "tweets")
