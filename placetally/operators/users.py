"""Distinct users over any period, from small summaries that can be stored and added up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.functions.eventtime import utc_date

# Registers of a sketch as a power of two: 8,192 give a standard error of about 1.2 percent, in at most 8 KB.
PRECISION = 13


def user_summaries(windowed: DataFrame) -> DataFrame:
    """country, window_start, tweets and a HyperLogLog sketch of the users, for every place and window.

    Tweets without a user count, but add nobody to the sketch.
    """
    user = F.when(F.col("user").isNotNull(), F.xxhash64("user"))  # an empty name is a user, too
    return windowed.groupBy(F.col("place").alias("country"), "window_start").agg(
        F.count(F.lit(1)).alias("tweets"), F.hll_sketch_agg(user, PRECISION).alias("users")
    )


def users_by_period(summaries: DataFrame) -> DataFrame:
    """country, period ('day' or 'week'), period_start, tweets and estimated users, from summaries alone.

    Days are UTC dates and weeks start on Monday. A user counts once in a
    period, in however many of its windows they tweet.
    """
    day = utc_date(F.col("window_start"))
    periods = F.array(
        F.struct(F.lit("day").alias("period"), day.alias("period_start")),
        F.struct(F.lit("week").alias("period"), F.trunc(day, "week").alias("period_start")),
    )
    return (
        summaries.select("country", "tweets", "users", F.inline(periods))
        .groupBy("country", "period", "period_start")
        .agg(F.sum("tweets").alias("tweets"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))
    )
