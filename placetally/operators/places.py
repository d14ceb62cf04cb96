"""Views that mend or compare places: merged spellings, inferred places and trends."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetally.functions.eventtime import utc_date
from placetally.operators.counts import COUNT_COLUMNS, assign_window, count_by_place
from placetally.operators.tweets import is_valid


def _name_of(place: Column) -> Column:
    """The string member ``name`` of a place that is a JSON object; any other place as it is."""
    member = F.try_variant_get(F.when(place.startswith("{"), F.try_parse_json(place)), "$.name", "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string")).otherwise(place)


def composed(text: Column) -> Column:
    """Text in Unicode form NFC, which Spark has no function for."""

    @F.pandas_udf("string")
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")

    return normalize(text)


def merged_counts(counts: DataFrame) -> DataFrame:
    """``counts`` per place and window with the spellings of a place added up under its most frequent one.

    Spellings are of one place if they differ only in letter case, in spaces
    at their ends or in how accents are encoded. Names are worked out once for
    each spelling, not for each count. ``counts`` is read twice: pass a table.
    """
    spellings = counts.groupBy("country").agg(F.sum("count").alias("n"))
    named = spellings.withColumn("name", F.trim(composed(_name_of(F.col("country"))))).where("name <> ''")
    named = named.withColumn("folded", F.lower("name"))
    per_name = named.groupBy("folded", "name").agg(F.sum("n").alias("n"))
    best = per_name.groupBy("folded").agg(F.min(F.struct(-F.col("n"), F.col("name").alias("name")))["name"].alias("place"))
    places = named.select("country", "folded").join(best, "folded").select("country", "place")
    merged = counts.join(places, "country").groupBy(F.col("place").alias("country"), "window_start", "window_end")
    return merged.agg(F.sum("count").alias("count")).select(*COUNT_COLUMNS)


def inferred_counts(typed: DataFrame, width: str = "5 minutes") -> DataFrame:
    """country, window_start, window_end, placed and inferred: tweets that name a place, and ones that don't.

    A tweet without a place counts for the place that its user's latest valid
    tweet names, the first in code-point order if several are as late.
    ``typed`` holds all decoded records with user, place and event_time.

    A user's tweets are put in order within a day, at most one row a second,
    and each day starts with the last place of the days before it. So a user
    who sends a third of all tweets is still spread over many tasks.
    """
    valid = is_valid(F.col("place"), F.col("event_time"))
    placeless = F.coalesce(F.col("place"), F.lit("")) == ""
    seconds = (
        typed.where("user IS NOT NULL AND event_time IS NOT NULL")
        .groupBy("user", "event_time")
        .agg(F.min(F.when(valid, F.col("place"))).alias("named"), F.count_if(placeless).alias("placeless"))
        .withColumn("day", utc_date(F.col("event_time")))
    )
    earlier_days = Window.partitionBy("user").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        seconds.groupBy("user", "day")
        .agg(F.max_by("named", F.when(F.col("named").isNotNull(), F.col("event_time"))).alias("named"))
        .select("user", "day", F.last("named", ignorenulls=True).over(earlier_days).alias("carried"))
    )
    so_far = Window.partitionBy("user", "day").orderBy("event_time")
    found = (
        seconds.withColumn("latest", F.last("named", ignorenulls=True).over(so_far))
        .where("placeless > 0")
        .join(carried, ["user", "day"])
        .select(F.coalesce("latest", "carried").alias("country"), "event_time", "placeless")
        .where("country IS NOT NULL")
    )
    inferred = assign_window(found, width).select(
        "country", "window_start", "window_end", F.lit(0).alias("placed"), F.col("placeless").alias("inferred")
    )
    placed = count_by_place(typed.where(valid), width).withColumnRenamed("count", "placed").withColumn("inferred", F.lit(0))
    return placed.unionByName(inferred).groupBy("country", "window_start", "window_end").agg(
        F.sum("placed").alias("placed"), F.sum("inferred").alias("inferred")
    )


def trends(hourly: DataFrame) -> DataFrame:
    """Each place's hourly counts beside the 24 hours before and the same hour a week before.

    ``ratio`` is the count divided by the average hour of the day before, NULL
    if that day had no tweets. A place has one row an hour, so its window
    stays small however many tweets it has.
    """
    hour, order = 3600, Window.partitionBy("country").orderBy(F.unix_seconds("window_start"))
    day_before = F.coalesce(F.sum("count").over(order.rangeBetween(-24 * hour, -hour)), F.lit(0))
    week_before = F.coalesce(F.sum("count").over(order.rangeBetween(-168 * hour, -168 * hour)), F.lit(0))
    compared = hourly.select("country", "window_start", "count", day_before.alias("day_before"), week_before.alias("week_before"))
    return compared.withColumn("ratio", F.when(F.col("day_before") > 0, F.col("count") * 24 / F.col("day_before")))
