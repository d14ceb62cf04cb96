"""Input-quality reports over the tweet topic.

They explain what the count does with awkward input: re-sent payloads that
it adds again, clock skew that closes windows early, late arrivals it drops,
and place spellings that a lookup merges but the count keeps apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placetally.functions.eventtime import seconds_between
from placetally.operators.tweets import decode_records, is_valid, with_event_time
from placetally.settings import COUNT_FIELDS

ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def place_variant_groups(tweets: DataFrame) -> DataFrame:
    """folded, variants, tweets: places whose spellings differ only by letter case.

    Places are first counted per exact spelling, so the folded grouping runs
    over one row per spelling rather than one per tweet.
    """
    per_spelling = tweets.groupBy("place").agg(F.count(F.lit(1)).alias("n"))
    folded = per_spelling.groupBy(F.lower(F.col("place")).alias("folded")).agg(
        F.sort_array(F.collect_list("place")).alias("variants"),
        F.sum("n").cast("bigint").alias("tweets"),
    )
    return folded.where(F.size("variants") >= 2)


def clock_skew_rows(tweets: DataFrame, ahead: str = "5 minutes") -> DataFrame:
    """Valid tweets stamped more than ``ahead`` after their arrival.

    One such event time moves the global watermark for every place, so it
    closes all open windows at once.
    """
    ahead_seconds = F.floor(seconds_between(F.col("event_time"), F.col("timestamp"))).cast("bigint")
    return tweets.where(
        F.col("event_time") > F.col("timestamp") + F.expr(f"INTERVAL {ahead}")
    ).select(
        "partition",
        "offset",
        "place",
        "event_time",
        F.col("timestamp").alias("arrival"),
        ahead_seconds.alias("ahead_seconds"),
    )


def repeated_payload_groups(records: DataFrame) -> DataFrame:
    """Values held by more than one record: first position, copies, place, valid.

    Records are grouped by the 32-byte SHA-256 digest plus the byte length of
    the value, so the shuffle moves about 40 bytes per distinct value and task
    instead of whole payloads. Copies share their bytes and so their decoded place and
    validity; the earliest copy by (timestamp, partition, offset) locates the
    group.
    """
    decoded = with_event_time(
        decode_records(
            records.where(F.col("value").isNotNull() & (F.length("value") > 0)),
            keep=("partition", "offset", "timestamp", "value"),
            fields=COUNT_FIELDS,
        )
    )
    keyed = decoded.select(
        F.unhex(F.sha2(F.col("value"), 256)).alias("digest"),
        F.length("value").alias("bytes"),
        F.struct(*[F.col(c) for c in ARRIVAL_ORDER]).alias("position"),
        "place",
        is_valid(F.col("place"), F.col("event_time")).alias("valid"),
    )
    groups = keyed.groupBy("digest", "bytes").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("position").alias("first"),
        F.first("place").alias("place"),
        F.first("valid").alias("valid"),
    )
    return groups.where(F.col("copies") >= 2).select(
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        "copies",
        "place",
        "valid",
    )


def arrival_lag_percentiles(tweets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """country, tweets, p50, p90, p99 of arrival lag in seconds, per exact place.

    ``percentile_approx`` keeps a mergeable sketch per place in each task, so a
    popular place never gathers its lags in one place; with accuracy 10,000 the
    rank error is at most 0.01% of the place's tweets, and every percentile is
    one of the place's own lag values.
    """
    lag = seconds_between(F.col("timestamp"), F.col("event_time"))
    quantiles = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    per_place = tweets.groupBy(F.col("place").alias("country")).agg(
        F.count(F.lit(1)).alias("tweets"), quantiles.alias("q")
    )
    return per_place.select(
        "country",
        "tweets",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_users_per_window(windowed: DataFrame, rsd: float | None = None) -> DataFrame:
    """country, window_start, window_end, tweets, users per place and window.

    ``users`` counts distinct non-NULL user texts. By default the count is
    exact and done in two aggregations: distinct (place, window, user)
    triples first, combined map-side, then per group. The shuffle carries one
    narrow row per distinct triple, and no group buffers a sketch.

    With ``rsd`` the count is a HyperLogLog++ estimate of that relative
    standard deviation instead, in one aggregation whose memory per group is
    fixed (about 2^(2 log2(1.106 / rsd)) six-bit registers); it is capped by
    the number of non-NULL users, which bounds the distinct count.
    """
    keys = [F.col("place").alias("country"), "window_start", "window_end"]
    if rsd is not None:
        per_group = windowed.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("tweets"),
            F.count("user").alias("_named"),
            F.approx_count_distinct("user", rsd).alias("_users"),
        )
        users = F.least(F.col("_users"), F.col("_named"))
    else:
        per_user = windowed.groupBy(*keys, "user").agg(F.count(F.lit(1)).alias("_n"))
        per_group = per_user.groupBy("country", "window_start", "window_end").agg(
            F.sum("_n").alias("tweets"), F.count("user").alias("_users")
        )
        users = F.col("_users")
    return per_group.select(
        "country",
        "window_start",
        "window_end",
        F.col("tweets").cast("bigint").alias("tweets"),
        users.cast("bigint").alias("users"),
    )


def late_arrivals(windowed: DataFrame, lateness: str = "1 minute") -> DataFrame:
    """Valid tweets whose window had closed before they arrived, in arrival order.

    A tweet is late when its window end is at or before the watermark in force
    at its arrival: the latest event time among strictly earlier arrivals, by
    (timestamp, partition, offset), minus ``lateness``.

    Tweets are first reduced to the earliest arrival of each event time within
    an arrival minute. The running maximum then needs one row per minute, and
    a tweet finds its own watermark from the maximum before its minute and the
    event times that had raised it by then. So no task orders the tweets, and
    a busy minute is combined before it is shuffled.
    """
    lag = F.expr(f"INTERVAL {lateness}")
    order = F.struct(*ARRIVAL_ORDER)
    tweets = windowed.select(
        *ARRIVAL_ORDER, "place", "event_time", "window_end", F.date_trunc("minute", "timestamp").alias("minute")
    )
    firsts = tweets.groupBy("minute", "event_time").agg(F.min(order).alias("first"))
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    tops = tweets.groupBy("minute").agg(F.max("event_time").alias("top")).withColumn("before", F.max("top").over(before))
    minutes = (
        firsts.groupBy("minute")
        .agg(F.collect_list(F.struct("event_time", "first")).alias("steps"))
        .join(tops, "minute")
        .select(
            "minute",
            "before",
            F.greatest("before", "top").alias("highest"),
            F.filter("steps", lambda s: F.col("before").isNull() | (s["event_time"] > F.col("before"))).alias("steps"),
        )
    )
    raised = F.filter("steps", lambda s: s["first"] < order)
    latest = F.greatest("before", F.array_max(F.transform(raised, lambda s: s["event_time"])))
    possible = tweets.join(minutes, "minute").where(F.col("window_end") <= F.col("highest") - lag)
    late = possible.withColumn("watermark", latest - lag).where(F.col("window_end") <= F.col("watermark"))
    return late.orderBy(*ARRIVAL_ORDER).select(
        "partition", "offset", "place", "event_time", "window_end", "watermark"
    )


def quiet_periods(records: DataFrame, at_least: str = "25 minutes") -> DataFrame:
    """quiet_from, quiet_until, seconds: stretches of ``at_least`` without any record on the topic.

    Every record counts, whatever it holds. Arrivals are reduced to the first
    and last of each minute, so only one row per minute is put in order;
    ``at_least`` must therefore be longer than a minute.
    """
    minutes = records.groupBy(F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.min("timestamp").alias("quiet_until"), F.max("timestamp").alias("last")
    )
    gaps = minutes.withColumn("quiet_from", F.lag("last").over(Window.orderBy("minute")))
    return gaps.where(F.col("quiet_until") >= F.col("quiet_from") + F.expr(f"INTERVAL {at_least}")).select(
        "quiet_from",
        "quiet_until",
        F.floor(seconds_between(F.col("quiet_until"), F.col("quiet_from"))).cast("bigint").alias("seconds"),
    )


def partition_throughput(typed: DataFrame, unit: str = "minute") -> DataFrame:
    """partition, arrival_minute, records, valid: records per topic partition and arrival minute.

    Shows how evenly the topic's partitions carry the feed and how much of it
    is countable, to size the trigger interval, the Kafka source's
    ``minPartitions`` and the shuffle partitions. ``typed`` holds every
    record with partition, timestamp, place and event_time.
    """
    valid = is_valid(F.col("place"), F.col("event_time"))
    return typed.groupBy("partition", F.date_trunc(unit, F.col("timestamp")).alias("arrival_minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(valid, F.lit(1))).alias("valid"),
    )
