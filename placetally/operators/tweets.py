"""From raw records or lines to typed tweets, valid tweets and quarantine.

A *valid tweet* is a record whose value is one JSON object with a place that
is neither NULL nor empty and a creationTime that parses. Every count is over
valid tweets; everything else can be set aside with the first reason it fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.functions.eventtime import parse_common_time, parse_creation_time
from placetally.functions.payload import bytes_to_text, decode_json_object, is_json_object, parse_once
from placetally.settings import COUNT_FIELDS, TWEET_FIELDS, tweet_schema
from placetally.sources.folders import has_text

TWEET_COLUMNS = ("user", "place", "msg", "creation_time_text")

# Output column of each JSON field.
COLUMN_OF = {"user": "user", "place": "place", "msg": "msg", "creationTime": "creation_time_text"}

# Reasons a record is not a valid tweet, in the order they are tested.
UNDECODABLE = "undecodable"
NO_PLACE = "no_place"
BAD_TIME = "bad_time"


def decode_tweets(
    df: DataFrame, text: Column, keep: Sequence[str], fields: Sequence[str] = TWEET_FIELDS
) -> DataFrame:
    """Columns ``keep``, the decoded ``fields`` and ``decodable``.

    ``text`` is the payload as text. When it is not one JSON object every
    field is NULL and ``decodable`` is false. Fields keep their unescaped text
    as it is: no trimming, case change or Unicode normalization; creationTime
    comes out as ``creation_time_text``. The whole object is always parsed, so
    ``decodable`` does not depend on ``fields``; asking only for the fields a
    job uses saves building the others (a message can be long).
    """
    parsed = decode_json_object(text, tweet_schema(fields))
    staged = df.select(*keep, parse_once(parsed).alias("_tweet"))
    ok = is_json_object(F.col("_tweet"))
    return staged.select(
        *keep,
        *[F.when(ok, F.col(f"_tweet.{name}")).alias(COLUMN_OF[name]) for name in fields],
        ok.alias("decodable"),
    )


def decode_records(
    records: DataFrame, keep: Sequence[str] = ("partition", "offset"), fields: Sequence[str] = TWEET_FIELDS
) -> DataFrame:
    """Decode each topic record's value; every record gives one row."""
    return decode_tweets(records, bytes_to_text(F.col("value")), keep, fields)


def decode_lines(
    lines: DataFrame, keep: Sequence[str] = ("file_name", "line_no"), fields: Sequence[str] = TWEET_FIELDS
) -> DataFrame:
    """Decode each line of the input folder that holds any non-space text."""
    return decode_tweets(lines.where(has_text(F.col("line"))), F.col("line"), keep, fields)


def with_event_time(decoded: DataFrame) -> DataFrame:
    """Add ``event_time`` parsed from ``creation_time_text`` (NULL if unparseable)."""
    return decoded.withColumn("event_time", parse_creation_time(F.col("creation_time_text")))


def is_valid(place: Column, event_time: Column) -> Column:
    """The valid-tweet rule: a non-empty place (one space is kept) and a time."""
    return place.isNotNull() & (place != F.lit("")) & event_time.isNotNull()


def valid_tweets(typed: DataFrame) -> DataFrame:
    """Rows of ``typed`` (with place and event_time) that are valid tweets."""
    return typed.where(is_valid(F.col("place"), F.col("event_time")))


def typed_records(
    records: DataFrame, keep: Sequence[str] = ("partition", "offset"), fields: Sequence[str] = TWEET_FIELDS
) -> DataFrame:
    """Decoded topic records with their event time, all records kept (``fields`` must hold creationTime)."""
    return with_event_time(decode_records(records, keep, fields))


def typed_lines(
    lines: DataFrame, keep: Sequence[str] = ("file_name", "line_no"), fields: Sequence[str] = TWEET_FIELDS
) -> DataFrame:
    """Decoded folder lines with their event time, all non-blank lines kept."""
    return with_event_time(decode_lines(lines, keep, fields))


def quarantine_reason(decodable: Column, place: Column, event_time: Column) -> Column:
    """First reason a decoded record is not a valid tweet; NULL for valid tweets."""
    return (
        F.when(~decodable, F.lit(UNDECODABLE))
        .when(place.isNull() | (place == F.lit("")), F.lit(NO_PLACE))
        .when(event_time.isNull(), F.lit(BAD_TIME))
    )


def quarantine(records: DataFrame) -> DataFrame:
    """Records that cannot be counted: partition, offset, reason, arrival, value_text.

    ``value_text`` is the value decoded as UTF-8 with invalid sequences
    replaced by U+FFFD, so that any record can be shown.
    """
    typed = typed_records(records, keep=("partition", "offset", "timestamp", "value"), fields=COUNT_FIELDS)
    reason = quarantine_reason(F.col("decodable"), F.col("place"), F.col("event_time"))
    return (
        typed.select(
            "partition",
            "offset",
            reason.alias("reason"),
            F.col("timestamp").alias("arrival"),
            F.make_valid_utf8(F.col("value").cast("string")).alias("value_text"),
        )
        .where(F.col("reason").isNotNull())
    )


def recovered_tweets(records: DataFrame) -> DataFrame:
    """Records quarantined for their time, with ``event_time`` read in another common form (NULL if in none).

    Columns: partition, offset, key, user, place, event_time, msg.
    """
    typed = typed_records(records, keep=("partition", "offset", "key"))
    reason = quarantine_reason(F.col("decodable"), F.col("place"), F.col("event_time"))
    late = typed.where(reason == BAD_TIME)
    return late.withColumn("event_time", parse_common_time(F.col("creation_time_text"))).select(
        "partition", "offset", "key", "user", "place", "event_time", "msg"
    )


def encode_tweets(tweets: DataFrame) -> DataFrame:
    """key, value and headers of tweet records for ``tweets``, their creationTime in the standard form.

    The headers say at which ``partition`` and ``offset`` the original lies.
    """
    payload = F.struct("user", "place", "msg", F.col("event_time").alias("creationTime"))
    value = F.to_json(payload, {"timeZone": "UTC", "timestampFormat": "EEE MMM dd HH:mm:ss Z yyyy"})
    origin = [F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in ("partition", "offset")]
    return tweets.select("key", value.cast("binary").alias("value"), F.array(*origin).alias("headers"))


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Per reason: records, first_arrival, last_arrival."""
    return quarantined.groupBy("reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
    )
