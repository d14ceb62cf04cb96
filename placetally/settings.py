"""Schemas, constants and the settings that shape a count."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Key of every published result record; readers select results by it.
RESULT_KEY = "country_count"

# Fields of a tweet's JSON payload, all read as text.
TWEET_FIELDS = ("user", "place", "msg", "creationTime")

# Name of the column that the JSON reader fills with text it cannot parse.
CORRUPT_COLUMN = "_corrupt"

# The fields a count needs: the place and the time.
COUNT_FIELDS = ("place", "creationTime")


def tweet_schema(fields=TWEET_FIELDS) -> T.StructType:
    """The tweet JSON schema for ``fields``, plus the corrupt-record column."""
    return T.StructType(
        [T.StructField(name, T.StringType()) for name in fields]
        + [T.StructField(CORRUPT_COLUMN, T.StringType())]
    )


TWEET_SCHEMA = tweet_schema()

# Members of a result's JSON value. They are read as they come, so that one of
# another type than expected doesn't void the others.
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("country", T.VariantType()),
        T.StructField("count", T.VariantType()),
        T.StructField("time_period", T.VariantType()),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)

# Columns of a record as a topic source yields them (Kafka's source schema).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Columns of the input folder's table form: one row per line of a file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)


@dataclass(frozen=True)
class CountSettings:
    """What a count run needs to know.

    window    tumbling window width, as a Spark duration string
    lateness  allowed lateness behind the latest event time seen
    output_mode  ``append`` (final counts), ``update`` or ``complete``
    tz        zone in which published window bounds are written
    """

    window: str = "5 minutes"
    lateness: str = "1 minute"
    output_mode: str = "append"
    tz: str = "UTC"
