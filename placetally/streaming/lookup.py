"""Following the result topic, and the typed-tweet table stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placetally.operators.results import decode_result_records, for_country
from placetally.operators.tweets import typed_records
from placetally.sources.topics import read_kafka_topic
from placetally.streaming import sinks
from placetally.streaming.sinks import Trigger

TYPED_COLUMNS = ("partition", "offset", "user", "place", "event_time", "msg")
LOOKUP_COLUMNS = ("partition", "offset", "country", "count", "window_start", "window_end")


def country_matches(records: DataFrame, country: str) -> DataFrame:
    """Result records for ``country``, case-insensitively; batch or stream.

    Records that do not decode never match and never stop the scan. No
    aggregation or watermark is involved, so a stream keeps no state.
    """
    return for_country(decode_result_records(records), country).select(*LOOKUP_COLUMNS)


def follow_country(
    records: DataFrame,
    country: str,
    output: str,
    checkpoint: str,
    trigger: Trigger = Trigger(drain=False),
) -> StreamingQuery:
    """Append every new matching result for ``country`` to the folder ``output``."""
    writer = country_matches(records, country).writeStream.format("parquet").option("path", output)
    return sinks.start(writer, checkpoint, trigger, "append", name=None)


def typed_tweets(records: DataFrame) -> DataFrame:
    """Every record as a typed tweet: partition, offset, user, place, event_time, msg."""
    return typed_records(records).select(*TYPED_COLUMNS)


def sink_typed_tweets(
    records: DataFrame,
    table: str,
    path: str,
    checkpoint: str,
    trigger: Trigger = Trigger(drain=False, interval="5 seconds"),
) -> StreamingQuery:
    """Append typed tweets to the catalog table ``table`` (data at ``path``) on a fixed trigger."""
    writer = (
        typed_tweets(records)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return trigger.apply(writer).toTable(table)


def lookup_on_topic(spark: SparkSession, servers: str, topic: str, country: str) -> DataFrame:
    """Every result for ``country`` in the retained history of a Kafka result topic (batch)."""
    return country_matches(read_kafka_topic(spark, servers, topic, "earliest", stream=False), country)
