"""Command line: run the count or a lookup.

    python -m placetally count --servers HOST:PORT --source tweets.raw \
        --target counts.out --checkpoint /shared/checkpoints/place-counts
    python -m placetally lookup --servers HOST:PORT --topic counts.out \
        --country Japan --output /shared/lookups/japan

Instead of Kafka, ``--source-path`` / ``--target-path`` / ``--topic-path``
name Parquet folders holding records with Kafka's columns. ``count`` drains
the backlog and stops unless ``--continuous`` is given; rerun it on the same
checkpoint to continue where it stopped.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from placetally.settings import CountSettings
from placetally.sources.topics import read_kafka_topic, read_topic_dump
from placetally.streaming import sinks
from placetally.streaming.counts import publish_counts
from placetally.streaming.lookup import country_matches
from placetally.streaming.sinks import KafkaTopic, TopicFolder, Trigger


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="placetally", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)

    count = commands.add_parser("count", help="count tweets per place and window, publish the counts")
    count.add_argument("--servers", help="Kafka bootstrap servers")
    count.add_argument("--source", help="tweet topic")
    count.add_argument("--target", help="result topic")
    count.add_argument("--source-path", help="Parquet folder of tweet records instead of a topic")
    count.add_argument("--target-path", help="Parquet folder for result records instead of a topic")
    count.add_argument("--checkpoint", required=True)
    count.add_argument("--window", default="5 minutes")
    count.add_argument("--lateness", default="1 minute")
    count.add_argument("--mode", default="append", choices=["append", "update", "complete"])
    count.add_argument("--tz", default="UTC", help="zone of the published window bounds")
    count.add_argument("--starting-offsets", help="default: latest with --continuous, else earliest")
    count.add_argument("--source-option", action="append", default=[], metavar="NAME=VALUE", help="option of the Kafka source")
    count.add_argument("--continuous", action="store_true", help="keep running on a processing-time trigger")
    count.add_argument("--interval", default="30 seconds")

    lookup = commands.add_parser("lookup", help="published counts for one country")
    lookup.add_argument("--country", "-c", required=True)
    lookup.add_argument("--servers", help="Kafka bootstrap servers")
    lookup.add_argument("--topic", help="result topic")
    lookup.add_argument("--topic-path", help="Parquet folder of result records instead of a topic")
    lookup.add_argument("--output", required=True, help="folder the matches are written to (Parquet)")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"placetally-{args.command}").getOrCreate()
    if args.command == "count":
        if args.source_path:
            records = read_topic_dump(spark, args.source_path, stream=True)
        else:
            offsets = args.starting_offsets or ("latest" if args.continuous else "earliest")
            options = dict(option.split("=", 1) for option in args.source_option)
            records = read_kafka_topic(spark, args.servers, args.source, offsets, options=options)
        sink = TopicFolder(args.target_path, args.target or "counts") if args.target_path else KafkaTopic(
            args.servers, args.target
        )
        settings = CountSettings(args.window, args.lateness, args.mode, args.tz)
        trigger = Trigger(drain=not args.continuous, interval=args.interval)
        query = publish_counts(records, sink, args.checkpoint, settings, trigger)
        if args.continuous:
            query.awaitTermination()
        else:
            sinks.run_to_end(query, drain=True)
    else:
        if args.topic_path:
            records = read_topic_dump(spark, args.topic_path)
        else:
            records = read_kafka_topic(spark, args.servers, args.topic, "earliest", stream=False)
        country_matches(records, args.country).write.mode("errorifexists").parquet(args.output)
