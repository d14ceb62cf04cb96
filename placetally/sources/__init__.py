"""Readers for the two topics and the input folder.

A topic is either a live Kafka topic or a Parquet dump with Kafka's record
columns standing in for it; both give the same DataFrame, batch or stream.
"""

from placetally.sources.topics import read_kafka_topic, read_topic_dump, stream_path
from placetally.sources.folders import read_line_table, read_json_lines

__all__ = [
    "read_kafka_topic",
    "read_topic_dump",
    "stream_path",
    "read_line_table",
    "read_json_lines",
]
