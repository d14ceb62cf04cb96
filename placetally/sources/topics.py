"""Topic sources: Kafka, or a Parquet dump of a topic with the same columns."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from placetally.settings import RECORD_SCHEMA

ANY_AGE = "3650000d"  # ten thousand years: no file is too old beside the newest one


def read_kafka_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    stream: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Records of a Kafka topic: key, value, topic, partition, offset, timestamp.

    ``starting_offsets`` is ``earliest`` by default: a run that drains the
    backlog and a batch scan both need it, and batch reads refuse ``latest``.
    Continuous runs that only want new records pass ``latest``. The connector
    (``spark-sql-kafka-0-10``) must be on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if not stream:
        reader = reader.option("endingOffsets", "latest")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def stream_path(path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The file source wants a folder or a glob. A dump kept as one Parquet file
    is named by a glob that matches only that file, by bracketing its last
    character; a path that already holds glob characters is left alone.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    head, name = posixpath.split(path)
    if not name:
        return path
    return posixpath.join(head, f"{name[:-1]}[{name[-1]}]")


def read_topic_dump(
    spark: SparkSession,
    path: str,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
) -> DataFrame:
    """Records of a topic kept as Parquet with Kafka's record columns.

    As a stream, files are taken in modification order; the dump that exists
    when a run starts is its backlog and arrives in one batch unless
    ``max_files_per_trigger`` splits it. ``max_file_age`` is how much older
    than the newest file a file may be; the default leaves none out.
    """
    if not stream:
        return spark.read.schema(RECORD_SCHEMA).parquet(path)
    reader = spark.readStream.schema(RECORD_SCHEMA).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))
