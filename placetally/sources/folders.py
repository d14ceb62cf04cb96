"""The input folder: JSON-lines files of tweets dropped in over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placetally.settings import LINE_SCHEMA
from placetally.sources.topics import ANY_AGE


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """The folder in table form: file_name, line_no, modified, line."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def has_text(line: Column) -> Column:
    """True for a line holding at least one non-white-space character."""
    return line.isNotNull() & line.rlike("\\S")


def read_json_lines(
    spark: SparkSession,
    folder: str,
    stream: bool = True,
    max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
) -> DataFrame:
    """Lines of the folder's files, with the file and its modification time.

    Files are read as text, one row per line, and decoded later with the
    fixed tweet schema (``operators.tweets.decode_tweets``). Reading them as
    text keeps a JSON array on one line from turning into several tweets, and
    lets a bad line be decoded to NULLs instead of failing the batch. Lines
    without any non-space character are skipped. As a stream, files are taken
    in modification order, at most ``max_files_per_trigger`` per batch; ``max_file_age`` is how much
    older than the newest file a file may be, and the default leaves none out.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("text").option("lineSep", "\n")
    if stream:
        reader = reader.option("maxFileAge", max_file_age)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(folder)
    return lines.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified"),
    ).where(has_text(F.col("line")))
