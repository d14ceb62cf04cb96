"""A lasting table of published results: each one once, however often the topic delivers it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placetally.functions.eventtime import utc_date
from placetally.operators.results import complete_results, decode_result_records
from placetally.streaming import sinks
from placetally.streaming.sinks import Trigger

RESULT = ["country", "window_start", "window_end", "count"]
STORED = "country string, window_start timestamp, window_end timestamp, count bigint, country_lower string, day date, batch_id bigint"


def new_results_writer(path: str):
    """A ``foreachBatch`` function that appends the results of a batch that the table doesn't hold yet.

    A result is looked for among those of its own day, so a batch reads the
    days that it touches and not the whole table, and no state grows with it.
    Each batch has a folder of its own, which a replay writes again. Files are
    in the order of ``country_lower`` and hold a Bloom filter on it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = f"{path}/batch_id={batch_id}"
        results = batch.dropDuplicates(RESULT).withColumn("country_lower", F.lower("country"))
        results = results.withColumn("day", utc_date(F.col("window_start"))).persist()
        days = [r["day"] for r in results.select("day").distinct().collect()]  # a batch spans few days
        known = sinks.read_if_written(batch.sparkSession, path, STORED).where(F.col("day").isin(days) & (F.col("batch_id") != batch_id))
        (
            results.join(known, RESULT, "left_anti")
            .hint("rebalance", "day")  # files of a day together, of even size
            .sortWithinPartitions("day", "country_lower", "window_start")
            .write.mode("overwrite").partitionBy("day")
            .option("parquet.bloom.filter.enabled#country_lower", "true")
            .parquet(stored)
        )
        results.unpersist()

    return write


def collect_results(records: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Follow the result topic and append every complete result that is new to the table at ``path``."""
    results = complete_results(decode_result_records(records)).select(*RESULT)
    return sinks.start(results.writeStream.foreachBatch(new_results_writer(path)), checkpoint, trigger)


def stored_results(spark: SparkSession, path: str, country: str | None = None) -> DataFrame:
    """The table's results, or those of one country, whatever its letter case.

    Spark hands the comparison to the files: row groups whose least and
    greatest country or whose Bloom filter rule it out aren't read.
    """
    stored = sinks.read_if_written(spark, path, STORED)
    if country is not None:
        stored = stored.where(F.col("country_lower") == F.lower(F.lit(country)))
    return stored.select(*RESULT)
