"""How much state a counting stream holds, read from the state that Spark itself keeps in the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def open_groups(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """open_groups and oldest_window (NULL if there are none) after a batch: the (place, window) groups held.

    Spark keeps the state of the last 100 batches
    (``spark.sql.streaming.minBatchesToRetain``); older ones can't be read.
    """
    state = spark.read.format("statestore").option("batchId", batch_id).load(checkpoint)
    return state.agg(F.count(F.lit(1)).alias("open_groups"), F.min("key.window.start").alias("oldest_window"))
