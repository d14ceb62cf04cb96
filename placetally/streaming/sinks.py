"""Where streams write: a result topic, folders and tables.

Every sink here is exactly-once on replay. Kafka itself is at-least-once,
so readers of the result topic collapse repeats (``operators.results``).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Trigger:
    """How often a stream runs.

    drain     process everything available now, in as many batches as the
              source's limits ask for, then stop (``availableNow``)
    interval  otherwise, a processing-time trigger such as ``"10 seconds"``
    """

    drain: bool = True
    interval: str = "10 seconds"

    def apply(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.drain:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic to publish (key, value) records to."""

    servers: str
    topic: str

    def writer(self, records: DataFrame) -> DataStreamWriter:
        out = records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
        return (
            out.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("topic", self.topic)
        )

    def send(self, records: DataFrame) -> None:
        """Send a table of records, with their headers if it has any."""
        records.write.format("kafka").option("kafka.bootstrap.servers", self.servers).option("topic", self.topic).save()


@dataclass(frozen=True)
class TopicFolder:
    """A folder of Parquet record files standing in for a topic.

    Rows get the record columns a topic source yields for key, value and
    topic, so the folder can be read back like a topic dump. Each batch goes
    to its own ``batch_id=N`` folder, which a replayed batch overwrites, so
    the folder is exactly-once in every output mode (the file sink itself
    takes only append).
    """

    path: str
    topic: str

    def writer(self, records: DataFrame) -> DataStreamWriter:
        out = records.select(
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(self.topic).alias("topic"),
        )
        return out.writeStream.foreachBatch(batch_folder_writer(self.path))

    def send(self, records: DataFrame) -> None:
        """Append a table of records, with their headers if it has any."""
        records.withColumn("topic", F.lit(self.topic)).write.mode("append").parquet(self.path)


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Start ``writer`` with a checkpoint, trigger and output mode.

    A stateful stream takes its number of state partitions from the session's
    ``spark.sql.shuffle.partitions`` when it first starts and keeps it in its
    checkpoint for good.
    """
    writer = trigger.apply(writer.option("checkpointLocation", checkpoint).outputMode(output_mode))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_to_end(query: StreamingQuery, drain: bool) -> StreamingQuery:
    """Wait for a draining query to finish, or process what is there and stop one that runs on."""
    if drain:
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def batch_folder_writer(path: str):
    """A ``foreachBatch`` function that writes each batch to ``path/batch_id=N``.

    A replayed batch overwrites only its own folder, so the result is
    exactly-once; reading ``path`` gives every batch's rows with ``batch_id``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def snapshot_writer(path: str, table: str):
    """A ``foreachBatch`` function that makes each batch the content of the catalog table ``table``.

    Every attempt at a batch is written to a new folder under ``path``, and the
    table is pointed at it afterwards. So readers always find a whole snapshot,
    also while a batch is replayed after a crash. Of the folders that this
    writer made, it deletes those older than the snapshot before the current
    one, which readers may still be using.
    """
    made = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{path}/batch-{batch_id}-{uuid.uuid4().hex[:12]}"
        batch.write.parquet(folder)
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, folder, "parquet")
        made.append(folder)
        if len(made) > 2:
            old = spark._jvm.org.apache.hadoop.fs.Path(made.pop(0))
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)

    return write


def read_if_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet files under ``path``, or no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def upsert_writer(path: str, staging: str, keys: list[str], time: str):
    """A ``foreachBatch`` function that merges each batch into a Parquet table with one row per ``keys``.

    The table is partitioned by the UTC day of ``time``, one of the keys, and
    only days that the batch changes are read and written again. The batch is
    written to ``staging`` once, so that its state step runs once, and merged
    from there. Spark replaces a day only when all of its new files are written,
    so a day can be read while it is merged. Merging a replayed batch again
    changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.floor(F.unix_seconds(time) / 86_400).cast("int")
        staged = f"{staging}/batch_id={batch_id}"
        batch = batch.withColumn("day", day)
        batch.write.mode("overwrite").partitionBy("day").parquet(staged)
        folder = spark._jvm.org.apache.hadoop.fs.Path
        files = folder(path).getFileSystem(spark._jsc.hadoopConfiguration())
        changes = folder(staged).getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder(staged))
        days = [entry.getPath().getName() for entry in changes if entry.isDirectory()]
        if not days:
            return
        merged = changed = spark.read.schema(batch.schema).parquet(staged)
        if known := [f"{path}/{name}" for name in days if files.exists(folder(f"{path}/{name}"))]:
            table = spark.read.schema(batch.schema).option("basePath", path).parquet(*known)
            merged = table.join(changed, keys, "left_anti").select(*changed.columns).unionByName(changed)
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)

    return write


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by ``batch_folder_writer`` with their ``batch_id``."""
    return spark.read.parquet(path)
