"""Start positions on a topic: where its history ends and a new job begins."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetally.streaming.checkpoints import remembered


def last_offsets_before(records: DataFrame, start: str) -> dict[str, int]:
    """For each topic partition, the highest offset of a record that arrived before ``start``.

    Record times may step back a little while offsets grow, so everything up
    to that offset is history. Partitions without such a record are left out.
    ``start`` is a timestamp with its zone, like ``2026-03-09T00:00:00Z``.
    """
    before = records.where(F.col("timestamp") < F.lit(start).cast("timestamp"))
    last = before.groupBy("partition").agg(F.max("offset").alias("offset"))
    return {str(r["partition"]): r["offset"] for r in last.collect()}  # a row for each topic partition


def kafka_starting_offsets(topic: str, last_offsets: dict[str, int], partitions: int) -> str:
    """The same start as Kafka's ``startingOffsets``, for a topic of ``partitions`` partitions; -2 is the earliest record."""
    first = {str(p): last_offsets[str(p)] + 1 if str(p) in last_offsets else -2 for p in range(partitions)}
    return json.dumps({topic: first})


def after_history(stream: DataFrame, history: DataFrame, start: str, checkpoint: str) -> DataFrame:
    """The records of ``stream`` that come after the history of its topic.

    ``history`` holds the topic's records as a table. It is only read when the
    checkpoint is new: the positions are kept there, and a restarted run goes
    on from its checkpoint, not from what is then the latest record.
    """
    last = remembered(stream.sparkSession, checkpoint, "start_after", lambda: last_offsets_before(history, start))
    if not last:
        return stream
    positions = F.create_map(*[F.lit(part) for p, offset in last.items() for part in (int(p), offset)])
    return stream.where(F.col("offset") > F.coalesce(positions[F.col("partition")], F.lit(-1)))
