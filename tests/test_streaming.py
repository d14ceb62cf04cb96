"""Scripted micro-batches through the folder stream: output modes, resume, late data."""

from __future__ import annotations

import json
import os
from pathlib import Path

from pyspark.sql import functions as F
from placetally.sources.folders import read_json_lines
from placetally.streaming import sinks

DAY = "Sun Jul 12 {} +0000 2020"


def tweet(place, clock):
    # A made-up tweet for the test.
    return json.dumps({"user": "u", "place": place, "msg": "m", "creationTime": DAY.format(clock)})


def write_batches(folder: Path, batches, first: int = 0):
    folder.mkdir(parents=True, exist_ok=True)
    for i, batch in enumerate(batches, start=first):
        path = folder / f"batch-{i:03d}.jsonl"
        path.write_text("".join(line + "\n" for line in batch))
        when = 1_600_000_000 + 60 * i
        os.utime(path, (when, when))


def emitted(spark, out):
    rows = spark.read.parquet(str(out)).select(
        "batch_id", "country", F.date_format("window_start", "HH:mm").alias("start"), "count"
    )
    return sorted((r["batch_id"], r["country"], r["start"], r["count"]) for r in rows.collect())


SCRIPT = [
    [tweet("Japan", "10:00:00"), tweet("Japan", "10:04:59"), tweet("Paris", "10:02:00")],
    [tweet("Japan", "10:05:30")],
    [tweet("Japan", "10:01:00")],
    [tweet("Paris", "10:06:00")],
    [tweet("Japan", "10:03:00")],
    [tweet("", "10:30:00")],
]


def test_folder_backfill_reads_files_as_a_batch(spark, scratch):
    from placetally.operators.counts import count_by_place
    from placetally.operators.tweets import typed_lines, valid_tweets

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Made-up lines for the test: tweets, a blank line, an all-space line and
    # a JSON array that must not count as tweets.
    write_batches(scratch / "in", [
        SCRIPT[0] + ["", "   ", "[" + tweet("Japan", "10:01:00") + "]"],
        SCRIPT[1] + SCRIPT[2],
    ])
    lines = read_json_lines(spark, str(scratch / "in"), stream=False)
    assert lines.count() == 6
    counts = count_by_place(valid_tweets(typed_lines(lines, keep=("file_path",))))
    got = sorted((r["country"], r["window_start"].strftime("%H:%M"), r["count"]) for r in counts.collect())
    assert got == [("Japan", "10:00", 3), ("Japan", "10:05", 1), ("Paris", "10:00", 1)]


def test_snapshot_table_changes_only_when_its_data_is_written(spark, scratch):
    table = "snapshot_" + scratch.name.replace("-", "_")
    write = sinks.snapshot_writer(str(scratch / "snapshot"), table)
    write(spark.range(3), 0)
    before = spark.read.table(table)
    write(spark.range(5), 1)
    assert before.count() == 3
    assert spark.read.table(table).count() == 5


def test_upsert_merges_each_batch_and_replays_alike(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    write = sinks.upsert_writer(str(scratch / "table"), str(scratch / "staging"), ["country", "at"], "at")

    def batch(*rows):
        return spark.createDataFrame(list(rows), "country string, at string, count long").withColumn("at", F.col("at").cast("timestamp"))

    def table():
        return sorted((r["country"], r["at"].day, r["count"]) for r in spark.read.parquet(str(scratch / "table")).collect())

    write(batch(("Japan", "2026-03-02", 1), ("Peru", "2026-03-03", 2)), 0)
    assert table() == [("Japan", 2, 1), ("Peru", 3, 2)]
    for _ in range(2):  # the second time as a replay
        write(batch(("Japan", "2026-03-02", 5), ("Lima", "2026-03-02", 1)), 1)
        assert table() == [("Japan", 2, 5), ("Lima", 2, 1), ("Peru", 3, 2)]
    write(batch(), 2)
    assert len(table()) == 3


def test_only_a_missing_folder_reads_as_nothing(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    assert sinks.read_if_written(spark, str(scratch / "none"), "a int").count() == 0
    spark.range(1).write.parquet(str(scratch / "some"))
    with pytest.raises(AnalysisException):
        sinks.read_if_written(spark, str(scratch / "some"), "id long, id long")
