"""The command line, run in-process over Parquet folders of records."""

from __future__ import annotations

import json

from placetally.cli import main


def test_count_then_lookup(spark, data_root, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    tables = data_root / "sf0.001"
    main([
        "count", "--source-path", str(tables / "tweet_records.parquet"),
        "--target-path", str(scratch / "counts.out"), "--checkpoint", str(scratch / "ck"), "--tz", "+08:00",
    ])
    published = spark.read.parquet(str(scratch / "counts.out"))
    values = [json.loads(bytes(r["value"]).decode()) for r in published.collect()]
    assert values and all(v["time_period"]["start"].endswith("+08:00") for v in values)

    main(["lookup", "-c", "VELORIA", "--topic-path", str(tables / "count_records.parquet"),
          "--output", str(scratch / "lookup")])
    found = spark.read.parquet(str(scratch / "lookup")).collect()
    assert found and all(r["country"].lower() == "veloria" for r in found)
