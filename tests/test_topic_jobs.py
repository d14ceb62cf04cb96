"""Streams that start, restart, mend and compact: small made-up topics, several runs on one checkpoint."""

from __future__ import annotations

import json
import unicodedata
from collections import Counter
from datetime import datetime, timedelta, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from frames import assert_same, rows, spark_rows
from placetally import jobs, sql
from placetally.functions.eventtime import parse_common_time
from placetally.settings import RECORD_SCHEMA
from placetally.sources.topics import read_topic_dump
from placetally.streaming import sinks
from placetally.streaming.compaction import appending_writer, merge_files
from placetally.streaming.published import collect_results, stored_results

CASES = [
    (jobs.live_counts_from_latest, sql.COUNTS_AFTER_START),
    (jobs.window_width_change, sql.COUNTS_OF_CHANGED_WIDTH),
    (jobs.trusted_counts_publish, sql.TRUSTED_COUNTS),
    (jobs.published_results_table, sql.DISTINCT_RESULTS),
    (jobs.typed_tweets_compaction, sql.TYPED_TWEETS),
    (jobs.stream_state_size, sql.STATE_SIZES),
    (jobs.place_trends, sql.PLACE_TRENDS),
    (jobs.inferred_place_counts, sql.INFERRED_COUNTS),
]
NOON = datetime(2026, 3, 9, 12, tzinfo=timezone.utc)


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, job, reference):
    folder = data_root / "odd"
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for table in ("tweet_records", "count_records"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    want = con.sql(reference).df()
    got = job(spark, str(folder))
    assert sorted(want.columns) == sorted(got.columns)
    assert_same(spark_rows(got, list(want.columns)), rows(want, list(want.columns)))


class Topic:
    """A folder of made-up records that grows with every call of ``add``."""

    def __init__(self, spark, path):
        self.spark, self.path, self.next = spark, str(path), 0

    def add(self, *tweets, partition=0):
        """Tweets as (place, minutes after noon, minutes of arrival)."""
        records = []
        for place, event, arrival in tweets:
            time = (NOON + timedelta(minutes=event)).strftime("%a %b %d %H:%M:%S +0000 %Y")
            value = json.dumps({"user": "u", "place": place, "msg": "m", "creationTime": time})
            records.append((None, value.encode(), "tweets", partition, self.next, NOON + timedelta(minutes=arrival), 0))
            self.next += 1
        self.spark.createDataFrame(records, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def stream(self):
        return read_topic_dump(self.spark, self.path, stream=True)


def published(spark, sink):
    found = jobs.published_results(spark, sink.path).collect()
    return sorted((r["country"], round((r["window_start"].timestamp() - NOON.timestamp()) / 60), r["count"]) for r in found)


def results_topic(spark, path, *counts, first=0):
    records = []
    for at, (country, count, zone) in enumerate(counts, first):
        start, end = ("2026-03-09T12:00:00.000Z", "2026-03-09T12:05:00.000Z") if zone == "Z" else (
            "2026-03-09T20:00:00.000+08:00", "2026-03-09T20:05:00.000+08:00")
        value = json.dumps({"country": country, "count": count, "time_period": {"start": start, "end": end}})
        records.append((b"country_count", value.encode(), "counts", 0, at, NOON, 0))
    spark.createDataFrame(records, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def scanned(df):
    """Rows that the Parquet scans of a collected DataFrame gave to the plan above them."""
    df.collect()
    leaves, found = df._jdf.queryExecution().executedPlan().collectLeaves(), 0
    for i in range(leaves.size()):
        metric = leaves.apply(i).metrics().get("numOutputRows")
        found += metric.get().value() if metric.isDefined() else 0
    return found


def test_results_are_stored_once_and_lookups_skip_files(spark, scratch):
    path, checkpoint, topic = str(scratch / "table"), str(scratch / "ck"), str(scratch / "topic")

    def run():
        sinks.run_to_end(collect_results(read_topic_dump(spark, topic, stream=True), path, checkpoint), drain=True)

    results_topic(spark, topic, ("Lima", 3, "Z"), ("Lima", 3, "+"), ("LIMA", 3, "Z"), (None, 3, "Z"), ("Peru", 1, "Z"))
    run()
    results_topic(spark, topic, ("Lima", 3, "+"), ("Lima", 4, "Z"), ("Oslo", 1, "Z"), first=5)
    run()
    run()
    found = sorted((r["country"], r["count"]) for r in stored_results(spark, path).collect())
    assert found == [("LIMA", 3), ("Lima", 3), ("Lima", 4), ("Oslo", 1), ("Peru", 1)]
    assert sorted(r["country"] for r in stored_results(spark, path, "lima").collect()) == ["LIMA", "Lima", "Lima"]
    # 'mali' lies between stored countries, so that least and greatest values don't rule it out.
    assert scanned(stored_results(spark, path)) == 5
    assert scanned(stored_results(spark, path, "mali")) == 0


def test_merging_files_keeps_every_row_for_every_reader(spark, scratch):
    view, path = "merged_" + scratch.name.replace("-", "_"), str(scratch / "table")
    write = appending_writer(view, path, merge_every=100)
    for batch in range(4):
        write(spark.range(10 * batch, 10 * batch + 10), batch)
    early = spark.read.table(view)
    files = len(early.inputFiles())
    merge_files(spark, view, path)
    write(spark.range(40, 50), 4)
    write(spark.range(40, 50), 4)  # replayed after a crash
    assert sorted(r["id"] for r in early.collect()) == list(range(40))
    assert sorted(r["id"] for r in spark.read.table(view).collect()) == list(range(50))
    assert len(spark.read.table(view).inputFiles()) < files
    merge_files(spark, view, path)
    assert spark.read.table(view).count() == 50


def test_a_replayed_snapshot_leaves_the_current_folder_alone(spark, scratch):
    table = "snapshot_" + scratch.name.replace("-", "_")
    write = sinks.snapshot_writer(str(scratch / "snapshot"), table)
    write(spark.range(3), 0)
    current = spark.read.table(table).inputFiles()
    sinks.snapshot_writer(str(scratch / "snapshot"), table)(spark.range(3), 0)  # by a new run
    assert spark.read.parquet(*current).count() == spark.read.table(table).count() == 3
    assert set(current).isdisjoint(spark.read.table(table).inputFiles())


def test_upsert_computes_each_batch_once(spark, scratch):
    runs = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        runs.add(1)
        return value

    write = sinks.upsert_writer(str(scratch / "table"), str(scratch / "staging"), ["id", "at"], "at")
    batch = spark.range(20).select(counted("id").alias("id"), F.timestamp_seconds(F.col("id") * 86_400).alias("at"))
    write(batch, 0)
    assert runs.value == 20 and spark.read.parquet(str(scratch / "table")).count() == 20


def test_upsert_writes_merged_rows_once(spark, scratch):
    write = sinks.upsert_writer(str(scratch / "table"), str(scratch / "staging"), ["id", "at"], "at")
    for batch_id in range(2):
        write(spark.range(batch_id, 20).select("id", F.timestamp_seconds(F.col("id")).alias("at")), batch_id)
    staged = spark.read.option("recursiveFileLookup", "true").parquet(str(scratch / "staging"))
    assert staged.count() == 20 + 19 and spark.read.parquet(str(scratch / "table")).count() == 20


def test_common_times(spark):
    texts = {
        "Mon Mar 02 10:11:12 +0000 2026": 1772446272, " Mon Mar 2 18:11:12 +0800 2026 ": 1772446272,
        "2026-03-02T10:11:12Z": 1772446272, "1772446272999": 1772446272, "177244627299": None, "2026-03-02T10:11:12": None,
        "2026-02-30T10:11:12Z": None, "Mon Feb 30 10:11:12 +0000 2026": None, "2026-03-02T24:00:00Z": None, "n/a": None, "": None,
    }
    frame = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    found = {r[0]: r[1] for r in frame.select("text", F.unix_seconds(parse_common_time(F.col("text")))).collect()}
    assert found == texts | {None: None}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merged_places_equal_plain_python(spark, data_root, scale):
    folder = str(data_root / scale)
    counts = jobs.counts_backfill(spark, folder).collect()

    def tidy(place):
        try:
            name = json.loads(place)["name"]
            place = name if isinstance(name, str) else place
        except (ValueError, KeyError, TypeError):
            pass
        return unicodedata.normalize("NFC", place).strip(" ")

    names = Counter()
    for r in counts:
        names[tidy(r["country"])] += r["count"]
    shown = {}
    for name in sorted(names, key=lambda n: (-names[n], n)):
        shown.setdefault(name.lower(), name)
    want = Counter()
    for r in counts:
        if name := tidy(r["country"]):
            want[shown[name.lower()], r["window_start"], r["window_end"]] += r["count"]
    found = jobs.merged_place_counts(spark, folder).collect()
    assert {tuple(r)[:3]: r["count"] for r in found} == want and len(found) == len(want)


def test_recovered_tweets_are_valid_and_the_rest_stays(spark, data_root):
    folder = str(data_root / "odd")
    sent = jobs.quarantine_redrive(spark, folder)
    before = jobs.tweet_quarantine(spark, folder).where("reason = 'bad_time'")
    decoded = jobs.decode_tweet_records(spark, folder).join(before, ["partition", "offset"], "left_semi")
    want = decoded.withColumn("event_time", parse_common_time(F.col("creation_time_text"))).where("event_time IS NOT NULL")
    columns = ["partition", "offset", "user", "place", "event_time", "msg"]
    assert sent.count() > 0
    assert_same(spark_rows(sent, columns), spark_rows(want, columns))


def test_users_by_period_are_close(spark, data_root):
    folder = str(data_root / "odd")
    tweets = jobs.tweets_with_place(spark, folder).withColumn("day", F.expr("DATE '1970-01-01' + CAST(floor(unix_seconds(event_time) / 86400) AS INT)"))
    exact = {}
    for period, start in (("day", F.col("day")), ("week", F.trunc("day", "week"))):
        for r in tweets.groupBy("place", start.alias("start")).agg(F.count("*"), F.countDistinct("user")).collect():
            exact[r[0], period, r[1]] = tuple(r)[2:]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.distinct_users_by_period(spark, folder).collect()}
    assert found.keys() == exact.keys() and all(found[k][0] == exact[k][0] for k in exact)
    far = [k for k in exact if abs(found[k][1] - exact[k][1]) > max(1, 0.05 * exact[k][1])]
    assert len(far) <= 0.01 * len(exact)
