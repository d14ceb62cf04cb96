"""Jobs against their DuckDB reference SQL, over whole tables including the odd copy."""

from __future__ import annotations

import duckdb
import pytest

from placetally import jobs, sql
from frames import assert_same, rows, spark_rows

CASES = [
    (jobs.tweets_with_place, sql.VALID_TWEETS),
    (jobs.tumbling_window_assign, sql.TUMBLING_WINDOWS),
    (jobs.counts_backfill, sql.COUNTS_BACKFILL),
    (jobs.hourly_place_counts, sql.HOURLY_COUNTS),
    (jobs.place_totals, sql.PLACE_TOTALS),
    (jobs.window_totals, sql.WINDOW_TOTALS),
    (jobs.top_places_per_window, sql.TOP_PLACES),
    (jobs.clock_skew_rows, sql.CLOCK_SKEW),
    (jobs.quarantine_summary, sql.QUARANTINE_SUMMARY),
    (jobs.decode_result_records, sql.DECODED_RESULTS),
    (jobs.country_lookup, sql.COUNTRY_LOOKUP),
    (jobs.country_series, sql.COUNTRY_SERIES),
    (jobs.result_dedup, sql.RESULT_DEDUP),
]


def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for table in ("tweet_records", "tweet_files", "count_records"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, job, reference):
    folder = data_root / scale
    want = duck(folder).sql(reference).df()
    got = job(spark, str(folder))
    columns = list(want.columns)
    assert sorted(columns) == sorted(got.columns)
    assert_same(spark_rows(got, columns), rows(want, columns))


def test_published_counts_match_closed_windows(spark, data_root):
    folder = data_root / "sf0.001"
    want = duck(folder).sql(sql.PUBLISHED_COUNTS).df()
    got = jobs.topic_counts_publish(spark, str(folder))
    columns = ["key", "country", "count", "window_start", "window_end"]
    assert_same(spark_rows(got, columns), rows(want, columns))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_publish_latency(spark, data_root, scale):
    folder = data_root / scale
    want = duck(folder).sql(sql.PUBLISH_LATENCY).df()
    got = jobs.publish_latency(spark, str(folder))
    columns = list(want.columns)
    assert_same(spark_rows(got, columns), rows(want, columns))


MORE_CASES = [
    (jobs.decode_tweet_records, sql.DECODED_TWEETS),
    (jobs.creation_time_parse, sql.CREATION_TIMES),
    (jobs.tweet_quarantine, sql.QUARANTINED),
    (jobs.topic_late_arrivals, sql.LATE_ARRIVALS),
    (jobs.repeated_payload_groups, sql.REPEATED_PAYLOADS),
    (jobs.encode_result_records, sql.ENCODED_RESULTS),
    (jobs.result_record_rejects, sql.RESULT_REJECTS),
    (jobs.partition_throughput, sql.PARTITION_THROUGHPUT),
    (jobs.published_vs_backfill, sql.PUBLISHED_VS_BACKFILL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", MORE_CASES, ids=[c[0].__name__ for c in MORE_CASES])
def test_job_columns_match_reference_sql(spark, data_root, scale, job, reference):
    folder = data_root / scale
    want = duck(folder).sql(reference).df()
    got = job(spark, str(folder))
    columns = list(want.columns)
    assert set(columns) <= set(got.columns)
    assert_same(spark_rows(got, columns), rows(want, columns))


FOLDER_CASES = [
    (jobs.decode_tweet_files, sql.DECODED_LINES),
    (jobs.folder_counts_backfill, sql.FOLDER_COUNTS),
    (jobs.folder_watermark_progress, sql.FOLDER_WATERMARKS),
    (jobs.folder_late_rows, sql.FOLDER_LATE_LINES),
    (jobs.folder_update_emissions, sql.FOLDER_UPDATES),
    (jobs.folder_batch_metrics, sql.FOLDER_BATCH_METRICS),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", FOLDER_CASES, ids=[c[0].__name__ for c in FOLDER_CASES])
def test_folder_job_matches_reference_sql(spark, data_root, scale, job, reference):
    folder = data_root / scale
    want = duck(folder).sql(reference).df()
    got = job(spark, str(folder))
    columns = list(want.columns)
    assert sorted(columns) == sorted(got.columns)
    assert_same(spark_rows(got, columns), rows(want, columns))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_append_replay_matches_reference_sql(spark, data_root, scale):
    from placetally.plans import folder_drops
    from placetally.sources.folders import read_line_table

    folder = data_root / scale
    want = duck(folder).sql(sql.FOLDER_EMISSIONS).df()
    got = folder_drops.append_emissions(read_line_table(spark, f"{folder}/tweet_files.parquet"))
    columns = list(want.columns)
    assert_same(spark_rows(got, columns), rows(want, columns))


def test_continuous_run_publishes_what_a_drained_run_does(spark, data_root):
    folder = str(data_root / "odd")
    columns = ["key", "value", "country", "count", "window_start", "window_end"]
    drained = spark_rows(jobs.topic_counts_publish(spark, folder), columns)
    continuous = spark_rows(jobs.continuous_counts_live(spark, folder), columns)
    assert_same(continuous, drained)
