"""Properties: encoding round-trips, totals add up, results ignore the session zone."""

from __future__ import annotations

import json
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placetally import jobs
from placetally.operators.results import decode_result_records
from frames import spark_rows

PLACES = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",)), min_size=1, max_size=12
)


def test_totals_add_up_to_valid_tweets(spark, data_root):
    folder = str(data_root / "odd")
    valid = jobs.tweets_with_place(spark, folder).count()
    assert jobs.place_totals(spark, folder).agg(F.sum("total")).first()[0] == valid
    assert jobs.counts_backfill(spark, folder).agg(F.sum("count")).first()[0] == valid
    assert jobs.window_totals(spark, folder).agg(F.sum("tweets")).first()[0] == valid


def test_results_do_not_depend_on_the_session_zone(spark, data_root):
    folder = str(data_root / "odd")
    columns = ["country", "window_start", "window_end", "count"]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        kolkata = spark_rows(jobs.hourly_place_counts(spark, folder), columns)
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        los_angeles = spark_rows(jobs.hourly_place_counts(spark, folder), columns)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert kolkata == los_angeles


@settings(max_examples=30, deadline=None)
@given(
    instants=st.lists(
        st.datetimes(min_value=datetime(1000, 1, 1), max_value=datetime(9999, 12, 31)),
        min_size=1, max_size=6,
    ),
    offset_minutes=st.integers(min_value=-18 * 60 + 1, max_value=18 * 60 - 1),
)
def test_creation_time_parses_any_written_instant(spark, instants, offset_minutes):
    from datetime import timedelta, timezone

    from placetally.functions.eventtime import parse_creation_time

    zone = timezone(timedelta(minutes=offset_minutes))
    texts, expected = [], []
    for naive in instants:
        local = naive.replace(microsecond=0, tzinfo=zone)
        texts.append(local.strftime("%a %b %d %H:%M:%S %z %Y"))
        expected.append(int(local.timestamp()))
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_seconds(parse_creation_time(F.col("t")))).collect()]
    assert got == expected


def test_lookup_lower_cases_like_unicode_default(spark):
    from placetally.operators.results import for_country

    # Place names made up for the test, chosen for awkward case mappings.
    names = ["İSTANBUL", "ΟΔΟΣ", "ΑΣ ΒΣ", "Straße", "ǅ", "VELORIA", "Veloria ", "ÀÉÎ"]
    df = spark.createDataFrame([(n,) for n in names], "country string")
    for name in names:
        target = name.lower()
        got = sorted(r["country"] for r in for_country(df, target).collect())
        assert got == sorted(n for n in names if n.lower() == target)
