"""Decoding, parsing and the valid-tweet rule against plain-Python statements of them."""

from __future__ import annotations

import pandas as pd
import pytest

from placetally import jobs
from brute import decode, micros, parse_creation_time, typed_records, utf8
from frames import assert_same, spark_rows
from collections import Counter

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_decode_tweet_records(spark, data_root, scale):
    folder = data_root / scale
    records = pd.read_parquet(folder / "tweet_records.parquet")
    want = Counter()
    for rec in records.itertuples(index=False):
        d = decode(utf8(rec.value))
        want[(rec.partition, rec.offset, d["user"], d["place"], d["msg"], d["creation_time_text"])] += 1
    got = spark_rows(jobs.decode_tweet_records(spark, str(folder)),
                     ["partition", "offset", "user", "place", "msg", "creation_time_text"])
    assert_same(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_creation_time_parse(spark, data_root, scale):
    folder = data_root / scale
    typed = typed_records(pd.read_parquet(folder / "tweet_records.parquet"))
    want = Counter(
        (r.partition, r.offset, r.creation_time_text, micros(r.event_time))
        for r in typed.itertuples(index=False)
    )
    got = spark_rows(jobs.creation_time_parse(spark, str(folder)),
                     ["partition", "offset", "creation_time_text", "event_time"])
    assert_same(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_decode_tweet_files(spark, data_root, scale):
    folder = data_root / scale
    lines = pd.read_parquet(folder / "tweet_files.parquet")
    want = Counter()
    for line in lines.itertuples(index=False):
        if line.line is None or not line.line.strip(" \t\r\n\x0b\x0c"):
            continue
        d = decode(line.line)
        want[(line.file_name, line.line_no, d["user"], d["place"], d["msg"], d["creation_time_text"])] += 1
    got = spark_rows(jobs.decode_tweet_files(spark, str(folder)),
                     ["file_name", "line_no", "user", "place", "msg", "creation_time_text"])
    assert_same(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_reasons(spark, data_root, scale):
    folder = data_root / scale
    typed = typed_records(pd.read_parquet(folder / "tweet_records.parquet"))
    want = Counter()
    for r in typed.to_dict("records"):
        if not r["decodable"]:
            reason = "undecodable"
        elif r["place"] is None or r["place"] == "":
            reason = "no_place"
        elif pd.isna(r["event_time"]):
            reason = "bad_time"
        else:
            continue
        want[(r["partition"], r["offset"], reason, micros(r["timestamp"]))] += 1
    got = spark_rows(jobs.tweet_quarantine(spark, str(folder)), ["partition", "offset", "reason", "arrival"])
    assert_same(got, want)


CREATION_TIMES = [
    # (text, expected UTC text or None); the weekday is never checked.
    ("Sun Jul 12 19:46:10 +0000 2020", "2020-07-12 19:46:10"),
    ("Sun Jul 12 12:05:00 +0000 2020", "2020-07-12 12:05:00"),
    ("Sun Jul 12 00:05:00 +0000 2020", "2020-07-12 00:05:00"),
    ("Mon Jul 13 03:46:10 +0800 2020", "2020-07-12 19:46:10"),
    ("Fri Jul 12 19:46:10 +0000 2020", "2020-07-12 19:46:10"),
    ("Sun Jul 12 19:46:10 -0530 2020", "2020-07-13 01:16:10"),
    ("Sun Feb 30 01:00:00 +0000 2020", None),
    ("Sun Jul 12 24:00:00 +0000 2020", None),
    ("Sun Jul 5 19:46:10 +0000 2020", None),
    ("Sun JUL 12 19:46:10 +0000 2020", None),
    (" Sun Jul 12 19:46:10 +0000 2020", None),
    ("Sun Jul 12 19:46:10 +0000 20201", None),
    ("Sun Jul 12 19:46:10 +00:00 2020", None),
    ("2020-07-12T19:46:10Z", None),
    ("1594583170000", None),
    ("n/a", None),
    ("junk", None),
    ("", None),
    (None, None),
]


def test_creation_time_edge_cases(spark):
    from pyspark.sql import functions as F
    from placetally.functions.eventtime import parse_creation_time as parse

    df = spark.createDataFrame([(t,) for t, _ in CREATION_TIMES], "t string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = [
            r["utc"]
            for r in df.select(
                F.date_format(F.to_utc_timestamp(parse(F.col("t")), "Asia/Kolkata"), "yyyy-MM-dd HH:mm:ss").alias("utc")
            ).collect()
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [want for _, want in CREATION_TIMES]
    for text, want in CREATION_TIMES:
        parsed = parse_creation_time(text)
        assert (parsed.strftime("%Y-%m-%d %H:%M:%S") if parsed else None) == want


# Payloads made up for the test, several deliberately malformed.
AT = '"creationTime":"Sun Jul 12 19:46:10 +0000 2020"'
PAYLOADS = [
    # (payload, place it is counted under, or None when dropped)
    ('{"place":"Japan",' + AT + "}", "Japan"),
    ('{"place":"Japan","lang":"ja",' + AT + "}", "Japan"),
    ('{"place":"JAPAN",' + AT + "}", "JAPAN"),
    ('{"place":" ",' + AT + "}", " "),
    ('{"place":"S\u00e3o \\"P\\"",' + AT + "}", 'São "P"'),
    ('{"place":{"name":"Tokyo"},' + AT + "}", '{"name":"Tokyo"}'),
    ('  {"place":"Japan",' + AT + "}\n", "Japan"),
    ('{"place":"",' + AT + "}", None),
    ('{"place":null,' + AT + "}", None),
    ('{"Place":"Japan",' + AT + "}", None),
    ('{"place":"Japan"}', None),
    ('{"place":"Japan",', None),
    ('[{"place":"Japan",' + AT + "}]", None),
    ("{'place':'Japan'," + AT.replace('"', "'") + "}", None),
    ('{"place":"Japan",' + AT + "} trailing", None),
    ('{"place":"Japan",' + AT + "} trailing}", None),
    ('{"place":"Japan",' + AT + '}{"place":"Peru"}', None),
    ('{"place":"Japan",' + AT + '},{"place":"Peru"}', None),
    ("plain text", None),
    ("", None),
]


def test_payload_edge_cases(spark):
    from pyspark.sql import functions as F
    from placetally.operators.tweets import typed_records as typed, valid_tweets

    rows = [(i, 0, bytearray(p.encode("utf-8"))) for i, (p, _) in enumerate(PAYLOADS)]
    rows.append((len(PAYLOADS), 0, None))
    rows.append((len(PAYLOADS) + 1, 0, bytearray(b'{"place":"Jap\xff",' + AT.encode() + b"}")))
    records = spark.createDataFrame(rows, "partition int, offset bigint, value binary")
    kept = {r["partition"]: r["place"] for r in valid_tweets(typed(records)).collect()}
    want = {i: place for i, (_, place) in enumerate(PAYLOADS) if place is not None}
    assert kept == want
    for i, (payload, place) in enumerate(PAYLOADS):
        d = decode(payload)
        counted = d["place"] if d["place"] and parse_creation_time(d["creation_time_text"]) else None
        assert counted == place, payload


ISO_TEXTS = [
    # (window bound text, UTC text or None)
    ("2026-03-12T11:25:00.000Z", "2026-03-12 11:25:00"),
    ("2026-03-12T11:25:00.000+05:30", "2026-03-12 05:55:00"),
    ("2026-03-12T11:25:00.000-05:00", "2026-03-12 16:25:00"),
    ("2020-07-13T03:45:00.000+08:00", "2020-07-12 19:45:00"),
    ("2026-03-12T11:25:00Z", None),
    ("2026-03-12 11:25:00.000Z", None),
    ("2026-02-30T11:25:00.000Z", None),
    ("junk", None),
    (None, None),
]


def test_iso_instants(spark):
    from pyspark.sql import functions as F
    from placetally.functions.eventtime import parse_iso_instant

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(t,) for t, _ in ISO_TEXTS], "t string")
    got = [r[0] for r in df.select(F.date_format(parse_iso_instant(F.col("t")), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == [want for _, want in ISO_TEXTS]


# Result values made up for the test, most with one member of a wrong type.
PERIOD = '{"start":"2026-03-12T11:25:00.000Z","end":"2026-03-12T11:30:00.000Z"}'
RESULTS = [
    # (value, country, count, whether the window reads, reason for rejection)
    ('{"country":"Peru","count":3,"time_period":' + PERIOD + "}", "Peru", 3, True, None),
    ('{"country":"Peru","count":"three","time_period":' + PERIOD + "}", "Peru", None, True, "incomplete"),
    ('{"country":"Peru","count":3.5,"time_period":' + PERIOD + "}", "Peru", None, True, "incomplete"),
    ('{"country":"Peru","count":99999999999999999999,"time_period":' + PERIOD + "}", "Peru", None, True, "incomplete"),
    ('{"country":7,"count":3,"time_period":' + PERIOD + "}", None, 3, True, "incomplete"),
    ('{"country":null,"count":true,"time_period":' + PERIOD + "}", None, None, True, "incomplete"),
    ('{"country":"Peru","count":3,"time_period":"noon"}', "Peru", 3, False, "incomplete"),
    ('{"country":"Peru","count":3,"time_period":{"start":5}}', "Peru", 3, False, "incomplete"),
    ('{"country":"Peru"}', "Peru", None, False, "incomplete"),
    ('{"country":"Peru","count":3,"time_period":' + PERIOD + "} or so }", None, None, False, "not_json"),
    ('{"country":"Peru","count":3}{"country":"Peru"}', None, None, False, "not_json"),
]


def test_one_bad_result_member_leaves_the_others(spark):
    from placetally.operators.results import decode_result_records, result_rejects
    from placetally.streaming.lookup import country_matches

    records = spark.createDataFrame(
        [(i, 0, bytearray(b"country_count"), bytearray(r[0].encode())) for i, r in enumerate(RESULTS)],
        "partition int, offset bigint, key binary, value binary",
    )
    decoded = {r["partition"]: r for r in decode_result_records(records).collect()}
    for i, (value, country, count, window, _) in enumerate(RESULTS):
        got = decoded[i]
        assert (got["country"], got["count"]) == (country, count), value
        assert (got["window_start"] is not None, got["window_end"] is not None) == (window, window), value
    rejects = {r["partition"]: r["reason"] for r in result_rejects(records).collect()}
    assert rejects == {i: r[4] for i, r in enumerate(RESULTS) if r[4]}
    assert country_matches(records, "PERU").count() == sum(r[1] == "Peru" for r in RESULTS)


def test_typed_tweets_sink_holds_every_record_once(spark, data_root):
    folder = data_root / "odd"
    typed = typed_records(pd.read_parquet(folder / "tweet_records.parquet"))
    want = Counter(
        (r.partition, r.offset, r.user, r.place, micros(r.event_time), r.msg) for r in typed.itertuples(index=False)
    )
    got = spark_rows(jobs.typed_tweets_sink(spark, str(folder)),
                     ["partition", "offset", "user", "place", "event_time", "msg"])
    assert_same(got, want)
