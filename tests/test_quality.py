"""Quality reports and result-topic jobs against plain-Python statements of them."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta

import pandas as pd
import pytest

from placetally import jobs
from brute import ISO, decode, json_object, micros, typed_records, utf8, window_start, is_valid
from frames import assert_same, spark_rows

SCALES = ["sf0.01", "odd"]


def valid_rows(folder):
    typed = typed_records(pd.read_parquet(folder / "tweet_records.parquet"))
    return [r for r in typed.to_dict("records") if is_valid(r)]


@pytest.mark.parametrize("scale", SCALES)
def test_topic_late_arrivals(spark, data_root, scale):
    folder = data_root / scale
    ordered = sorted(valid_rows(folder), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    want, latest = Counter(), None
    for r in ordered:
        end = window_start(r["event_time"]) + timedelta(minutes=5)
        if latest is not None and end <= latest - timedelta(minutes=1):
            want[(r["partition"], r["offset"], r["place"], micros(r["event_time"]), micros(end),
                  micros(latest - timedelta(minutes=1)))] += 1
        latest = r["event_time"] if latest is None or r["event_time"] > latest else latest
    got = spark_rows(jobs.topic_late_arrivals(spark, str(folder)),
                     ["partition", "offset", "place", "event_time", "window_end", "watermark"])
    assert want, "the tables promise late arrivals"
    assert_same(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_arrival_lag_percentiles_rank_bounds(spark, data_root, scale):
    folder = data_root / scale
    lags = defaultdict(list)
    for r in valid_rows(folder):
        lags[r["place"]].append((micros(r["timestamp"]) - micros(r["event_time"])) / 1e6)
    got = jobs.arrival_lag_percentiles(spark, str(folder)).collect()
    assert {r["country"] for r in got} == set(lags)
    for r in got:
        values = sorted(lags[r["country"]])
        n = len(values)
        assert r["tweets"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and any(abs(rank - target) <= slack for rank in ranks), (r["country"], name)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_users_per_window_error(spark, data_root, scale):
    folder = data_root / scale
    groups = defaultdict(list)
    for r in valid_rows(folder):
        groups[(r["place"], micros(window_start(r["event_time"])))].append(r["user"])
    got = jobs.approx_users_per_window(spark, str(folder)).collect()
    assert len(got) == len(groups)
    good = 0
    for r in got:
        users = groups[(r["country"], micros(r["window_start"]))]
        exact = len({u for u in users if u is not None})
        assert r["tweets"] == len(users)
        assert r["users"] <= r["tweets"]
        good += abs(r["users"] - exact) <= max(1, 0.05 * exact)
    assert good >= 0.99 * len(got)


@pytest.mark.parametrize("scale", SCALES)
def test_repeated_payload_groups(spark, data_root, scale):
    folder = data_root / scale
    records = pd.read_parquet(folder / "tweet_records.parquet")
    groups = defaultdict(list)
    for rec in records.itertuples(index=False):
        if rec.value is not None and len(rec.value) > 0:
            groups[bytes(rec.value)].append((rec.timestamp, rec.partition, rec.offset))
    want = Counter()
    for value, positions in groups.items():
        if len(positions) < 2:
            continue
        first = min(positions)
        d = decode(utf8(value))
        from brute import parse_creation_time
        valid = bool(d["place"]) and parse_creation_time(d["creation_time_text"]) is not None
        want[(first[1], first[2], len(positions), d["place"], valid)] += 1
    got = spark_rows(jobs.repeated_payload_groups(spark, str(folder)),
                     ["first_partition", "first_offset", "copies", "place", "valid"])
    assert_same(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_place_variant_groups(spark, data_root, scale):
    folder = data_root / scale
    spellings = defaultdict(Counter)
    for r in valid_rows(folder):
        spellings[r["place"].lower()][r["place"]] += 1
    want = Counter()
    for folded, variants in spellings.items():
        if len(variants) >= 2:
            want[(folded, tuple(sorted(variants)), sum(variants.values()))] += 1
    got = spark_rows(jobs.place_variant_groups(spark, str(folder)), ["folded", "variants", "tweets"])
    assert_same(got, want)


def decoded_results(folder):
    out = []
    for rec in pd.read_parquet(folder / "count_records.parquet").itertuples(index=False):
        key = utf8(rec.key)
        obj = json_object(utf8(rec.value))
        row = {"partition": rec.partition, "offset": rec.offset, "key": key, "object": obj is not None}
        country = obj.get("country") if obj else None
        count = obj.get("count") if obj else None
        period = obj.get("time_period") if obj else None
        row["country"] = country if isinstance(country, str) else None
        row["count"] = count if isinstance(count, int) and not isinstance(count, bool) and -2**63 <= count < 2**63 else None
        for side in ("start", "end"):
            text = period.get(side) if isinstance(period, dict) else None
            ok = isinstance(text, str) and ISO.fullmatch(text)
            row[side] = micros(pd.Timestamp(text.replace("Z", "+00:00"))) if ok else None
        out.append(row)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_result_record_rejects(spark, data_root, scale):
    folder = data_root / scale
    want = Counter()
    for r in decoded_results(folder):
        if r["key"] != "country_count":
            reason = "other_key"
        elif not r["object"]:
            reason = "not_json"
        elif None in (r["country"], r["count"], r["start"], r["end"]):
            reason = "incomplete"
        else:
            continue
        want[(r["partition"], r["offset"], reason)] += 1
    got = spark_rows(jobs.result_record_rejects(spark, str(folder)), ["partition", "offset", "reason"])
    assert_same(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_published_vs_backfill(spark, data_root, scale):
    folder = data_root / scale
    published = {}
    for r in decoded_results(folder):
        if r["key"] == "country_count" and None not in (r["country"], r["count"], r["start"], r["end"]):
            key = (r["country"], r["start"], r["end"])
            published[key] = max(published.get(key, r["count"]), r["count"])
    recomputed = Counter()
    for r in valid_rows(folder):
        start = window_start(r["event_time"])
        recomputed[(r["place"], micros(start), micros(start + timedelta(minutes=5)))] += 1
    want = Counter()
    for key in set(published) | set(recomputed):
        p, c = published.get(key), recomputed.get(key)
        status = "only_recomputed" if p is None else "only_published" if c is None else "match" if p == c else "differs"
        want[key + (p, c, status)] += 1
    got = spark_rows(jobs.published_vs_backfill(spark, str(folder)),
                     ["country", "window_start", "window_end", "published", "recomputed", "status"])
    assert_same(got, want)


def test_encoded_results_round_trip(spark, data_root):
    folder = data_root / "odd"
    got = jobs.encode_result_records(spark, str(folder)).toPandas()
    counts = jobs.counts_backfill(spark, str(folder)).toPandas()
    assert len(got) == len(counts)
    assert set(got["key"]) == {"country_count"}
    seen = Counter()
    for row in got.itertuples(index=False):
        value = json.loads(row.value)
        assert list(value) == ["country", "count", "time_period"]
        assert value["country"] == row.country
        assert row.value.startswith('{"country":') and ", " not in row.value.split('"count":')[1]
        for side in ("start", "end"):
            assert value["time_period"][side].endswith("+08:00")
            assert ISO.fullmatch(value["time_period"][side])
        start = pd.Timestamp(value["time_period"]["start"])
        assert micros(start) == micros(row.window_start)
        seen[(value["country"], micros(start), value["count"])] += 1
    want = Counter((r.country, micros(r.window_start), r.count) for r in counts.itertuples(index=False))
    assert seen == want


def test_golden_sample(spark):
    from placetally.operators.counts import count_by_place
    from placetally.operators.results import encode_result_records
    from placetally.operators.tweets import typed_records as typed, valid_tweets

    # Sample tweets made up for the test; the fifth has no place.
    sample = [
        '{"user":"u1","place":"Japan","msg":"a","creationTime":"Sun Jul 12 19:45:00 +0000 2020"}',
        '{"user":"u2","place":"Japan","msg":"b","creationTime":"Sun Jul 12 19:47:30 +0000 2020"}',
        '{"user":"u3","place":"Japan","msg":"c","creationTime":"Sun Jul 12 19:49:59 +0000 2020"}',
        '{"user":"u4","place":"Paris","msg":"d","creationTime":"Sun Jul 12 19:46:10 +0000 2020"}',
        '{"user":"u5","place":"","msg":"e","creationTime":"Sun Jul 12 19:46:00 +0000 2020"}',
        '{"user":"u6","place":"Lima","msg":"f","creationTime":"Sun Jul 12 19:51:00 +0000 2020"}',
    ]
    records = spark.createDataFrame(
        [(0, i, bytearray(s.encode())) for i, s in enumerate(sample)], "partition int, offset bigint, value binary"
    )
    counts = count_by_place(valid_tweets(typed(records)))
    values = {json.dumps(json.loads(r["value"]), sort_keys=True)
              for r in encode_result_records(counts, tz="+08:00").collect()}
    expected = [
        {"country": "Japan", "count": 3, "time_period": {"start": "2020-07-13T03:45:00.000+08:00", "end": "2020-07-13T03:50:00.000+08:00"}},
        {"country": "Paris", "count": 1, "time_period": {"start": "2020-07-13T03:45:00.000+08:00", "end": "2020-07-13T03:50:00.000+08:00"}},
        {"country": "Lima", "count": 1, "time_period": {"start": "2020-07-13T03:50:00.000+08:00", "end": "2020-07-13T03:55:00.000+08:00"}},
    ]
    assert values == {json.dumps(e, sort_keys=True) for e in expected}


@pytest.mark.parametrize("scale", SCALES)
def test_top_hashtags(spark, data_root, scale):
    import regex

    folder = data_root / scale
    used = defaultdict(Counter)
    for r in valid_rows(folder):
        tags = {t.lower() for t in regex.findall(r"#([\p{L}\p{Nd}_][\p{L}\p{M}\p{Nd}_]*)", r["msg"] or "")}
        used[(r["place"], r["event_time"].date())].update(tags)
    want = Counter()
    for (place, day), tags in used.items():
        for rank, (tag, n) in enumerate(sorted(tags.items(), key=lambda x: (-x[1], x[0]))[:10], 1):
            want[(place, day, rank, tag, n)] += 1
    got = Counter(tuple(r) for r in jobs.top_hashtags_per_place(spark, str(folder)).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_feed_quiet_periods(spark, data_root, scale):
    folder = data_root / scale
    times = sorted(set(pd.read_parquet(folder / "tweet_records.parquet")["timestamp"]))
    want = Counter(
        (micros(a), micros(b), (micros(b) - micros(a)) // 10**6)
        for a, b in zip(times, times[1:]) if b - a >= timedelta(minutes=25)
    )
    got = spark_rows(jobs.feed_quiet_periods(spark, str(folder)), ["quiet_from", "quiet_until", "seconds"])
    assert_same(got, want)


def test_repair_brings_readers_up_to_date(spark, data_root):
    from placetally.operators.results import missing_results

    folder = str(data_root / "sf0.01")
    published = {(r["country"], r["window_start"]): r["count"] for r in jobs.result_dedup(spark, folder).collect()}
    expected = {(r["country"], r["window_start"]): r["count"] for r in jobs.topic_counts_publish(spark, folder).collect()}
    want = {k: (n, published.get(k)) for k, n in expected.items() if published.get(k, -1) < n}
    repairs = jobs.result_topic_repair(spark, folder)
    assert {(r["country"], r["window_start"]): (r["count"], r["previous"]) for r in repairs.collect()} == want
    assert missing_results(repairs, repairs).count() == 0


def test_late_arrivals_within_one_second(spark):
    # Made-up arrivals: many in the same second, told apart by partition and offset only.
    rows = [(i % 3, i, 600 + (i * 37) % 900) for i in range(300)]
    frame = spark.createDataFrame(rows, "partition int, offset bigint, t long").selectExpr(
        "partition", "offset", "timestamp_seconds(2000) AS timestamp", "'P' AS place", "timestamp_seconds(t) AS event_time",
        "timestamp_seconds((t div 300 + 1) * 300) AS window_end",
    )
    from placetally.operators.quality import late_arrivals

    want, latest = [], 0
    for partition, offset, t in sorted(rows):
        if (t // 300 + 1) * 300 <= latest - 60:
            want.append((partition, offset, latest - 60))
        latest = max(latest, t)
    got = late_arrivals(frame).selectExpr("partition", "offset", "unix_seconds(watermark)").collect()
    assert [tuple(r) for r in got] == want


def test_late_arrivals_order_only_minutes(spark, capsys):
    from placetally.operators.quality import late_arrivals

    columns = "partition int, offset long, timestamp timestamp, place string, event_time timestamp, window_end timestamp"
    capsys.readouterr()
    late_arrivals(spark.createDataFrame([], columns)).explain(mode="formatted")
    parts = [part.strip().split("\n") for part in capsys.readouterr().out.split("\n\n")]
    windows = [part for part in parts if part[0].endswith(") Window")]
    assert windows and all(part[1].startswith("Input [2]: [minute#") for part in windows)
