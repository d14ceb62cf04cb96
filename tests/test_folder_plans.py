"""The folder stream's per-drop figures against a literal micro-batch simulation."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pandas as pd
import pytest

from placetally import jobs
from placetally.plans import folder_drops
from placetally.sources.folders import read_line_table
from brute import decode, micros, parse_creation_time, window_start
from frames import assert_same, spark_rows

LATE = timedelta(minutes=1)
WIDTH = timedelta(minutes=5)


def simulate(lines: pd.DataFrame, schedule=None):
    """Run the drops through a dictionary-backed stand-in of the stream, batch by batch.

    ``schedule`` lists each batch's drop time, None for a batch without input;
    by default every drop in modified order, then one batch without input.
    """
    if schedule is None:
        schedule = sorted(lines["modified"].unique()) + [None]
    drops = schedule
    batches = [lines[lines["modified"] == d] if d is not None else lines.iloc[0:0] for d in schedule]
    state, running = {}, defaultdict(int)
    latest = None
    previous_mark = None
    out = {"progress": [], "late": Counter(), "emitted": [], "metrics": [], "updates": Counter()}
    for k, batch in enumerate(batches):
        mark = latest - LATE if latest is not None else None
        drop_time = drops[k]
        batch_latest = None
        valid_count = late_count = input_rows = 0
        for line in batch.itertuples(index=False):
            if line.line is None or not line.line.strip(" \t\r\n\x0b\x0c"):
                continue
            input_rows += 1
            d = decode(line.line)
            t = parse_creation_time(d["creation_time_text"])
            if not d["place"] or t is None:
                continue
            valid_count += 1
            start = window_start(t)
            end = start + WIDTH
            batch_latest = t if batch_latest is None or t > batch_latest else batch_latest
            if previous_mark is not None and end <= previous_mark:
                late_count += 1
                out["late"][(line.file_name, line.line_no, d["place"], micros(t), micros(end), micros(drop_time))] += 1
                continue
            key = (d["place"], start, end)
            state[key] = state.get(key, 0) + 1
            running[key] += 1
            out["updates"][(micros(drop_time), d["place"], micros(start), micros(end))] = running[key]
        emitted = [key for key in state if mark is not None and key[2] <= mark]
        for key in emitted:
            out["emitted"].append((key[0], micros(key[1]), micros(key[2]), state.pop(key), micros(drop_time), k))
        if batch_latest is not None:
            latest = batch_latest if latest is None or batch_latest > latest else latest
        if drop_time is not None:
            files = batch["file_name"].nunique()
            out["progress"].append((micros(drop_time), files, len(batch), valid_count, micros(latest),
                                    micros(latest - LATE) if latest is not None else None))
            out["metrics"].append((micros(drop_time), input_rows, late_count, len(emitted), len(state)))
        previous_mark = mark
    out["updates"] = Counter(k + (v,) for k, v in out["updates"].items())
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = data_root / request.param
    lines = pd.read_parquet(folder / "tweet_files.parquet")
    return str(folder), simulate(lines)


def test_watermark_progress(spark, case):
    folder, sim = case
    got = spark_rows(jobs.folder_watermark_progress(spark, folder),
                     ["drop_time", "files", "lines", "valid", "max_event_time", "watermark"])
    assert_same(got, Counter(sim["progress"]))


def test_late_rows(spark, case):
    folder, sim = case
    got = spark_rows(jobs.folder_late_rows(spark, folder),
                     ["file_name", "line_no", "place", "event_time", "window_end", "drop_time"])
    assert_same(got, sim["late"])


def test_batch_metrics(spark, case):
    folder, sim = case
    got = spark_rows(jobs.folder_batch_metrics(spark, folder),
                     ["drop_time", "input_rows", "late_rows", "emitted", "open_groups"])
    assert_same(got, Counter(sim["metrics"]))


def test_update_emissions(spark, case):
    folder, sim = case
    got = spark_rows(jobs.folder_update_emissions(spark, folder),
                     ["drop_time", "country", "window_start", "window_end", "count"])
    assert_same(got, sim["updates"])


def test_append_emissions(spark, case):
    folder, sim = case
    lines = read_line_table(spark, f"{folder}/tweet_files.parquet")
    got = spark_rows(folder_drops.append_emissions(lines),
                     ["country", "window_start", "window_end", "count", "emitted_at"])
    assert_same(got, Counter(e[:5] for e in sim["emitted"]))
