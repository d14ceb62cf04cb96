"""Plan shapes: one parse per payload, one shuffle per count, no Python in the plan."""

from __future__ import annotations

import pytest

from placetally import jobs


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


BATCH_JOBS = [
    jobs.place_totals,
    jobs.counts_backfill,
    jobs.window_totals,
    jobs.top_places_per_window,
    jobs.published_vs_backfill,
    jobs.tweet_quarantine,
    jobs.folder_batch_metrics,
    jobs.repeated_payload_groups,
    jobs.approx_users_per_window,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, data_root, capsys, job):
    text = plan_text(job(spark, str(data_root / "sf0.001")), capsys)
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_payload_is_parsed_once_per_row(spark, data_root, capsys):
    text = plan_text(jobs.place_totals(spark, str(data_root / "sf0.001")), capsys)
    physical = text.split("== Physical Plan ==")[-1]
    assert physical.count("from_json(") == 1


def test_count_shuffles_once_on_its_key(spark, data_root, capsys):
    text = plan_text(jobs.hourly_place_counts(spark, str(data_root / "sf0.01")), capsys)
    physical = text.split("== Physical Plan ==")[-1]
    shuffles = [line for line in physical.splitlines() if "Arguments: hashpartitioning(" in line]
    assert len(shuffles) == 1
    assert "partial_count" in physical


def test_top_places_limit_runs_before_the_shuffle(spark, data_root, capsys):
    text = plan_text(jobs.top_places_per_window(spark, str(data_root / "sf0.01")), capsys)
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("job, scans", [(jobs.folder_watermark_progress, 1), (jobs.folder_late_rows, 2), (jobs.folder_update_emissions, 2)])
def test_folder_replay_decodes_once_for_each_pass(spark, data_root, job, scans):
    df = job(spark, str(data_root / "sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert 1 <= final.count("from_json(") <= scans
