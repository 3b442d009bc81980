"""Physical plan shapes the jobs rely on at scale."""

from __future__ import annotations

import os
import re

import pytest

from conftest import data_dir
from gustline.plans import build, from_tables
from gustline.sources.sinks import materialize


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["message_header", "hourly_readings", "explode_measure", "explode_time_axis", "decode_topic"])
def test_unnesting_is_narrow(spark, job):
    plan = _plan(getattr(from_tables, job)(spark, data_dir("sf0.001")))
    assert "Exchange" not in plan
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize(("job", "by_location"), [
    ("forecast_pairs", 0), ("forecast_errors", 0), ("forecast_summary_hour_scope", 0),
    ("forecast_summary", 1), ("forecast_detail", 1), ("deduplicate_detail", 1),
])
def test_scoring_reads_once_and_works_by_hour(spark, job, by_location):
    plan = _plan(getattr(from_tables, job)(spark, data_dir("sf0.001")))
    assert plan.count("FileScan") == 1
    # The plan string lists the tree top-down: the earliest shuffle comes last.
    *later, by_hour = re.findall(r"Exchange (hashpartitioning\([^)]*\))", plan)
    assert len(later) == by_location, later
    assert re.fullmatch(r"hashpartitioning\(location_id#\d+, valid_at#\d+, \d+\)", by_hour)
    # The daily pick uses that same shuffle.
    picked = plan[:plan.rindex("Exchange hashpartitioning")]
    assert re.search(r"Aggregate\(key=\[location_id#\d+, issue_day#\d+, valid_at#\d+\]", picked)


def test_daily_pick_combines_before_the_shuffle(spark):
    plan = _plan(from_tables.daily_readings(spark, data_dir("sf0.001")))
    exchange = plan.index("Exchange")
    # The plan string lists the tree top-down: rows of a group meet in the one shuffle, and are combined only there.
    assert "partial_max" in plan[:exchange] and "partial_max" not in plan[exchange:]
    assert plan.count("Exchange") == 1


def _between_unnesting_and_shuffle(plan: str) -> list[str]:
    """The operators between each unnesting of landed messages and the shuffle of its hourly rows."""
    found = []
    for unnested in re.finditer("Generate inline", plan):
        scan = plan.index("FileScan", unnested.end())
        if "record_content" in plan[scan:plan.index("\n", scan)]:
            found.append(plan[plan.rindex("Exchange hashpartitioning", 0, unnested.start()):unnested.start()])
    return found


@pytest.mark.parametrize("job", [
    "daily_readings", "forecast_pairs", "day_ahead_schedule", "corrected_forecasts",
    "deduplicate_detail", "direction_error", "energy_forecast_error", "energy_outlook",
    "forecast_bias", "forecast_detail", "forecast_errors", "forecast_skill", "forecast_summary",
    "forecast_summary_hour_scope", "hourly_error_report", "location_accuracy", "mse_by_lead_day",
    "unscored_hours", "readings_by_lead_day",
])
def test_hourly_rows_of_a_file_split_are_not_sorted_in_one_task(spark, job):
    parts = _between_unnesting_and_shuffle(_plan(getattr(from_tables, job)(spark, data_dir("sf0.001"))))
    assert parts
    assert not any(re.search(r"Sort|Aggregate", part) for part in parts)


@pytest.mark.parametrize("job", ["unscored_hours", "day_ahead_schedule"])
def test_covered_polls_are_dropped_before_unnesting(spark, job):
    plan = _plan(getattr(from_tables, job)(spark, data_dir("sf0.001")))
    # Each file split drops its own before the messages are shuffled.
    assert re.search(r"Generate inline.*WindowGroupLimit.*Exchange.*WindowGroupLimit.*FileScan", plan, re.DOTALL)
    assert plan.count("FileScan") - plan.count("locations.parquet") - plan.count("turbines.parquet") == 1


@pytest.mark.parametrize("job", [
    "build_forecast_tables_job", "feeds_to_forecast_summary_job",
])
def test_stored_hourly_rows_are_not_sorted_before_their_shuffle(spark, monkeypatch, job):
    plans = {}

    def watched(df, path):
        plans[os.path.basename(path)] = _plan(df)
        return materialize(df, path)

    monkeypatch.setattr(build, "materialize", watched)
    getattr(build, job)(spark, data_dir("sf0.001"))
    daily = plans["daily_readings"]
    assert not re.search(r"Sort|Aggregate", daily[daily.rindex("Exchange hashpartitioning"):])


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(from_tables.latest_request(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^ ]*>)", plan)
    assert all("key" not in s.split("<", 1)[1].split(",")[0] for s in schemas)
    assert not any("timestampType" in s for s in schemas)


def test_command_line_lists_every_job():
    from gustline.__main__ import available_jobs

    jobs = available_jobs()
    assert {"forecast_summary", "build_forecast_tables", "ingest_feeds", "live_status_stream", "poll_forecasts"} <= set(jobs)
    assert not any(name.endswith("_stream") and name not in {
        "hourly_readings_stream", "live_status_stream", "request_timeline_stream", "dedupe_redeliveries_stream"
    } for name in jobs)


@pytest.mark.parametrize("job", ["windspeed_summary", "wind_profile", "location_accuracy", "unscored_hours",
                                 "mse_by_lead_day", "windspeed_percentiles", "forecast_bias", "direction_error",
                                 "hourly_error_report"])
def test_reports_add_one_shuffle_of_combined_rows(spark, job):
    plan = _plan(getattr(from_tables, job)(spark, data_dir("sf0.001")))
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"Exchange hashpartitioning", plan)) <= 3


_MAP_COLUMNS = {"decode_topic"}  # map-typed columns cannot take part in set operations


@pytest.mark.parametrize("job", sorted(
    name for name, fn in vars(from_tables).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == from_tables.__name__
    and name not in _MAP_COLUMNS
))
def test_results_support_set_operations(spark, job):
    df = getattr(from_tables, job)(spark, data_dir("sf0.001"))
    assert df.exceptAll(df).count() == 0


def test_command_line_list_prints_descriptions(capsys):
    from gustline.__main__ import main

    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    described = {line.split()[0]: line[30:].strip() for line in lines}
    assert described["forecast_summary"].startswith("Mean forecast and MSE")
    assert all(described.values())
