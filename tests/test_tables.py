"""Stored tables: full rebuild, incremental refresh, landing feed records."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import landing_df, landing_row, ms
from conftest import data_dir
from gustline.columns import SUMMARY_COLUMNS
from gustline.operators import feeds, scoring, unnest
from gustline.plans import build, from_tables
from gustline.sources.sinks import history_rows, materialize
from gustline.sources.tables import LANDING_SCHEMA, read_feed_records, read_landing, read_locations


def _same(a, b):
    a, b = a.select(*SUMMARY_COLUMNS), b.select(*SUMMARY_COLUMNS)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _rows(df):
    return sorted(tuple(r) for r in df.select(*SUMMARY_COLUMNS).fillna(-1.0).collect())


def test_build_tables_equals_summary_and_repeats(spark, scratch):
    raw = read_landing(spark, data_dir("odd"))
    expected = from_tables.forecast_summary(spark, data_dir("odd"))
    first = build.build_forecast_tables(raw, scratch)
    assert _same(first, expected)
    for layer, names in (("staging", build.STAGING), ("serving", build.SERVING)):
        for name in names:
            assert os.path.isdir(os.path.join(scratch, layer, name))
    checks = {r.column_name: r.failures for r in spark.read.parquet(os.path.join(scratch, "checks", "landing_not_null")).collect()}
    assert set(checks) == {"record_metadata", "record_content"}
    second = build.build_forecast_tables(raw, scratch)
    assert _same(second, expected)


def test_incremental_refresh_equals_full_rebuild(spark, scratch):
    raw = read_landing(spark, data_dir("sf0.01"))
    refreshed = build.incremental_forecast_refresh(raw, scratch)
    assert _same(refreshed, from_tables.forecast_summary(spark, data_dir("sf0.01")))
    before = _rows(refreshed)
    # A second refresh with rows already folded in changes nothing.
    store = build.ForecastStore(spark, scratch)
    _, newer = build.split_by_issue_time(raw, int(build.DEFAULT_CUTOFF.timestamp() * 1000))
    store.refresh(newer)
    assert _rows(store.summary()) == before


def test_incremental_refresh_at_several_cutoffs(spark, scratch):
    raw = read_landing(spark, data_dir("odd"))
    full = from_tables.forecast_summary(spark, data_dir("odd"))
    cutoffs = [dt.datetime(2024, 9, day, 12, tzinfo=dt.timezone.utc) for day in (5, 27)]
    # Before all polls (empty initial store) and after all polls (empty refresh).
    cutoffs += [dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)]
    for i, cutoff in enumerate(cutoffs):
        out = os.path.join(scratch, str(i))
        assert _same(build.incremental_forecast_refresh(raw, out, cutoff), full)


def test_history_rows_unnest_to_the_record_arrays(spark):
    recs, locs = read_feed_records(spark, data_dir("sf0.01")), read_locations(spark, data_dir("sf0.01"))
    accepted = feeds.accepted_records(recs, locs)
    via_history = unnest.hourly_readings(history_rows(accepted)).select(
        "location_id", "issued_at", "hour_index", "valid_at", "pressure_msl", "windspeed_10m", "winddirection_80m"
    )
    direct = feeds.feed_hourly_readings(accepted).select(
        "location_id", "issued_at", "hour_index", "valid_at", "pressure_msl", "windspeed_10m", "winddirection_80m"
    )
    assert via_history.exceptAll(direct).count() == 0
    assert direct.exceptAll(via_history).count() == 0
    metadata = history_rows(accepted).select(F.from_json("record_metadata", "CreateTime bigint").alias("m"))
    assert metadata.where(F.col("m.CreateTime").isNull()).count() == 0


def test_feeds_to_summary_counts_shared_messages_once(spark, scratch):
    d = data_dir("sf0.01")
    landing = read_landing(spark, d)
    accepted = feeds.accepted_records(read_feed_records(spark, d), read_locations(spark, d))
    got = build.feeds_to_forecast_summary(landing, read_feed_records(spark, d), read_locations(spark, d), scratch)
    union = landing.unionByName(history_rows(accepted))
    want = scoring.forecast_summary(scoring.forecast_pairs(scoring.daily_readings(unnest.hourly_readings(union))))
    assert _same(got, want)


@pytest.mark.parametrize("empty", [False, True])
def test_build_reads_the_history_only_to_unnest_it_and_to_find_the_latest_polls(spark, scratch, monkeypatch, caplog, empty):
    hourly = {"time": "[2024-01-03T00:00]", "pressure_msl": "[1000]"}
    rows = [landing_row("a", ms(2024, 1, 1, hour), hourly) for hour in range(9)]
    history = os.path.join(scratch, "history")
    landing_df(spark, [] if empty else [*rows, (None, rows[0][1]), (None, None)]).write.parquet(history)
    reads = {}

    def watched(df, path):
        plan = df._jdf.queryExecution().executedPlan().toString()
        reads[os.path.basename(path)] = plan.count(f"{scratch}/history")
        return materialize(df, path)

    monkeypatch.setattr(build, "materialize", watched)
    out = os.path.join(scratch, "tables")
    summary = build.build_forecast_tables(spark.read.schema(LANDING_SCHEMA).parquet(history), out)
    assert {name for name, times in reads.items() if times} == {"hourly_readings", "latest_polls"}
    assert summary.count() == (0 if empty else 1)
    checks = spark.read.parquet(os.path.join(out, "checks", "landing_not_null")).collect()
    failures = (0, 0) if empty else (2, 1)
    assert sorted(map(tuple, checks)) == [("record_content", failures[1], empty), ("record_metadata", failures[0], empty)]
    assert ("record_metadata is NULL in 2 rows" in caplog.text) is not empty
    stored = {n: spark.read.parquet(os.path.join(out, "staging", n)) for n in ("hourly_readings", "latest_polls", "daily_readings")}
    assert [df.count() for df in stored.values()] == ([0, 0, 0] if empty else [10, 2, 2])
