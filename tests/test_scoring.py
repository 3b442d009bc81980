"""Unnesting and scoring: a worked example, brute-force checks and invariants."""

from __future__ import annotations

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from builders import axis, landing_df, landing_row, ms
from conftest import data_dir
from gustline.columns import SUMMARY_COLUMNS
from gustline.operators import scoring, unnest
from gustline.sources.tables import read_landing


def golden_rows():
    """Seven made-up polls whose summary was worked out by hand.

    site1 is polled daily; poll 1 is superseded by poll 2 on the same day,
    poll 4 has a quoted time axis and a short wind series, poll 5 supplies
    the actual and has a bad time token. site2's pressure text is cut off,
    site3's wind series is longer than its pressure series.
    """
    a12 = "[2024-01-01T12:00, 2024-01-03T00:00]"
    return [
        landing_row("site1", ms(2024, 1, 1, 6), {"time": a12, "pressure_msl": "[1000,1020]", "windspeed_10m": "[5,30]"}),
        landing_row("site1", ms(2024, 1, 1, 18), {"time": a12, "pressure_msl": "[1001,1012]", "windspeed_10m": "[6,14]"}),
        landing_row("site1", ms(2024, 1, 2, 18), {"time": "[2024-01-03T00:00, 2024-01-04T00:00]",
                                                  "pressure_msl": "[1009,1015]", "windspeed_10m": "[null,20]"}),
        landing_row("site1", ms(2024, 1, 3, 18), {"time": '["2024-01-03T00:00","2024-01-04T00:00"]',
                                                  "pressure_msl": "[1011,1017]", "windspeed_10m": "[11]"}),
        landing_row("site1", ms(2024, 1, 4, 18), {"time": "[2024-01-03T00:00, junk]",
                                                  "pressure_msl": "[1010,999]", "windspeed_10m": "[10,1]"}),
        landing_row("site2", ms(2024, 1, 1, 18), {"time": "[2024-01-03T00:00]", "pressure_msl": "[1005",
                                                  "windspeed_10m": "[7]"}),
        landing_row("site3", ms(2024, 1, 1, 18), {"time": "[2024-01-03T00:00]", "pressure_msl": "[1008]",
                                                  "windspeed_10m": "[8,9]"}),
    ]


def _summary(spark, rows, scope="location"):
    daily = scoring.daily_readings(unnest.hourly_readings(landing_df(spark, rows)))
    return scoring.forecast_summary(scoring.forecast_pairs(daily), scope)


def test_golden_counts(spark):
    raw = landing_df(spark, golden_rows())
    hourly = unnest.hourly_readings(raw)
    daily = scoring.daily_readings(hourly)
    pairs = scoring.forecast_pairs(daily)
    assert hourly.count() == 11
    assert daily.count() == 9
    assert pairs.count() == 5
    assert scoring.select_actuals(daily).count() == 1


def test_golden_summary(spark):
    got = {(r.location_id, r.valid_at): r for r in _summary(spark, golden_rows()).collect()}
    d3, d4 = dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 4)
    assert set(got) == {("site1", d3), ("site1", d4), ("site3", d3)}
    r = got[("site1", d3)]
    assert (r.pressure_msl_mean, r.pressure_msl_mse, r.windspeed_10m_mean, r.windspeed_10m_mse) == (1010.5, 2.5, 14.0, 16.0)
    r = got[("site1", d4)]
    assert (r.pressure_msl_mean, r.pressure_msl_mse, r.windspeed_10m_mean, r.windspeed_10m_mse) == (1016.0, None, 20.0, None)
    r = got[("site3", d3)]
    assert (r.pressure_msl_mean, r.pressure_msl_mse, r.windspeed_10m_mean, r.windspeed_10m_mse) == (1008.0, None, 8.0, None)
    # The location-wide last issue is the latest issue among forecasts of the location's last hour.
    assert got[("site1", d3)].last_issued_at == got[("site1", d4)].last_issued_at


def test_golden_hour_scope(spark):
    loc = {(r.location_id, r.valid_at): r.last_issued_at for r in _summary(spark, golden_rows()).collect()}
    hour = {(r.location_id, r.valid_at): r.last_issued_at for r in _summary(spark, golden_rows(), "hour").collect()}
    d3 = dt.datetime(2024, 1, 3)
    assert hour[("site1", d3)] < loc[("site1", d3)]
    assert all(hour[k] <= loc[k] for k in loc)


def _landing_pylist(scale):
    table = pq.read_table(f"{data_dir(scale)}/landing_messages.parquet").to_pylist()
    return [(r["record_metadata"], r["record_content"]) for r in table]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_summary_matches_brute_force(spark, scale):
    rows = _landing_pylist(scale)
    expected = brute.forecast_summary(brute.forecast_pairs(brute.daily_readings(brute.hourly_readings(rows))))
    raw = read_landing(spark, data_dir(scale))
    got = scoring.forecast_summary(scoring.forecast_pairs(scoring.daily_readings(unnest.hourly_readings(raw)))).collect()
    assert len(got) == len(expected)
    for row in got:
        want = expected[(row.location_id, row.valid_at)]
        for key, value in want.items():
            assert _close(row[key], value), (key, row[key], value)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hourly_and_daily_match_brute_force(spark, scale):
    rows = _landing_pylist(scale)
    hourly = brute.hourly_readings(rows)
    daily = brute.daily_readings(hourly)
    raw = read_landing(spark, data_dir(scale))
    got_hourly = unnest.hourly_readings(raw).collect()
    got_daily = scoring.daily_readings(unnest.hourly_readings(raw)).collect()

    def key(r):
        return tuple((0,) if v is None else (1, str(v)) for v in r)

    cols = list(brute.HOURLY_ORDER)
    assert sorted((tuple(r[c] for c in cols) for r in got_hourly), key=key) == sorted(
        (tuple(r[c] for c in cols) for r in hourly), key=key
    )
    cols = cols + ["issue_day"]
    assert sorted((tuple(r[c] for c in cols) for r in got_daily), key=key) == sorted(
        (tuple(r[c] for c in cols) for r in daily), key=key
    )


def _sorted_rows(df):
    return sorted(tuple(r) for r in df.select(*SUMMARY_COLUMNS).fillna(-1.0).collect())


def test_summary_ignores_order_redelivery_and_time_zone(spark):
    rows = golden_rows()
    base = _sorted_rows(_summary(spark, rows))
    assert _sorted_rows(_summary(spark, list(reversed(rows)) + rows[:3])) == base
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert _sorted_rows(_summary(spark, rows)) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_summary_equals_deduplicated_detail(spark):
    raw = read_landing(spark, data_dir("odd"))
    pairs = scoring.forecast_pairs(scoring.daily_readings(unnest.hourly_readings(raw)))
    summary = scoring.forecast_summary(pairs)
    dedup = scoring.deduplicate_detail(scoring.forecast_detail(scoring.forecast_errors(pairs)))
    assert summary.exceptAll(dedup).count() == 0
    assert dedup.exceptAll(summary).count() == 0


def test_pairs_keep_forecast_count_and_mse_is_non_negative(spark):
    raw = read_landing(spark, data_dir("odd"))
    daily = scoring.daily_readings(unnest.hourly_readings(raw))
    pairs = scoring.forecast_pairs(daily)
    assert pairs.count() == scoring.select_forecasts(daily).where(F.col("location_id").isNotNull()).count()
    errors = scoring.forecast_errors(pairs)
    negative = errors.where(" OR ".join(f"{m}_mse < 0" for m in ("pressure_msl", "windspeed_10m", "temperature_2m")))
    assert negative.count() == 0


def test_daily_pick_edge_cases(spark):
    """Midnight polls, a NULL in the last poll, and hours only an earlier poll had."""
    axis2 = "[2024-01-05T00:00, 2024-01-05T01:00]"
    rows = [
        # 23:59:59.999 and the next midnight are different issue days.
        landing_row("a", ms(2024, 1, 1, 23, 59, 59, 999), {"time": "[2024-01-05T00:00]", "pressure_msl": "[1]"}),
        landing_row("a", ms(2024, 1, 2), {"time": "[2024-01-05T00:00]", "pressure_msl": "[2]"}),
        # Same day: the later poll's NULL wins, the earlier poll still supplies its second hour.
        landing_row("b", ms(2024, 1, 1, 6), {"time": axis2, "pressure_msl": "[5, 6]", "windspeed_10m": "[7, 8]"}),
        landing_row("b", ms(2024, 1, 1, 9), {"time": "[2024-01-05T00:00]", "pressure_msl": "[9]", "windspeed_10m": "[null]"}),
    ]
    daily = {(r.location_id, r.issue_day, r.valid_at): r
             for r in scoring.daily_readings(unnest.hourly_readings(landing_df(spark, rows))).collect()}
    assert len([k for k in daily if k[0] == "a"]) == 2
    b0 = daily[("b", dt.date(2024, 1, 1), dt.datetime(2024, 1, 5, 0))]
    b1 = daily[("b", dt.date(2024, 1, 1), dt.datetime(2024, 1, 5, 1))]
    assert (b0.pressure_msl, b0.windspeed_10m) == (9.0, None)
    assert (b1.pressure_msl, b1.windspeed_10m) == (6.0, 8.0)


def test_join_pairing_equals_window_pairing(spark):
    raw = read_landing(spark, data_dir("odd"))
    daily = scoring.daily_readings(unnest.hourly_readings(raw))
    placed = daily.where(F.col("location_id").isNotNull())
    by_join = scoring.pair_with_actuals(scoring.select_forecasts(placed), scoring.select_actuals(placed))
    by_window = scoring.forecast_pairs(daily)
    assert by_join.exceptAll(by_window).count() == 0
    assert by_window.exceptAll(by_join).count() == 0


def test_last_issue_scopes_on_detail_rows(spark):
    rows = golden_rows()
    pairs = scoring.forecast_pairs(scoring.daily_readings(unnest.hourly_readings(landing_df(spark, rows))))
    hour = {(r.location_id, r.valid_at): r.last_issued_at
            for r in scoring.with_last_issue(pairs, scope="hour").collect()}
    want = {(r.location_id, r.valid_at): r.last_issued_at for r in _summary(spark, rows, "hour").collect()}
    assert hour == want


def test_latest_polls_drops_only_covered_polls(spark):
    start = dt.datetime(2024, 9, 1)
    two, three = axis(start, 2), axis(start, 3)

    def poll(location, issued, values, times=two):
        return landing_row(location, issued, {"time": times, "pressure_msl": values, "windspeed_10m": values})

    covered = [poll("a", ms(2024, 9, 1, h), "[1, 2]") for h in (1, 2)]
    kept = [
        poll("a", ms(2024, 9, 1, 3), "[5, 1]"),
        poll("a", ms(2024, 9, 1, 3), "[4, 9]"),  # issued at the same time
        poll("a", ms(2024, 9, 1, 2), "[1, 2, 3]", three),  # an hour more
        poll("a", ms(2024, 9, 2, 1), "[7, null]"),  # another day
        poll("a", ms(2024, 9, 2, 2), "[8]"),  # later, but shorter
        poll("b", ms(2024, 9, 1, 1), "[1, 2]"),
        poll("c", ms(2024, 9, 1, 1), "[1, 2]", None),
        poll(None, ms(2024, 9, 1, 1), "[1, 2]"),
        poll("a", None, "[1, 2]"),
        ("{}", "no message"),
        (None, covered[0][1]),
    ]
    empty = [(covered[0][0], None), (None, None)]
    raw = landing_df(spark, [*covered, *kept, *kept[:2], *empty])
    left = unnest.latest_polls(raw)
    assert sorted(map(repr, map(tuple, left.collect()))) == sorted(map(repr, [*kept, *kept[:2]]))
    want, got = (scoring.daily_readings(unnest.hourly_readings(x)) for x in (raw, left))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert want.where("valid_at IS NOT NULL").count() == 7
