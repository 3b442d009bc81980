"""Unnesting rules on small made-up messages."""

from __future__ import annotations

import datetime as dt
import json

from builders import landing_df, landing_row, ms
from gustline.operators import unnest


def _hourly(spark, rows):
    return unnest.hourly_readings(landing_df(spark, rows)).orderBy("issued_ms", "hour_index").collect()


def test_anchor_decides_rows(spark):
    t = "[2024-01-05T00:00, 2024-01-05T01:00]"
    rows = [
        landing_row("a", 1, {"time": t, "pressure_msl": "[]", "windspeed_10m": "[1,2]"}),
        landing_row("a", 2, {"time": t, "windspeed_10m": "[1,2]"}),
        landing_row("a", 3, {"time": t, "pressure_msl": "[1,2", "windspeed_10m": "[1,2]"}),
        landing_row("a", 4, {"time": t, "pressure_msl": "[1,2]", "windspeed_10m": "[1,2,"}),
    ]
    got = _hourly(spark, rows)
    assert [(r.issued_ms, r.hour_index) for r in got] == [(4, 0), (4, 1)]
    assert [r.windspeed_10m for r in got] == [None, None]


def test_quoted_numbers_short_and_long_series(spark):
    t = "[2024-01-05T00:00, 2024-01-05T01:00, 2024-01-05T02:00]"
    rows = [landing_row("a", 1, {"time": t, "pressure_msl": '[1, "2.5", null]', "windspeed_10m": "[7]",
                                 "temperature_2m": "[1, 2, 3, 4, 5]", "winddirection_10m": '[1, "x", 3]'})]
    got = _hourly(spark, rows)
    assert [r.pressure_msl for r in got] == [1.0, 2.5, None]
    assert [r.windspeed_10m for r in got] == [7.0, None, None]
    assert [r.temperature_2m for r in got] == [1.0, 2.0, 3.0]
    assert [r.winddirection_10m for r in got] == [1.0, None, 3.0]


def test_time_axis_forms_and_bad_tokens(spark):
    rows = [
        landing_row("a", 1, {"time": '["2024-01-05T00:00","2024-01-05T01:00"]', "pressure_msl": "[1,2]"}),
        landing_row("a", 2, {"time": "[2024-01-05T00:00, 2024-01-05T01:00]", "pressure_msl": "[1,2]"}),
        landing_row("a", 3, {"time": "[2024-02-30T00:00, junk, , 2024-01-05T24:00]", "pressure_msl": "[1,2,3,4,5]"}),
    ]
    got = _hourly(spark, rows)
    quoted = [r.valid_at for r in got if r.issued_ms == 1]
    bare = [r.valid_at for r in got if r.issued_ms == 2]
    assert quoted == bare == [dt.datetime(2024, 1, 5, 0), dt.datetime(2024, 1, 5, 1)]
    assert [r.valid_at for r in got if r.issued_ms == 3] == [None] * 5


def test_missing_location_or_issue_time_blanks_the_hour(spark):
    t = "[2024-01-05T00:00]"
    rows = [
        landing_row(None, 1, {"time": t, "pressure_msl": "[1]", "windspeed_10m": "[2]"}),
        landing_row("a", None, {"time": t, "pressure_msl": "[1]", "windspeed_10m": "[2]"}),
    ]
    got = _hourly(spark, rows)
    assert len(got) == 2
    assert all(r.valid_at is None and r.windspeed_10m is None and r.pressure_msl == 1.0 for r in got)


def test_null_and_non_object_content(spark):
    rows = [
        (json.dumps({"CreateTime": 5, "partition": 1, "offset": 9}), None),
        (None, "[1, 2]"),
        (json.dumps({"CreateTime": 6}), "null"),
        (json.dumps({"CreateTime": 7}), '{"idloc": "a", "hourly": {"pressure_msl": "[1,2]"'),
    ]
    header = unnest.message_header(landing_df(spark, rows)).orderBy("issued_ms").collect()
    assert len(header) == 4
    assert all(r.location_id is None and r.latitude is None for r in header)
    assert [r.issued_ms for r in header] == [None, 5, 6, 7]
    assert header[1].record_partition == 1 and header[1].record_offset == 9
    assert unnest.hourly_readings(landing_df(spark, rows)).count() == 0


def test_repeated_rows_repeat_hours(spark):
    row = landing_row("a", ms(2024, 1, 1), {"time": "[2024-01-05T00:00]", "pressure_msl": "[1]"})
    assert unnest.hourly_readings(landing_df(spark, [row, row, row])).count() == 3


def test_explode_measure_and_time_axis(spark):
    rows = [
        landing_row("a", 1, {"time": "[]", "pressure_msl": "[1]", "windspeed_10m": '[1, null, "3"]'}),
        landing_row(None, None, {"time": "[x, 2024-01-05T00:00]", "windspeed_10m": "[]"}),
    ]
    raw = landing_df(spark, rows)
    values = unnest.explode_measure(raw).orderBy("hour_index").collect()
    assert [(r.location_id, r.hour_index, r.value) for r in values] == [("a", 0, 1.0), ("a", 1, None), ("a", 2, 3.0)]
    tokens = unnest.explode_time_axis(raw).orderBy("issued_ms", "hour_index").collect()
    assert [(r.token, r.valid_at) for r in tokens] == [
        ("x", None), ("2024-01-05T00:00", dt.datetime(2024, 1, 5)), ("", None)
    ]


def test_hourly_plan_has_no_shuffle(spark):
    rows = [landing_row("a", 1, {"time": "[2024-01-05T00:00]", "pressure_msl": "[1]"})]
    plan = unnest.hourly_readings(landing_df(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Generate" in plan


def test_nothing_may_follow_a_json_value(spark):
    t = "[2024-01-05T00:00, 2024-01-05T01:00]"
    after = ["", " ", "]", "] junk", " junk", ",[3]", ",null]", "}"]
    series = [landing_row("a", i, {"time": t, "pressure_msl": "[1.0, 2.0]" + end}) for i, end in enumerate(after)]
    assert [r.issued_ms for r in _hourly(spark, series)] == [0, 0, 1, 1]
    measures = unnest.explode_measure(landing_df(spark, series), "pressure_msl").collect()
    assert sorted(r.issued_ms for r in measures) == [0, 0, 1, 1]
    whole = landing_row("a", 5, {"time": t, "pressure_msl": "[1.0]"})
    documents = landing_df(spark, [(whole[0] + a, whole[1] + b) for a, b in [("", ""), ("", "]"), ("", "] junk"), ("]", ""), ("", ",{}")]])
    headers = [(r.location_id, r.issued_ms) for r in unnest.message_header(documents).collect()]
    assert headers == [("a", 5), (None, 5), (None, 5), ("a", None), (None, 5)]
    assert {r.location_id for r in unnest.explode_time_axis(documents).collect()} == {"a"}
