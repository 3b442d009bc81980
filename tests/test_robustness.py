"""Tables stored as folders, text after JSON values, impossible times, and the skill report."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from builders import landing_df, landing_row, locations_df, ms, record, records_df, response
from conftest import data_dir

from gustline.operators import feeds, reports, scoring, unnest
from gustline.plans import from_tables
from gustline.streaming import fan_out, jobs

STREAMS = {
    "land_raw": fan_out.land_raw_job,
    "write_live": fan_out.write_live_job,
    "stream_fan_out": fan_out.stream_fan_out_job,
    "ingest_feeds": fan_out.ingest_feeds_job,
    "hourly_readings_stream": jobs.hourly_readings_stream_job,
    "feed_hourly_readings": jobs.feed_hourly_readings_job,
    "live_status_stream": jobs.live_status_stream_job,
    "request_timeline_stream": jobs.request_timeline_stream_job,
    "dedupe_redeliveries_stream": jobs.dedupe_redeliveries_stream_job,
}


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_tables_stored_as_folders(spark, scratch, name):
    source = data_dir("sf0.001")
    for table in ("feed_records", "landing_messages", "locations"):
        rows = pq.read_table(os.path.join(source, f"{table}.parquet"))
        os.makedirs(os.path.join(scratch, f"{table}.parquet"))
        step = -(-len(rows) // 3)
        for i in range(3):
            pq.write_table(rows.slice(i * step, step), os.path.join(scratch, f"{table}.parquet", f"part-{i}.parquet"))
    want = STREAMS[name](spark, source).count()
    assert STREAMS[name](spark, scratch).count() == want > 0


def test_a_part_file_added_later_is_read(spark, scratch):
    rows = pq.read_table(os.path.join(data_dir("sf0.001"), "feed_records.parquet"))
    folder = os.path.join(scratch, "feed_records.parquet")
    os.makedirs(folder)
    out = os.path.join(scratch, "out")
    for i in range(2):
        pq.write_table(rows.slice(i * 10, 10), os.path.join(folder, f"part-{i}.parquet"))
        fan_out.run_to_completion(jobs.dedupe_redeliveries_stream(spark, scratch, out))
    got = spark.read.parquet(os.path.join(out, "tables", "distinct_records")).count()
    assert got == len({(r["topic"], r["partition"], r["offset"]) for r in rows.slice(0, 20).to_pylist()})


def test_text_after_a_json_value_is_malformed(spark):
    good = landing_row("a", ms(2024, 9, 1), {"pressure_msl": "[1.0, 2.0]", "windspeed_10m": "[1,2]junk"})
    bad = (good[0], good[1] + " trailing")
    headers = unnest.message_header(landing_df(spark, [good, bad])).collect()
    assert sorted(str(r.location_id) for r in headers) == ["None", "a"]
    assert unnest.explode_measure(landing_df(spark, [good, bad])).count() == 0
    assert unnest.hourly_readings(landing_df(spark, [good, bad])).count() == 2
    when = dt.datetime(2024, 9, 1)
    text = response(when, [1.0])
    decoded = feeds.decode_topic(records_df(spark, [record("t", i, when, v) for i, v in enumerate([text, text + "x", text + ",1", text + ",null"])]))
    assert [r.decoded for r in decoded.orderBy("record_offset").collect()] == [True, False, False, False]


def test_an_impossible_issue_time_keeps_its_row(spark):
    hourly = {"pressure_msl": "[1.0]", "time": "[2024-09-02T00:00]"}
    raw = landing_df(spark, [landing_row("a", ms(2024, 9, 1), hourly), landing_row("a", 10**17, hourly)])
    headers = {r.issued_ms: r.issued_at for r in unnest.message_header(raw).collect()}
    assert headers[10**17] is None and headers[ms(2024, 9, 1)] is not None
    assert scoring.daily_readings(unnest.hourly_readings(raw)).where("issued_at IS NOT NULL").count() == 1


def test_topic_records_are_parsed_once(spark):
    for job in (from_tables.latest_request, from_tables.request_timeline, from_tables.quarantine_undecodable):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.lower().count("parsejson") + plan.lower().count("parse_json") == 1


def test_merged_single_topics_become_messages(spark):
    when = dt.datetime(2024, 9, 1)
    records = records_df(spark, [record("t1", 1, when, response(when, [1.0])), record("t1", 2, when, "junk")])
    merged = feeds.merge_locations({"loc1": records})
    messages = feeds.merged_messages(merged.where(feeds.is_response(merged.doc)))
    assert [r.location_id for r in messages.select("location_id").collect()] == ["loc1"]


def test_forecast_skill_by_hand(spark):
    # Each day's poll reports the day before and forecasts the day after, at one clock time.
    reported = {1: 10.0, 2: 14.0, 3: 20.0}
    forecast = {3: 18.0}  # issued on day 2 for day 3
    rows = []
    for day in (2, 4):
        values = {day - 1: reported[day - 1]} | ({day + 1: forecast[day + 1]} if day + 1 in forecast else {})
        hours = ", ".join(f"2024-09-{d:02d}T06:00" for d in values)
        series = str(list(values.values()))
        rows.append(landing_row("a", ms(2024, 9, day, 12), {"time": f"[{hours}]", "pressure_msl": series, "windspeed_10m": series}))
    daily = scoring.daily_readings(unnest.hourly_readings(landing_df(spark, rows * 2)))
    got = reports.forecast_skill(scoring.forecast_pairs(daily), scoring.select_actuals(daily)).collect()
    row = next(r for r in got if r.measure == "windspeed_10m")
    # Forecast 18 and persistence 10 (reported for day 1) against the actual 20.
    assert (row.lead_days, row.pairs, row.mse, row.persistence_mse) == (1, 1, 4.0, 100.0)
    assert row.skill == pytest.approx(0.96)
    other = next(r for r in got if r.measure == "temperature_2m")
    assert (other.pairs, other.mse, other.persistence_mse, other.skill) == (0, None, None, None)
    assert len(got) == 6
