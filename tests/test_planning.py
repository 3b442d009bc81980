"""Request log, error bounds, corrected forecasts and energy on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from builders import UTC, axis, landing_df, landing_row, locations_df, record, records_df, response
from conftest import data_dir
from gustline.operators import bounds, correction, requests, turbines, unnest
from gustline.plans import backfill, from_tables
from gustline.sources import published
from gustline.sources.tables import SERVICE_RESPONSES_SCHEMA, TURBINES_SCHEMA

START = dt.datetime(2024, 1, 1)
GOOD = response(START, [1000])


def test_outages_with_ties_and_across_blocks(spark):
    rng = random.Random(7)
    outcomes = [(200, GOOD), (200, '{"error": true}'), (200, GOOD[:30]), (200, None), (500, GOOD), (429, "x"), (None, None)]
    rows = []
    for request in range(400):
        at = dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=rng.randint(0, 150))
        rows.append((request, rng.choice("aaab"), at, None, *outcomes[0 if rng.random() < 0.3 else rng.randint(1, 6)]))
    want = set()
    for place in "ab":
        run: list = []
        for row in [*sorted((r for r in rows if r[1] == place), key=lambda r: (r[2], r[0])), None]:
            if row and row[4:] != outcomes[0]:
                run.append(row)
                continue
            if run:
                want.add((place, run[0][0], run[0][2], run[-1][2], len(run), sum(r[4] is None for r in run), row and row[2]))
            run = []
    table = spark.createDataFrame(rows, SERVICE_RESPONSES_SCHEMA).repartition(3)
    for seconds in (60, 1200, 10**6):
        got = [tuple(v.replace(tzinfo=UTC) if isinstance(v, dt.datetime) else v for v in r) for r in requests.request_outages(table, seconds).collect()]
        assert len(got) == len(want) and set(got) == want
    assert requests.request_outages(table.limit(0)).collect() == []


@pytest.mark.parametrize("n", [1, 9, 10, 11, 100])
def test_bounds_equal_sorting(spark, n):
    rng = random.Random(n)
    values = [float(rng.choice((rng.randint(-9, 9), 3))) for _ in range(n)]
    got = bounds.rank_bounds(spark.createDataFrame([("a", v) for v in values], "k string, v double"), ["k"], "v").collect()
    values.sort()
    assert [tuple(r) for r in got] == [("a", n, values[-(-n // 10) - 1], values[-(-9 * n // 10) - 1])]


PAIRS = "location_id string, valid_at timestamp_ntz, issue_day_forecast date, issue_day_actual date, windspeed_80m_forecast double, windspeed_80m_actual double"


def _pairs(seed: int, late: float = 0.0):
    """Forecasts that swing twice as widely as the wind; ``late`` is added to what is reported from the split on."""
    rng = random.Random(seed)
    rows = []
    for day in range(30):
        for place, reported in (("a", True), ("b", True), ("new", day > 20), ("never", False)):
            for lead in (1, 4):
                wind = rng.gauss(20, 3)
                issued = dt.date(2024, 9, 1) + dt.timedelta(days=day)
                valid = dt.datetime.combine(issued, dt.time()) + dt.timedelta(days=lead)
                told = (valid + dt.timedelta(days=1)).date()
                actual = wind + (late if told >= dt.date(2024, 9, 16) else 0)
                forecast = None if rng.random() < 0.05 else wind + (wind - 20) + rng.gauss(0, 1)
                rows.append((place, valid, issued, told if reported else None, forecast, actual if reported else None))
    return rows


def test_corrections_learn_only_from_earlier_pairs(spark):
    results = []
    for late in (0.0, 50.0):
        pairs = spark.createDataFrame(_pairs(1, late), PAIRS)
        results.append(correction.corrected_forecasts(pairs).orderBy("location_id", "valid_at", "issue_day").collect())
    now, shifted = results
    assert len(now) == sum(r[2] >= dt.date(2024, 9, 16) for r in _pairs(1)) and {r.location_id for r in now} == {"a", "b", "new", "never"}
    assert [(r.corrected, r.forecast) for r in now] == [(r.corrected, r.forecast) for r in shifted]
    assert all((r.corrected is None) == (r.forecast is None) and (r.corrected or 0) >= 0 for r in now)
    scored = [r for r in now if r.forecast is not None and r.actual is not None]
    error = lambda name: sum((r[name] - r.actual) ** 2 for r in scored)
    assert error("corrected") < 0.5 * error("forecast")


def test_without_earlier_pairs_forecasts_stay(spark):
    rows = [("a", dt.datetime(2024, 9, 21), dt.date(2024, 9, 20), None, v, None) for v in (3.5, None, -1.0)]
    got = correction.corrected_forecasts(spark.createDataFrame(rows, PAIRS)).collect()
    assert sorted((r.corrected is None, r.corrected) for r in got if r.forecast is not None) == [(False, 0.0), (False, 3.5)]


def test_corrections_lower_the_error_of_the_given_forecasts(spark):
    scored = from_tables.corrected_forecasts(spark, data_dir("sf0.1")).where("forecast IS NOT NULL AND actual IS NOT NULL")
    errors = scored.agg(F.avg(F.pow(F.col("corrected") - F.col("actual"), 2)), F.avg(F.pow(F.col("forecast") - F.col("actual"), 2))).first()
    assert errors[0] <= 0.95 * errors[1]


def test_turbines_without_a_power_curve_do_not_count(spark):
    rows = [
        (1, "a", "x", 1000.0, 3.0, 12.0, 25.0, 80.0), (2, "a", "y", 1000.0, 3.0, 12.0, 25.0, 90.0), (3, "a", None, 500.0, 0.0, 10.0, 20.0, 80.0),
        (4, "a", "x", None, 3.0, 12.0, 25.0, 80.0), (5, "a", "x", 0.0, 3.0, 12.0, 25.0, 80.0), (6, "a", "x", 900.0, 12.0, 12.0, 25.0, 80.0),
        (7, "b", "x", 900.0, 3.0, 12.0, None, 80.0),
    ]
    places = turbines.location_turbines(spark.createDataFrame(rows, TURBINES_SCHEMA))
    speeds = spark.createDataFrame([(v,) for v in (0.0, 3.0, 6.0, 12.0, 20.0, 25.0, None)], "v double")
    got = places.crossJoin(speeds).select("location_id", "capacity_kw", "v", turbines.hourly_energy(F.col("v") * 3.6, F.col("types")).alias("kwh")).collect()

    def one(p, a, r, c, v):
        return 0 if v < a or v >= c else p if v >= r else p * (v**3 - a**3) / (r**3 - a**3)

    for row in got:
        assert (row.location_id, row.capacity_kw) == ("a", 2500.0)
        want = None if row.v is None else sum(one(*r[3:7], row.v) for r in rows[:3])
        assert row.kwh == (None if want is None else pytest.approx(want))
    assert len(got) == 7


def test_schedules_need_only_the_latest_polls_around_the_deadline(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(120):
        day = START + dt.timedelta(days=rng.randint(0, 2))
        issued = (day.replace(tzinfo=UTC) + dt.timedelta(hours=rng.randint(0, 23))).timestamp() * 1000
        speeds = [rng.randint(10, 60) for _ in range(rng.choice((96, 96, 90)))]
        if rng.random() < 0.3:
            speeds[30:33] = [None] * 3
        hourly = {"time": axis(day - dt.timedelta(days=1), 96), "pressure_msl": str([1000] * 96),
                  "windspeed_80m": str(speeds).replace("None", "null")}
        rows.append(landing_row(rng.choice(("a", "a", "b", None)), rng.choice((int(issued), int(issued), None)), hourly))
    raw = landing_df(spark, [*rows, *rows[:10], (None, rows[0][1]), (rows[0][0], None)])
    places = locations_df(spark, [("a", "topic_a"), ("b", "topic_b")])
    power = spark.createDataFrame([(i, x, "m", 2000.0, 3.0, 12.0, 25.0, 80.0) for i, x in enumerate("ab")], TURBINES_SCHEMA)
    for deadline in ("12:00", "00:00", "23:30"):
        latest = unnest.latest_polls(raw, deadline, "windspeed_80m")
        want, got = (
            turbines.day_ahead_schedule(unnest.hourly_readings(x), places, power, deadline).collect() for x in (raw, latest)
        )
        assert want and sorted(map(repr, got)) == sorted(map(repr, want))
    placed = "record_content LIKE '%idloc%' AND record_metadata LIKE '%CreateTime%'"
    assert latest.where(placed).count() < raw.where(placed).count()


def test_lost_polls_are_published_once(spark, scratch, monkeypatch):
    at = lambda minute, micro=0: dt.datetime(2024, 1, 1, 5, minute, 0, micro, tzinfo=UTC)
    answers = [
        (1, "loc1", at(0), at(1), 200, GOOD),          # its topic has a record at that time
        (2, "loc1", at(0), at(2, 1999), 200, GOOD),    # landed, in the same millisecond
        (3, "loc1", at(0), at(3), 200, GOOD),          # lost
        (4, "loc1", at(0), at(3), 200, GOOD),          # lost at the same time
        (5, "loc1", at(0), at(4), 200, GOOD + "]"),    # not a response
        (6, "loc1", at(0), at(4), 500, GOOD),
        (7, "loc1", at(0), None, 200, GOOD),
        (8, "loc2", at(0), at(1), 200, GOOD),          # lost: the record at that time is on another topic
        (9, "gone", at(0), at(1), 200, GOOD),          # not registered
    ]
    spark.createDataFrame(answers, SERVICE_RESPONSES_SCHEMA).write.parquet(os.path.join(scratch, "service_responses.parquet"))
    locations_df(spark, [("loc1", "t1"), ("loc2", "t2")]).write.parquet(os.path.join(scratch, "locations.parquet"))
    records_df(spark, [record("t1", 0, at(1), None)]).write.parquet(os.path.join(scratch, "feed_records.parquet"))
    landed = int(at(2).timestamp() * 1000) + 1
    landing_df(spark, [landing_row("loc1", landed, {}), (None, None)]).write.parquet(os.path.join(scratch, "landing_messages.parquet"))
    topics = os.path.join(scratch, "topics")

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(backfill, "publish", fail)
        with pytest.raises(OSError, match="made up"):
            backfill.backfill_lost_polls(spark, scratch, topics)
    first = backfill.backfill_lost_polls(spark, scratch, topics)
    assert sorted((r.offset, r.topic, bytes(r.value).decode()) for r in first.collect()) == [(3, "t1", GOOD), (4, "t1", GOOD), (8, "t2", GOOD)]
    assert backfill.backfill_lost_polls(spark, scratch, topics).count() == 0
    assert len(published.published(spark, topics)) == 2
