"""Randomised checks: the Spark summary equals the plain-Python rules."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from builders import landing_df, landing_row, ms
from gustline.operators import scoring, unnest

START = dt.datetime(2024, 3, 1)

values = st.one_of(st.none(), st.integers(-20, 40).map(lambda x: x / 2))


@st.composite
def polls(draw):
    """Made-up polls: a few locations, random days and hours, NULLs and damage."""
    out = []
    for i in range(draw(st.integers(1, 8))):
        loc = draw(st.sampled_from(["a", "b", None]))
        day = draw(st.integers(0, 4))
        hour = draw(st.integers(0, 23))
        created = None if draw(st.integers(0, 9)) == 0 else ms(2024, 3, 1 + day, hour, 0, 0, draw(st.integers(0, 2)))
        first = START + dt.timedelta(days=day - 1)
        n = draw(st.integers(0, 60))
        axis = [(first + dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M") for h in range(n)]
        if axis and draw(st.booleans()):
            axis[draw(st.integers(0, len(axis) - 1))] = "junk"
        pressure = draw(st.lists(values, min_size=0, max_size=n + 2))
        wind = draw(st.lists(values, min_size=0, max_size=n + 2))
        hourly = {
            "time": "[" + ", ".join(axis) + "]",
            "pressure_msl": "[" + ", ".join("null" if v is None else str(v) for v in pressure) + "]",
            "windspeed_10m": "[" + ", ".join("null" if v is None else f'"{v}"' for v in wind) + "]",
        }
        if draw(st.integers(0, 9)) == 0:
            hourly["pressure_msl"] = hourly["pressure_msl"][:-1]  # cut off on purpose
        out.append(landing_row(loc, created, hourly, offset=i, lat=draw(st.sampled_from([1.0, 2.0]))))
    return out


def _spark_summary(spark, rows):
    daily = scoring.daily_readings(unnest.hourly_readings(landing_df(spark, rows)))
    return {(r.location_id, r.valid_at): r.asDict() for r in scoring.forecast_summary(scoring.forecast_pairs(daily)).collect()}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=polls(), data=st.data())
def test_summary_matches_rules_and_ignores_order_and_copies(spark, rows, data):
    want = brute.forecast_summary(brute.forecast_pairs(brute.daily_readings(brute.hourly_readings(rows))))
    got = _spark_summary(spark, rows)
    assert got.keys() == want.keys()
    for key, row in got.items():
        assert all(_same(row[k], v) for k, v in want[key].items()), (key, row, want[key])
    shuffled = data.draw(st.permutations(rows)) + data.draw(st.lists(st.sampled_from(rows), max_size=3))
    again = _spark_summary(spark, shuffled)
    assert again.keys() == got.keys()
    assert all(_same(again[k][c], got[k][c]) for k in got for c in got[k])
