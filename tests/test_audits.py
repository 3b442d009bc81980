"""Audits, percentiles, energy and polling on small made-up inputs."""

from __future__ import annotations

import json
import math
import random

import pandas as pd
from pyspark.sql import functions as F

from builders import landing_df, landing_row, locations_df
from conftest import data_dir
from gustline.operators import audits, energy, reports
from gustline.sources import polling
from gustline.sources.tables import read_landing


def test_redelivered_messages_compare_parsed_json(spark):
    a = landing_row("a", 1, {"pressure_msl": "[1]"}, partition=0, offset=5)
    reordered = (a[0], json.dumps(dict(reversed(list(json.loads(a[1]).items())))))
    other = landing_row("a", 1, {"pressure_msl": "[2]"}, partition=0, offset=6)
    rows = [
        a, reordered,                      # same content, keys in another order
        other, (other[0], None), (other[0], None), (other[0], "not json"),
        landing_row("b", 1, {}, partition=1, offset=1),
        (json.dumps({"offset": 1}), "{}"),  # no partition: ignored
        (None, "{}"), (None, "{}"),
    ]
    got = {(r.record_partition, r.record_offset): (r.deliveries, r.distinct_contents)
           for r in audits.redelivered_messages(landing_df(spark, rows)).collect()}
    assert got == {(0, 5): (2, 1), (0, 6): (4, 3)}


def test_contents_are_compared_as_whole_values(spark):
    meta = json.dumps({"partition": 0, "offset": 1})
    contents = ['{"a": 1, "b": "1.0, x"}', '{"b": "1.0, x", "a": 1e0}', '{"a": 1.0, "b": "1.0, x"}', '{"a": 1, "b": "1, x"}',
                '{"a": 1, "b": "1.0, x"} trailing', '{"a": 1, "b": "1.0, x"}]']
    rows = audits.redelivered_messages(landing_df(spark, [(meta, c) for c in contents])).collect()
    assert [(r.deliveries, r.distinct_contents) for r in rows] == [(6, 4)]


def test_series_of_broken_documents_are_not_audited(spark):
    whole = '{"hourly": {"pressure_msl": "[1]"}}'
    rows = [("{}", whole), ("{}", whole + " trailing"), ("{}", whole + "] trailing"), ("{}", "[1]"), ("{}", None)]
    assert {r.messages for r in audits.series_length_audit(landing_df(spark, rows)).collect()} == {1}


def _series_brute(rows):
    series = ["time", "pressure_msl", "temperature_2m", "temperature_80m", "windgusts_10m",
              "windspeed_10m", "windspeed_80m", "winddirection_10m", "winddirection_80m"]
    out = {s: dict(messages=0, missing=0, malformed=0, shorter=0, equal=0, longer=0) for s in series}

    def parse(text):
        try:
            v = json.loads(text)
        except (TypeError, ValueError):
            return None
        return v if isinstance(v, list) else None

    for _, content in rows:
        try:
            c = json.loads(content)
        except (TypeError, ValueError):
            continue
        if not isinstance(c, dict):
            continue
        hourly = c.get("hourly") if isinstance(c.get("hourly"), dict) else {}
        p = parse(hourly.get("pressure_msl")) if "pressure_msl" in hourly else None
        for s in series:
            o = out[s]
            o["messages"] += 1
            if s not in hourly:
                o["missing"] += 1
                continue
            if s == "time":
                text = hourly[s]
                arr = None if text is None else text.replace(" ", "").replace('"', "").replace("[", "").replace("]", "").split(",")
            else:
                arr = parse(hourly[s])
                if arr is None:
                    o["malformed"] += 1
            if arr is not None and p:
                n, m = len(arr), len(p)
                o["shorter" if n < m else "equal" if n == m else "longer"] += 1
    return out


def test_series_length_audit_matches_brute_force(spark):
    t = "[2024-01-05T00:00, 2024-01-05T01:00]"
    rows = [
        landing_row("a", 1, {"time": t, "pressure_msl": "[1,2]", "windspeed_10m": "[1]", "temperature_2m": "[1,2,3]"}),
        landing_row("a", 2, {"time": t, "pressure_msl": "[]", "windspeed_10m": "[1"}),
        landing_row("a", 3, {"time": '["x"]', "pressure_msl": "[1,2", "windspeed_10m": "[1,2]"}),
        ("{}", "[1, 2]"),
        ("{}", None),
    ]
    got = {r.series: r.asDict() for r in audits.series_length_audit(landing_df(spark, rows)).collect()}
    want = _series_brute(rows)
    for s, counts in want.items():
        assert {k: got[s][k] for k in counts} == counts, s


def test_series_length_audit_on_odd_tables(spark):
    import pyarrow.parquet as pq

    rows = [(r["record_metadata"], r["record_content"])
            for r in pq.read_table(f"{data_dir('odd')}/landing_messages.parquet").to_pylist()]
    got = {r.series: r.asDict() for r in audits.series_length_audit(read_landing(spark, data_dir("odd"))).collect()}
    for s, counts in _series_brute(rows).items():
        assert {k: got[s][k] for k in counts} == counts, s


def test_percentiles_within_rank_tolerance(spark):
    rng = random.Random(3)
    rows = []
    for loc, n in (("a", 1), ("b", 7), ("c", 500)):
        rows += [(loc, float(rng.randint(0, 400)) / 4) for _ in range(n)]
    rows.append(("c", None))
    summary = spark.createDataFrame(rows, "location_id string, windspeed_10m_mean double")
    got = {r.location_id: r for r in reports.windspeed_percentiles(summary).collect()}
    for loc in ("a", "b", "c"):
        values = sorted(v for l, v in rows if l == loc and v is not None)
        n = len(values)
        assert got[loc].hours == n
        for p, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(p * n)
            v = got[loc][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (loc, p, v)


def test_energy_follows_the_power_curve(spark):
    t = energy.Turbine()
    speeds_kmh = [None, 0.0, 3.0 * 3.6, 7.0 * 3.6, 12.0 * 3.6, 20.0 * 3.6, 25.0 * 3.6]
    summary = spark.createDataFrame(
        [("a", i, s, 1013.25, 15.0) for i, s in enumerate(speeds_kmh)],
        "location_id string, valid_at int, windspeed_80m_mean double, pressure_msl_mean double, temperature_80m_mean double",
    )
    locs = locations_df(spark, [("a", "t")])
    got = {r.valid_at: r for r in energy.turbine_energy_estimate(summary, locs).collect()}
    rho = 101325 / (287.05 * 288.15)

    def expected(v):
        if v is None:
            return None
        raw = v / 3.6
        v = v / 3.6 * (rho / 1.225) ** (1 / 3)
        if v < t.cut_in_speed or raw >= t.cut_out_speed:
            return 0.0
        if v >= t.rated_speed:
            return t.rated_power_kw
        return t.rated_power_kw * (v**3 - t.cut_in_speed**3) / (t.rated_speed**3 - t.cut_in_speed**3)

    for i, s in enumerate(speeds_kmh):
        want = expected(s)
        assert (got[i].power_kw is None) if want is None else math.isclose(got[i].power_kw, want, rel_tol=1e-9)
        assert got[i].site_name == "site a"


def test_poll_emits_one_record_per_location(spark):
    locs = locations_df(spark, [("a", "ta"), ("b", "tb"), ("c", "tc")])

    def fake_fetch(batch: pd.DataFrame) -> list[bytes]:
        # Made-up service answers for the test.
        return [json.dumps({"hourly": {"time": [], "pressure_msl": []}, "latitude": lat}).encode()
                for lat in batch["latitude"]]

    out = polling.poll_forecasts(locs, fake_fetch, tasks=2).collect()
    assert sorted((r.location_id, r.topic) for r in out) == [("a", "ta"), ("b", "tb"), ("c", "tc")]
    assert all(json.loads(r.value)["latitude"] == 28.0 and r.timestampType == 0 for r in out)
    offline = polling.poll_forecasts(locs, polling.http_fetch(None)).select(F.col("value").cast("string")).collect()
    assert all(json.loads(r[0])["error"] is True for r in offline)


def test_direction_error_uses_the_smallest_angle(spark):
    import datetime as dt

    rows = [("a", dt.datetime(2024, 1, 3), dt.date(2024, 1, 1), f, a)
            for f, a in ((359.0, 1.0), (1.0, 359.0), (90.0, 270.0), (None, 5.0), (10.0, 10.0))]
    pairs = spark.createDataFrame(
        rows, "location_id string, valid_at timestamp_ntz, issue_day_forecast date, "
              "winddirection_10m_forecast double, winddirection_10m_actual double",
    )
    got = reports.direction_error(pairs, ("winddirection_10m",)).collect()[0]
    angles = [-2.0, 2.0, -180.0, 0.0]
    assert got.lead_days == 2 and got.pairs == 4
    assert math.isclose(got.mean_error_deg, sum(angles) / 4)
    assert math.isclose(got.mean_abs_error_deg, sum(abs(x) for x in angles) / 4)
    assert math.isclose(got.rmse_deg, math.sqrt(sum(x * x for x in angles) / 4))
