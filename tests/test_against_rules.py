"""Jobs without a SQL statement, checked against plain-Python rules on the tables."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from gustline.plans import from_tables


def _rows(scale, table):
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_redelivered_messages(spark, scale):
    groups = defaultdict(list)
    for r in _rows(scale, "landing_messages"):
        try:
            meta = json.loads(r["record_metadata"]) if r["record_metadata"] is not None else None
        except ValueError:
            meta = None
        if not isinstance(meta, dict) or not isinstance(meta.get("partition"), int) or not isinstance(meta.get("offset"), int):
            continue
        content = r["record_content"]
        try:
            key = ("json", json.dumps(json.loads(content), sort_keys=True)) if content is not None else ("null",)
        except ValueError:
            key = ("text", content)
        groups[(meta["partition"], meta["offset"])].append(key)
    want = {k: (len(v), len(set(v))) for k, v in groups.items() if len(v) > 1}
    got = {(r.record_partition, r.record_offset): (r.deliveries, r.distinct_contents)
           for r in from_tables.redelivered_messages(spark, data_dir(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_windspeed_percentiles_within_rank_tolerance(spark, scale):
    summary = from_tables.forecast_summary(spark, data_dir(scale)).collect()
    values = defaultdict(list)
    for r in summary:
        if r.windspeed_10m_mean is not None:
            values[r.location_id].append(r.windspeed_10m_mean)
    got = {r.location_id: r for r in from_tables.windspeed_percentiles(spark, data_dir(scale)).collect()}
    assert got.keys() == values.keys()
    for loc, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[loc].hours == n
        for p, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, x in enumerate(vs) if x == got[loc][col]]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n


def _decode(value):
    if value is None:
        return None
    try:
        doc = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("hourly"), dict):
        return None
    return doc


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_topic(spark, scale):
    want = defaultdict(list)
    for r in _rows(scale, "feed_records"):
        want[(r["topic"], r["partition"], r["offset"])].append(_decode(r["value"]))
    got = defaultdict(list)
    for r in from_tables.decode_topic(spark, data_dir(scale)).collect():
        got[(r.record_topic, r.record_partition, r.record_offset)].append(r)
    assert got.keys() == want.keys()
    for key, docs in want.items():
        rows = got[key]
        assert len(rows) == len(docs)
        for doc, row in zip(docs, rows):
            assert row.decoded == (doc is not None)
            if doc is None:
                assert row.latitude is None and row.hourly is None
                continue
            assert row.latitude == doc.get("latitude") and row.timezone_abbreviation == doc.get("timezone_abbreviation")
            assert {k: json.loads(v) for k, v in row.hourly.items()} == doc["hourly"]
            assert {k: json.loads(v) for k, v in row.hourly_units.items()} == doc["hourly_units"]


def _hour(token):
    import datetime as dt
    import re

    if not isinstance(token, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}", token):
        return None
    try:
        return dt.datetime.strptime(token, "%Y-%m-%dT%H:%M")
    except ValueError:
        return None


def _num(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        return float(x)
    try:
        return float(x)
    except (TypeError, ValueError):
        return None


MEASURES = ["pressure_msl", "temperature_2m", "temperature_80m", "windgusts_10m",
            "windspeed_10m", "windspeed_80m", "winddirection_10m", "winddirection_80m"]


def _accepted(scale):
    owners = {}
    for r in _rows(scale, "locations"):
        owners.setdefault(r["topic"], r["location_id"])
        owners[r["topic"]] = min(owners[r["topic"]], r["location_id"])
    out = []
    for r in _rows(scale, "feed_records"):
        doc = _decode(r["value"])
        if r["topic"] in owners and doc is not None:
            out.append((owners[r["topic"]], r, doc))
    return out


def _unnest(loc, rec, doc):
    hourly = doc["hourly"]
    pressure = hourly.get("pressure_msl")
    if not isinstance(pressure, list):
        return []
    times = hourly.get("time") if isinstance(hourly.get("time"), list) else []
    rows = []
    for i, p in enumerate(pressure):
        row = {"location_id": loc, "hour_index": i, "valid_at": _hour(times[i]) if i < len(times) else None,
               "pressure_msl": _num(p)}
        for m in MEASURES[1:]:
            s = hourly.get(m) if isinstance(hourly.get(m), list) else []
            row[m] = _num(s[i]) if i < len(s) else None
        rows.append(row)
    return rows


def _key(row, cols):
    return tuple((0, "") if row[c] is None else (1, str(row[c])) for c in cols)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_hourly_readings_batch(spark, scale):
    from gustline.operators import feeds
    from gustline.sources.tables import read_feed_records, read_locations

    cols = ["location_id", "hour_index", "valid_at", *MEASURES]
    want = sorted((_key(r, cols) for loc, rec, doc in _accepted(scale) for r in _unnest(loc, rec, doc)))
    d = data_dir(scale)
    got_df = feeds.feed_hourly_readings(feeds.accepted_records(read_feed_records(spark, d), read_locations(spark, d)))
    got = sorted(_key(r.asDict(), cols) for r in got_df.collect())
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_live_forecast_curve(spark, scale):
    latest = {}
    for loc, rec, doc in _accepted(scale):
        rank = (rec["timestamp"], rec["partition"], rec["offset"])
        if loc not in latest or rank > latest[loc][0]:
            latest[loc] = (rank, rec, doc)
    cols = ["location_id", "hour_index", "valid_at", *MEASURES]
    want = sorted(_key(r, cols) for loc, (_, rec, doc) in latest.items() for r in _unnest(loc, rec, doc))
    got = sorted(_key(r.asDict(), cols) for r in from_tables.live_forecast_curve(spark, data_dir(scale)).collect())
    assert got == want
