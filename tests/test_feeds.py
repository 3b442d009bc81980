"""Topic records: decoding, quarantine, live status and lateness."""

from __future__ import annotations

import datetime as dt
import json

from builders import UTC, locations_df, record, records_df, response
from gustline.operators import feeds

T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
START = dt.datetime(2024, 1, 1)


def _records(spark):
    good = response(START, [1000, 1001, 1002], wind=[5, None, 7])
    return records_df(
        spark,
        [
            record("t1", 0, T0, good),
            record("t1", 0, T0, good),  # redelivered copy
            record("t1", 1, T0 + dt.timedelta(hours=1), json.dumps({"error": True, "reason": "made up"})),
            record("t1", 2, T0 + dt.timedelta(hours=2), good[:40]),  # cut off mid-document
            record("t1", 3, T0 + dt.timedelta(hours=3), b""),
            record("t1", 4, T0 + dt.timedelta(hours=4), None),
            record("t1", 5, T0 + dt.timedelta(hours=5), b"\xff\xfe"),
            record("t1", 6, T0 + dt.timedelta(hours=6), "[1, 2]"),
            record("t1", 7, T0 + dt.timedelta(hours=7), json.dumps({"hourly": "not an object"})),
            record("t9", 0, T0, good),  # topic nobody registered
            record("t2", 0, T0 + dt.timedelta(hours=1), response(START, [990], lat=1.0)),
            record("t2", 1, T0 + dt.timedelta(hours=1), response(START, [991, 992], lat=2.0), partition=1),
        ],
    )


def _locations(spark):
    return locations_df(spark, [("loc1", "t1"), ("loc2", "t2")])


def test_quarantine_reasons_and_partition(spark):
    recs, locs = _records(spark), _locations(spark)
    quarantined = {(r.record_topic, r.record_offset): r for r in feeds.quarantine_undecodable(recs, locs).collect()}
    reasons = {k: r.reason for k, r in quarantined.items()}
    assert reasons == {
        ("t1", 1): "not_response",
        ("t1", 2): "not_json",
        ("t1", 3): "not_json",
        ("t1", 4): "null_value",
        ("t1", 5): "not_json",
        ("t1", 6): "not_response",
        ("t1", 7): "not_response",
        ("t9", 0): "unregistered_topic",
    }
    assert quarantined[("t1", 4)].value_text is None
    assert quarantined[("t1", 5)].value_text == "��"
    accepted = feeds.accepted_records(recs, locs).count()
    assert accepted + len(quarantined) == recs.count()


def test_decode_topic_marks_non_responses(spark):
    decoded = {(r.record_topic, r.record_offset): r for r in feeds.decode_topic(_records(spark)).collect()}
    assert decoded[("t9", 0)].decoded is True
    assert decoded[("t1", 1)].decoded is False and decoded[("t1", 1)].latitude is None
    good = decoded[("t1", 0)]
    assert json.loads(good.hourly["pressure_msl"]) == [1000, 1001, 1002]
    assert json.loads(good.hourly_units["pressure_msl"]) == "hPa"
    assert good.utc_offset_seconds == 0


def test_text_after_a_response_is_an_error(spark):
    good = response(START, [1000])
    records = records_df(spark, [record("t1", i, T0, good + end) for i, end in enumerate(["", " \n", "]", "] junk", " junk", ",1", ",null]"])])
    assert sorted(r.record_offset for r in feeds.decode_topic(records).where("decoded").collect()) == [0, 1]
    quarantined = feeds.quarantine_undecodable(records, _locations(spark)).collect()
    assert {(r.record_offset, r.reason) for r in quarantined} == {(i, "not_json") for i in range(2, 7)}


def test_latest_request_breaks_ties_by_partition(spark):
    latest = {r.location_id: r for r in feeds.latest_request(feeds.accepted_records(_records(spark), _locations(spark))).collect()}
    assert latest["loc2"].record_partition == 1 and latest["loc2"].latitude == 2.0
    assert latest["loc2"].forecast_hours == 2
    assert latest["loc1"].record_offset == 0


def test_live_curve_uses_only_the_latest_record(spark):
    curve = feeds.live_forecast_curve(_records(spark), _locations(spark)).orderBy("location_id", "hour_index").collect()
    assert [(r.location_id, r.hour_index, r.pressure_msl) for r in curve] == [
        ("loc1", 0, 1000.0), ("loc1", 1, 1001.0), ("loc1", 2, 1002.0), ("loc2", 0, 991.0), ("loc2", 1, 992.0)
    ]
    assert [r.windspeed_10m for r in curve[:3]] == [5.0, None, 7.0]


def test_request_timeline_counts_redeliveries_once_as_distinct(spark):
    accepted = feeds.accepted_records(_records(spark), _locations(spark))
    rows = {(r.location_id, r.bucket_start): (r.records, r.distinct_records) for r in feeds.request_timeline(accepted).collect()}
    assert rows[("loc1", dt.datetime(2024, 1, 1))] == (2, 1)


def _late_brute(rows):
    seen = {}
    for topic, part, off, ts in rows:
        seen[(topic, part, off)] = ts
    out = {}
    for (topic, part, off), ts in seen.items():
        earlier = [t for (tp, p, o), t in seen.items() if tp == topic and p == part and o < off]
        if earlier and ts < max(earlier):
            out[(topic, part, off)] = (max(earlier) - ts).total_seconds()
    return out


def test_late_records_blocked_scan_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = []
    for part in range(2):
        t = T0
        for off in range(0, 60, rng.choice([1, 2])):
            t = t + dt.timedelta(seconds=rng.randint(-30, 60), microseconds=rng.randint(0, 999) * 1000)
            rows.append(("t1", part, off, t))
    rows += rows[:5]  # copies of records count once
    df = records_df(spark, [record(tp, o, ts, "x", partition=p) for tp, p, o, ts in rows])
    want = _late_brute(rows)
    for block in (1_000_000, 7, 1):
        got = {(r.record_topic, r.record_partition, r.record_offset): r.lateness_seconds
               for r in feeds.late_feed_records(df, block_size=block).collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_merge_locations_tags_and_keeps_duplicates(spark):
    recs = _records(spark)
    merged = feeds.merge_locations({"loc1": recs.where("topic = 't1'"), "loc2": recs.where("topic = 't2'")})
    counts = {r.location_id: r["count"] for r in merged.groupBy("location_id").count().collect()}
    assert counts == {"loc1": 9, "loc2": 2}
