"""Forecast change alerts against a plain comparison of neighbouring requests."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from conftest import data_dir
from gustline.operators import feeds
from gustline.sources.tables import read_feed_records, read_locations
from gustline.streaming import alerts
from gustline.streaming.fan_out import run_to_completion


def _brute(spark, folder: str) -> set[tuple]:
    locations = read_locations(spark, folder)
    offsets = {r.location_id: r.utc_offset_seconds for r in locations.collect()}
    accepted = feeds.accepted_records(read_feed_records(spark, folder), locations)
    topics = {}
    for r in accepted.select("location_id", "topic", "partition", "offset", "timestamp").collect():
        topics[r.location_id, r.partition, r.offset] = (r.timestamp, r.topic)
    hours: dict = defaultdict(dict)
    for r in feeds.feed_hourly_readings(accepted).orderBy("hour_index").collect():
        if r.valid_at and r.windspeed_80m is not None:
            at = r.valid_at - dt.timedelta(seconds=offsets[r.location_id])
            hours[r.location_id, r.record_partition, r.record_offset].setdefault(at, r.windspeed_80m)
    found = set()
    order = sorted(topics, key=lambda k: (k[0], topics[k][0], k[1], k[2]))
    for old, new in zip(order, order[1:]):
        time, topic = topics[new]
        if old[0] != new[0]:
            continue
        changes = [(at, round(v - hours[old][at], 3)) for at, v in hours[new].items() if at in hours[old] and time < at <= time + dt.timedelta(hours=48)]
        strong = sorted((-abs(c), at, c) for at, c in changes if abs(c) >= 8)
        if strong:
            found.add((new[0], topic, new[1], new[2], time, len(strong), min(at for _, at, _ in strong), strong[0][2]))
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_equal_a_plain_comparison_whatever_the_order_of_arrival(spark, scratch, scale):
    folder, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    records = read_feed_records(spark, data_dir(scale))
    read_locations(spark, data_dir(scale)).write.parquet(os.path.join(folder, "locations.parquet"))
    # Dealt at random, so that most records arrive late; each run starts anew from the checkpoint.
    for part in records.randomSplit([1.0, 1.0, 1.0], seed=4):
        part.coalesce(1).write.mode("append").parquet(os.path.join(folder, "feed_records.parquet"))
        run_to_completion(alerts.forecast_change_alerts(spark, folder, root))
    got = [tuple(r) for r in alerts.read_change_alerts(spark, root).collect()]
    assert len(got) == len(set(got)) > 0
    assert set(got) == _brute(spark, data_dir(scale))
