"""Quarantined records of locations that are registered later."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest

from builders import UTC, locations_df, record, records_df, response
from gustline.operators import feeds
from gustline.sources import published, sinks
from gustline.sources.sinks import history_rows, live_rows, read_live
from gustline.streaming import fan_out, jobs, readmission

START = dt.datetime(2024, 1, 1)
LOCATIONS = [("loc1", "t1"), ("loc2", "t2"), ("loc3", "t3")]


def _records(spark, first: int = 0):
    """Made-up records: responses, a redelivery and junk on each of three topics, and one topic nobody registers."""
    rows = []
    for topic in ("t1", "t2", "t3", "t9"):
        for i in range(first, first + 3):
            when = dt.datetime(2024, 1, 1, i, tzinfo=UTC)
            rows.append(record(topic, i, when, response(START, [1000 + i, 1001])))
        rows += [rows[-1], record(topic, first + 7, when, '{"hourly": {}}]'), record(topic, first + 8, when, None)]
    return records_df(spark, rows)


def _tables(spark, root):
    layout = fan_out.IngestLayout(root)
    return fan_out.read_history(spark, layout.table("history")), read_live(spark, layout.table("live"))


def _same(a, b) -> bool:
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def _assert_as_if_all_were_known(spark, root, records, locations):
    accepted = feeds.accepted_records(records, locations)
    history, live = _tables(spark, root)
    assert _same(history, history_rows(accepted))
    assert _same(live, live_rows(accepted))
    assert _same(readmission.read_quarantine(spark, root, locations), feeds.quarantine_undecodable(records, locations))


def test_readmission_completes_after_a_crash_between_any_two_writes(spark, scratch, monkeypatch):
    records, locations = _records(spark), locations_df(spark, LOCATIONS)
    records.write.parquet(os.path.join(scratch, "in", "feed_records.parquet"))
    crashes = 0
    while True:
        root = os.path.join(scratch, f"out-{crashes}")
        known = locations.where("location_id = 'loc1'")
        fan_out.run_to_completion(*fan_out.ingest_feeds(spark, os.path.join(scratch, "in"), root, registry=lambda known=known: known))
        left = crashes

        def fail(rows, table, name):
            nonlocal left
            if not left:
                raise OSError("made up for the test")
            left -= 1
            published.publish(rows, table, name)

        with monkeypatch.context() as patch:
            patch.setattr(readmission, "publish", fail)
            patch.setattr(sinks, "publish", fail)
            try:
                readmission.readmit_quarantined(spark, root, locations)
                break
            except OSError:
                crashes += 1
        readmission.readmit_quarantined(spark, root, locations)
        _assert_as_if_all_were_known(spark, root, records, locations)
    assert crashes == 4  # ledger, history, live and merged messages
    moved = readmission.read_readmitted(spark, root)
    assert sorted((r.topic, r.offset) for r in moved.collect()) == [(t, i) for t in ("t2", "t3") for i in (0, 1, 2, 2)]
    readmission.readmit_quarantined(spark, root, locations)
    assert readmission.read_readmitted(spark, root).count() == 8
    _assert_as_if_all_were_known(spark, root, records, locations)


def test_locations_registered_one_after_the_other(spark, scratch):
    records, locations = _records(spark), locations_df(spark, LOCATIONS)
    records.write.parquet(os.path.join(scratch, "in", "feed_records.parquet"))
    root = os.path.join(scratch, "out")
    fan_out.run_to_completion(*fan_out.ingest_feeds(spark, os.path.join(scratch, "in"), root, registry=lambda: locations.limit(0)))
    assert _tables(spark, root)[0].count() == 0
    for known in (["loc1"], ["loc1", "loc3"], ["loc1", "loc2", "loc3"]):
        now = locations.where(locations.location_id.isin(known))
        readmission.readmit_quarantined(spark, root, now)
        _assert_as_if_all_were_known(spark, root, records, now)


def test_running_ingest_follows_the_registry(spark, scratch):
    folder, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    early, late = _records(spark), _records(spark, first=10)
    early.write.parquet(os.path.join(folder, "feed_records.parquet"))
    locations_df(spark, LOCATIONS[:1]).write.parquet(os.path.join(folder, "locations.parquet"))
    queries = fan_out.ingest_feeds(spark, folder, root, once=False)
    try:
        def wait(rows: int) -> None:
            until = time.time() + 120
            while _tables(spark, root)[0].count() < rows:
                assert time.time() < until and all(q.isActive for q in queries)
                time.sleep(1)

        wait(4)
        locations_df(spark, LOCATIONS[1:2]).write.mode("append").parquet(os.path.join(folder, "locations.parquet"))
        late.write.mode("append").parquet(os.path.join(folder, "feed_records.parquet"))
        wait(12)
    finally:
        for query in queries:
            query.stop()
    positions = {(json.loads(r.record_metadata)["topic"], json.loads(r.record_metadata)["offset"] // 10) for r in _tables(spark, root)[0].collect()}
    assert positions == {("t1", 0), ("t1", 1), ("t2", 1)}


def test_status_readers_always_find_a_whole_version(spark, scratch, monkeypatch):
    folder, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    locations_df(spark, LOCATIONS).write.parquet(os.path.join(folder, "locations.parquet"))
    _records(spark).repartition(4).write.parquet(os.path.join(folder, "feed_records.parquet"))
    monkeypatch.setattr(jobs, "VERSIONS", 2)
    publish = jobs.publish

    def read_meanwhile(rows, table, name):
        before = published.published(spark, table)
        if before:
            assert jobs.read_live_status(spark, root).count() > 0
        publish(rows, table, name)

    monkeypatch.setattr(jobs, "publish", read_meanwhile)
    fan_out.run_to_completion(jobs.live_status_stream(spark, folder, root, max_files=1))
    assert sorted(r.location_id for r in jobs.read_live_status(spark, root).collect()) == ["loc1", "loc2", "loc3"]
    assert len(published.published(spark, os.path.join(root, "tables", "live_status"))) == 2


def test_unwritable_table_is_an_error(spark, scratch):
    with open(os.path.join(scratch, "file"), "w") as file:
        file.write("made up for the test")
    with pytest.raises(Exception, match="file"):
        published.publish(locations_df(spark, LOCATIONS), os.path.join(scratch, "file"), "a")
