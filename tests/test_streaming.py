"""Streaming jobs: results equal one batch pass, also across a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_dir
from gustline.operators import feeds, unnest
from gustline.sources.sinks import read_live
from gustline.sources.tables import read_feed_records, read_landing, read_locations
from gustline.streaming import fan_out, jobs
from gustline.streaming.readmission import read_quarantine


def _split_table(src_dir: str, name: str, dest: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files named like the table."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"{name}-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _staged_input(scratch: str, name: str, parts: int = 3):
    """Input folder holding the first file of a split table, and the other files to add later."""
    full = os.path.join(scratch, "all")
    live = os.path.join(scratch, "in")
    os.makedirs(full)
    os.makedirs(live)
    files = _split_table(data_dir("sf0.01"), name, full, parts)
    pq.write_table(pq.read_table(data_dir("sf0.01") + "/locations.parquet"), os.path.join(live, "locations.parquet"))
    os.link(files[0], os.path.join(live, os.path.basename(files[0])))
    return live, files[1:]


def _add(live: str, files: list[str]) -> None:
    for f in files:
        os.link(f, os.path.join(live, os.path.basename(f)))


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_survives_restart(spark, scratch):
    live_in, later = _staged_input(scratch, "feed_records")
    root = os.path.join(scratch, "out")
    fan_out.run_to_completion(*fan_out.ingest_feeds(spark, live_in, root))
    _add(live_in, later)
    fan_out.run_to_completion(*fan_out.ingest_feeds(spark, live_in, root, max_files=1))
    layout = fan_out.IngestLayout(root)
    d = data_dir("sf0.01")
    recs, locs = read_feed_records(spark, d), read_locations(spark, d)
    accepted = feeds.accepted_records(recs, locs)
    merged = fan_out.read_merged(spark, live_in, layout.table("merged"))
    assert _same(merged.drop("hourly", "hourly_units"), feeds.merged_messages(accepted).drop("hourly", "hourly_units"))
    assert fan_out.read_history(spark, layout.table("history")).count() == accepted.count()
    live = read_live(spark, layout.table("live"))
    assert live.count() == accepted.count()
    quarantine = read_quarantine(spark, root, locs)
    assert _same(quarantine, feeds.quarantine_undecodable(recs, locs))
    counts = {r.sink: (r.records, r.distinct_records) for r in fan_out.sink_counts(
        spark, layout.table("history"), layout.table("live")).collect()}
    assert counts["history"] == counts["live"]


def test_live_files_are_sorted(spark, scratch):
    root = os.path.join(scratch, "out")
    fan_out.run_to_completion(*fan_out.stream_fan_out(spark, data_dir("sf0.01"), root))
    live_path = fan_out.IngestLayout(root).table("live")
    for folder, _, files in os.walk(live_path):
        for f in files:
            if f.endswith(".parquet"):
                t = pq.read_table(os.path.join(folder, f)).to_pylist()
                keys = [(r["location_id"], r["_timestamp"]) for r in t]
                assert keys == sorted(keys)


def test_stateful_streams_equal_batch_after_restart(spark, scratch):
    live_in, later = _staged_input(scratch, "feed_records")
    root = os.path.join(scratch, "out")

    def run_all(max_files=None):
        fan_out.run_to_completion(
            jobs.live_status_stream(spark, live_in, root, max_files=max_files),
            *jobs.request_timeline_stream(spark, live_in, root, max_files=max_files),
            jobs.dedupe_redeliveries_stream(spark, live_in, root, max_files=max_files),
        )

    run_all()
    _add(live_in, later)
    run_all(max_files=1)
    d = data_dir("sf0.01")
    recs, locs = read_feed_records(spark, d), read_locations(spark, d)
    accepted = feeds.accepted_records(recs, locs)
    assert _same(jobs.read_request_timeline(spark, root), feeds.request_timeline(accepted))
    status = jobs.read_live_status(spark, root)
    latest = feeds.latest_request(accepted).drop("forecast_hours")
    assert _same(status.drop("request_count"), latest)
    counts = accepted.groupBy("location_id").count()
    assert _same(status.select("location_id", F.col("request_count").alias("count")), counts)
    distinct = spark.read.parquet(os.path.join(root, "tables", "distinct_records"))
    assert distinct.count() == recs.select("topic", "partition", "offset").distinct().count()
    assert distinct.select("record_topic", "record_partition", "record_offset").distinct().count() == distinct.count()


def test_hourly_stream_repeats_nothing_after_restart(spark, scratch):
    live_in, later = _staged_input(scratch, "landing_messages")
    root = os.path.join(scratch, "out")
    fan_out.run_to_completion(jobs.hourly_readings_stream(spark, live_in, root))
    _add(live_in, later)
    fan_out.run_to_completion(jobs.hourly_readings_stream(spark, live_in, root, max_files=1))
    got = spark.read.parquet(os.path.join(root, "tables", "hourly_readings"))
    want = unnest.hourly_readings(read_landing(spark, data_dir("sf0.01")))
    assert _same(got, want)


def test_feed_hourly_stream_equals_batch(spark, scratch):
    root = os.path.join(scratch, "out")
    fan_out.run_to_completion(jobs.feed_hourly_readings_stream(spark, data_dir("sf0.01"), root))
    got = spark.read.parquet(os.path.join(root, "tables", "feed_hourly_readings"))
    d = data_dir("sf0.01")
    want = feeds.feed_hourly_readings(feeds.accepted_records(read_feed_records(spark, d), read_locations(spark, d)))
    assert _same(got, want)


def test_live_batch_replay_replaces_rows(spark, scratch):
    from gustline.sources.sinks import live_rows, write_live_batch

    d = data_dir("sf0.001")
    rows = live_rows(feeds.accepted_records(read_feed_records(spark, d), read_locations(spark, d)))
    path = os.path.join(scratch, "live")
    write_live_batch(rows, path, 0)
    write_live_batch(rows, path, 0)  # the same micro-batch run again after a failure
    write_live_batch(rows.limit(1), path, 1)
    assert read_live(spark, path).count() == rows.count() + 1


def test_fan_out_sinks_catch_up_independently(spark, scratch):
    live_in, later = _staged_input(scratch, "feed_records")
    root = os.path.join(scratch, "out")
    layout = fan_out.IngestLayout(root)
    accepted = fan_out.classified_stream(spark, live_in).where(F.col("reason").isNull())
    # Only the history sink runs on the first file.
    fan_out.run_to_completion(fan_out.start_history_sink(accepted, layout.table("history"), layout.checkpoint("history")))
    _add(live_in, later)
    fan_out.run_to_completion(*fan_out.stream_fan_out(spark, live_in, root))
    d = data_dir("sf0.01")
    accepted_batch = feeds.accepted_records(read_feed_records(spark, d), read_locations(spark, d))
    n = accepted_batch.count()
    distinct = accepted_batch.select("topic", "partition", "offset").distinct().count()
    counts = {r.sink: (r.records, r.distinct_records)
              for r in fan_out.sink_counts(spark, layout.table("history"), layout.table("live")).collect()}
    assert counts == {"history": (n, distinct), "live": (n, distinct)}


def test_dedupe_with_retention_keeps_one_copy(spark, scratch):
    root = os.path.join(scratch, "out")
    fan_out.run_to_completion(jobs.dedupe_redeliveries_stream(spark, data_dir("sf0.01"), root, retention="3650 days"))
    got = spark.read.parquet(os.path.join(root, "tables", "distinct_records"))
    recs = read_feed_records(spark, data_dir("sf0.01"))
    assert got.count() == recs.select("topic", "partition", "offset").distinct().count()


def test_upsert_replaces_changed_keys_and_replays_cleanly(spark, scratch):
    import datetime as dt

    from gustline.streaming.upsert import upsert_partitions

    schema = "k string, n bigint, day date"
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    path = os.path.join(scratch, "table")
    upsert_partitions(spark.createDataFrame([("a", 1, d1), ("b", 1, d1), ("c", 1, d2)], schema), path, ["k"], "day", 0)
    second = spark.createDataFrame([("a", 5, d1), ("d", 1, d1)], schema)
    upsert_partitions(second, path, ["k"], "day", 1)
    upsert_partitions(second, path, ["k"], "day", 1)  # the same micro-batch replayed
    got = sorted(tuple(r) for r in spark.read.schema(schema).parquet(path).collect())
    assert got == [("a", 5, d1), ("b", 1, d1), ("c", 1, d2), ("d", 1, d1)]
