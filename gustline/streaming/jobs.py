"""Stateful and stateless streaming jobs over the landing and topic tables.

Each job reads its input folder as a stream of files and runs to the end of
the available input (``availableNow``), so re-running it later picks up
only new files; the checkpoint holds the read position and any operator
state, and a restart resumes from it.

* Unnesting (landing or topic records) is stateless: each row's output
  depends on that row alone, so only the read position is kept.
* Deduplication keeps the set of seen record positions in the state store.
  By default no watermark is set, because late copies must never pass; the
  state store (RocksDB on a cluster) spreads the keys over partitions. A
  ``retention`` bounds that state where lateness is bounded too.
* Live status is a streaming aggregation whose result, one row per
  location, is rewritten each micro-batch (complete mode).
* The request timeline grows with locations times hours, so it runs in
  update mode: each micro-batch folds only the changed hours into a table
  partitioned by day, rewriting just the days it touched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.operators import feeds, unnest
from gustline.session import run_dir
from gustline.sources.published import publish, published, withdraw
from gustline.sources.tables import LANDING, stream_table
from gustline.functions.days import utc_day
from gustline.streaming.fan_out import classified_stream, record_stream, run_to_completion
from gustline.streaming.upsert import upsert_partitions


# Versions of a replaced table that stay for readers that are still at them.
VERSIONS = 10


def _layout(root: str, name: str) -> tuple[str, str]:
    return os.path.join(root, "tables", name), os.path.join(root, "checkpoints", name)


def _append(df: DataFrame, root: str, name: str, once: bool) -> StreamingQuery:
    path, checkpoint = _layout(root, name)
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start(path)


def _complete(df: DataFrame, root: str, name: str, once: bool) -> StreamingQuery:
    """Publish the whole aggregate result of each micro-batch as a new version.

    Readers take the newest version and so always find a whole one. The query
    deletes versions of its own once ``VERSIONS`` later ones are there.
    """
    path, checkpoint = _layout(root, name)
    written: list[str] = []

    def replace(batch: DataFrame, batch_id: int) -> None:
        written.append(f"version-{batch_id:012d}")
        publish(batch, path, written[-1])
        if len(written) > VERSIONS:
            withdraw(batch.sparkSession, path, written.pop(0))

    writer = df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(replace)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _read(spark: SparkSession, root: str, name: str, like: DataFrame | None = None) -> DataFrame:
    """Read a job's output table; ``like`` gives its schema, so an empty output reads back."""
    reader = spark.read if like is None else spark.read.schema(like.schema)
    return reader.parquet(_layout(root, name)[0])


# --- landing history -----------------------------------------------------------

def hourly_readings_rows(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Hourly staging rows of landing files read as a stream."""
    return unnest.hourly_readings(stream_table(spark, tables_dir, LANDING, max_files))


def hourly_readings_stream(spark: SparkSession, tables_dir: str, root: str, once: bool = True,
                           max_files: int | None = None) -> StreamingQuery:
    """Keep the hourly staging table current as landing files arrive."""
    return _append(hourly_readings_rows(spark, tables_dir, max_files), root, "hourly_readings", once)


def hourly_readings_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unnest the landing files as a stream into the hourly staging table; return it."""
    root = run_dir(spark, "hourly_readings_stream")
    run_to_completion(hourly_readings_stream(spark, tables_dir, root))
    return _read(spark, root, "hourly_readings", hourly_readings_rows(spark, tables_dir))


# --- topic records -------------------------------------------------------------

def feed_hourly_rows(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Hourly rows of accepted topic records read as a stream."""
    accepted = classified_stream(spark, tables_dir, max_files).where(F.col("reason").isNull())
    return feeds.feed_hourly_readings(accepted)


def feed_hourly_readings_stream(spark: SparkSession, tables_dir: str, root: str, once: bool = True,
                                max_files: int | None = None) -> StreamingQuery:
    """Unnest accepted topic records into hourly rows without landing them first."""
    return _append(feed_hourly_rows(spark, tables_dir, max_files), root, "feed_hourly_readings", once)


def feed_hourly_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unnest accepted topic records as a stream into hourly rows; return them."""
    root = run_dir(spark, "feed_hourly_readings")
    run_to_completion(feed_hourly_readings_stream(spark, tables_dir, root))
    return _read(spark, root, "feed_hourly_readings", feed_hourly_rows(spark, tables_dir))


def _distinct_records(records: DataFrame, retention: str | None) -> DataFrame:
    """Drop repeated deliveries of a record position.

    Without ``retention`` every position seen is kept in the state store, so
    no copy is ever let through however late it arrives. With a retention
    such as ``"7 days"`` (the broker's own retention is a natural choice)
    positions are forgotten once the record-time watermark has moved that
    far past them, which bounds the state; a copy arriving later than that
    would pass again.
    """
    key = ["topic", "partition", "offset"]
    if retention is None:
        return records.dropDuplicates(key)
    return records.withWatermark("timestamp", retention).dropDuplicatesWithinWatermark(key)


def distinct_record_rows(spark: SparkSession, tables_dir: str, max_files: int | None = None,
                         retention: str | None = None) -> DataFrame:
    """One row per record position, read as a stream, with the value's size."""
    # Only positions and sizes go through the shuffle, not the values.
    sized = record_stream(spark, tables_dir, max_files).withColumn("value_bytes", F.octet_length("value")).drop("key", "value")
    return _distinct_records(sized, retention).select(
        F.col("topic").alias("record_topic"),
        F.col("partition").alias("record_partition"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_time"),
        "value_bytes",
    )


def dedupe_redeliveries_stream(spark: SparkSession, tables_dir: str, root: str, once: bool = True,
                               max_files: int | None = None, retention: str | None = None) -> StreamingQuery:
    """Drop repeated deliveries of a record, whatever its value."""
    return _append(distinct_record_rows(spark, tables_dir, max_files, retention), root, "distinct_records", once)


def dedupe_redeliveries_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one row per topic-record position as a stream; return the rows."""
    root = run_dir(spark, "dedupe_redeliveries_stream")
    run_to_completion(dedupe_redeliveries_stream(spark, tables_dir, root))
    return _read(spark, root, "distinct_records", distinct_record_rows(spark, tables_dir))


def live_status_stream(spark: SparkSession, tables_dir: str, root: str, once: bool = True,
                       max_files: int | None = None) -> StreamingQuery:
    """Each location's latest accepted request and request count, kept current.

    The latest record is a ``max`` over (time, partition, offset, ...), so a
    late record with an older time can never replace a newer one.
    """
    accepted = classified_stream(spark, tables_dir, max_files).where(F.col("reason").isNull())
    latest = F.struct(
        F.col("timestamp").alias("record_time"),
        F.col("partition").alias("record_partition"),
        F.col("offset").alias("record_offset"),
        F.col("topic").alias("record_topic"),
        *feeds.site_fields(F.col("doc")),
    )
    status = accepted.groupBy("location_id").agg(F.max(latest).alias("r"), F.count(F.lit(1)).alias("request_count"))
    return _complete(status, root, "live_status", once)


def read_live_status(spark: SparkSession, root: str) -> DataFrame:
    path = _layout(root, "live_status")[0]
    status = spark.read.parquet(os.path.join(path, published(spark, path)[-1]))
    return status.select(
        "location_id",
        *[F.col(f"r.{c}").alias(c) for c in ("record_topic", "record_partition", "record_offset", "record_time",
                                             "latitude", "longitude", "elevation", "timezone_abbreviation")],
        "request_count",
    )


def live_status_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each location's latest request and request count as a stream; return the status."""
    root = run_dir(spark, "live_status_stream")
    run_to_completion(live_status_stream(spark, tables_dir, root))
    return read_live_status(spark, root)


def _upsert(df: DataFrame, root: str, name: str, keys: list[str], partition_by: str, once: bool) -> StreamingQuery:
    """Fold each micro-batch of changed aggregate rows into a day-partitioned table."""
    path, checkpoint = _layout(root, name)
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: upsert_partitions(batch, path, keys, partition_by, batch_id))
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def request_timeline_stream(spark: SparkSession, tables_dir: str, root: str, once: bool = True,
                            max_files: int | None = None, retention: str | None = None) -> list[StreamingQuery]:
    """Accepted records per location and hour, kept current.

    Two queries share the input: one counts every delivery per hour; the
    other first drops repeated record positions (state kept across
    restarts) and counts what remains. No watermark is set on the counts,
    so a late record is still counted in its own hour. Each micro-batch
    emits only the hours whose counts changed, and only the days holding
    those hours are rewritten in the stored tables.
    """
    def hourly(df: DataFrame, name: str) -> DataFrame:
        counts = df.groupBy("location_id", F.window("timestamp", "1 hour").alias("w")).agg(
            F.count(F.lit(1)).alias(name)
        )
        start = F.col("w.start")
        return counts.select(
            "location_id",
            start.alias("bucket_start"),
            name,
            utc_day(F.unix_millis(start)).alias("bucket_day"),
        )

    accepted = classified_stream(spark, tables_dir, max_files).where(F.col("reason").isNull())
    distinct = _distinct_records(
        classified_stream(spark, tables_dir, max_files).where(F.col("reason").isNull()), retention
    )
    keys = ["location_id", "bucket_start"]
    return [
        _upsert(hourly(accepted, "records"), root, "records_per_hour", keys, "bucket_day", once),
        _upsert(hourly(distinct, "distinct_records"), root, "distinct_records_per_hour", keys, "bucket_day", once),
    ]


_TIMELINE_SCHEMA = "location_id string, bucket_start timestamp, {name} bigint, bucket_day date"


def read_request_timeline(spark: SparkSession, root: str) -> DataFrame:
    records = spark.read.schema(_TIMELINE_SCHEMA.format(name="records")).parquet(
        _layout(root, "records_per_hour")[0])
    distinct = spark.read.schema(_TIMELINE_SCHEMA.format(name="distinct_records")).parquet(
        _layout(root, "distinct_records_per_hour")[0])
    return records.join(distinct.drop("bucket_day"), ["location_id", "bucket_start"], "left").select(
        "location_id", "bucket_start", "records", "distinct_records"
    )


def request_timeline_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep accepted records per location and hour as a stream; return the timeline."""
    root = run_dir(spark, "request_timeline_stream")
    run_to_completion(*request_timeline_stream(spark, tables_dir, root))
    return read_request_timeline(spark, root)
