"""Continuous ingest of the location topics into history and live tables.

Records are tagged with the location that owns their topic, decoded, and
delivered to several sinks. Every sink is its own streaming query with its own
checkpoint, so each can stop, fail and restart independently without losing or
repeating records. Each micro-batch becomes a folder of the sink's table, named
by the batch id, and appears there whole or not at all:

* history: one metadata and one content document per record;
* live: typed fields, sorted by location and record time inside every file;
* quarantine: rejected records, whole, with their reason;
* merged: the decoded messages themselves.

Locations can be registered while an ingest runs. If each sink looked them up
on its own, two sinks could judge one record by different registries, and it
might end up in both the history and the quarantine, or in neither. So
``ingest_feeds`` first tags every micro-batch by the registry of that moment and
stores it in the ``intake`` table, which all sinks read.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.operators import feeds
from gustline.session import run_dir
from gustline.sources.published import create_table, read_published
from gustline.sources.sinks import history_rows, live_rows, read_live, write_batch, write_live_batch
from gustline.sources.tables import FEED_RECORDS, FEED_SCHEMA, LANDING_SCHEMA, read_locations, stream_table

# A tagged record; ``delivery`` tells it from other deliveries of the same record.
INTAKE_SCHEMA = f"{FEED_SCHEMA}, location_id string, delivery string"


def record_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """The topic records in ``tables_dir`` read as a stream of files."""
    return stream_table(spark, tables_dir, FEED_RECORDS, max_files)


def classified_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Records tagged with location, parsed value and rejection reason."""
    return feeds.classify_records(record_stream(spark, tables_dir, max_files), read_locations(spark, tables_dir))


def _each_batch(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, once: bool) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _append(df: DataFrame, path: str, checkpoint: str, once: bool) -> StreamingQuery:
    return _each_batch(df, lambda batch, batch_id: write_batch(batch, path, batch_id), checkpoint, once)


def start_history_sink(accepted: DataFrame, path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append every accepted record to the history table."""
    return _append(history_rows(accepted), path, checkpoint, once)


def start_live_sink(accepted: DataFrame, path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append every accepted record to the live table."""
    return _each_batch(live_rows(accepted), lambda batch, batch_id: write_live_batch(batch, path, batch_id), checkpoint, once)


def start_quarantine_sink(classified: DataFrame, path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append every rejected record, whole and with its reason, to the quarantine table."""
    return _append(classified.where(F.col("reason").isNotNull()).drop("doc"), path, checkpoint, once)


def start_merged_sink(accepted: DataFrame, path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    return _append(feeds.merged_messages(accepted), path, checkpoint, once)


def _accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def run_to_completion(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to drain their input, then surface errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


class IngestLayout:
    """Folders of one ingest deployment: a table and a checkpoint per sink."""

    def __init__(self, root: str):
        self.root = root

    def table(self, sink: str) -> str:
        return os.path.join(self.root, "tables", sink)

    def checkpoint(self, sink: str) -> str:
        return os.path.join(self.root, "checkpoints", sink)


def start_intake(records: DataFrame, registry: Callable[[], DataFrame], path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Tag each micro-batch of records by the locations that ``registry`` returns at that time."""

    def write(batch: DataFrame, batch_id: int) -> None:
        delivery = F.concat_ws("-", F.lit(batch_id), F.monotonically_increasing_id())
        write_batch(feeds.tag_topics(batch, registry()).withColumn("delivery", delivery), path, batch_id)

    return _each_batch(records, write, checkpoint, once)


def ingest_feeds(spark: SparkSession, tables_dir: str, root: str, once: bool = True, max_files: int | None = None,
                 registry: Callable[[], DataFrame] | None = None) -> list[StreamingQuery]:
    """Start the intake and the four sinks over the topic records in ``tables_dir``.

    With ``once``, the intake has ended when this returns. ``registry`` gives the
    locations known at the time of each micro-batch; by default, ``tables_dir`` is
    read anew.
    """
    layout = IngestLayout(root)
    registry = registry or (lambda: read_locations(spark, tables_dir))
    table = create_table(spark, layout.table("intake"))
    intake = start_intake(record_stream(spark, tables_dir, max_files), registry, table, layout.checkpoint("intake"), once)
    if once:
        run_to_completion(intake)
    tagged = spark.readStream.schema(INTAKE_SCHEMA).option("recursiveFileLookup", "true").parquet(table)
    classified = feeds.judge_records(tagged)
    accepted = _accepted(classified)
    return [
        intake,
        start_merged_sink(accepted, layout.table("merged"), layout.checkpoint("merged"), once),
        start_history_sink(accepted, layout.table("history"), layout.checkpoint("history"), once),
        start_live_sink(accepted, layout.table("live"), layout.checkpoint("live"), once),
        start_quarantine_sink(classified, layout.table("quarantine"), layout.checkpoint("quarantine"), once),
    ]


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return read_published(spark, path, LANDING_SCHEMA)


def read_merged(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """The merged messages written by ``ingest_feeds`` (schema from the stream's plan)."""
    like = feeds.merged_messages(_accepted(classified_stream(spark, tables_dir)))
    return read_published(spark, path, like.schema)


def ingest_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest once over the available records; return the merged messages."""
    root = run_dir(spark, "ingest_feeds")
    run_to_completion(*ingest_feeds(spark, tables_dir, root))
    return read_merged(spark, tables_dir, IngestLayout(root).table("merged"))


def land_raw_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream accepted records into the history table; return what it holds."""
    layout = IngestLayout(run_dir(spark, "land_raw"))
    accepted = _accepted(classified_stream(spark, tables_dir))
    run_to_completion(start_history_sink(accepted, layout.table("history"), layout.checkpoint("history")))
    return read_history(spark, layout.table("history"))


def write_live_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream accepted records into the live table; return what it holds."""
    layout = IngestLayout(run_dir(spark, "write_live"))
    accepted = _accepted(classified_stream(spark, tables_dir))
    run_to_completion(start_live_sink(accepted, layout.table("live"), layout.checkpoint("live")))
    return read_live(spark, layout.table("live"))


def sink_counts(spark: SparkSession, history_path: str, live_path: str) -> DataFrame:
    """Rows and distinct source positions held by the history and live tables."""
    meta = F.from_json("record_metadata", "struct<topic:string, partition:int, offset:bigint>")
    history = read_history(spark, history_path).select(
        meta["topic"].alias("t"), meta["partition"].cast("bigint").alias("p"), meta["offset"].alias("o")
    )
    live = read_live(spark, live_path).select(F.col("_topic").alias("t"), F.col("_partition").alias("p"), F.col("_offset").alias("o"))

    def counts(df: DataFrame, sink: str) -> DataFrame:
        return df.agg(
            F.lit(sink).alias("sink"),
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("t", "p", "o").alias("distinct_records"),
        )

    return counts(history, "history").unionByName(counts(live, "live"))


def stream_fan_out(spark: SparkSession, tables_dir: str, root: str, once: bool = True,
                   max_files: int | None = None) -> list[StreamingQuery]:
    """Deliver one stream of accepted records to the history and live sinks."""
    layout = IngestLayout(root)
    accepted = _accepted(classified_stream(spark, tables_dir, max_files))
    return [
        start_history_sink(accepted, layout.table("history"), layout.checkpoint("history"), once),
        start_live_sink(accepted, layout.table("live"), layout.checkpoint("live"), once),
    ]


def stream_fan_out_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver the accepted records to the history and live sinks; report what each holds."""
    root = run_dir(spark, "stream_fan_out")
    run_to_completion(*stream_fan_out(spark, tables_dir, root))
    layout = IngestLayout(root)
    return sink_counts(spark, layout.table("history"), layout.table("live"))
