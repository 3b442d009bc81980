"""Take quarantined records into the tables once their topic is registered.

A record moves when it is entered in a ledger, the table ``readmitted``: from
then on it no longer counts as quarantined. Each run of readmission adds one
folder to the ledger, and the history, live and merged tables each get a folder
made from it. All these folders appear whole, under names that follow from the
run's number, so a run that was cut short is completed by the next one, and no
record is delivered twice. Run one readmission at a time; the ingest may go on.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators import feeds
from gustline.session import run_dir
from gustline.sources.published import publish, published, read_published
from gustline.sources.sinks import history_rows, live_rows, write_batch, write_live_batch
from gustline.sources.tables import read_locations
from gustline.streaming.fan_out import INTAKE_SCHEMA, IngestLayout, ingest_feeds, run_to_completion


def read_readmitted(spark: SparkSession, root: str) -> DataFrame:
    """The ledger: every record that left the quarantine, with the location it got."""
    return read_published(spark, IngestLayout(root).table("readmitted"), INTAKE_SCHEMA)


def _waiting(spark: SparkSession, root: str) -> DataFrame:
    """Whole records that are in quarantine, with the reason they came with."""
    stored = read_published(spark, IngestLayout(root).table("quarantine"), f"{INTAKE_SCHEMA}, reason string")
    return stored.join(read_readmitted(spark, root).select("delivery"), "delivery", "left_anti")


def read_quarantine(spark: SparkSession, root: str, locations: DataFrame) -> DataFrame:
    """Records in quarantine, readable, with what now keeps them from being accepted.

    Those that only wait for readmission still count as unregistered.
    """
    judged = feeds.classify_records(_waiting(spark, root).drop("location_id", "reason"), locations)
    return feeds.quarantine_rows(judged.withColumn("reason", F.coalesce("reason", F.lit("unregistered_topic"))))


def readmit_quarantined(spark: SparkSession, root: str, locations: DataFrame) -> None:
    """Move quarantined responses whose topic is in ``locations`` by now into the tables of an ingest.

    ``root`` is the ingest's folder. Only records that came from unregistered
    topics are looked at again, since nothing else can change.
    """
    layout = IngestLayout(root)
    ledger = layout.table("readmitted")
    unregistered = _waiting(spark, root).where(F.col("reason") == "unregistered_topic")
    found = feeds.accepted_records(unregistered.drop("location_id", "reason"), locations).drop("doc")
    if not found.isEmpty():
        publish(found, ledger, f"run-{len(published(spark, ledger)) + 1:09d}")
    for run in published(spark, ledger):
        accepted = feeds.with_document(spark.read.schema(INTAKE_SCHEMA).parquet(os.path.join(ledger, run)))
        batch_id = -int(run.removeprefix("run-"))  # a streaming query counts up from 0
        write_batch(history_rows(accepted), layout.table("history"), batch_id)
        write_live_batch(live_rows(accepted), layout.table("live"), batch_id)
        write_batch(feeds.merged_messages(accepted), layout.table("merged"), batch_id)


def readmit_quarantined_job(spark: SparkSession, tables_dir: str,
                            registered_before: dt.datetime = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Ingest while only older locations are known, register the others, and return what is readmitted."""
    root = run_dir(spark, "readmit_quarantined")
    locations = read_locations(spark, tables_dir)
    known = locations.where(F.col("added_at") < F.lit(registered_before))
    run_to_completion(*ingest_feeds(spark, tables_dir, root, registry=lambda: known))
    readmit_quarantined(spark, root, locations)
    return read_readmitted(spark, root).select("location_id", *feeds.record_columns())
