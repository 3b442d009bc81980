"""Publish forecast responses that were lost on their way to the topics.

Every run looks for lost responses anew and publishes them under the next number. What
earlier runs published counts as arrived, and a run's records appear all at
once, so a run that was cut short is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.requests import as_topic_records, lost_polls
from gustline.operators.unnest import message_header
from gustline.session import run_dir
from gustline.sources.published import publish, published, read_published
from gustline.sources.tables import FEED_SCHEMA, read_feed_records, read_landing, read_locations, read_service_responses


def backfill_lost_polls(spark: SparkSession, tables_dir: str, topics: str) -> DataFrame:
    """Publish the lost responses of ``tables_dir`` in the folder ``topics``; return the records of this run."""
    known = read_feed_records(spark, tables_dir).unionByName(read_published(spark, topics, FEED_SCHEMA))
    lost = lost_polls(
        read_service_responses(spark, tables_dir), read_locations(spark, tables_dir), known, message_header(read_landing(spark, tables_dir))
    )
    run = f"run-{len(published(spark, topics)) + 1:09d}"
    publish(as_topic_records(lost), topics, run)
    return spark.read.schema(FEED_SCHEMA).parquet(f"{topics}/{run}")


def backfill_lost_polls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish good forecast responses that reached neither topic nor history; return them."""
    records = backfill_lost_polls(spark, tables_dir, run_dir(spark, "backfill_lost_polls"))
    asked = read_service_responses(spark, tables_dir).select(F.col("request_id").alias("offset"), "location_id")
    return records.join(asked, "offset").select(
        F.col("offset").alias("request_id"),
        "location_id",
        F.col("topic").alias("record_topic"),
        F.col("timestamp").alias("record_time"),
        F.col("value").cast("string").alias("value"),
    )
