"""Readers for the input tables.

Every reader takes the folder that holds the tables and returns a lazy
DataFrame; Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LANDING = "landing_messages"
FEED_RECORDS = "feed_records"
LOCATIONS = "locations"
TURBINES = "turbines"
SERVICE_RESPONSES = "service_responses"

# Explicit schemas, so streaming reads need no inference and batch reads
# fail fast on a table of the wrong shape.
LANDING_SCHEMA = "record_metadata string, record_content string"
FEED_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
LOCATIONS_SCHEMA = (
    "location_id string, topic string, site_name string, latitude double, "
    "longitude double, elevation double, timezone_abbreviation string, "
    "utc_offset_seconds int, added_at timestamp"
)

TURBINES_SCHEMA = (
    "turbine_id bigint, location_id string, model string, rated_power_kw double, cut_in_speed_ms double, "
    "rated_speed_ms double, cut_out_speed_ms double, hub_height_m double"
)
SERVICE_RESPONSES_SCHEMA = (
    "request_id bigint, location_id string, requested_at timestamp, responded_at timestamp, status int, body string"
)

SCHEMAS = {
    LANDING: LANDING_SCHEMA,
    FEED_RECORDS: FEED_SCHEMA,
    LOCATIONS: LOCATIONS_SCHEMA,
    TURBINES: TURBINES_SCHEMA,
    SERVICE_RESPONSES: SERVICE_RESPONSES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing history: one row per delivery of a merged message."""
    return read_table(spark, tables_dir, LANDING)


def read_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retained records of the per-location topics."""
    return read_table(spark, tables_dir, FEED_RECORDS)


def read_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry of forecast locations and their topics."""
    return read_table(spark, tables_dir, LOCATIONS)


def read_turbines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wind turbines at the locations."""
    return read_table(spark, tables_dir, TURBINES)


def read_service_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of requests to the forecast service, with the responses."""
    return read_table(spark, tables_dir, SERVICE_RESPONSES)


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a table's files as a stream.

    The table is a file or a folder of part files, and may be continued in
    further ones whose names end in a number, such as ``feed_records-2.parquet``.
    Later micro-batches pick up new files of either kind.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(os.path.join(tables_dir, f"{name}{{,[0-9]*,[-_.][0-9]*}}.parquet"))
