"""Row shapes and writers for the history and live tables.

The history table stores each message as two JSON documents, metadata and
content, exactly like the landing table it extends. The live table keeps
typed fields plus the two hourly objects as JSON text, sorted by location
and record time inside every file so that readers can skip by range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.days import utc_wall_clock
from gustline.functions.records import json_text_map, object_field, response_field
from gustline.sources.published import publish, read_published

def history_rows(accepted: DataFrame) -> DataFrame:
    """Accepted records as landing rows: ``record_metadata`` and ``record_content``.

    Metadata holds the record time in epoch milliseconds and the source
    position; content holds the tagged message, with every ``hourly`` value
    stored as a string of the series' JSON array text, as the landing table
    expects.
    """
    doc = F.col("doc")
    metadata = F.to_json(
        F.struct(
            F.unix_millis("timestamp").alias("CreateTime"),
            F.col("topic").alias("topic"),
            F.col("partition").alias("partition"),
            F.col("offset").alias("offset"),
        )
    )
    content = F.to_json(
        F.struct(
            F.col("location_id").alias("idloc"),
            F.date_format(utc_wall_clock(F.col("timestamp")), "yyyy-MM-dd HH:mm:ss.SSS").alias("api_time_formatted"),
            response_field(doc, "latitude", "double").alias("latitude"),
            response_field(doc, "longitude", "double").alias("longitude"),
            response_field(doc, "elevation", "double").alias("elevation"),
            response_field(doc, "timezone_abbreviation", "string").alias("timezone_abbreviation"),
            F.try_variant_get(doc, "$.hourly_units", "map<string,string>").alias("hourly_units"),
            json_text_map(object_field(doc, "hourly")).alias("hourly"),
        )
    )
    return accepted.select(metadata.alias("record_metadata"), content.alias("record_content"))


def live_rows(accepted: DataFrame) -> DataFrame:
    """Accepted records in the live table's shape."""
    doc = F.col("doc")
    return accepted.select(
        response_field(doc, "latitude", "double").alias("latitude"),
        response_field(doc, "longitude", "double").alias("longitude"),
        response_field(doc, "elevation", "double").alias("elevation"),
        response_field(doc, "timezone_abbreviation", "string").alias("timezone_abbreviation"),
        "location_id",
        F.to_json(F.try_variant_get(doc, "$.hourly_units", "variant")).alias("hourly_units"),
        F.to_json(F.try_variant_get(doc, "$.hourly", "variant")).alias("hourly"),
        F.col("topic").alias("_topic"),
        F.col("timestamp").alias("_timestamp"),
        F.col("offset").cast("bigint").alias("_offset"),
        F.col("partition").cast("bigint").alias("_partition"),
    )


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add one micro-batch to a table, as the folder named by its id.

    A batch that is run again after a failure finds its folder and adds nothing.
    """
    publish(rows, path, f"batch_id={batch_id}")


def write_live_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add one micro-batch of live rows, each file in order of location and record time."""
    write_batch(rows.sortWithinPartitions("location_id", "_timestamp"), path, batch_id)


LIVE_SCHEMA = (
    "latitude double, longitude double, elevation double, timezone_abbreviation string, location_id string, "
    "hourly_units string, hourly string, _topic string, _timestamp timestamp, _offset bigint, _partition bigint"
)


def read_live(spark: SparkSession, path: str) -> DataFrame:
    """The live table."""
    return read_published(spark, path, LIVE_SCHEMA)


def materialize(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return a reader of it.

    Later steps read the stored table, which cuts the lineage of long
    pipelines and lets each stage be rerun on its own.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
