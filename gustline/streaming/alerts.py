"""Alert when a new forecast differs much from the location's previous one.

Each micro-batch first adds the wind curves of its new records to a table, the
stream's memory. Then every record whose predecessor is new, or that is new
itself, is compared anew, and the outcome goes to a second table. A late record
so corrects the alert of the one after it: the last outcome of a record counts.
Both tables get one folder per micro-batch, which appears whole or not at all,
so a batch that runs again after a failure changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline.operators import feeds
from gustline.session import run_dir
from gustline.sources.published import read_published
from gustline.sources.sinks import write_batch
from gustline.sources.tables import read_locations
from gustline.streaming.fan_out import classified_stream, run_to_completion

POSITION = ("record_topic", "record_partition", "record_offset")
_RECORD = "location_id string, record_topic string, record_partition int, record_offset bigint, record_time timestamp"
CURVE_SCHEMA = f"{_RECORD}, hours map<timestamp, double>"
OUTCOME_SCHEMA = f"{_RECORD}, changed_hours bigint, first_changed_at timestamp, greatest_change double, compared_in bigint"


def wind_curves(accepted: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per accepted record position with its 80 m wind speeds by instant.

    Redelivered copies count once. Of hours that name the same time, the first counts.
    """
    offsets = locations.groupBy("location_id").agg(F.min("utc_offset_seconds").alias("utc_offset_seconds"))
    copies = Window.partitionBy("topic", "partition", "offset").orderBy("timestamp")
    once = accepted.withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    # The unnesting passes the location through as it is; the topic travels with it.
    hours = feeds.feed_hourly_readings(once.withColumn("location_id", F.struct("location_id", "topic"))).where(
        F.col("valid_at").isNotNull() & F.col("windspeed_80m").isNotNull()
    )
    clock = F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("valid_at"))
    place = [F.col("location_id.topic").alias("record_topic"), "record_partition", "record_offset"]
    speeds = (
        hours.select(F.col("location_id.location_id").alias("location_id"), *place, clock.alias("clock"), "hour_index", "windspeed_80m")
        .groupBy("location_id", *POSITION, "clock")
        .agg(F.min_by("windspeed_80m", "hour_index").alias("speed"))
        .join(offsets, "location_id")
        .groupBy(*POSITION)
        .agg(F.map_from_entries(F.collect_list(F.struct(F.timestamp_seconds(F.col("clock") - F.col("utc_offset_seconds")), "speed"))).alias("hours"))
    )
    return once.select("location_id", *feeds.record_columns()).join(speeds, list(POSITION), "left").select("location_id", *POSITION, "record_time", "hours")


def compare_with_previous(curves: DataFrame, new: DataFrame, horizon_hours: int, threshold: float) -> DataFrame:
    """How each record that ``new`` affects changes the forecast of the record before it.

    Neighbours are found on positions and times alone; curves are only read for the
    records compared.
    """
    order = Window.partitionBy("location_id").orderBy("record_time", "record_partition", "record_offset", "record_topic")
    added = new.select(*POSITION, F.lit(True).alias("added"))
    key = F.struct(*POSITION)
    places = curves.join(new.select("location_id").distinct(), "location_id", "left_semi").select("location_id", "record_time", *POSITION)
    pairs = (
        places.join(added, list(POSITION), "left")
        .select("*", F.lag(key).over(order).alias("previous"), F.lag("added").over(order).alias("after_added"))
        .where("added OR after_added")
    )
    older = curves.select(key.alias("previous"), F.col("hours").alias("old"))
    both = pairs.join(curves.select(*POSITION, "hours"), list(POSITION)).join(older, "previous", "left")

    ahead = lambda at: F.unix_micros(at) - F.unix_micros("record_time")
    change = lambda h: F.round(h["value"] - F.try_element_at("old", h["key"]), 3)
    changes = F.filter(
        F.transform(F.map_entries("hours"), lambda h: F.struct(-F.abs(change(h)).alias("size"), h["key"].alias("at"), change(h).alias("change"))),
        lambda c: (F.abs(c["change"]) >= threshold) & (ahead(c["at"]) > 0) & (ahead(c["at"]) <= horizon_hours * 3_600_000_000),
    )
    found = both.select("location_id", *POSITION, "record_time", F.coalesce(changes, F.array()).alias("changes"))
    return found.select(
        "location_id",
        *POSITION,
        "record_time",
        F.size("changes").cast("bigint").alias("changed_hours"),
        F.array_min(F.transform("changes", lambda c: c["at"])).alias("first_changed_at"),
        F.array_min("changes")["change"].alias("greatest_change"),
    )


def _tables(root: str) -> tuple[str, str]:
    return os.path.join(root, "tables", "wind_curves"), os.path.join(root, "tables", "forecast_changes")


def forecast_change_alerts(spark: SparkSession, tables_dir: str, root: str, once: bool = True, max_files: int | None = None,
                           horizon_hours: int = 48, threshold: float = 8.0) -> StreamingQuery:
    """Compare every accepted request with the location's previous one as they arrive."""
    curves, changes = _tables(root)
    locations = read_locations(spark, tables_dir)

    def compare(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = read_published(session, curves, CURVE_SCHEMA)
        write_batch(wind_curves(batch, locations).join(known, list(POSITION), "left_anti").select("location_id", *POSITION, "record_time", "hours"), curves, batch_id)
        new = session.read.schema(CURVE_SCHEMA).parquet(os.path.join(curves, f"batch_id={batch_id}"))
        outcome = compare_with_previous(read_published(session, curves, CURVE_SCHEMA), new, horizon_hours, threshold)
        write_batch(outcome.withColumn("compared_in", F.lit(batch_id).cast("bigint")), changes, batch_id)

    accepted = classified_stream(spark, tables_dir, max_files).where(F.col("reason").isNull())
    writer = accepted.writeStream.option("checkpointLocation", os.path.join(root, "checkpoints", "forecast_changes")).foreachBatch(compare)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_change_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Requests that changed the forecast strongly, by their latest comparison."""
    outcomes = read_published(spark, _tables(root)[1], OUTCOME_SCHEMA)
    values = ("location_id", "record_time", "changed_hours", "first_changed_at", "greatest_change")
    latest = outcomes.groupBy(*POSITION).agg(F.max_by(F.struct(*values), "compared_in").alias("last"))
    return latest.where("last.changed_hours > 0").select(
        "last.location_id", *POSITION, "last.record_time", "last.changed_hours", "last.first_changed_at", "last.greatest_change"
    )


def forecast_change_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose 80 m wind forecast for the next two days differs by 8 km/h or more from the previous request."""
    root = run_dir(spark, "forecast_change_alerts")
    run_to_completion(forecast_change_alerts(spark, tables_dir, root))
    return read_change_alerts(spark, root)
