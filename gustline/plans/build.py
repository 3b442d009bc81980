"""Table-building plans: full rebuild, incremental refresh, feeds to summary.

These jobs store their results. Stored tables go under a folder given by
the caller, or under a fresh run folder inside the cluster's shared
checkpoint directory when the ``*_job`` entry points are used.
"""

from __future__ import annotations

import logging
import os
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gustline.columns import DAILY_COLUMNS, SUMMARY_COLUMNS
from gustline.functions.messages import parse_metadata
from gustline.operators import audits, feeds, scoring, unnest
from gustline.session import run_dir
from gustline.sources.sinks import history_rows, materialize
from gustline.sources.tables import LANDING_SCHEMA, read_feed_records, read_landing, read_locations

log = logging.getLogger(__name__)

STAGING = ("hourly_readings", "daily_readings", "forecast_pairs", "forecast_errors")
SERVING = ("forecast_detail", "deduplicate_detail")


@contextmanager
def utc_session(spark: SparkSession):
    """Run a block with the session time zone pinned to UTC, then restore it."""
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def build_forecast_tables(raw: DataFrame, out_dir: str) -> DataFrame:
    """Check the landing history, rebuild the six tables, return the summary.

    The not-null check is stored and logged; failures are reported, not
    fatal. Its counts come from the job that unnests the history. Each table
    replaces its previous content and the next step reads the stored table, as a
    warehouse build would. Only the daily readings are not picked from the stored
    hourly ones, which hold every poll, but from the polls that can win the pick:
    a small part of the history, stored as ``latest_polls``. Returns the stored
    ``deduplicate_detail`` table, which equals ``forecast_summary``.
    """
    spark = raw.sparkSession
    with utc_session(spark):
        def stage(name: str, df: DataFrame, layer: str = "staging") -> DataFrame:
            return materialize(df, os.path.join(out_dir, layer, name))

        nulls = Observation()
        stage("hourly_readings", unnest.hourly_readings(audits.counting_nulls(raw, nulls)))
        checks = materialize(audits.landing_not_null(raw, counted=nulls), os.path.join(out_dir, "checks", "landing_not_null"))
        for row in checks.where(~F.col("passed")).collect():
            log.warning("landing column %s is NULL in %d rows", row["column_name"], row["failures"])
        polls = stage("latest_polls", unnest.latest_polls(raw))
        daily = stage("daily_readings", scoring.daily_readings(unnest.hourly_readings(polls)))
        pairs = stage("forecast_pairs", scoring.forecast_pairs(daily))
        errors = stage("forecast_errors", scoring.forecast_errors(pairs))
        detail = stage("forecast_detail", scoring.forecast_detail(errors), "serving")
        summary = stage("deduplicate_detail", scoring.deduplicate_detail(detail), "serving")
    return summary.select(*SUMMARY_COLUMNS)


def build_forecast_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full rebuild over the landing table in ``tables_dir``."""
    return build_forecast_tables(read_landing(spark, tables_dir), run_dir(spark, "build_forecast_tables"))


# --- incremental refresh -------------------------------------------------------

class ForecastStore:
    """A forecast summary kept up to date incrementally.

    Two stored tables, both partitioned by the valid day:

    * ``daily``: the daily readings that can be scored (placed in time, with
      a location), one per (location, issue day, valid hour);
    * ``hours``: the per-hour summary with the latest issue of each hour.

    A refresh touches only the valid days that new messages forecast or
    report: their daily readings are merged (the daily pick is a maximum,
    so merging the stored winner with new rows gives the same result as
    recomputing from every poll), their hours are rescored, and exactly
    those partitions are overwritten. The location-wide last issue time is
    derived at read time from the per-hour table, whose size is bounded by
    locations times hours, not by polls.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.daily_path = os.path.join(path, "daily")
        self.hours_path = os.path.join(path, "hours")
        self._stage_count = 0
        # Schemas of the stored tables, from the plan over an empty input,
        # so an empty store (or an empty refresh) still reads back.
        template = self._scorable(scoring.daily_readings(unnest.hourly_readings(
            spark.createDataFrame([], LANDING_SCHEMA))))
        self._daily_schema = template.schema
        self._hours_schema = self._hours(template).schema

    @staticmethod
    def _scorable(daily: DataFrame) -> DataFrame:
        placed = daily.where(
            F.col("location_id").isNotNull() & F.col("issue_day").isNotNull() & F.col("valid_at").isNotNull()
        )
        return placed.withColumn("valid_day", F.to_date("valid_at"))

    def _hours(self, daily: DataFrame) -> DataFrame:
        pairs = scoring.forecast_pairs(daily.select(*DAILY_COLUMNS))
        return scoring.hour_summary(pairs).withColumn("valid_day", F.to_date("valid_at"))

    def _write(self, df: DataFrame, path: str, overwrite_partitions: bool) -> None:
        # Rebalancing on the partition column lets adaptive execution pack
        # small days into few files and split large days over several tasks.
        writer = df.hint("rebalance", "valid_day").write.partitionBy("valid_day")
        if overwrite_partitions:
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        else:
            writer = writer.mode("overwrite")
        writer.parquet(path)

    def _staged(self, df: DataFrame, name: str) -> DataFrame:
        """Write to a staging folder and read back, cutting the lineage."""
        self._stage_count += 1
        path = os.path.join(self.path, "_staging", f"{name}-{self._stage_count}")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def create(self, raw: DataFrame) -> None:
        """Build the store from scratch over ``raw`` landing rows."""
        daily = self._scorable(scoring.daily_readings(unnest.hourly_readings(raw)))
        self._write(daily, self.daily_path, overwrite_partitions=False)
        stored = self.spark.read.schema(self._daily_schema).parquet(self.daily_path)
        self._write(self._hours(stored), self.hours_path, overwrite_partitions=False)

    def refresh(self, new_raw: DataFrame) -> None:
        """Fold newly landed rows into the store, rewriting only touched days."""
        fresh = self._scorable(scoring.daily_readings(unnest.hourly_readings(new_raw)))
        fresh = self._staged(fresh, "fresh")
        # Calendar days, as values: a join would read every partition.
        days = [row[0] for row in fresh.select("valid_day").distinct().collect()]
        stored = self.spark.read.schema(self._daily_schema).parquet(self.daily_path).where(F.col("valid_day").isin(days))
        merged = scoring.daily_readings(
            stored.select(*DAILY_COLUMNS[:-1]).unionByName(fresh.select(*DAILY_COLUMNS[:-1]))
        )
        # Staged first: the merge reads the daily table it is about to replace.
        merged = self._staged(self._scorable(merged), "merged")
        self._write(merged, self.daily_path, overwrite_partitions=True)
        self._write(self._hours(merged), self.hours_path, overwrite_partitions=True)

    def summary(self) -> DataFrame:
        """The stored summary, with the location-wide last issue joined on read."""
        hours = self.spark.read.schema(self._hours_schema).parquet(self.hours_path)
        last = scoring.location_last_issue(hours)
        return hours.join(last, "location_id", "left").select(*SUMMARY_COLUMNS)


def split_by_issue_time(raw: DataFrame, cutoff_ms: int) -> tuple[DataFrame, DataFrame]:
    """Landing rows issued before ``cutoff_ms``, and all the others.

    Rows without a readable ``CreateTime`` belong to the second part.
    """
    ms = parse_metadata(F.col("record_metadata"))["CreateTime"]
    before = F.coalesce(ms < F.lit(cutoff_ms), F.lit(False))
    return raw.where(before), raw.where(~before)


DEFAULT_CUTOFF = datetime(2024, 9, 20, tzinfo=timezone.utc)


def incremental_forecast_refresh(raw: DataFrame, out_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Store the summary of rows issued before ``cutoff``, then refresh it with the rest."""
    cutoff_ms = int(cutoff.timestamp() * 1000)
    older, newer = split_by_issue_time(raw, cutoff_ms)
    store = ForecastStore(raw.sparkSession, out_dir)
    store.create(older)
    store.refresh(newer)
    return store.summary()


def incremental_forecast_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the summary of polls before the cutoff, refresh it with the rest; return it."""
    return incremental_forecast_refresh(read_landing(spark, tables_dir), run_dir(spark, "incremental_forecast_refresh"))


# --- feeds to summary ------------------------------------------------------------

def feeds_to_forecast_summary(landing: DataFrame, records: DataFrame, locations: DataFrame, out_dir: str) -> DataFrame:
    """Land the accepted topic records next to the history, then score both together."""
    spark = landing.sparkSession
    history = os.path.join(out_dir, "history")
    history_rows(feeds.accepted_records(records, locations)).write.mode("append").parquet(history)
    landed = spark.read.schema(LANDING_SCHEMA).parquet(history)
    return build_forecast_tables(landing.unionByName(landed), os.path.join(out_dir, "tables"))


def feeds_to_forecast_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the retained topic records next to the history and score both; return the summary."""
    return feeds_to_forecast_summary(
        read_landing(spark, tables_dir),
        read_feed_records(spark, tables_dir),
        read_locations(spark, tables_dir),
        run_dir(spark, "feeds_to_forecast_summary"),
    )
