"""Upkeep of the landing history: repair of damaged messages, and compaction.

Continuous landing leaves a small file per micro-batch. Compaction merges them
into few files per issue day. A catalog says which folder holds each day and
which landed files went into them. Each run publishes a new catalog at
once, so readers always find every row exactly once, and a run that was
stopped has changed nothing. Only days with new rows are written again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.days import instant, utc_day
from gustline.functions.messages import parse_metadata
from gustline.operators.repair import repaired_history, repaired_messages
from gustline.session import run_dir
from gustline.sources.published import publish, published
from gustline.sources.tables import LANDING_SCHEMA, read_landing

REPORT = ("location_id", "issued_ms", "api_time_formatted", "latitude", "longitude", "elevation", "time_zone")

# A row names a landed file that is merged, or the folder that holds an issue day.
CATALOG_SCHEMA = "landed string, day string, folder string"


def repair_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the landing history with lost locations and issue times filled in; return the damaged messages."""
    raw = read_landing(spark, tables_dir)
    repaired_history(raw).write.parquet(os.path.join(run_dir(spark, "repair_history"), "landing_messages.parquet"))
    return repaired_messages(raw).select(*REPORT)


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    catalogs = os.path.join(root, "catalogs")
    runs = published(spark, catalogs)
    if not runs:
        return spark.createDataFrame([], CATALOG_SCHEMA)
    return spark.read.schema(CATALOG_SCHEMA).parquet(os.path.join(catalogs, runs[-1]))


def _read_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], LANDING_SCHEMA)
    return spark.read.schema(LANDING_SCHEMA).option("recursiveFileLookup", "true").parquet(*paths)


def _not_merged(spark: SparkSession, tables_dir: str, catalog: DataFrame) -> list[str]:
    """Landed files that no run has merged yet."""
    merged = {r.landed for r in catalog.where(F.col("landed").isNotNull()).select("landed").collect()}
    return [f for f in read_landing(spark, tables_dir).inputFiles() if f not in merged]


def _day_paths(root: str, catalog: DataFrame) -> dict[str, str]:
    return {r.day: os.path.join(root, "days", r.folder, f"issue_day={r.day}") for r in catalog.where(F.col("day").isNotNull()).collect()}


def read_compacted(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """The whole landing history: merged days, and files that landed since."""
    catalog = _catalog(spark, root)
    return _read_files(spark, list(_day_paths(root, catalog).values())).unionByName(_read_files(spark, _not_merged(spark, tables_dir, catalog)))


def compact_history(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Merge all files that landed in ``tables_dir`` since the last run into their issue days under ``root``.

    Run one compaction at a time. Folders of days that were written again stay
    for readers that are still at them.
    """
    catalog = _catalog(spark, root)
    new = _not_merged(spark, tables_dir, catalog)
    if not new:
        return
    # The default partition's name stands for messages without an issue time.
    day = F.coalesce(utc_day(parse_metadata()["CreateTime"]).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
    landed = _read_files(spark, new)
    touched = {r.day for r in landed.select(day.alias("day")).distinct().collect()}
    held = _day_paths(root, catalog)
    merged = landed.unionByName(_read_files(spark, [held[d] for d in touched if d in held]))
    # What a stopped run leaves lies in a folder that no catalog names.
    folder = uuid.uuid4().hex
    merged.withColumn("issue_day", day).hint("rebalance", "issue_day").write.partitionBy("issue_day").parquet(os.path.join(root, "days", folder))
    kept = catalog.where(F.col("day").isNull() | ~F.col("day").isin(*touched))
    added = [(f, None, None) for f in new] + [(None, d, folder) for d in sorted(touched)]
    catalogs = os.path.join(root, "catalogs")
    publish(kept.unionByName(spark.createDataFrame(added, CATALOG_SCHEMA)).coalesce(1), catalogs, f"run-{len(published(spark, catalogs)) + 1:09d}")


def compact_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landing history into few files per issue day; return what each day holds."""
    root = run_dir(spark, "compact_history")
    compact_history(spark, tables_dir, root)
    created = parse_metadata()["CreateTime"]
    times = read_compacted(spark, tables_dir, root).select(created.alias("ms"))
    return times.groupBy(utc_day(F.col("ms")).alias("issue_day")).agg(
        F.count(F.lit(1)).alias("messages"), instant(F.min("ms")).alias("first_issued_at"), instant(F.max("ms")).alias("last_issued_at")
    )
