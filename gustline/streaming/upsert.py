"""Fold a micro-batch of updated aggregate rows into a partitioned table.

Streaming aggregations in update mode emit, per micro-batch, only the keys
whose value changed, each with its full new value. ``upsert_partitions``
merges them into a Parquet table partitioned by a coarse column (a day):
it reads only the partitions the batch touches, replaces the rows of the
updated keys, and overwrites exactly those partitions. A replayed batch
carries the same rows, so replaying it leaves the table unchanged.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_partitions(batch: DataFrame, path: str, keys: Sequence[str], partition_by: str, batch_id: int) -> None:
    """Replace the rows of ``keys`` present in ``batch`` inside the table at ``path``."""
    spark = batch.sparkSession
    table = path.rstrip("/")
    # One staging folder per table: each batch replaces what the last one left.
    staging = os.path.join(os.path.dirname(table), "_staging", os.path.basename(table))
    schema = batch.schema
    # The micro-batch runs once: its rows are staged, then read back.
    batch.write.mode("overwrite").parquet(os.path.join(staging, "updates"))
    updates = spark.read.schema(schema).parquet(os.path.join(staging, "updates"))
    try:
        stored = spark.read.schema(schema).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        merged = updates  # the first batch creates the table
    else:
        # The days of one batch, as values: a join would read every partition.
        touched = [row[0] for row in updates.select(partition_by).distinct().collect()]
        kept = stored.where(F.col(partition_by).isin(touched)).join(updates.select(*keys), list(keys), "left_anti")
        merged = kept.unionByName(updates)
    # Staged again, because the merge reads the partitions it replaces.
    merged.write.mode("overwrite").parquet(os.path.join(staging, "merged"))
    (
        spark.read.schema(schema).parquet(os.path.join(staging, "merged"))
        .hint("rebalance", partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(table)
    )
