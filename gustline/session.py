"""Session settings and shared storage locations.

``local_session`` is for single-machine runs (tests, timing). On a cluster
the session comes from the deployment; the library only *reads* its
settings, apart from the table build, which pins the session time zone to UTC
while it runs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the engine relies on. Adaptive execution turns a sort-merge join
# into a broadcast only after measuring the smaller side at runtime, splits
# skewed shuffle partitions, and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Settings for large clusters, applied by the deployment (spark-submit --conf
# or the session builder); the library never sets them itself.
#
# * Landing messages are about 10 kB of JSON each and parsing is CPU-bound,
#   so 64 MB splits keep a task at seconds, not minutes, and the hourly rows of
#   a split, which a shuffle into many partitions buffers, stay inside the task's memory.
# * Shuffles start with many partitions and let adaptive execution coalesce
#   them to about 64 MB each, and split skewed ones. Hourly rows take about five
#   times that when they are sorted for the daily pick.
# * Streaming state (seen record positions, live status, hourly counts) goes
#   to RocksDB, off the JVM heap, with changelog checkpointing so each batch
#   uploads only what changed.
CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.files.maxPartitionBytes": str(64 << 20),
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(64 << 20),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "gustline") -> SparkSession:
    """A local session tuned for the engine's jobs.

    Messages are small in count but costly to parse, so file splits are kept
    small enough that every core gets a share of a modest table.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.files.maxPartitionBytes", str(1 << 20))
        .config("spark.sql.files.openCostInBytes", str(1 << 20))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or a directory set with
    ``SparkContext.setCheckpointDir``); every executor must be able to reach
    it, so a machine-local temporary folder is never used in its place.
    """
    try:
        sc = spark.sparkContext
        configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    except Exception:  # sessions without a local SparkContext only expose the setting
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return configured


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared directory for one run of a job."""
    return os.path.join(shared_dir(spark), "gustline", job, uuid.uuid4().hex)
