"""Topic records from and to a Kafka cluster.

Spark's Kafka source yields exactly the record shape the rest of the
engine reads from files (``key``, ``value``, ``topic``, ``partition``,
``offset``, ``timestamp``, ``timestampType``), so a deployment with the
``spark-sql-kafka`` connector on its classpath can pass these streams to
``operators.feeds.classify_records`` and the streaming sinks unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_record_stream(spark: SparkSession, bootstrap_servers: str, topic_pattern: str,
                        starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to every topic matching ``topic_pattern`` as one stream.

    One subscription covers all location topics, so adding a location needs
    no new query; the location is attached later by joining the registry.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribePattern", topic_pattern)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def publish_records(records: DataFrame, bootstrap_servers: str) -> None:
    """Write records with ``topic``, ``key`` and ``value`` columns to Kafka.

    Used for the responses of ``sources.polling.poll_forecasts``; the
    brokers assign partition and offset.
    """
    (
        records.select("topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )
