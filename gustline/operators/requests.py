"""The log of requests to the forecast service: outages, and responses that were lost.

A request succeeded if it was answered with status 200 and a forecast response;
error objects and truncated bodies come with that status too, so bodies are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.records import is_response, parse_value


def request_outages(responses: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """Unbroken runs of failed requests per location, and when requests succeeded again.

    A location's failures belong to one outage if the same success came last
    before them, so each request needs the latest earlier success. It is looked
    up in two steps, so that no task orders all requests of a busy location: a
    window within each block of time, and one over the blocks' last successes.
    """
    good = is_response(parse_value(F.when(F.col("status") == 200, F.col("body"))))
    outcome = F.when(good, "succeeded").when(F.col("status").isNull(), "unanswered").otherwise("refused")
    block = F.coalesce(F.floor(F.unix_seconds("requested_at") / block_seconds), F.lit(0))
    # Both steps read the same columns, and no key can be NULL, so that Spark parses and shuffles requests once.
    requests = (
        responses.where(F.col("location_id").isNotNull())
        .select("location_id", F.struct("requested_at", "request_id").alias("at"), outcome.alias("outcome"), block.alias("block"))
        .repartition("location_id", "block")
    )
    succeeded = F.col("outcome") == "succeeded"
    success, failure = F.when(succeeded, F.col("at")), F.when(~succeeded, F.col("at"))
    earlier = Window.partitionBy("location_id", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    placed = requests.select("*", F.max(success).over(earlier).alias("within"))
    blocks = requests.groupBy("location_id", "block").agg(F.max(success).alias("last"))
    before = Window.partitionBy("location_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("location_id", "block", F.max("last").over(before).alias("carried"))

    outages = (
        placed.join(carried, ["location_id", "block"])
        .groupBy("location_id", F.coalesce("within", "carried").alias("last_success"))
        .agg(
            F.min(failure).alias("first"),
            F.max(failure).alias("last"),
            F.count(failure).alias("failed_requests"),
            F.count_if(F.col("outcome") == "unanswered").alias("unanswered"),
            # The success that ends the run has the same one before it.
            F.min(success).alias("recovery"),
        )
    )
    return outages.where("failed_requests > 0").select(
        "location_id",
        F.col("first.request_id").alias("first_request_id"),
        F.col("first.requested_at").alias("started_at"),
        F.col("last.requested_at").alias("last_failed_at"),
        "failed_requests",
        "unanswered",
        F.col("recovery.requested_at").alias("recovered_at"),
    )


def lost_polls(responses: DataFrame, locations: DataFrame, records: DataFrame, header: DataFrame) -> DataFrame:
    """Good responses that reached neither their topic nor the history.

    A response has arrived if its topic has any record at the millisecond of
    its answer, or the history (``header``, from ``message_header``) a message of its location.
    Both are looked up by place and time alone; only bodies of responses
    that neither holds are parsed.
    """
    topics = locations.groupBy("location_id").agg(F.min("topic").alias("topic"))
    answered = responses.where((F.col("status") == 200) & F.col("responded_at").isNotNull()).withColumn(
        "issued_ms", F.unix_millis("responded_at")
    )
    on_topic = records.select("topic", F.unix_millis("timestamp").alias("issued_ms"))
    missing = (
        answered.select("request_id", "location_id", "issued_ms")
        .join(topics, "location_id")
        .join(on_topic, ["topic", "issued_ms"], "left_anti")
        .join(header.select("location_id", "issued_ms"), ["location_id", "issued_ms"], "left_anti")
        .select("request_id", "topic")
    )
    bodies = answered.select("request_id", "location_id", "responded_at", "body").join(missing, "request_id")
    parsed = bodies.select("*", F.inline(F.array(F.struct(parse_value(F.col("body")).alias("doc")))))
    return parsed.where(is_response(F.col("doc"))).select(
        "request_id",
        "location_id",
        F.col("topic").alias("record_topic"),
        F.col("responded_at").alias("record_time"),
        F.col("body").alias("value"),
    )


def as_topic_records(lost: DataFrame) -> DataFrame:
    """Lost responses in the shape of topic records.

    A broker would number them. Here they lie in partition -1, which no
    broker has, with the request id as offset, so that each keeps a position of its own.
    """
    return lost.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.col("record_topic").alias("topic"),
        F.lit(-1).alias("partition"),
        F.col("request_id").alias("offset"),
        F.col("record_time").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
