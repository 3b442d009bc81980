"""Operators over the per-location topic records.

A topic record carries one forecast-service response. Records are tagged
with the location that owns their topic through a join with the location
registry; the registry is small, so Spark broadcasts it whenever its
measured size is under the broadcast threshold and falls back to a
shuffle join otherwise. Values are parsed once, strictly, into a
``variant`` document from which every field is read by exact name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.columns import ANCHOR, MEASURES, TIME_AXIS
from gustline.functions.days import utc_wall_clock
from gustline.functions.messages import parse_hour
from gustline.functions.records import (
    RESPONSE_FIELDS,
    is_response,
    json_text_map,
    object_field,
    parse_value,
    rejection_reason,
    response_field,
    value_text,
)

RECORD_COLUMNS = ("record_topic", "record_partition", "record_offset", "record_time")


def record_columns() -> list[Column]:
    return [
        F.col("topic").alias("record_topic"),
        F.col("partition").alias("record_partition"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_time"),
    ]


def topic_owners(locations: DataFrame) -> DataFrame:
    """One row per registered topic with the location that owns it."""
    return locations.groupBy("topic").agg(F.min("location_id").alias("location_id"))


def with_document(records: DataFrame) -> DataFrame:
    """Add ``doc``, the parsed value.

    A generator makes the column: Spark would copy a plain one into every later
    filter and field, and parse each record several times.
    """
    return records.select("*", F.inline(F.array(F.struct(parse_value(F.col("value")).alias("doc")))))


def decode_topic(records: DataFrame) -> DataFrame:
    """Decode every record with the fixed nine-field response schema.

    ``decoded`` is false (and the fields NULL) when the value is not UTF-8
    JSON holding an ``hourly`` object. ``hourly_units`` and ``hourly`` map
    each key to the JSON text of its value.
    """
    docs = with_document(records).select(*record_columns(), "doc")
    ok = is_response(F.col("doc"))
    fields = [F.when(ok, response_field(F.col("doc"), n, t)).alias(n) for n, t in RESPONSE_FIELDS]
    return docs.select(
        *RECORD_COLUMNS,
        ok.alias("decoded"),
        *fields,
        F.when(ok, json_text_map(object_field(F.col("doc"), "hourly_units"))).alias("hourly_units"),
        F.when(ok, json_text_map(object_field(F.col("doc"), "hourly"))).alias("hourly"),
    )


def tag_topics(records: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``location_id``, the location that owns the record's topic, or NULL."""
    return records.join(topic_owners(locations), "topic", "left")


def judge_records(tagged: DataFrame) -> DataFrame:
    """Add ``doc``, the parsed value, and ``reason``, why a tagged record is rejected."""
    return with_document(tagged).withColumn(
        "reason", rejection_reason(F.col("value"), F.col("doc"), F.col("location_id").isNotNull())
    )


def classify_records(records: DataFrame, locations: DataFrame) -> DataFrame:
    """Tag records with their topic's location, parsed value and rejection reason.

    Adds ``location_id`` (NULL for unregistered topics), ``doc`` (the parsed
    value) and ``reason`` (NULL for accepted records).
    """
    return judge_records(tag_topics(records, locations))


def accepted_records(records: DataFrame, locations: DataFrame) -> DataFrame:
    """Records on registered topics whose value is a forecast response."""
    return classify_records(records, locations).where(F.col("reason").isNull()).drop("reason")


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rejected records of ``classify_records`` in the quarantine's shape."""
    rejected = classified.where(F.col("reason").isNotNull())
    return rejected.select(
        *record_columns(),
        "reason",
        F.when(F.col("value").isNotNull(), value_text(F.col("value"))).alias("value_text"),
    )


def quarantine_undecodable(records: DataFrame, locations: DataFrame) -> DataFrame:
    """Every record that cannot become a message, with a readable reason."""
    return quarantine_rows(classify_records(records, locations))


def tag_location(records: DataFrame, location_id: str) -> DataFrame:
    """Tag the records of one location's topic with that location.

    For a deployment that reads each topic as its own stream: adds the parsed
    value ``doc`` and the constant ``location_id``. ``merged_messages`` shapes
    the records whose ``doc`` is a response.
    """
    return with_document(records).withColumn("location_id", F.lit(location_id))


def merge_locations(feeds_by_location: dict[str, DataFrame]) -> DataFrame:
    """Union the records of several single-location topics, tagged.

    Duplicates stay. For many locations, read all topics at once and use
    ``accepted_records`` with the location registry instead: one scan and a
    join against a small table rather than one plan branch per topic.
    """
    tagged = [tag_location(df, loc) for loc, df in sorted(feeds_by_location.items())]
    if not tagged:
        raise ValueError("no feeds to merge")
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def merged_messages(accepted: DataFrame) -> DataFrame:
    """Accepted records as merged messages tagged with their location.

    Generation time, UTC offset and zone name are dropped; the record time
    is also kept as UTC text with milliseconds.
    """
    doc = F.col("doc")
    return accepted.select(
        "location_id",
        *record_columns(),
        F.date_format(utc_wall_clock(F.col("timestamp")), "yyyy-MM-dd HH:mm:ss.SSS").alias("api_time_formatted"),
        *site_fields(doc),
        json_text_map(object_field(doc, "hourly_units")).alias("hourly_units"),
        json_text_map(object_field(doc, "hourly")).alias("hourly"),
    )


def site_fields(doc: Column) -> list[Column]:
    """The reported site of a response: coordinates, elevation and zone name."""
    return [
        response_field(doc, "latitude", "double").alias("latitude"),
        response_field(doc, "longitude", "double").alias("longitude"),
        response_field(doc, "elevation", "double").alias("elevation"),
        response_field(doc, "timezone_abbreviation", "string").alias("timezone_abbreviation"),
    ]


def _latest_struct(accepted: DataFrame, extra: list[Column]) -> DataFrame:
    """Per location, the newest record: greatest time, then partition, then offset.

    A grouped ``max`` over a small struct, so it combines partially and a
    busy topic never lands in one task.
    """
    ranked = accepted.select(
        "location_id",
        F.struct(
            F.col("timestamp").alias("record_time"),
            F.col("partition").alias("record_partition"),
            F.col("offset").alias("record_offset"),
            F.col("topic").alias("record_topic"),
            *extra,
        ).alias("r"),
    )
    return ranked.groupBy("location_id").agg(F.max("r").alias("r"))


def latest_request(accepted: DataFrame) -> DataFrame:
    """Each location's latest accepted request with a summary of its payload."""
    time_axis = F.try_variant_get(F.col("doc"), f"$.hourly.{TIME_AXIS}", "array<variant>")
    hours = F.when(time_axis.isNotNull(), F.size(time_axis)).alias("forecast_hours")
    latest = _latest_struct(accepted, [*site_fields(F.col("doc")), hours])
    return latest.select(
        "location_id",
        *[F.col(f"r.{c}").alias(c) for c in ("record_topic", "record_partition", "record_offset", "record_time")],
        *[F.col(f"r.{c}").alias(c) for c in ("latitude", "longitude", "elevation", "timezone_abbreviation", "forecast_hours")],
    )


def request_timeline(accepted: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Accepted records per location and time bucket (UTC, epoch-aligned)."""
    return (
        accepted.groupBy("location_id", F.window("timestamp", bucket).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("topic", "partition", "offset").alias("distinct_records"),
        )
        .select("location_id", F.col("w.start").alias("bucket_start"), "records", "distinct_records")
    )


def feed_hourly_readings(accepted: DataFrame) -> DataFrame:
    """Unnest accepted records into hourly rows aligned on the pressure series.

    The response carries real JSON arrays, so each series is read straight
    from the parsed document and zipped by position before one ``inline``.
    """
    doc = F.col("doc")
    others = [m for m in MEASURES if m != ANCHOR]
    arrays = accepted.select(
        "location_id",
        F.col("offset").alias("record_offset"),
        F.col("partition").alias("record_partition"),
        F.col("timestamp").alias("issued_at"),
        F.try_variant_get(doc, f"$.hourly.{ANCHOR}", "array<double>").alias(ANCHOR),
        *[
            F.coalesce(F.try_variant_get(doc, f"$.hourly.{m}", "array<double>"), F.array().cast("array<double>")).alias(m)
            for m in others
        ],
        F.coalesce(
            F.try_variant_get(doc, f"$.hourly.{TIME_AXIS}", "array<string>"), F.array().cast("array<string>")
        ).alias("tokens"),
    )
    n = F.size(ANCHOR)
    zipped = F.slice(
        F.arrays_zip(
            F.sequence(F.lit(0), n - 1).alias("hour_index"),
            F.col(ANCHOR),
            *[F.col(m) for m in others],
            F.col("tokens").alias("token"),
        ),
        1,
        n,
    )
    hours = arrays.select("location_id", "record_offset", "record_partition", "issued_at", F.inline(zipped))
    return hours.select(
        "location_id",
        "record_offset",
        "record_partition",
        "issued_at",
        "hour_index",
        parse_hour(F.col("token")).alias("valid_at"),
        *MEASURES,
    )


def live_forecast_curve(records: DataFrame, locations: DataFrame) -> DataFrame:
    """Every hour of each location's latest accepted request.

    The latest record is found with a small grouped aggregate over the
    accepted records. Only the raw records it names are then picked out
    (a semi-join on topic, partition and offset, before any parsing) and
    unnested, so the second pass parses one response per location rather
    than every record; redelivered copies are identical, so one is kept. A
    location whose latest record has no usable pressure series gives no
    rows; older records are never used instead.
    """
    latest = _latest_struct(accepted_records(records, locations), []).select(
        "location_id",
        F.col("r.record_topic").alias("topic"),
        F.col("r.record_partition").alias("partition"),
        F.col("r.record_offset").alias("offset"),
    )
    chosen = records.join(latest, ["topic", "partition", "offset"], "inner").select(
        "location_id", "topic", "partition", "offset", "timestamp", "value"
    )
    one_copy = chosen.distinct().withColumn("doc", parse_value(F.col("value")))
    curve = feed_hourly_readings(one_copy)
    return curve.select(
        "location_id",
        F.col("issued_at").alias("record_time"),
        "hour_index",
        "valid_at",
        *MEASURES,
    )


def late_feed_records(records: DataFrame, block_size: int = 1_000_000) -> DataFrame:
    """Records whose time is before that of some earlier offset in their partition.

    ``earlier_max`` is a running maximum over offsets, computed as a
    blocked prefix scan so that no task holds a whole topic partition:
    offsets are cut into blocks of ``block_size``; a window over the small
    table of block maxima gives the maximum of all earlier blocks, and a
    window within each block gives the running maximum inside it. Both
    branches start from the same de-duplicated records, whose shuffle Spark
    computes once and reuses.
    """
    positioned = records.where(F.col("topic").isNotNull() & F.col("partition").isNotNull())
    distinct = positioned.groupBy("topic", "partition", "offset").agg(F.max("timestamp").alias("ts"))
    part = ["topic", "partition"]
    block = Window.partitionBy(*part, "block")
    within = distinct.withColumn("block", F.floor(F.col("offset") / F.lit(block_size))).select(
        "*",
        F.max("ts").over(block.orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)).alias("within"),
        F.max("ts").over(block).alias("block_max"),
    )
    before_block = (
        within.groupBy(*part, "block")
        .agg(F.max("block_max").alias("block_max"))
        .select(
            *part,
            "block",
            F.max("block_max")
            .over(Window.partitionBy(*part).orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
            .alias("before_block"),
        )
    )
    scanned = within.join(before_block, [*part, "block"], "left").withColumn(
        "earlier_max", F.greatest("within", "before_block")
    )
    late = scanned.where(F.col("ts") < F.col("earlier_max"))
    return late.select(
        F.col("topic").alias("record_topic"),
        F.col("partition").alias("record_partition"),
        F.col("offset").alias("record_offset"),
        F.col("ts").alias("record_time"),
        ((F.unix_micros("earlier_max") - F.unix_micros("ts")) / F.lit(1_000_000.0)).alias("lateness_seconds"),
    )


def distinct_accepted(accepted: DataFrame) -> DataFrame:
    """One row per accepted record position; redelivered copies are identical."""
    return accepted.groupBy("topic", "partition", "offset").agg(
        F.max("location_id").alias("location_id"), F.max("timestamp").alias("timestamp")
    )


def landing_reconciliation(accepted: DataFrame, header: DataFrame) -> DataFrame:
    """Which retained messages reached the history table.

    A record has landed when some landing row carries its location and its
    record time in epoch milliseconds; the match is an equi-join on both, so
    a busy location is spread over tasks by its record times.
    """
    records = distinct_accepted(accepted).withColumn("issued_ms", F.unix_millis("timestamp"))
    landed = (
        header.where(F.col("location_id").isNotNull() & F.col("issued_ms").isNotNull())
        .select("location_id", "issued_ms")
        .distinct()
        .withColumn("landed", F.lit(True))
    )
    return records.join(landed, ["location_id", "issued_ms"], "left").select(
        "location_id",
        F.col("topic").alias("record_topic"),
        F.col("partition").alias("record_partition"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_time"),
        F.coalesce("landed", F.lit(False)).alias("landed"),
    )


def feed_status(locations: DataFrame, header: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per location: registered or not, polls landed, records retained, newest of each."""
    registered = locations.select("location_id").distinct().withColumn("registered", F.lit(True))
    landed = (
        header.where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.count_distinct("issued_ms").alias("landed_polls"), F.max("issued_at").alias("last_landed_at"))
    )
    feeds = accepted.groupBy("location_id").agg(
        F.count_distinct("partition", "offset").alias("feed_records"),
        F.max("timestamp").alias("last_record_at"),
    )
    keys = registered.join(landed, "location_id", "full")
    return keys.join(feeds, "location_id", "left").select(
        "location_id",
        F.coalesce("registered", F.lit(False)).alias("registered"),
        F.coalesce("landed_polls", F.lit(0)).cast("bigint").alias("landed_polls"),
        "last_landed_at",
        F.coalesce("feed_records", F.lit(0)).cast("bigint").alias("feed_records"),
        "last_record_at",
    )
