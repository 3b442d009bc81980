"""Data-quality checks and audits of the landing history.

Each audit is a single pass over the landing table followed by grouped
aggregates; none holds a whole group in one task, and distinct counts are
planned by Spark as two partial aggregations, so a location holding a large
share of all polls is spread over many tasks by its issue times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gustline.columns import ANCHOR, MEASURES, TIME_AXIS
from gustline.functions.days import utc_day
from gustline.functions.messages import number_array, parse_content, parse_metadata, time_tokens
from gustline.functions.records import parse_value
from gustline.functions.reshape import stack_columns

# Texts, kept as they are, or whole numbers written with ".0".
WHOLE_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?\d+)\.0(?=[,}\]]|$)'


LANDING_COLUMNS = ("record_metadata", "record_content")


def _null_counts(columns: tuple[str, ...]) -> list[Column]:
    return [F.count_if(F.col(c).isNull()).alias(c) for c in columns]


def counting_nulls(raw: DataFrame, counted: Observation, columns: tuple[str, ...] = LANDING_COLUMNS) -> DataFrame:
    """The same landing rows, whose NULLs ``counted`` learns when a job reads them all."""
    return raw.observe(counted, *_null_counts(columns))


def landing_not_null(
    raw: DataFrame, columns: tuple[str, ...] = LANDING_COLUMNS, counted: Observation | None = None
) -> DataFrame:
    """Count landing rows whose checked column is SQL NULL, one row per column.

    Text such as ``'null'`` or ``'{}'`` is a value, not SQL NULL. With ``counted``
    from ``counting_nulls``, the rows are not read again.
    """
    if counted is None:
        counts = raw.agg(*_null_counts(columns))
    else:
        counts = raw.sparkSession.range(1).select(*[F.lit(counted.get[c]).cast("bigint").alias(c) for c in columns])
    return counts.select(stack_columns(columns, [(c,) for c in columns], ("column_name", "failures"))).select(
        "column_name", "failures", (F.col("failures") == 0).alias("passed")
    )


def redelivered_messages(raw: DataFrame) -> DataFrame:
    """Merged-topic positions delivered more than once.

    Contents are compared as parsed JSON: each is re-serialised in a
    canonical form (sorted keys, ``1``, ``1.0`` and ``1e0`` alike) and only its
    SHA-256 digest is shuffled. Text that is not JSON is compared as written, and a
    NULL content counts as one value.
    """
    m = parse_metadata(F.col("record_metadata"))
    canonical = F.regexp_replace(F.to_json(parse_value("record_content")), WHOLE_NUMBER, "$1$2")
    digest = F.coalesce(
        F.concat(F.lit("j"), F.sha2(canonical, 256)),
        F.concat(F.lit("t"), F.sha2(F.col("record_content"), 256)),
        F.lit("null"),
    )
    keyed = raw.select(
        m["partition"].alias("record_partition"), m["offset"].alias("record_offset"), digest.alias("digest")
    ).where(F.col("record_partition").isNotNull() & F.col("record_offset").isNotNull())
    groups = keyed.groupBy("record_partition", "record_offset").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("digest").alias("distinct_contents")
    )
    return groups.where(F.col("deliveries") > 1)


def poll_gaps(header: DataFrame) -> DataFrame:
    """Distinct polls per location and UTC day, with empty days filled in.

    A day without polls leaves the previous day without actuals. The day
    grid spans each location's first to last poll day. Counts per day are
    gathered into one map per location (one entry per day, so bounded by the
    time span, not by polls) and the grid is generated from it, so the input
    is read once and no join is needed.
    """
    polls = header.where(F.col("location_id").isNotNull() & F.col("issued_ms").isNotNull()).select(
        "location_id", utc_day(F.col("issued_ms")).alias("poll_day"), "issued_ms"
    )
    per_day = polls.groupBy("location_id", "poll_day").agg(F.count_distinct("issued_ms").alias("polls"))
    per_location = per_day.groupBy("location_id").agg(
        F.min("poll_day").alias("first"),
        F.max("poll_day").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("poll_day", "polls"))).alias("counts"),
    )
    grid = per_location.select(
        "location_id", "counts", F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias("poll_day")
    )
    return grid.select(
        "location_id",
        "poll_day",
        F.coalesce(F.try_element_at("counts", F.col("poll_day")), F.lit(0)).cast("bigint").alias("polls"),
    )


def site_changes(header: DataFrame) -> DataFrame:
    """Every distinct site a location reported, with when and how often."""
    return (
        header.where(F.col("location_id").isNotNull())
        .groupBy("location_id", "elevation", "latitude", "longitude", "time_zone")
        .agg(
            F.min("issued_at").alias("first_issued_at"),
            F.max("issued_at").alias("last_issued_at"),
            F.count_distinct("issued_ms").alias("polls"),
        )
    )


def series_length_audit(raw: DataFrame) -> DataFrame:
    """Missing, malformed, and shorter/equal/longer-than-pressure series counts.

    Counts landing rows whose content is a JSON object. A series is missing
    when ``hourly`` lacks its key and malformed when its text does not parse
    as an array; the time axis is split as text and never malformed.
    """
    series = (TIME_AXIS, *MEASURES)
    is_object = F.try_variant_get(parse_value("record_content"), "$", "map<string,variant>").isNotNull()
    parsed = raw.where(is_object).select(
        parse_content(F.col("record_content"), hourly_as_map=True)["hourly"].alias("h")
    )
    arrays = parsed.select(
        *[F.coalesce(F.map_contains_key("h", s), F.lit(False)).alias(f"{s}__present") for s in series],
        time_tokens(F.try_element_at("h", F.lit(TIME_AXIS))).alias(f"{TIME_AXIS}__array"),
        *[number_array(F.try_element_at("h", F.lit(m))).alias(f"{m}__array") for m in MEASURES],
    )
    lengths = arrays.select(
        *[F.col(f"{s}__present") for s in series],
        *[F.size(F.col(f"{s}__array")).alias(f"{s}__len") for s in series],
        *[F.col(f"{m}__array").isNull().alias(f"{m}__bad") for m in MEASURES],
    )
    anchor = F.col(f"{ANCHOR}__len")
    aggs = [F.count(F.lit(1)).alias("messages")]
    for s in series:
        present = F.col(f"{s}__present")
        bad = F.lit(False) if s == TIME_AXIS else F.col(f"{s}__bad")
        length = F.col(f"{s}__len")
        comparable = present & ~bad & (F.col(f"{ANCHOR}__present") & ~F.col(f"{ANCHOR}__bad") & (anchor > 0)) & length.isNotNull()
        aggs += [
            F.count_if(~present).alias(f"{s}__missing"),
            F.count_if(present & bad).alias(f"{s}__malformed"),
            F.count_if(comparable & (length < anchor)).alias(f"{s}__shorter"),
            F.count_if(comparable & (length == anchor)).alias(f"{s}__equal"),
            F.count_if(comparable & (length > anchor)).alias(f"{s}__longer"),
        ]
    wide = lengths.agg(*aggs)
    cols = [(f"{s}__msgs", f"{s}__missing", f"{s}__malformed", f"{s}__shorter", f"{s}__equal", f"{s}__longer") for s in series]
    wide = wide.select("*", *[F.col("messages").alias(f"{s}__msgs") for s in series])
    return wide.select(
        stack_columns(series, cols, ("series", "messages", "missing", "malformed", "shorter", "equal", "longer"))
    )


def unit_check(raw: DataFrame) -> DataFrame:
    """How many messages declare each (series, unit) pair."""
    units = raw.select(parse_content(F.col("record_content"))["hourly_units"].alias("u"))
    return (
        units.where(F.col("u").isNotNull())
        .select(F.explode("u").alias("series", "unit"))
        .groupBy("series", "unit")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
