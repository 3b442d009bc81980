"""Unnest landed messages into typed headers and hourly rows.

Every operator here but ``latest_polls`` is narrow: one scan, one projection and
at most one generator, with no shuffle. Arrays are parsed *before* the generator so each
series is parsed once per message rather than once per hour, and all series
are zipped by position into a single array of structs so the generator does
not copy the whole message into every output row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.columns import ANCHOR, HOURLY_COLUMNS, MEASURES, MS_PER_DAY, TIME_AXIS
from gustline.functions.days import clock_seconds, instant, utc_day
from gustline.functions.messages import (
    number_array,
    parse_content,
    parse_hour,
    parse_metadata,
    time_tokens,
)


def _empty(element_type: str) -> Column:
    return F.array().cast(f"array<{element_type}>")


def _parsed(raw: DataFrame, hourly_as_map: bool = False) -> DataFrame:
    return raw.select(
        parse_metadata(F.col("record_metadata")).alias("m"),
        parse_content(F.col("record_content"), hourly_as_map).alias("c"),
    )


def _header(m: str = "m", c: str = "c") -> list[Column]:
    ms = F.col(f"{m}.CreateTime")
    return [
        F.col(f"{c}.elevation").alias("elevation"),
        F.col(f"{c}.latitude").alias("latitude"),
        F.col(f"{c}.longitude").alias("longitude"),
        F.col(f"{c}.timezone_abbreviation").alias("time_zone"),
        F.col(f"{c}.idloc").alias("location_id"),
        instant(ms).alias("issued_at"),
        ms.alias("issued_ms"),
    ]


def message_header(raw: DataFrame) -> DataFrame:
    """Typed header of every landed message, one row per landing row.

    Location, issue time (the envelope's ``CreateTime``), reported site and
    merged-topic position. Absent fields, a NULL envelope and content that is
    not a JSON object all give NULLs rather than errors.
    """
    return _parsed(raw).select(
        F.col("c.idloc").alias("location_id"),
        F.col("m.CreateTime").alias("issued_ms"),
        instant(F.col("m.CreateTime")).alias("issued_at"),
        F.col("c.latitude").alias("latitude"),
        F.col("c.longitude").alias("longitude"),
        F.col("c.elevation").alias("elevation"),
        F.col("c.timezone_abbreviation").alias("time_zone"),
        F.col("c.api_time_formatted").alias("api_time_formatted"),
        F.col("m.partition").alias("record_partition"),
        F.col("m.offset").alias("record_offset"),
    )


def explode_measure(raw: DataFrame, measure: str = "windspeed_10m") -> DataFrame:
    """One row per element of one measure's array, with its position.

    Absent, empty or malformed series give no rows for that message.
    """
    if measure not in MEASURES:
        raise ValueError(f"unknown measure {measure!r}; expected one of {MEASURES}")
    arrays = _parsed(raw).select(
        F.col("c.idloc").alias("location_id"),
        F.col("m.CreateTime").alias("issued_ms"),
        number_array(F.col(f"c.hourly.{measure}")).alias("values"),
    )
    return arrays.select(
        "location_id",
        "issued_ms",
        F.lit(measure).alias("measure"),
        F.posexplode("values").alias("hour_index", "value"),
    ).select(
        "location_id",
        "issued_ms",
        "measure",
        F.col("hour_index").cast("int").alias("hour_index"),
        "value",
    )


def explode_time_axis(raw: DataFrame) -> DataFrame:
    """One row per token of each message's time axis.

    Bad tokens keep their position, with a NULL ``valid_at``.
    """
    tokens = _parsed(raw).select(
        F.col("c.idloc").alias("location_id"),
        F.col("m.CreateTime").alias("issued_ms"),
        time_tokens(F.col(f"c.hourly.{TIME_AXIS}")).alias("tokens"),
    )
    return tokens.select(
        "location_id", "issued_ms", F.posexplode("tokens").alias("hour_index", "token")
    ).select(
        "location_id",
        "issued_ms",
        F.col("hour_index").cast("int").alias("hour_index"),
        "token",
        parse_hour(F.col("token")).alias("valid_at"),
    )


def latest_polls(raw: DataFrame, deadline: str | None = None, measure: str | None = None) -> DataFrame:
    """Landed messages without those that a later poll of the same day covers hour by hour.

    A location is polled many times a day, and most polls of a UTC day list the
    same hours. Only the last of them can win the daily pick, so the others need
    no unnesting. Polls issued at the same time all stay, as the pick compares
    them by hour. Messages without content, which give no readings, are dropped.

    For the last value of ``measure`` known at a daily ``deadline`` (``HH:MM``, UTC),
    a poll only covers those that were issued on the same side of the deadline
    and have that measure for the same hours.
    """
    parsed = raw.where(F.col("record_content").isNotNull()).withColumns(
        {"_m": parse_metadata("record_metadata"), "_c": parse_content("record_content")}
    )
    issued_ms = F.col("_m.CreateTime")
    placed = F.col("_c.idloc").isNotNull() & instant(issued_ms).isNotNull()
    alike = {}
    if deadline is not None:
        alike["_in_time"] = F.pmod(issued_ms, F.lit(MS_PER_DAY)) < clock_seconds(deadline) * 1000 % MS_PER_DAY
    if measure is not None:
        alike["_gaps"] = F.transform(number_array(F.col(f"_c.hourly.{measure}")), F.isnull)
    polls = parsed.select(
        *raw.columns,
        F.col("_c.idloc").alias("_location"),
        utc_day(issued_ms).alias("_issue_day"),
        instant(issued_ms).alias("_issued_at"),
        # Unplaced messages are told apart by their text, so that they don't all meet in one task.
        F.sha2(F.when(placed, F.col(f"_c.hourly.{TIME_AXIS}")).otherwise(F.col("record_content")), 256).alias("_axis"),
        F.size(number_array(F.col(f"_c.hourly.{ANCHOR}"))).alias("_hours"),
        *[column.alias(name) for name, column in alike.items()],
    )
    covered = Window.partitionBy("_location", "_issue_day", "_axis", "_hours", *alike).orderBy(F.col("_issued_at").desc())
    return polls.withColumn("_rank", F.rank().over(covered)).where("_rank = 1").select(*raw.columns)


def hourly_readings(raw: DataFrame) -> DataFrame:
    """Unnest every landed message into one row per hour of its anchor series.

    The pressure series decides which rows exist: a message whose pressure
    text is absent, empty or malformed yields nothing. Every other series
    and the time axis are aligned to it by position; shorter series pad with
    NULL and longer ones are cut. A message without a location or issue time
    cannot be placed in time, so its valid time and other measures are NULL.
    """
    others = [m for m in MEASURES if m != ANCHOR]
    arrays = _parsed(raw).select(
        *_header(),
        number_array(F.col(f"c.hourly.{ANCHOR}")).alias(ANCHOR),
        *[F.coalesce(number_array(F.col(f"c.hourly.{m}")), _empty("double")).alias(m) for m in others],
        F.coalesce(time_tokens(F.col(f"c.hourly.{TIME_AXIS}")), _empty("string")).alias("tokens"),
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
    header_names = ["elevation", "latitude", "longitude", "time_zone", "location_id", "issued_at", "issued_ms"]
    hours = arrays.select(*header_names, F.inline(zipped))
    placed = F.col("location_id").isNotNull() & F.col("issued_ms").isNotNull()
    out = {
        "hour_index": F.col("hour_index"),
        "valid_at": F.when(placed, parse_hour(F.col("token"))),
        ANCHOR: F.col(ANCHOR),
        **{m: F.when(placed, F.col(m)) for m in others},
    }
    return hours.select(*header_names, *[out[c].alias(c) for c in HOURLY_COLUMNS[len(header_names):]])
