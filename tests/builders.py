"""Builders of small input rows for tests.

All forecast values, locations and record contents built here are made up
for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from gustline.sources.tables import FEED_SCHEMA, LANDING_SCHEMA, LOCATIONS_SCHEMA

UTC = dt.timezone.utc


def ms(y, mo, d, h=0, mi=0, s=0, msec=0) -> int:
    return int(dt.datetime(y, mo, d, h, mi, s, msec * 1000, tzinfo=UTC).timestamp() * 1000)


def axis(start: dt.datetime, hours: int, quoted: bool = False) -> str:
    tokens = [(start + dt.timedelta(hours=i)).strftime("%Y-%m-%dT%H:%M") for i in range(hours)]
    if quoted:
        return json.dumps(tokens)
    return "[" + ", ".join(tokens) + "]"


def landing_row(location, created_ms, hourly, *, lat=28.25, lon=-16.25, elev=10.0, tz="GMT",
                partition=0, offset=0, extra_meta=None, drop=()) -> tuple:
    """One landing row; ``hourly`` maps series names to their array text."""
    meta = {"CreateTime": created_ms, "topic": "merged_forecasts", "partition": partition, "offset": offset}
    meta.update(extra_meta or {})
    content = {
        "idloc": location,
        "api_time_formatted": "2024-01-01 00:00:00.000",
        "latitude": lat,
        "longitude": lon,
        "elevation": elev,
        "timezone_abbreviation": tz,
        "hourly_units": {"time": "iso8601", "pressure_msl": "hPa", "windspeed_10m": "km/h"},
        "hourly": hourly,
    }
    for key in drop:
        if key in meta:
            del meta[key]
        if key in content:
            del content[key]
    if created_ms is None:
        meta.pop("CreateTime", None)
    if location is None:
        content.pop("idloc", None)
    return json.dumps(meta), json.dumps(content)


def landing_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), LANDING_SCHEMA)


def record(topic, offset, when: dt.datetime, value, partition=0) -> tuple:
    data = value.encode("utf-8") if isinstance(value, str) else value
    return (None, data, topic, partition, offset, when, 0)


def records_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), FEED_SCHEMA)


def response(start: dt.datetime, pressure, wind=None, hours=None, lat=28.25, lon=-16.25, elev=10.0, tz="GMT") -> str:
    hours = hours if hours is not None else len(pressure)
    times = [(start + dt.timedelta(hours=i)).strftime("%Y-%m-%dT%H:%M") for i in range(hours)]
    hourly = {"time": times, "pressure_msl": pressure}
    if wind is not None:
        hourly["windspeed_10m"] = wind
    return json.dumps(
        {
            "latitude": lat, "longitude": lon, "generationtime_ms": 0.5, "utc_offset_seconds": 0,
            "timezone": tz, "timezone_abbreviation": tz, "elevation": elev,
            "hourly_units": {"time": "iso8601", "pressure_msl": "hPa"},
            "hourly": hourly,
        }
    )


def locations_df(spark: SparkSession, rows) -> DataFrame:
    full = [
        (loc, topic, f"site {loc}", 28.0, -16.0, 10.0, "GMT", 0, dt.datetime(2024, 1, 1, tzinfo=UTC))
        for loc, topic in rows
    ]
    return spark.createDataFrame(full, LOCATIONS_SCHEMA)
