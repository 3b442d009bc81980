"""Poll the forecast service once per registered location.

Each location's request is built from its registry row (coordinates and
time zone), sent by a fetch function on the executors, and the response
is emitted as a topic record ready to publish on the location's topic.
Requests are spread over tasks with ``mapInPandas``; the fetch function
is injectable, so tests and offline runs can supply their own.

The service address comes from the ``spark.gustline.forecast.url``
setting. Without it no request is sent and every location gets an error
response, which the decoders quarantine like any failed poll.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.columns import MEASURES
from gustline.sources.tables import read_locations

# Requests that one task sends in turn; a dead service costs it ten seconds each.
LOCATIONS_PER_TASK = 20
URL_SETTING = "spark.gustline.forecast.url"

# A fetch function maps a batch of location rows to one response body each.
Fetch = Callable[[pd.DataFrame], list[bytes]]

RECORD_SCHEMA = (
    "location_id string, topic string, key binary, value binary, timestamp timestamp, timestampType int"
)


def http_fetch(base_url: str | None, timeout_seconds: float = 10.0, measures: tuple[str, ...] = MEASURES) -> Fetch:
    """A fetch function that sends one GET per location to ``base_url``.

    The request asks for yesterday plus seven days of hourly values of the
    given measures. Failures become error responses rather than task
    failures, so one unreachable request does not stop the poll of other
    locations. The returned function only uses the standard library, so it
    runs on executors that do not have this package installed.
    """
    hourly = ",".join(measures)

    def error_body(reason: str) -> bytes:
        import json

        return json.dumps({"error": True, "reason": reason}).encode("utf-8")

    def fetch(batch: pd.DataFrame) -> list[bytes]:
        import urllib.parse
        import urllib.request

        bodies = []
        for row in batch.itertuples(index=False):
            if not base_url:
                bodies.append(error_body("no forecast service configured"))
                continue
            query = urllib.parse.urlencode(
                {
                    "latitude": row.latitude,
                    "longitude": row.longitude,
                    "hourly": hourly,
                    "timezone": row.timezone_abbreviation,
                    "past_days": 1,
                    "forecast_days": 7,
                }
            )
            try:
                with urllib.request.urlopen(f"{base_url}?{query}", timeout=timeout_seconds) as resp:
                    bodies.append(resp.read())
            except Exception as exc:  # any transport failure is reported in the record
                bodies.append(error_body(f"{type(exc).__name__}: {exc}"))
        return bodies

    return fetch


def poll_forecasts(locations: DataFrame, fetch: Fetch, tasks: int | None = None) -> DataFrame:
    """Fetch one response per registered location and shape it as a topic record.

    ``timestamp`` is the time the response arrived; the broker assigns
    partition and offset when the record is published.
    """
    wanted = locations.select("location_id", "topic", "latitude", "longitude", "timezone_abbreviation")
    if tasks:
        wanted = wanted.repartition(tasks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            bodies = fetch(batch)
            yield pd.DataFrame(
                {
                    "location_id": batch["location_id"].to_numpy(),
                    "topic": batch["topic"].to_numpy(),
                    "key": [None] * len(batch),
                    "value": bodies,
                    "timestamp": pd.Timestamp.now(tz="UTC"),
                    "timestampType": 0,
                }
            )

    return wanted.mapInPandas(run, RECORD_SCHEMA).withColumn("timestampType", F.col("timestampType").cast("int"))


def poll_forecasts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poll every location registered in ``tables_dir``; each action on the result polls again."""
    url = spark.conf.get(URL_SETTING, None)
    locations = read_locations(spark, tables_dir)
    return poll_forecasts(locations, http_fetch(url), tasks=-(-locations.count() // LOCATIONS_PER_TASK) or 1)
