"""Score forecasts against the values the feed later reported.

The chain is hourly readings -> daily readings -> forecast pairs ->
errors -> detail / summary.

Plan shape, and why:

* ``daily_readings`` is a grouped ``max`` over a struct that encodes the
  tie rule. Spark sorts the rows for it, so the hourly rows are dealt out
  by (location, valid hour) first: a task sorts one shuffle partition
  instead of all the rows unnested from a file split.
* The actual is attached with a window over (location, valid hour), and the
  hour means and errors are grouped by the same keys, so that one exchange
  serves them all and a few locations still keep every core busy. An hour's
  readings stay together in the order of their issue days, so its means do
  not depend on how the table is stored.
* Only the location-wide last issue time needs all rows of a location in one
  place. For the summary that is one narrow row per hour, bounded by the time
  span, not by how often the location was polled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.columns import (
    DAILY_COLUMNS,
    ERROR_COLUMNS,
    HOURLY_COLUMNS,
    PAIR_COLUMNS,
    ROLE_COLUMNS,
    SCORED,
    SITE,
    SUMMARY_COLUMNS,
)
from gustline.functions.days import lead_days, squared_error, utc_day

HOUR_KEY = ("location_id", "valid_at")


def with_issue_day(hourly: DataFrame) -> DataFrame:
    """Add the UTC calendar date of the issue time."""
    return hourly.withColumn("issue_day", utc_day(F.col("issued_ms")))


def latest_reading() -> Column:
    """An hourly reading as a struct that is greatest for the latest poll; ties as in ``daily_readings``."""
    return F.struct(
        F.col("issued_at").alias("_rank_issued_at"),
        (-F.col("hour_index")).alias("_rank_position"),
        *[F.col(c) for c in HOURLY_COLUMNS],
    )


def dealt(hourly: DataFrame) -> DataFrame:
    """Hourly readings shuffled by location and valid hour, for a grouped ``max`` of whole readings.

    Without this, each task would sort everything unnested from its file
    split, more than ten times the split's size. Adaptive execution joins
    small partitions up to its advisory size.
    """
    return hourly.hint("rebalance", *HOUR_KEY)


def daily_readings(hourly: DataFrame) -> DataFrame:
    """Keep, per location, issue day and valid hour, the latest poll's reading.

    The whole row of the greatest ``issued_at`` wins, NULL measures included,
    so an hour missing from a day's last poll still comes from an earlier
    poll of that day. Ties go to the smallest ``hour_index``, then to the
    row that is greatest column by column (NULL lowest), which makes
    identical redeliveries collapse to one row.
    """
    best = (
        dealt(with_issue_day(hourly))
        .groupBy("location_id", "issue_day", "valid_at")
        .agg(F.max(latest_reading()).alias("best"))
    )
    # Keys come from the grouping, so that filters on them move below the shuffle.
    return best.select(*[F.col(c if c in HOUR_KEY else f"best.{c}").alias(c) for c in HOURLY_COLUMNS], "issue_day")


def _lead(df: DataFrame) -> Column:
    return lead_days(F.col("valid_at"), F.col("issue_day"))


def select_actuals(daily: DataFrame, lag_days: int = 1) -> DataFrame:
    """Readings of exactly ``lag_days`` before their issue day: the reported values."""
    return daily.where(_lead(daily) == -lag_days)


def select_forecasts(daily: DataFrame, min_lead_days: int = 1) -> DataFrame:
    """Readings at least ``min_lead_days`` after their issue day: the forecasts."""
    return daily.where(_lead(daily) >= min_lead_days)


def label_role(readings: DataFrame, role: str) -> DataFrame:
    """Suffix the issue columns and measures of daily readings with ``_<role>``.

    Site columns, ``location_id`` and ``valid_at`` keep their names; they
    are taken from the forecast side when pairs are built.
    """
    return readings.withColumnsRenamed({c: f"{c}_{role}" for c in ROLE_COLUMNS})


def pair_with_actuals(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Left-join forecasts to the actual of the same location and valid hour.

    The general form of the pairing for forecasts and actuals that come from
    different tables: a shuffle join on ``(location_id, valid_at)``, one row
    per forecast. ``actuals`` must hold at most one row per key, which is
    what ``select_actuals`` over daily readings gives.
    """
    f = label_role(forecasts, "forecast")
    a = label_role(actuals, "actual").select(*HOUR_KEY, *[f"{c}_actual" for c in ROLE_COLUMNS])
    return f.join(a, list(HOUR_KEY), "left").select(*PAIR_COLUMNS)


def forecast_pairs(daily: DataFrame) -> DataFrame:
    """Pair every forecast (lead >= 1 day) with the actual (lead -1) of its hour.

    One row per forecast; the ``_actual`` columns are NULL when the hour was
    never reported. Lead 0, lead <= -2 and unplaced readings are dropped.
    This gives the same rows as ``pair_with_actuals(select_forecasts(daily),
    select_actuals(daily))``, but since both sides come from one table and an
    hour has at most one actual, the actual is attached with a window over
    ``(location_id, valid_at)`` instead of a join, so the table is shuffled
    once rather than twice. That partitioning also serves every later
    per-hour step.
    """
    lead = _lead(daily)
    roles = daily.where(
        F.col("location_id").isNotNull()
        & F.col("issue_day").isNotNull()
        & F.col("valid_at").isNotNull()
        & ((lead == -1) | (lead >= 1))
    ).withColumn("_lead", lead)
    actual = F.max(
        F.when(F.col("_lead") == -1, F.struct(*[F.col(c).alias(c) for c in ROLE_COLUMNS]))
    ).over(Window.partitionBy(*HOUR_KEY))
    paired = roles.withColumn("_actual", actual).where(F.col("_lead") >= 1)
    return label_role(paired, "forecast").select(
        *SITE,
        *HOUR_KEY,
        *[f"{c}_forecast" for c in ROLE_COLUMNS],
        *[F.col(f"_actual.{c}").alias(f"{c}_actual") for c in ROLE_COLUMNS],
    )


def squared_errors(pairs: DataFrame, measures: Sequence[str] = SCORED) -> DataFrame:
    """Add ``<m>_sq_error = (forecast - actual)^2``, NULL if either side is NULL."""
    return pairs.withColumns(
        {f"{m}_sq_error": squared_error(F.col(f"{m}_forecast"), F.col(f"{m}_actual")) for m in measures}
    )


def with_mse(errors: DataFrame, measures: Sequence[str] = SCORED) -> DataFrame:
    """Put the mean of the non-NULL squared errors of each hour on every row."""
    hour = Window.partitionBy(*HOUR_KEY)
    return errors.withColumns({f"{m}_mse": F.avg(f"{m}_sq_error").over(hour) for m in measures})


def with_mean_forecast(scored: DataFrame, measures: Sequence[str] = SCORED) -> DataFrame:
    """Put the mean of the non-NULL forecasts of each hour on every row."""
    hour = Window.partitionBy(*HOUR_KEY)
    return scored.withColumns({f"{m}_mean": F.avg(f"{m}_forecast").over(hour) for m in measures})


def forecast_errors(pairs: DataFrame, measures: Sequence[str] = SCORED) -> DataFrame:
    """Add squared errors and the per-hour mean squared error of each measure.

    The MSE pools all issue days of a (location, valid hour) with equal
    weight and skips NULL errors; it is NULL, never 0, when nothing was
    scored.
    """
    out = with_mse(squared_errors(pairs, measures), measures)
    if tuple(measures) == SCORED:
        return out.select(*ERROR_COLUMNS)
    return out


def hour_summary(pairs: DataFrame) -> DataFrame:
    """Per (location, valid hour): mean forecast, MSE, site and latest issue.

    A grouped aggregate, so it combines partially and keeps the partitioning
    of the pairs. ``hour_last_issued_at`` is the latest issue that forecast
    this hour. When polls of one hour report different sites, the greatest
    (elevation, latitude, longitude, time_zone) is kept.
    """
    return pairs.groupBy(*HOUR_KEY).agg(
        F.max(F.struct(*SITE)).alias("_site"),
        F.max("issued_at_forecast").alias("hour_last_issued_at"),
        *[F.avg(f"{m}_forecast").alias(f"{m}_mean") for m in SCORED],
        *[
            F.avg(squared_error(F.col(f"{m}_forecast"), F.col(f"{m}_actual"))).alias(f"{m}_mse")
            for m in SCORED
        ],
    ).select(*[F.col(f"_site.{c}").alias(c) for c in SITE], "*").drop("_site")


def location_last_issue(hours: DataFrame) -> DataFrame:
    """The location-wide last issue time, one row per location.

    Among a location's rows with the greatest valid hour, the greatest issue
    time. Computed from per-hour rows, so the input per location is bounded
    by the number of hours, not the number of polls.
    """
    best = hours.groupBy("location_id").agg(
        F.max(F.struct("valid_at", "hour_last_issued_at")).alias("_last")
    )
    return best.select("location_id", F.col("_last.hour_last_issued_at").alias("last_issued_at"))


def with_last_issue(df: DataFrame, issued: str = "issued_at_forecast", scope: str = "location") -> DataFrame:
    """Add ``last_issued_at``: the issue time of the last forecast.

    ``scope="location"``: among the location's rows with the greatest valid
    hour, the greatest issue time (one value per location). ``scope="hour"``:
    the greatest issue time among the rows of the same valid hour. ``issued``
    names the column holding each row's issue time. The windows are keyed by
    location (and hour); after the daily pick a location has a bounded
    number of rows.
    """
    if scope == "location":
        last = F.max(F.struct(F.col("valid_at"), F.col(issued))).over(Window.partitionBy("location_id"))[issued]
    elif scope == "hour":
        last = F.max(issued).over(Window.partitionBy(*HOUR_KEY))
    else:
        raise ValueError(f"scope must be 'location' or 'hour', not {scope!r}")
    return df.withColumn("last_issued_at", last)


def forecast_summary(pairs: DataFrame, scope: str = "location") -> DataFrame:
    """Mean forecast and MSE of six measures per location and forecast hour.

    ``scope="location"`` gives every row the location's last issue time;
    ``scope="hour"`` gives the latest issue that forecast the row's own hour.
    A grouped aggregate per hour, then (for the location scope) a window over
    the location on the per-hour rows.
    """
    hours = hour_summary(pairs)
    if scope == "hour":
        out = hours.withColumnRenamed("hour_last_issued_at", "last_issued_at")
    elif scope == "location":
        out = with_last_issue(hours, "hour_last_issued_at")
    else:
        raise ValueError(f"scope must be 'location' or 'hour', not {scope!r}")
    return out.select(*SUMMARY_COLUMNS)


def forecast_detail(errors: DataFrame) -> DataFrame:
    """Serving rows per forecast: hour means, MSEs and the location's last issue.

    Rows repeat within a (location, valid hour), once per issue day.
    """
    return with_last_issue(with_mean_forecast(errors)).select(*SUMMARY_COLUMNS)


def deduplicate(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each partition under an ordering.

    Unlike ``dropDuplicates`` the surviving row is decided by ``order_by``.
    Spark limits each group to one row before the shuffle as well as after.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def deduplicate_detail(detail: DataFrame) -> DataFrame:
    """One serving row per (location, valid hour), latest last issue first.

    The last issue time is constant within a key, so the site tuple breaks
    the remaining ties; the result equals ``forecast_summary``.
    """
    return deduplicate(
        detail,
        HOUR_KEY,
        [F.col("last_issued_at").desc(), *[F.col(c).desc_nulls_last() for c in SITE]],
    )


__all__ = [
    "DAILY_COLUMNS",
    "daily_readings",
    "deduplicate",
    "deduplicate_detail",
    "forecast_detail",
    "forecast_errors",
    "forecast_pairs",
    "forecast_summary",
    "hour_summary",
    "label_role",
    "location_last_issue",
    "pair_with_actuals",
    "select_actuals",
    "select_forecasts",
    "squared_errors",
    "with_issue_day",
    "with_last_issue",
    "with_mean_forecast",
    "with_mse",
]
