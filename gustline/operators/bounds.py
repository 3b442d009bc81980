"""What past forecast errors say about forecasts whose hour is still to come."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.columns import SCORED
from gustline.functions.days import lead_days, utc_wall_clock
from gustline.functions.reshape import stack_columns


def rank_bounds(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per key, the number of values and those at one and nine tenths of them.

    ``low`` is the ceil(n/10)-th smallest value and ``high`` the ceil(9n/10)-th,
    equal values counted each. Only distinct values and their counts are sorted.
    """
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("rows"))
    group = Window.partitionBy(*keys)
    ranked = counts.select(
        "*",
        F.sum("rows").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)).alias("reached"),
        F.sum("rows").over(group).alias("n"),
    )
    at = lambda tenths: F.min(F.when(F.col("reached") * 10 >= F.col("n") * tenths, F.col(value)))
    return ranked.groupBy(*keys).agg(F.max("n").alias("n"), at(1).alias("low"), at(9).alias("high"))


def pair_lead() -> Column:
    """Days from a forecast pair's issue day to its hour."""
    return lead_days(F.col("valid_at"), F.col("issue_day_forecast"))


def with_live_lead(curve: DataFrame) -> DataFrame:
    """Hours of live forecast curves from the day after the request on, with their ``lead_days``."""
    issued = F.to_date(utc_wall_clock(F.col("record_time")))
    return curve.withColumn("lead_days", lead_days(F.col("valid_at"), issued)).where("lead_days >= 1")


def live_forecast_bounds(curve: DataFrame, pairs: DataFrame) -> DataFrame:
    """Live forecasts with the range that eight in ten past errors at the same lead would give.

    ``curve`` is from ``live_forecast_curve``. One row per future hour and scored
    measure. Without past errors of the location, measure and lead, or without a
    forecast, the bounds are NULL.
    """
    errors = (
        pairs.select("location_id", pair_lead().alias("lead_days"), *[(F.col(f"{m}_actual") - F.col(f"{m}_forecast")).alias(m) for m in SCORED])
        .select("location_id", "lead_days", stack_columns(SCORED, [(m,) for m in SCORED], ("measure", "error")))
        .where(F.col("error").isNotNull())
    )
    keys = ["location_id", "lead_days", "measure"]
    hours = with_live_lead(curve).select(
        "location_id", "record_time", "hour_index", "valid_at", "lead_days", stack_columns(SCORED, [(m,) for m in SCORED], ("measure", "forecast"))
    )
    return hours.join(rank_bounds(errors, keys, "error"), keys, "left").select(
        "location_id",
        "record_time",
        "hour_index",
        "valid_at",
        "lead_days",
        "measure",
        "forecast",
        F.coalesce("n", F.lit(0)).alias("errors"),
        (F.col("forecast") + F.col("low")).alias("low"),
        (F.col("forecast") + F.col("high")).alias("high"),
    )
