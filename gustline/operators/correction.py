"""Correct wind speed forecasts by what was reported after earlier ones.

Forecasts far ahead swing more widely than the wind that follows, so the best
guess lies between the forecast and the location's usual wind. A straight line
from forecast to reported value is fitted per location and lead day. It needs
only the means of both values and of their products, which Spark finds
in one aggregation, so no task ever holds the pairs of a location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.operators.bounds import pair_lead

FORECAST, ACTUAL = "windspeed_80m_forecast", "windspeed_80m_actual"

# So many pairs' worth of a location's (or else a lead day's) overall means count with each line.
PRIOR_PAIRS = 24.0

MEANS = ("f", "a", "ff", "fa")


def fit_means(pairs: DataFrame) -> DataFrame:
    """Means per location and lead day, per location (lead NULL) and per lead day (location NULL)."""
    f, a = F.col(FORECAST), F.col(ACTUAL)
    read = pairs.where(f.isNotNull() & a.isNotNull()).select("location_id", pair_lead().alias("lead_days"), f.alias("f"), a.alias("a"), (f * f).alias("ff"), (f * a).alias("fa"))
    return (
        read.cube("location_id", "lead_days")
        .agg(F.count(F.lit(1)).alias("n"), *[F.avg(m).alias(m) for m in MEANS])
        .where(F.col("location_id").isNotNull() | F.col("lead_days").isNotNull())
    )


def corrected_speed(forecast: Column, means: dict[str, Column]) -> Column:
    """The reported speed that the line through ``means`` expects; never below 0."""
    spread = means["ff"] - means["f"] * means["f"]
    slope = F.when(spread > 1e-6, (means["fa"] - means["f"] * means["a"]) / spread).otherwise(F.lit(1.0))
    return F.greatest(F.coalesce(means["a"] + slope * (forecast - means["f"]), forecast), F.lit(0.0))


def corrected_forecasts(pairs: DataFrame, split: dt.date = dt.date(2024, 9, 16)) -> DataFrame:
    """Correct the 80 m wind speed forecasts issued from ``split`` on.

    Lines are fitted to pairs whose value was reported before ``split``.
    Where a location has no such pairs, those of the lead day at all locations count; without
    any, the forecast stays as it is. A correction is NULL only if its forecast is.
    """
    means = fit_means(pairs.where(F.col("issue_day_actual") < F.lit(split)))

    def level(name: str, where: Column) -> DataFrame:
        return means.where(where).select("location_id", "lead_days", *[F.col(c).alias(f"{name}_{c}") for c in ("n", *MEANS)])

    place, lead = F.col("location_id").isNotNull(), F.col("lead_days").isNotNull()
    rows = (
        pairs.where(F.col("issue_day_forecast") >= F.lit(split))
        .withColumn("lead_days", pair_lead())
        .join(level("own", place & lead), ["location_id", "lead_days"], "left")
        .join(level("place", place & ~lead).drop("lead_days"), "location_id", "left")
        .join(level("lead", ~place & lead).drop("location_id"), "lead_days", "left")
    )
    own = F.coalesce("own_n", F.lit(0))

    def blended(mean: str) -> Column:
        prior = F.coalesce(f"place_{mean}", f"lead_{mean}")
        return (own * F.coalesce(f"own_{mean}", F.lit(0.0)) + PRIOR_PAIRS * prior) / (own + PRIOR_PAIRS)

    forecast = F.col(FORECAST)
    return rows.select(
        "location_id",
        "valid_at",
        F.col("issue_day_forecast").alias("issue_day"),
        "lead_days",
        forecast.alias("forecast"),
        F.when(forecast.isNotNull(), corrected_speed(forecast, {m: blended(m) for m in MEANS})).alias("corrected"),
        F.col(ACTUAL).alias("actual"),
    )
