"""Reports over the scored forecasts, as served to the dashboard.

All are grouped aggregates over per-hour or per-reading tables; they
combine partially before any shuffle, so a location that holds a large
share of the data still sends one partial row per map task and group.
Wide-to-long reshaping uses ``stack`` after aggregating, so the shuffle
carries one row per group rather than one per measure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.columns import MEASURES, SCORED
from gustline.functions.days import lead_days
from gustline.functions.reshape import stack_columns


def windspeed_summary(summary: DataFrame) -> DataFrame:
    """Count, mean, min and max of the hourly mean wind speed per location."""
    aggs = [F.count(F.lit(1)).alias("hours")]
    for h in ("10m", "80m"):
        c = F.col(f"windspeed_{h}_mean")
        aggs += [F.avg(c).alias(f"windspeed_{h}_avg"), F.min(c).alias(f"windspeed_{h}_min"), F.max(c).alias(f"windspeed_{h}_max")]
    return summary.groupBy("location_id").agg(*aggs)


def hourly_error_report(summary: DataFrame, measures: Sequence[str] = SCORED) -> DataFrame:
    """Hourly mean forecast and MSE per location, measure, valid day and hour."""
    long = summary.select(
        "location_id",
        F.to_date("valid_at").alias("valid_day"),
        F.hour("valid_at").alias("valid_hour"),
        stack_columns(measures, [(f"{m}_mean", f"{m}_mse") for m in measures], ("measure", "mean_forecast", "mse")),
    )
    return long.select("location_id", "measure", "valid_day", "valid_hour", "mean_forecast", "mse")


def location_accuracy(summary: DataFrame, measures: Sequence[str] = SCORED) -> DataFrame:
    """Unweighted mean of hourly MSEs and the number of scored hours."""
    wide = summary.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("hours"),
        *[F.avg(f"{m}_mse").alias(f"{m}__mean_mse") for m in measures],
        *[F.count(f"{m}_mse").alias(f"{m}__scored") for m in measures],
    )
    return wide.select(
        "location_id",
        stack_columns(measures, [(f"{m}__mean_mse", f"{m}__scored", "hours") for m in measures],
               ("measure", "mean_mse", "scored_hours", "hours")),
    )


def wind_profile(summary: DataFrame, by: Sequence[Column] | None = None) -> DataFrame:
    """Mean of the hourly mean forecasts per location and chosen attributes.

    The default grouping is the valid day, as written (no zone). Every hour
    weighs the same, whatever number of forecasts it averaged.
    """
    by = by if by is not None else [F.to_date("valid_at").alias("valid_day")]
    return summary.groupBy("location_id", *by).agg(
        F.count(F.lit(1)).alias("hours"),
        *[F.avg(f"{m}_mean").alias(f"{m}_mean") for m in SCORED],
    )


def mse_by_lead_day(errors: DataFrame, measures: Sequence[str] = SCORED) -> DataFrame:
    """MSE per location, measure and lead day; each forecast row weighs once."""
    lead = lead_days(F.col("valid_at"), F.col("issue_day_forecast")).alias("lead_days")
    wide = errors.groupBy("location_id", lead).agg(
        *[F.count(f"{m}_sq_error").alias(f"{m}__pairs") for m in measures],
        *[F.avg(f"{m}_sq_error").alias(f"{m}__mse") for m in measures],
    )
    return wide.select(
        "location_id",
        "lead_days",
        stack_columns(measures, [(f"{m}__pairs", f"{m}__mse") for m in measures], ("measure", "pairs", "mse")),
    ).select("location_id", "measure", "lead_days", "pairs", "mse")


def windspeed_percentiles(summary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of hourly mean 10 m wind speed.

    ``percentile_approx`` keeps a mergeable sketch per location, so it
    combines partially like any other aggregate; its rank error is at most
    ``n / accuracy``.
    """
    values = summary.where(F.col("windspeed_10m_mean").isNotNull())
    q = values.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.percentile_approx("windspeed_10m_mean", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("location_id", "hours", *[F.col("q")[i].alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


def unscored_hours(summary: DataFrame) -> DataFrame:
    """Hours per location and valid day, split by whether any measure was scored."""
    scored = F.coalesce(*[F.col(f"{m}_mse") for m in SCORED]).isNotNull()
    out = summary.groupBy("location_id", F.to_date("valid_at").alias("valid_day")).agg(
        F.count(F.lit(1)).alias("hours"), F.count_if(scored).alias("scored_hours")
    )
    return out.withColumn("unscored_hours", F.col("hours") - F.col("scored_hours"))


def readings_by_lead_day(daily: DataFrame) -> DataFrame:
    """How many daily readings fall on each lead day, and their role."""
    placed = daily.where(
        F.col("location_id").isNotNull() & F.col("issue_day").isNotNull() & F.col("valid_at").isNotNull()
    )
    counts = placed.groupBy("location_id", lead_days(F.col("valid_at"), F.col("issue_day")).alias("lead_days")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("pressure_msl").isNull()).alias("null_pressure"),
    )
    role = (
        F.when(F.col("lead_days") == -1, F.lit("actual"))
        .when(F.col("lead_days") >= 1, F.lit("forecast"))
        .otherwise(F.lit("dropped"))
    )
    return counts.select("location_id", "lead_days", role.alias("role"), "readings", "null_pressure")


def readings_long(daily: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Daily readings in long form, one row per reading and measure."""
    return daily.select(
        "location_id",
        "issue_day",
        "valid_at",
        "issued_at",
        stack_columns(measures, [(m,) for m in measures], ("measure", "value")),
    )


def forecast_revisions(forecasts: DataFrame, measure: str = "windspeed_10m") -> DataFrame:
    """How each hour's forecast changed from one issue day to the next.

    The window is keyed by (location, valid hour), which holds one forecast
    per issue day, so no task sees more than a handful of rows per key.
    """
    w = Window.partitionBy("location_id", "valid_at").orderBy("issue_day")
    prev_day = F.lag("issue_day").over(w)
    prev_value = F.lag(measure).over(w)
    return forecasts.select(
        "location_id",
        "valid_at",
        "issue_day",
        lead_days(F.col("valid_at"), F.col("issue_day")).alias("lead_days"),
        F.col(measure),
        prev_day.alias("previous_issue_day"),
        (F.col(measure) - prev_value).alias("change"),
    )


def forecast_bias(pairs: DataFrame, measures: Sequence[str] = SCORED) -> DataFrame:
    """Signed and absolute forecast error per location, measure and lead day.

    ``bias`` is the mean of (forecast - actual): positive when a measure is
    forecast too high. Together with the MSE it separates a systematic
    offset from noise. Only pairs with both values count.
    """
    lead = lead_days(F.col("valid_at"), F.col("issue_day_forecast")).alias("lead_days")
    diff = {m: F.col(f"{m}_forecast") - F.col(f"{m}_actual") for m in measures}
    wide = pairs.groupBy("location_id", lead).agg(
        *[F.count(diff[m]).alias(f"{m}__pairs") for m in measures],
        *[F.avg(diff[m]).alias(f"{m}__bias") for m in measures],
        *[F.avg(F.abs(diff[m])).alias(f"{m}__mae") for m in measures],
    )
    return wide.select(
        "location_id",
        "lead_days",
        stack_columns(measures, [(f"{m}__pairs", f"{m}__bias", f"{m}__mae") for m in measures],
                      ("measure", "pairs", "bias", "mean_abs_error")),
    ).select("location_id", "measure", "lead_days", "pairs", "bias", "mean_abs_error")


DIRECTIONS = ("winddirection_10m", "winddirection_80m")


def direction_error(pairs: DataFrame, measures: Sequence[str] = DIRECTIONS) -> DataFrame:
    """Angular error of wind-direction forecasts per location, measure and lead day.

    The error is the signed smallest angle from the actual to the forecast
    direction, in degrees within [-180, 180), so 359 against 1 is an error
    of -2, not 358. Reports the number of pairs, the mean signed error, the
    mean absolute error and the root mean squared error.
    """
    lead = lead_days(F.col("valid_at"), F.col("issue_day_forecast")).alias("lead_days")
    angle = {
        m: F.pmod(F.col(f"{m}_forecast") - F.col(f"{m}_actual") + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
        for m in measures
    }
    wide = pairs.groupBy("location_id", lead).agg(
        *[F.count(angle[m]).alias(f"{m}__pairs") for m in measures],
        *[F.avg(angle[m]).alias(f"{m}__bias") for m in measures],
        *[F.avg(F.abs(angle[m])).alias(f"{m}__mae") for m in measures],
        *[F.sqrt(F.avg(angle[m] * angle[m])).alias(f"{m}__rmse") for m in measures],
    )
    return wide.select(
        "location_id",
        "lead_days",
        stack_columns(measures, [(f"{m}__pairs", f"{m}__bias", f"{m}__mae", f"{m}__rmse") for m in measures],
                      ("measure", "pairs", "mean_error_deg", "mean_abs_error_deg", "rmse_deg")),
    ).select("location_id", "measure", "lead_days", "pairs", "mean_error_deg", "mean_abs_error_deg", "rmse_deg")


def forecast_skill(pairs: DataFrame, actuals: DataFrame, measures: Sequence[str] = SCORED) -> DataFrame:
    """How much smaller the forecasts' mean squared error is than that of persistence.

    The persistence value of a forecast issued on day D is what was reported for
    the same clock time of day D-1, the latest day known then. ``skill`` is
    1 - MSE / persistence MSE over pairs that have a forecast, an actual and a
    persistence value; NULL where persistence was never wrong or never known.
    """
    lead = lead_days(F.col("valid_at"), F.col("issue_day_forecast"))
    forecasts = pairs.withColumn("lead_days", lead).withColumn(
        "known_at", F.timestamp_add("DAY", -(F.col("lead_days") + 1), F.col("valid_at"))
    )
    known = actuals.select("location_id", F.col("valid_at").alias("known_at"), *[F.col(m).alias(f"{m}_known") for m in measures])
    joined = forecasts.join(known, ["location_id", "known_at"], "left")

    def errors(side: str, m: str) -> Column:
        whole = F.col(f"{m}_forecast").isNotNull() & F.col(f"{m}_actual").isNotNull() & F.col(f"{m}_known").isNotNull()
        return F.when(whole, F.pow(F.col(f"{m}_{side}") - F.col(f"{m}_actual"), 2))

    scored = joined.groupBy("location_id", "lead_days").agg(
        *[F.count(errors("known", m)).alias(f"{m}_pairs") for m in measures],
        *[F.avg(errors("forecast", m)).alias(f"{m}_mse") for m in measures],
        *[F.avg(errors("known", m)).alias(f"{m}_known_mse") for m in measures],
    )
    columns = [(f"{m}_pairs", f"{m}_mse", f"{m}_known_mse") for m in measures]
    long = scored.select("location_id", "lead_days", stack_columns(measures, columns, ("measure", "pairs", "mse", "persistence_mse")))
    skill = F.when(F.col("persistence_mse") > 0, 1 - F.col("mse") / F.col("persistence_mse"))
    return long.select("location_id", "measure", "lead_days", "pairs", "mse", "persistence_mse", skill.alias("skill"))
