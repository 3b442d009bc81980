"""Energy of the turbines at each location, by forecast and by reported wind.

A turbine delivers nothing below its cut-in speed and from its cut-out speed on,
its rated power from the rated speed to the cut-out speed, and in between power
that grows with the cube of the speed. Turbines of a location are gathered into one row by type first, so
hours meet one row per location, however many turbines stand there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.operators.bounds import pair_lead, rank_bounds, with_live_lead
from gustline.operators.scoring import HOUR_KEY, dealt, latest_reading, with_issue_day
from gustline.functions.days import clock_seconds, lead_days

KMH_PER_MS = 3.6
CURVE = ("rated_power_kw", "cut_in_speed_ms", "rated_speed_ms", "cut_out_speed_ms")


def location_turbines(turbines: DataFrame) -> DataFrame:
    """One row per location: its turbine ``types`` with their number, and ``capacity_kw``.

    Turbines whose values are missing or don't form a power curve are left out,
    as are locations with no others.
    """
    usable = turbines.where("rated_power_kw > 0 AND cut_in_speed_ms >= 0 AND cut_in_speed_ms < rated_speed_ms AND rated_speed_ms < cut_out_speed_ms")
    types = usable.groupBy("location_id", *CURVE).agg(F.count(F.lit(1)).alias("turbines"))
    return types.groupBy("location_id").agg(
        F.array_sort(F.collect_list(F.struct(*CURVE, "turbines"))).alias("types"),
        F.sum(F.col("rated_power_kw") * F.col("turbines")).alias("capacity_kw"),
    )


def hourly_energy(speed_kmh: Column, types: Column) -> Column:
    """Energy in kWh that turbines of ``types`` deliver in an hour; NULL without a speed."""
    v = speed_kmh / F.lit(KMH_PER_MS)

    def one(t: Column) -> Column:
        low, rated = F.pow(t["cut_in_speed_ms"], 3), F.pow(t["rated_speed_ms"], 3)
        rising = (F.pow(v, 3) - low) / (rated - low)
        part = F.when((v < t["cut_in_speed_ms"]) | (v >= t["cut_out_speed_ms"]), 0.0).when(v >= t["rated_speed_ms"], 1.0).otherwise(rising)
        return t["turbines"] * t["rated_power_kw"] * part

    return F.when(v.isNotNull(), F.aggregate(types, F.lit(0.0), lambda total, t: total + one(t)))


def energy_pairs(pairs: DataFrame, turbines: DataFrame) -> DataFrame:
    """Energy at forecast and reported speed of every pair that has both, with its lead day."""
    both = pairs.where(F.col("windspeed_80m_forecast").isNotNull() & F.col("windspeed_80m_actual").isNotNull())
    return both.join(location_turbines(turbines), "location_id").select(
        "location_id",
        "issue_day_forecast",
        pair_lead().alias("lead_days"),
        hourly_energy(F.col("windspeed_80m_forecast"), F.col("types")).alias("forecast_kwh"),
        hourly_energy(F.col("windspeed_80m_actual"), F.col("types")).alias("reported_kwh"),
    )


def energy_forecast_error(pairs: DataFrame, turbines: DataFrame) -> DataFrame:
    """Energy planned from forecasts against that at the reported wind, per location and lead day."""
    return energy_pairs(pairs, turbines).groupBy("location_id", "lead_days").agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("forecast_kwh").alias("forecast_kwh"),
        F.sum("reported_kwh").alias("reported_kwh"),
        F.avg(F.abs(F.col("forecast_kwh") - F.col("reported_kwh"))).alias("mean_abs_error_kwh"),
    )


def energy_outlook(curve: DataFrame, pairs: DataFrame, turbines: DataFrame) -> DataFrame:
    """Energy per location and coming day by its latest live forecast, with bounds from past errors.

    A past error is a forecast day's mean hourly error at the same lead. Bounds
    stay between nothing and full power.
    """
    hour = energy_pairs(pairs, turbines)
    days = hour.groupBy("location_id", "lead_days", "issue_day_forecast").agg(F.avg(F.col("reported_kwh") - F.col("forecast_kwh")).alias("error"))
    coming = (
        with_live_lead(curve)
        .join(location_turbines(turbines), "location_id")
        .groupBy("location_id", F.to_date("valid_at").alias("valid_day"), "lead_days", "record_time")
        .agg(
            F.count("windspeed_80m").alias("hours"),
            F.sum(hourly_energy(F.col("windspeed_80m"), F.col("types"))).alias("expected_kwh"),
            F.max("capacity_kw").alias("capacity_kw"),
        )
    )
    keys = ["location_id", "lead_days"]

    def limited(error: str) -> Column:
        bound = F.col("expected_kwh") + F.col("hours") * F.col(error)
        return F.when(bound.isNotNull(), F.greatest(F.lit(0.0), F.least(bound, F.col("hours") * F.col("capacity_kw"))))

    return coming.join(rank_bounds(days, keys, "error"), keys, "left").select(
        "location_id",
        "record_time",
        "valid_day",
        "lead_days",
        "hours",
        "expected_kwh",
        F.coalesce("n", F.lit(0)).alias("past_days"),
        limited("low").alias("low_kwh"),
        limited("high").alias("high_kwh"),
    )


def day_ahead_schedule(hourly: DataFrame, locations: DataFrame, turbines: DataFrame, deadline: str = "12:00") -> DataFrame:
    """Energy scheduled by the last forecast before each day's filing deadline, against what the wind then allowed.

    ``deadline`` is a UTC clock time (``HH:MM``) on the day before delivery. Schedules
    and reported values come from one aggregation over the hourly readings.
    """
    sites = locations.groupBy("location_id").agg(F.min("utc_offset_seconds").alias("utc_offset_seconds"))
    places = sites.join(location_turbines(turbines), "location_id")
    # Seconds from the UTC epoch to the start of delivery, and to the deadline before it.
    clock = F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("valid_at"))
    delivery = clock - F.col("utc_offset_seconds")
    day = 86_400
    closes = (F.floor(delivery / day) - 1) * day + clock_seconds(deadline)
    known = F.col("windspeed_80m").isNotNull() & (F.unix_micros("issued_at") < F.col("closes") * 1_000_000)
    reported = lead_days(F.col("valid_at"), F.col("issue_day")) == -1
    placed = (
        with_issue_day(hourly.where(F.col("valid_at").isNotNull()))
        .join(sites, "location_id")
        .select("*", delivery.alias("delivery"), closes.alias("closes"))
    )
    picked = (
        dealt(placed.where(known | reported))
        .groupBy(*HOUR_KEY)
        .agg(
            F.max("delivery").alias("delivery"),
            F.max(F.when(known, latest_reading())).alias("scheduled"),
            F.max(F.when(reported, latest_reading())).alias("reported"),
        )
        .where(F.col("scheduled").isNotNull())
        .join(places.select("location_id", "types"), "location_id")
    )
    energy = lambda row: hourly_energy(F.col(f"{row}.windspeed_80m"), F.col("types"))
    return picked.select(
        "location_id",
        F.timestamp_seconds("delivery").alias("delivery_at"),
        F.col("scheduled.issued_at").alias("issued_at"),
        energy("scheduled").alias("scheduled_kwh"),
        energy("reported").alias("reported_kwh"),
    ).withColumn("imbalance_kwh", F.col("reported_kwh") - F.col("scheduled_kwh"))
