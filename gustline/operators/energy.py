"""Wind energy estimate per location and hour from the forecast summary.

A turbine's output follows its power curve: nothing below the cut-in wind
speed, a cubic rise up to the rated speed, rated power up to the cut-out
speed, and nothing beyond (the turbine is stopped to protect it). The hub
sits at 80 m, so the 80 m mean forecast wind speed drives the curve. Air
density from the mean forecast pressure and 80 m temperature (ideal gas
law) scales the cubic part, since power in the wind is proportional to
density; output never exceeds the rated power.

Everything is a column expression over the per-hour summary, joined with
the location registry for the site name; the registry is small, so the
join is broadcast whenever its measured size allows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Specific gas constant of dry air, J/(kg K), and standard sea-level density, kg/m^3.
DRY_AIR_GAS_CONSTANT = 287.05
STANDARD_AIR_DENSITY = 1.225


@dataclass(frozen=True)
class Turbine:
    """Power-curve parameters of one turbine (speeds in m/s, power in kW)."""

    rated_power_kw: float = 2000.0
    cut_in_speed: float = 3.0
    rated_speed: float = 12.0
    cut_out_speed: float = 25.0
    hours_per_step: float = 1.0


def turbine_energy_estimate(summary: DataFrame, locations: DataFrame, turbine: Turbine = Turbine()) -> DataFrame:
    """Estimated power and energy per location and forecast hour."""
    speed = F.col("windspeed_80m_mean") / F.lit(3.6)
    density = (F.col("pressure_msl_mean") * F.lit(100.0)) / (
        F.lit(DRY_AIR_GAS_CONSTANT) * (F.col("temperature_80m_mean") + F.lit(273.15))
    )
    # Power follows density times the cube of the speed, so density can be
    # counted as speed; the curve then has no jump at the rated speed.
    felt = speed * F.coalesce(F.cbrt(density / F.lit(STANDARD_AIR_DENSITY)), F.lit(1.0))
    t = turbine
    rising = F.lit(t.rated_power_kw) * (F.pow(felt, 3) - F.lit(t.cut_in_speed**3)) / F.lit(
        t.rated_speed**3 - t.cut_in_speed**3
    )
    power = (
        F.when(speed.isNull(), F.lit(None).cast("double"))
        .when((felt < t.cut_in_speed) | (speed >= t.cut_out_speed), F.lit(0.0))
        .when(felt >= t.rated_speed, F.lit(t.rated_power_kw))
        .otherwise(rising)
    )
    sites = locations.groupBy("location_id").agg(F.min("site_name").alias("site_name"))
    hours = summary.select(
        "location_id",
        "valid_at",
        speed.alias("windspeed_80m_ms"),
        density.alias("air_density"),
        power.alias("power_kw"),
    ).withColumn("energy_kwh", F.col("power_kw") * F.lit(t.hours_per_step))
    return hours.join(sites, "location_id", "left").select(
        "location_id", "site_name", "valid_at", "windspeed_80m_ms", "air_density", "power_kw", "energy_kwh"
    )

