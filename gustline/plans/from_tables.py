"""Batch jobs over a folder of input tables.

Each function takes a session and the folder holding ``landing_messages``,
``feed_records`` and ``locations`` (one Parquet table each) and returns the
job's result as a lazy DataFrame. They are thin compositions of the
operators; the stateful and table-writing jobs live in ``gustline.plans``'
other modules and in ``gustline.streaming``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import audits, bounds, correction, energy, feeds, reports, requests, scoring, turbines, unnest
from gustline.operators import wind_atlas as atlas
from gustline.sources.tables import read_feed_records, read_landing, read_locations, read_service_responses, read_turbines


# --- landing history: unnesting -------------------------------------------

def message_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed header of every landed message: location, issue time, site, merged-topic position."""
    return unnest.message_header(read_landing(spark, tables_dir))


def hourly_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hour of each landed message's pressure series, other series aligned by position."""
    return unnest.hourly_readings(read_landing(spark, tables_dir))


def explode_measure(spark: SparkSession, tables_dir: str, measure: str = "windspeed_10m") -> DataFrame:
    """One row per element of one measure's array in every landed message."""
    return unnest.explode_measure(read_landing(spark, tables_dir), measure)


def explode_time_axis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every landed message's time axis, bad tokens kept with a NULL time."""
    return unnest.explode_time_axis(read_landing(spark, tables_dir))


# --- landing history: scoring ------------------------------------------------

def daily_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location, UTC issue day and valid hour: the reading of that day's latest poll."""
    return scoring.daily_readings(hourly_readings(spark, tables_dir))


def select_actuals(spark: SparkSession, tables_dir: str, lag_days: int = 1) -> DataFrame:
    """Daily readings for the day exactly ``lag_days`` before their issue day."""
    return scoring.select_actuals(daily_readings(spark, tables_dir), lag_days)


def select_forecasts(spark: SparkSession, tables_dir: str, min_lead_days: int = 1) -> DataFrame:
    """Daily readings at least ``min_lead_days`` after their issue day."""
    return scoring.select_forecasts(daily_readings(spark, tables_dir), min_lead_days)


def forecast_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every forecast hour paired with the value reported for it the day after."""
    return scoring.forecast_pairs(daily_readings(spark, tables_dir))


def forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast pairs with squared errors and per-hour MSEs of six measures."""
    return scoring.forecast_errors(forecast_pairs(spark, tables_dir))


def forecast_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving rows per forecast: hour means, MSEs and the location's last issue time."""
    return scoring.forecast_detail(forecast_errors(spark, tables_dir))


def deduplicate_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One serving row per location and hour, the second serving table."""
    return scoring.deduplicate_detail(forecast_detail(spark, tables_dir))


def forecast_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean forecast and MSE of six measures per location and hour, with the last issue time."""
    return scoring.forecast_summary(forecast_pairs(spark, tables_dir))


def forecast_summary_hour_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast summary with each hour's own latest issue time."""
    return scoring.forecast_summary(forecast_pairs(spark, tables_dir), scope="hour")


# --- reports -----------------------------------------------------------------

def windspeed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum of hourly mean wind speeds per location."""
    return reports.windspeed_summary(forecast_summary(spark, tables_dir))


def hourly_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean forecast and MSE per location, measure, valid day and hour."""
    return reports.hourly_error_report(forecast_summary(spark, tables_dir))


def location_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of hourly MSEs and the number of scored hours per location and measure."""
    return reports.location_accuracy(forecast_summary(spark, tables_dir))


def wind_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the hourly mean forecasts per location and valid day."""
    return reports.wind_profile(forecast_summary(spark, tables_dir))


def mse_by_lead_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSE per location, measure and lead day."""
    return reports.mse_by_lead_day(forecast_errors(spark, tables_dir))


def forecast_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast error against that of persistence, per location, measure and lead day."""
    daily = daily_readings(spark, tables_dir)
    return reports.forecast_skill(scoring.forecast_pairs(daily), scoring.select_actuals(daily))


def windspeed_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of hourly mean 10 m wind speed."""
    return reports.windspeed_percentiles(forecast_summary(spark, tables_dir))


def unscored_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast hours with and without an actual, per location and valid day."""
    hourly = unnest.hourly_readings(unnest.latest_polls(read_landing(spark, tables_dir)))
    return reports.unscored_hours(scoring.forecast_summary(scoring.forecast_pairs(scoring.daily_readings(hourly))))


def readings_by_lead_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readings counted by lead day and role per location."""
    return reports.readings_by_lead_day(daily_readings(spark, tables_dir))


def readings_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily readings in long form, one row per reading and measure."""
    return reports.readings_long(daily_readings(spark, tables_dir))


def forecast_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed and absolute forecast error per location, measure and lead day."""
    return reports.forecast_bias(forecast_pairs(spark, tables_dir))


def direction_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Angular error of the wind-direction forecasts per location and lead day."""
    return reports.direction_error(forecast_pairs(spark, tables_dir))


def wind_atlas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours, mean speed and Weibull distribution of the reported wind per location and direction."""
    return atlas.wind_atlas(select_actuals(spark, tables_dir))


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each hour's 10 m wind speed forecast changed between issue days."""
    return reports.forecast_revisions(select_forecasts(spark, tables_dir))


# --- audits of the landing history ------------------------------------------

def landing_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of SQL NULLs in each landing column."""
    return audits.landing_not_null(read_landing(spark, tables_dir))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged-topic positions landed more than once, with distinct contents."""
    return audits.redelivered_messages(read_landing(spark, tables_dir))


def poll_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct polls per location and UTC day, days without polls included."""
    return audits.poll_gaps(message_header(spark, tables_dir))


def site_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct site each location reported, with when and how often."""
    return audits.site_changes(message_header(spark, tables_dir))


def series_length_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, malformed and mismatched-length series in the landing history."""
    return audits.series_length_audit(read_landing(spark, tables_dir))


def unit_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per declared (series, unit) pair."""
    return audits.unit_check(read_landing(spark, tables_dir))


# --- topic records -------------------------------------------------------------

def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.accepted_records(read_feed_records(spark, tables_dir), read_locations(spark, tables_dir))


def decode_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records decoded with the fixed response schema, non-responses marked."""
    return feeds.decode_topic(read_feed_records(spark, tables_dir))


def quarantine_undecodable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records that cannot become messages, with the reason."""
    return feeds.quarantine_undecodable(read_feed_records(spark, tables_dir), read_locations(spark, tables_dir))


def latest_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's latest accepted request with a payload summary."""
    return feeds.latest_request(_accepted(spark, tables_dir))


def request_timeline(spark: SparkSession, tables_dir: str, bucket: str = "1 hour") -> DataFrame:
    """Accepted records per location and hour."""
    return feeds.request_timeline(_accepted(spark, tables_dir), bucket)


def live_forecast_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour of each location's latest accepted request."""
    return feeds.live_forecast_curve(read_feed_records(spark, tables_dir), read_locations(spark, tables_dir))


def late_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records that arrived after records with later times in their partition."""
    return feeds.late_feed_records(read_feed_records(spark, tables_dir))


def landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which retained topic records reached the history table."""
    return feeds.landing_reconciliation(_accepted(spark, tables_dir), message_header(spark, tables_dir))


def feed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location: registered or not, polls landed, records retained, newest of each."""
    return feeds.feed_status(
        read_locations(spark, tables_dir), message_header(spark, tables_dir), _accepted(spark, tables_dir)
    )


# --- energy ----------------------------------------------------------------------

def turbine_energy_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated turbine power and energy per location and forecast hour."""
    return energy.turbine_energy_estimate(forecast_summary(spark, tables_dir), read_locations(spark, tables_dir))


def energy_forecast_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turbine energy by forecast against that at the reported wind, per location and lead day."""
    return turbines.energy_forecast_error(forecast_pairs(spark, tables_dir), read_turbines(spark, tables_dir))


def energy_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turbine energy of each coming day by the latest live forecast, with bounds from past errors."""
    return turbines.energy_outlook(
        live_forecast_curve(spark, tables_dir), forecast_pairs(spark, tables_dir), read_turbines(spark, tables_dir)
    )


def day_ahead_schedule(spark: SparkSession, tables_dir: str, deadline: str = "12:00") -> DataFrame:
    """Turbine energy scheduled by the forecasts known at the filing deadline, against what the wind then allowed."""
    raw = unnest.latest_polls(read_landing(spark, tables_dir), deadline, "windspeed_80m")
    return turbines.day_ahead_schedule(
        unnest.hourly_readings(raw), read_locations(spark, tables_dir), read_turbines(spark, tables_dir), deadline
    )


# --- what past errors say about later forecasts --------------------------------

def live_forecast_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's latest live forecast with bounds from past errors at the same lead."""
    return bounds.live_forecast_bounds(live_forecast_curve(spark, tables_dir), forecast_pairs(spark, tables_dir))


def corrected_forecasts(spark: SparkSession, tables_dir: str, split: dt.date = dt.date(2024, 9, 16)) -> DataFrame:
    """80 m wind speed forecasts issued from ``split`` on, corrected by what earlier ones missed."""
    return correction.corrected_forecasts(forecast_pairs(spark, tables_dir), split)


# --- request log ---------------------------------------------------------------

def request_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of failed requests to the forecast service, per location."""
    return requests.request_outages(read_service_responses(spark, tables_dir))
