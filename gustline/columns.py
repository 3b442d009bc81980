"""Column names shared by every stage of the forecast pipeline.

The hourly series names are the field names of the forecast service's
response, so they double as the input format and the output column stems.
"""

from __future__ import annotations

# The eight hourly series every response carries, in the order the staging
# tables list them.
MEASURES: tuple[str, ...] = (
    "pressure_msl",
    "temperature_2m",
    "temperature_80m",
    "windgusts_10m",
    "windspeed_10m",
    "windspeed_80m",
    "winddirection_10m",
    "winddirection_80m",
)

# The measures whose forecasts are scored; wind directions are not.
SCORED: tuple[str, ...] = MEASURES[:6]

# The series that decides which hourly rows exist; the others align to it.
ANCHOR = "pressure_msl"

# Name of the time axis inside the response's ``hourly`` object.
TIME_AXIS = "time"

# Site attributes as reported by each message.
SITE: tuple[str, ...] = ("elevation", "latitude", "longitude", "time_zone")

# Columns of an hourly reading, in table order.
HOURLY_COLUMNS: tuple[str, ...] = (
    *SITE,
    "location_id",
    "issued_at",
    "issued_ms",
    "hour_index",
    "valid_at",
    *MEASURES,
)

DAILY_COLUMNS: tuple[str, ...] = (*HOURLY_COLUMNS, "issue_day")

# Columns of a reading that appear once per role in a forecast pair.
ROLE_COLUMNS: tuple[str, ...] = (
    "issued_at",
    "issued_ms",
    "issue_day",
    "hour_index",
    *MEASURES,
)

PAIR_COLUMNS: tuple[str, ...] = (
    *SITE,
    "location_id",
    "valid_at",
    *(f"{c}_forecast" for c in ROLE_COLUMNS),
    *(f"{c}_actual" for c in ROLE_COLUMNS),
)

ERROR_COLUMNS: tuple[str, ...] = (
    *PAIR_COLUMNS,
    *(f"{m}_sq_error" for m in SCORED),
    *(f"{m}_mse" for m in SCORED),
)

SUMMARY_COLUMNS: tuple[str, ...] = (
    *SITE,
    "location_id",
    "last_issued_at",
    "valid_at",
    *(f"{m}_mean" for m in SCORED),
    *(f"{m}_mse" for m in SCORED),
)

MS_PER_DAY = 86_400_000
