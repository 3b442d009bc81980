"""DuckDB SQL stating what the batch jobs in ``from_tables`` return.

Written independently of the Spark plans, row by row in plain SQL, so the
tests can compare the two. The statements read the input tables as views
under their names (``landing_messages`` and so on), and return
timestamps as zoneless UTC values. Shared steps are common table
expressions, composed below into one statement per job.
"""

from __future__ import annotations

MEASURES = (
    "pressure_msl", "temperature_2m", "temperature_80m", "windgusts_10m",
    "windspeed_10m", "windspeed_80m", "winddirection_10m", "winddirection_80m",
)
SCORED = MEASURES[:6]
_HOUR_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}"


def _numbers(text: str) -> str:
    return (
        f"(CASE WHEN json_valid({text}) AND json_type({text}) = 'ARRAY' "
        f"THEN list_transform(from_json({text}, '[\"VARCHAR\"]'), lambda x: TRY_CAST(x AS DOUBLE)) END)"
    )


def _tokens(text: str) -> str:
    return f"string_split(replace(replace(replace(replace({text}, ' ', ''), '\"', ''), '[', ''), ']', ''), ',')"


def _hour(token: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({token}, '{_HOUR_PATTERN}') "
        f"THEN try_strptime({token}, '%Y-%m-%dT%H:%M') END)"
    )


def _hourly_text(name: str) -> str:
    return f"json_extract_string(content, '$.hourly.{name}')"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


LANDING_CTE = """landing AS (
  SELECT
    CASE WHEN json_valid(record_metadata) AND json_type(record_metadata) = 'OBJECT' THEN record_metadata END AS meta,
    CASE WHEN json_valid(record_content) AND json_type(record_content) = 'OBJECT' THEN record_content END AS content
  FROM landing_messages
)"""

HEADER_CTE = """header AS (
  SELECT
    json_extract_string(content, '$.idloc') AS location_id,
    TRY_CAST(json_extract(meta, '$.CreateTime') AS BIGINT) AS issued_ms,
    make_timestamp(TRY_CAST(json_extract(meta, '$.CreateTime') AS BIGINT) * 1000) AS issued_at,
    TRY_CAST(json_extract(content, '$.latitude') AS DOUBLE) AS latitude,
    TRY_CAST(json_extract(content, '$.longitude') AS DOUBLE) AS longitude,
    TRY_CAST(json_extract(content, '$.elevation') AS DOUBLE) AS elevation,
    json_extract_string(content, '$.timezone_abbreviation') AS time_zone,
    json_extract_string(content, '$.api_time_formatted') AS api_time_formatted,
    TRY_CAST(json_extract(meta, '$.partition') AS INTEGER) AS record_partition,
    TRY_CAST(json_extract(meta, '$.offset') AS BIGINT) AS record_offset,
    content
  FROM landing
)"""

SERIES_CTE = (
    "series AS (\n  SELECT elevation, latitude, longitude, time_zone, location_id, issued_at, issued_ms,\n"
    "    location_id IS NOT NULL AND issued_ms IS NOT NULL AS placed,\n"
    + "".join(f"    {_numbers(_hourly_text(m))} AS {m}_arr,\n" for m in MEASURES)
    + f"    {_tokens(_hourly_text('time'))} AS tokens\n"
    "  FROM header\n)"
)

POSITIONS_CTE = """positions AS (
  SELECT *, unnest(generate_series(0, len(pressure_msl_arr) - 1)) AS i
  FROM series
  WHERE len(pressure_msl_arr) > 0
)"""

HOURLY_CTE = (
    "hourly AS (\n  SELECT elevation, latitude, longitude, time_zone, location_id, issued_at, issued_ms,\n"
    "    CAST(i AS INTEGER) AS hour_index,\n"
    f"    CASE WHEN placed THEN {_hour('tokens[i + 1]')} END AS valid_at,\n"
    "    pressure_msl_arr[i + 1] AS pressure_msl,\n"
    + ",\n".join(f"    CASE WHEN placed THEN {m}_arr[i + 1] END AS {m}" for m in MEASURES[1:])
    + "\n  FROM positions\n)"
)

_HOURLY_ORDER = (
    "elevation", "latitude", "longitude", "time_zone", "location_id", "issued_at", "issued_ms",
    "hour_index", "valid_at", *MEASURES,
)

DAILY_CTE = (
    "daily AS (\n  SELECT * EXCLUDE (rn) FROM (\n"
    "    SELECT *, row_number() OVER (PARTITION BY location_id, issue_day, valid_at ORDER BY\n"
    "      issued_at DESC NULLS LAST, hour_index ASC, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in _HOURLY_ORDER)
    + ") AS rn\n"
    "    FROM (SELECT *, CAST(issued_at AS DATE) AS issue_day FROM hourly)\n"
    "  ) WHERE rn = 1\n)"
)

SCORABLE_CTE = """scorable AS (
  SELECT *, date_diff('day', issue_day, CAST(valid_at AS DATE)) AS lead
  FROM daily
  WHERE location_id IS NOT NULL AND issue_day IS NOT NULL AND valid_at IS NOT NULL
)"""

_ROLE = ("issued_at", "issued_ms", "issue_day", "hour_index", *MEASURES)

PAIRS_CTE = (
    "pairs AS (\n  SELECT f.elevation, f.latitude, f.longitude, f.time_zone, f.location_id, f.valid_at,\n"
    + ",\n".join(f"    f.{c} AS {c}_forecast" for c in _ROLE)
    + ",\n"
    + ",\n".join(f"    a.{c} AS {c}_actual" for c in _ROLE)
    + "\n  FROM scorable f LEFT JOIN scorable a\n"
    "    ON a.lead = -1 AND a.location_id = f.location_id AND a.valid_at = f.valid_at\n"
    "  WHERE f.lead >= 1\n)"
)

_SITE_ORDER = "elevation DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, time_zone DESC NULLS LAST"

HOURS_CTE = (
    "hours AS (\n  SELECT location_id, valid_at,\n"
    + "".join(f"    first({c} ORDER BY {_SITE_ORDER}) AS {c},\n" for c in ("elevation", "latitude", "longitude", "time_zone"))
    + "    max(issued_at_forecast) AS hour_last_issued_at,\n"
    + "".join(f"    avg({m}_forecast) AS {m}_mean,\n" for m in SCORED)
    + ",\n".join(f"    avg(power({m}_forecast - {m}_actual, 2)) AS {m}_mse" for m in SCORED)
    + "\n  FROM pairs GROUP BY location_id, valid_at\n)"
)

LAST_ISSUE_CTE = """last_issue AS (
  SELECT location_id, arg_max(hour_last_issued_at, valid_at) AS last_issued_at
  FROM hours GROUP BY location_id
)"""

_SUMMARY_COLUMNS = (
    "elevation, latitude, longitude, time_zone, location_id, last_issued_at, valid_at, "
    + ", ".join(f"{m}_mean" for m in SCORED)
    + ", "
    + ", ".join(f"{m}_mse" for m in SCORED)
)

SUMMARY_CTE = (
    "summary AS (\n  SELECT h.* EXCLUDE (hour_last_issued_at), l.last_issued_at\n"
    "  FROM hours h JOIN last_issue l USING (location_id)\n)"
)

_SCORING = (LANDING_CTE, HEADER_CTE, SERIES_CTE, POSITIONS_CTE, HOURLY_CTE, DAILY_CTE)
_PAIRING = (*_SCORING, SCORABLE_CTE, PAIRS_CTE)
_SUMMARY = (*_PAIRING, HOURS_CTE, LAST_ISSUE_CTE, SUMMARY_CTE)

LANDING_NOT_NULL = """SELECT 'record_metadata' AS column_name, count(*) FILTER (WHERE record_metadata IS NULL) AS failures,
  count(*) FILTER (WHERE record_metadata IS NULL) = 0 AS passed FROM landing_messages
UNION ALL
SELECT 'record_content', count(*) FILTER (WHERE record_content IS NULL),
  count(*) FILTER (WHERE record_content IS NULL) = 0 FROM landing_messages"""

MESSAGE_HEADER = _with(LANDING_CTE, HEADER_CTE) + (
    "SELECT location_id, issued_ms, issued_at, latitude, longitude, elevation, time_zone, "
    "api_time_formatted, record_partition, record_offset FROM header"
)

HOURLY_READINGS = _with(*_SCORING[:-1]) + "SELECT * FROM hourly"

DAILY_READINGS = _with(*_SCORING) + "SELECT * FROM daily"

SELECT_ACTUALS = _with(*_SCORING) + (
    "SELECT * FROM daily WHERE date_diff('day', issue_day, CAST(valid_at AS DATE)) = -1"
)

SELECT_FORECASTS = _with(*_SCORING) + (
    "SELECT * FROM daily WHERE date_diff('day', issue_day, CAST(valid_at AS DATE)) >= 1"
)

FORECAST_PAIRS = _with(*_PAIRING) + "SELECT * FROM pairs"

ERRORS_CTE = (
    "errors AS (\n  SELECT *,\n"
    + ",\n".join(f"    power({m}_forecast - {m}_actual, 2) AS {m}_sq_error" for m in SCORED)
    + "\n  FROM pairs\n)"
)

FORECAST_ERRORS = _with(*_PAIRING, ERRORS_CTE) + (
    "SELECT *,\n"
    + ",\n".join(f"  avg({m}_sq_error) OVER (PARTITION BY location_id, valid_at) AS {m}_mse" for m in SCORED)
    + "\nFROM errors"
)

FORECAST_DETAIL = _with(*_PAIRING, HOURS_CTE, LAST_ISSUE_CTE) + (
    "SELECT p.elevation, p.latitude, p.longitude, p.time_zone, p.location_id, l.last_issued_at, p.valid_at,\n"
    + ",\n".join(f"  avg(p.{m}_forecast) OVER (PARTITION BY p.location_id, p.valid_at) AS {m}_mean" for m in SCORED)
    + ",\n"
    + ",\n".join(
        f"  avg(power(p.{m}_forecast - p.{m}_actual, 2)) OVER (PARTITION BY p.location_id, p.valid_at) AS {m}_mse"
        for m in SCORED
    )
    + "\nFROM pairs p JOIN last_issue l USING (location_id)"
)

FORECAST_SUMMARY = _with(*_SUMMARY) + f"SELECT {_SUMMARY_COLUMNS} FROM summary"

DEDUPLICATE_DETAIL = FORECAST_SUMMARY

FORECAST_SUMMARY_HOUR_SCOPE = _with(*_PAIRING, HOURS_CTE) + (
    f"SELECT {_SUMMARY_COLUMNS.replace('last_issued_at', 'hour_last_issued_at AS last_issued_at')} FROM hours"
)

WINDSPEED_SUMMARY = _with(*_SUMMARY) + """SELECT location_id, count(*) AS hours,
  avg(windspeed_10m_mean) AS windspeed_10m_avg, min(windspeed_10m_mean) AS windspeed_10m_min,
  max(windspeed_10m_mean) AS windspeed_10m_max,
  avg(windspeed_80m_mean) AS windspeed_80m_avg, min(windspeed_80m_mean) AS windspeed_80m_min,
  max(windspeed_80m_mean) AS windspeed_80m_max
FROM summary GROUP BY location_id"""

HOURLY_ERROR_REPORT = _with(*_SUMMARY) + "\nUNION ALL\n".join(
    f"SELECT location_id, '{m}' AS measure, CAST(valid_at AS DATE) AS valid_day, "
    f"CAST(hour(valid_at) AS INTEGER) AS valid_hour, {m}_mean AS mean_forecast, {m}_mse AS mse FROM summary"
    for m in SCORED
)

LOCATION_ACCURACY = _with(*_SUMMARY) + "\nUNION ALL\n".join(
    f"SELECT location_id, '{m}' AS measure, avg({m}_mse) AS mean_mse, count({m}_mse) AS scored_hours, "
    f"count(*) AS hours FROM summary GROUP BY location_id"
    for m in SCORED
)

WIND_PROFILE = _with(*_SUMMARY) + (
    "SELECT location_id, CAST(valid_at AS DATE) AS valid_day, count(*) AS hours, "
    + ", ".join(f"avg({m}_mean) AS {m}_mean" for m in SCORED)
    + " FROM summary GROUP BY location_id, CAST(valid_at AS DATE)"
)

_ANY_MSE = "coalesce(" + ", ".join(f"{m}_mse" for m in SCORED) + ") IS NOT NULL"

UNSCORED_HOURS = _with(*_SUMMARY) + (
    "SELECT location_id, CAST(valid_at AS DATE) AS valid_day, count(*) AS hours, "
    f"count(*) FILTER (WHERE {_ANY_MSE}) AS scored_hours, "
    f"count(*) - count(*) FILTER (WHERE {_ANY_MSE}) AS unscored_hours "
    "FROM summary GROUP BY location_id, CAST(valid_at AS DATE)"
)

MSE_BY_LEAD_DAY = _with(*_PAIRING, ERRORS_CTE) + "\nUNION ALL\n".join(
    f"SELECT location_id, '{m}' AS measure, "
    f"CAST(date_diff('day', issue_day_forecast, CAST(valid_at AS DATE)) AS INTEGER) AS lead_days, "
    f"count({m}_sq_error) AS pairs, avg({m}_sq_error) AS mse FROM errors GROUP BY ALL"
    for m in SCORED
)

_LEAD_FORECAST = "CAST(date_diff('day', issue_day_forecast, CAST(valid_at AS DATE)) AS INTEGER)"

FORECAST_BIAS = _with(*_PAIRING) + "\nUNION ALL\n".join(
    f"SELECT location_id, '{m}' AS measure, {_LEAD_FORECAST} AS lead_days, "
    f"count({m}_forecast - {m}_actual) AS pairs, avg({m}_forecast - {m}_actual) AS bias, "
    f"avg(abs({m}_forecast - {m}_actual)) AS mean_abs_error FROM pairs GROUP BY ALL"
    for m in SCORED
)


def _angle(m: str) -> str:
    # Signed smallest angle from actual to forecast, in [-180, 180).
    d = f"({m}_forecast - {m}_actual + 180.0)"
    return f"(({d} - 360.0 * floor({d} / 360.0)) - 180.0)"


DIRECTION_ERROR = _with(*_PAIRING) + "\nUNION ALL\n".join(
    f"SELECT location_id, '{m}' AS measure, {_LEAD_FORECAST} AS lead_days, count({_angle(m)}) AS pairs, "
    f"avg({_angle(m)}) AS mean_error_deg, avg(abs({_angle(m)})) AS mean_abs_error_deg, "
    f"sqrt(avg({_angle(m)} * {_angle(m)})) AS rmse_deg FROM pairs GROUP BY ALL"
    for m in ("winddirection_10m", "winddirection_80m")
)

READINGS_BY_LEAD_DAY = _with(*_SCORING) + """SELECT location_id,
  CAST(date_diff('day', issue_day, CAST(valid_at AS DATE)) AS INTEGER) AS lead_days,
  CASE WHEN date_diff('day', issue_day, CAST(valid_at AS DATE)) = -1 THEN 'actual'
       WHEN date_diff('day', issue_day, CAST(valid_at AS DATE)) >= 1 THEN 'forecast' ELSE 'dropped' END AS role,
  count(*) AS readings, count(*) FILTER (WHERE pressure_msl IS NULL) AS null_pressure
FROM daily
WHERE location_id IS NOT NULL AND issue_day IS NOT NULL AND valid_at IS NOT NULL
GROUP BY ALL"""

READINGS_LONG = _with(*_SCORING) + "\nUNION ALL\n".join(
    f"SELECT location_id, issue_day, valid_at, issued_at, '{m}' AS measure, {m} AS value FROM daily" for m in MEASURES
)

FORECAST_REVISIONS = _with(*_SCORING) + """SELECT location_id, valid_at, issue_day,
  CAST(date_diff('day', issue_day, CAST(valid_at AS DATE)) AS INTEGER) AS lead_days, windspeed_10m,
  lag(issue_day) OVER w AS previous_issue_day,
  windspeed_10m - lag(windspeed_10m) OVER w AS change
FROM daily
WHERE date_diff('day', issue_day, CAST(valid_at AS DATE)) >= 1
WINDOW w AS (PARTITION BY location_id, valid_at ORDER BY issue_day)"""

EXPLODE_MEASURE = _with(LANDING_CTE, HEADER_CTE, SERIES_CTE) + """SELECT location_id, issued_ms, 'windspeed_10m' AS measure,
  CAST(i AS INTEGER) AS hour_index, windspeed_10m_arr[i + 1] AS value
FROM (SELECT *, unnest(generate_series(0, len(windspeed_10m_arr) - 1)) AS i FROM series WHERE len(windspeed_10m_arr) > 0)"""

EXPLODE_TIME_AXIS = _with(LANDING_CTE, HEADER_CTE, SERIES_CTE) + (
    "SELECT location_id, issued_ms, CAST(i AS INTEGER) AS hour_index, tokens[i + 1] AS token, "
    f"{_hour('tokens[i + 1]')} AS valid_at\n"
    "FROM (SELECT *, unnest(generate_series(0, len(tokens) - 1)) AS i FROM series WHERE tokens IS NOT NULL)"
)

SITE_CHANGES = _with(LANDING_CTE, HEADER_CTE) + """SELECT location_id, elevation, latitude, longitude, time_zone,
  min(issued_at) AS first_issued_at, max(issued_at) AS last_issued_at, count(DISTINCT issued_ms) AS polls
FROM header WHERE location_id IS NOT NULL
GROUP BY ALL"""

POLL_GAPS = _with(LANDING_CTE, HEADER_CTE) + """, per_day AS (
  SELECT location_id, CAST(issued_at AS DATE) AS poll_day, count(DISTINCT issued_ms) AS polls
  FROM header WHERE location_id IS NOT NULL AND issued_ms IS NOT NULL GROUP BY ALL
), days AS (
  SELECT location_id, CAST(unnest(generate_series(min(poll_day), max(poll_day), INTERVAL 1 DAY)) AS DATE) AS poll_day
  FROM per_day GROUP BY location_id
)
SELECT d.location_id, d.poll_day, coalesce(p.polls, 0) AS polls
FROM days d LEFT JOIN per_day p USING (location_id, poll_day)"""

UNIT_CHECK = _with(LANDING_CTE) + """, units AS (
  SELECT unnest(json_keys(content, '$.hourly_units')) AS series, content
  FROM landing WHERE json_type(content, '$.hourly_units') = 'OBJECT'
)
SELECT series, json_extract_string(content, '$.hourly_units."' || series || '"') AS unit, count(*) AS messages
FROM units GROUP BY ALL"""

RECORDS_CTE = """records AS (
  SELECT r.topic, r.partition, r."offset", r.timestamp AT TIME ZONE 'UTC' AS ts, r.value,
    o.location_id,
    CASE WHEN r.value IS NOT NULL THEN try(decode(r.value)) END AS text
  FROM feed_records r
  LEFT JOIN (SELECT topic, min(location_id) AS location_id FROM locations GROUP BY topic) o USING (topic)
)"""

CLASSIFIED_CTE = """classified AS (
  SELECT *,
    CASE WHEN location_id IS NULL THEN 'unregistered_topic'
         WHEN value IS NULL THEN 'null_value'
         WHEN text IS NULL OR NOT json_valid(text) THEN 'not_json'
         WHEN json_type(text) <> 'OBJECT' OR coalesce(json_type(text, '$.hourly'), '') <> 'OBJECT' THEN 'not_response'
    END AS reason
  FROM records
)"""

ACCEPTED_CTE = "accepted AS (SELECT * FROM classified WHERE reason IS NULL)"

_FEEDS = (RECORDS_CTE, CLASSIFIED_CTE, ACCEPTED_CTE)

LATEST_REQUEST = _with(*_FEEDS) + """SELECT location_id, topic AS record_topic, partition AS record_partition,
  "offset" AS record_offset, ts AS record_time,
  TRY_CAST(json_extract(text, '$.latitude') AS DOUBLE) AS latitude,
  TRY_CAST(json_extract(text, '$.longitude') AS DOUBLE) AS longitude,
  TRY_CAST(json_extract(text, '$.elevation') AS DOUBLE) AS elevation,
  json_extract_string(text, '$.timezone_abbreviation') AS timezone_abbreviation,
  CAST(json_array_length(text, '$.hourly.time') AS INTEGER) AS forecast_hours
FROM accepted
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY ts DESC, partition DESC, "offset" DESC) = 1"""

REQUEST_TIMELINE = _with(*_FEEDS) + """SELECT location_id, time_bucket(INTERVAL 1 HOUR, ts) AS bucket_start,
  count(*) AS records, count(DISTINCT (topic, partition, "offset")) AS distinct_records
FROM accepted GROUP BY ALL"""

QUARANTINE_UNDECODABLE = _with(RECORDS_CTE, CLASSIFIED_CTE) + """SELECT topic AS record_topic, partition AS record_partition,
  "offset" AS record_offset, ts AS record_time, reason
FROM classified WHERE reason IS NOT NULL"""

LATE_FEED_RECORDS = """WITH distinct_records AS (
  SELECT topic, partition, "offset", max(timestamp AT TIME ZONE 'UTC') AS ts FROM feed_records GROUP BY ALL
), scanned AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, partition ORDER BY "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max
  FROM distinct_records
)
SELECT topic AS record_topic, partition AS record_partition, "offset" AS record_offset, ts AS record_time,
  epoch_us(earlier_max - ts) / 1e6 AS lateness_seconds
FROM scanned WHERE ts < earlier_max"""

LANDING_RECONCILIATION = _with(*_FEEDS, LANDING_CTE, HEADER_CTE) + """SELECT a.location_id, a.topic AS record_topic,
  a.partition AS record_partition, a."offset" AS record_offset, max(a.ts) AS record_time,
  bool_or(h.location_id IS NOT NULL) AS landed
FROM accepted a
LEFT JOIN header h ON h.location_id = a.location_id AND h.issued_ms = epoch_ms(a.ts)
GROUP BY a.location_id, a.topic, a.partition, a."offset\""""

FEED_STATUS = _with(*_FEEDS, LANDING_CTE, HEADER_CTE) + """, ids AS (
  SELECT location_id FROM locations
  UNION SELECT location_id FROM header WHERE location_id IS NOT NULL
)
SELECT i.location_id,
  i.location_id IN (SELECT location_id FROM locations) AS registered,
  (SELECT count(DISTINCT issued_ms) FROM header h WHERE h.location_id = i.location_id) AS landed_polls,
  (SELECT max(issued_at) FROM header h WHERE h.location_id = i.location_id) AS last_landed_at,
  (SELECT count(DISTINCT (partition, "offset")) FROM accepted a WHERE a.location_id = i.location_id) AS feed_records,
  (SELECT max(ts) FROM accepted a WHERE a.location_id = i.location_id) AS last_record_at
FROM ids i"""

# A feed's numbers at a position; every series of a response is a JSON array.
def _response_number(name: str) -> str:
    return f"TRY_CAST(json_extract_string(text, '$.hourly.{name}[' || i || ']') AS DOUBLE)"


CURVE_CTE = (
    "newest AS (\n  SELECT * FROM accepted\n"
    '  QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY ts DESC, partition DESC, "offset" DESC) = 1\n),\n'
    "newest_hours AS (\n"
    "  SELECT *, unnest(generate_series(0, CAST(json_array_length(text, '$.hourly.pressure_msl') AS INTEGER) - 1)) AS i\n"
    "  FROM newest WHERE json_array_length(text, '$.hourly.pressure_msl') > 0\n),\n"
    "curve AS (\n  SELECT location_id, ts AS record_time, CAST(i AS INTEGER) AS hour_index,\n"
    f"    {_hour("json_extract_string(text, '$.hourly.time[' || i || ']')")} AS valid_at,\n"
    + ",\n".join(f"    {_response_number(m)} AS {m}" for m in SCORED)
    + "\n  FROM newest_hours\n)"
)

COMING_CTE = """coming AS (
  SELECT *, CAST(date_diff('day', CAST(record_time AS DATE), CAST(valid_at AS DATE)) AS INTEGER) AS lead_days
  FROM curve WHERE date_diff('day', CAST(record_time AS DATE), CAST(valid_at AS DATE)) >= 1
)"""

LIVE_FORECAST_BOUNDS = _with(*_PAIRING, *_FEEDS, CURVE_CTE, COMING_CTE) + ", past AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT location_id, {_LEAD_FORECAST} AS lead_days, '{m}' AS measure, {m}_actual - {m}_forecast AS error FROM pairs\n"
    f"  WHERE {m}_actual - {m}_forecast IS NOT NULL"
    for m in SCORED
) + """
), sorted AS (
  SELECT location_id, lead_days, measure, list_sort(list(error)) AS errors FROM past GROUP BY ALL
), rows AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT location_id, record_time, hour_index, valid_at, lead_days, '{m}' AS measure, {m} AS forecast FROM coming" for m in SCORED
) + """
)
SELECT r.*, coalesce(len(errors), 0) AS errors,
  forecast + errors[(len(errors) + 9) // 10] AS low, forecast + errors[(len(errors) * 9 + 9) // 10] AS high
FROM rows r LEFT JOIN sorted USING (location_id, lead_days, measure)"""

# One row per turbine that has a power curve; energy is summed over them hour by hour.
COUNTING_CTE = """counting AS (
  SELECT location_id, rated_power_kw AS p, cut_in_speed_ms AS a, rated_speed_ms AS r, cut_out_speed_ms AS c
  FROM turbines WHERE rated_power_kw > 0 AND cut_in_speed_ms >= 0 AND cut_in_speed_ms < rated_speed_ms AND rated_speed_ms < cut_out_speed_ms
)"""


def _energy(speed: str) -> str:
    v = f"({speed} / 3.6)"
    return f"CASE WHEN {v} < a OR {v} >= c THEN 0 WHEN {v} >= r THEN p ELSE p * ({v}^3 - a^3) / (r^3 - a^3) END"


ENERGY_PAIRS_CTE = f"""energy_pairs AS (
  SELECT location_id, valid_at, issue_day_forecast, {_LEAD_FORECAST} AS lead_days,
    sum({_energy("windspeed_80m_forecast")}) AS forecast_kwh, sum({_energy("windspeed_80m_actual")}) AS reported_kwh
  FROM pairs JOIN counting USING (location_id)
  WHERE windspeed_80m_forecast IS NOT NULL AND windspeed_80m_actual IS NOT NULL
  GROUP BY ALL
)"""

ENERGY_FORECAST_ERROR = _with(*_PAIRING, COUNTING_CTE, ENERGY_PAIRS_CTE) + """SELECT location_id, lead_days, count(*) AS hours,
  sum(forecast_kwh) AS forecast_kwh, sum(reported_kwh) AS reported_kwh, avg(abs(forecast_kwh - reported_kwh)) AS mean_abs_error_kwh
FROM energy_pairs GROUP BY ALL"""

ENERGY_OUTLOOK = _with(*_PAIRING, *_FEEDS, CURVE_CTE, COMING_CTE, COUNTING_CTE, ENERGY_PAIRS_CTE) + f""", day_errors AS (
  SELECT location_id, lead_days, avg(reported_kwh - forecast_kwh) AS error FROM energy_pairs GROUP BY location_id, lead_days, issue_day_forecast
), sorted AS (
  SELECT location_id, lead_days, list_sort(list(error)) AS errors FROM day_errors GROUP BY ALL
), hours AS (
  SELECT location_id, record_time, hour_index, CAST(valid_at AS DATE) AS valid_day, lead_days, windspeed_80m,
    CASE WHEN windspeed_80m IS NOT NULL THEN sum({_energy("windspeed_80m")}) END AS kwh, sum(p) AS capacity
  FROM coming JOIN counting USING (location_id)
  GROUP BY location_id, record_time, hour_index, valid_at, lead_days, windspeed_80m
), days AS (
  SELECT location_id, record_time, valid_day, lead_days, count(kwh) AS hours, sum(kwh) AS expected_kwh, max(capacity) AS capacity
  FROM hours GROUP BY ALL
)
SELECT location_id, record_time, valid_day, lead_days, hours, expected_kwh, coalesce(len(errors), 0) AS past_days,
  CASE WHEN expected_kwh + errors[1] IS NOT NULL THEN
    greatest(0, least(hours * capacity, expected_kwh + hours * errors[(len(errors) + 9) // 10])) END AS low_kwh,
  CASE WHEN expected_kwh + errors[1] IS NOT NULL THEN
    greatest(0, least(hours * capacity, expected_kwh + hours * errors[(len(errors) * 9 + 9) // 10])) END AS high_kwh
FROM days LEFT JOIN sorted USING (location_id, lead_days)"""

DAY_AHEAD_SCHEDULE = _with(*_SCORING, COUNTING_CTE) + f""", timed AS (
  SELECT h.*, valid_at - to_seconds(l.utc_offset_seconds) AS delivery_at
  FROM hourly h JOIN locations l USING (location_id) WHERE windspeed_80m IS NOT NULL AND valid_at IS NOT NULL
), scheduled AS (
  SELECT * FROM timed WHERE issued_at < CAST(delivery_at AS DATE) - INTERVAL 12 HOUR
  QUALIFY row_number() OVER (PARTITION BY location_id, valid_at ORDER BY issued_at DESC, hour_index, """ + ", ".join(
    f"{c} DESC NULLS LAST" for c in _HOURLY_ORDER
) + f""") = 1
), energy AS (
  SELECT location_id, delivery_at, s.issued_at, sum({_energy("s.windspeed_80m")}) AS scheduled_kwh,
    CASE WHEN d.windspeed_80m IS NOT NULL THEN sum({_energy("d.windspeed_80m")}) END AS reported_kwh
  FROM scheduled s JOIN counting USING (location_id)
  LEFT JOIN (SELECT * FROM daily WHERE date_diff('day', issue_day, CAST(valid_at AS DATE)) = -1) d USING (location_id, valid_at)
  GROUP BY location_id, delivery_at, s.issued_at, d.windspeed_80m
)
SELECT *, reported_kwh - scheduled_kwh AS imbalance_kwh FROM energy"""

# Outages are numbered by the successes before them.
REQUEST_OUTAGES = """WITH requests AS (
  SELECT *, coalesce(CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    THEN json_type(body, '$.hourly') = 'OBJECT' END, false) AS good
  FROM service_responses
), numbered AS (
  SELECT *, count(*) FILTER (WHERE good) OVER (PARTITION BY location_id ORDER BY requested_at, request_id) AS successes,
    min(CASE WHEN good THEN requested_at END) OVER (PARTITION BY location_id ORDER BY requested_at, request_id
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovered_at
  FROM requests
)
SELECT location_id, arg_min(request_id, (requested_at, request_id)) AS first_request_id,
  min(requested_at) AT TIME ZONE 'UTC' AS started_at, max(requested_at) AT TIME ZONE 'UTC' AS last_failed_at,
  count(*) AS failed_requests, count(*) FILTER (WHERE status IS NULL) AS unanswered,
  any_value(recovered_at) AT TIME ZONE 'UTC' AS recovered_at
FROM numbered WHERE NOT good GROUP BY location_id, successes"""


# Job name -> statement.
ORACLES: dict[str, str] = {
    "landing_not_null": LANDING_NOT_NULL,
    "message_header": MESSAGE_HEADER,
    "hourly_readings": HOURLY_READINGS,
    "explode_measure": EXPLODE_MEASURE,
    "explode_time_axis": EXPLODE_TIME_AXIS,
    "daily_readings": DAILY_READINGS,
    "select_actuals": SELECT_ACTUALS,
    "select_forecasts": SELECT_FORECASTS,
    "forecast_pairs": FORECAST_PAIRS,
    "forecast_errors": FORECAST_ERRORS,
    "forecast_detail": FORECAST_DETAIL,
    "forecast_summary": FORECAST_SUMMARY,
    "deduplicate_detail": DEDUPLICATE_DETAIL,
    "forecast_summary_hour_scope": FORECAST_SUMMARY_HOUR_SCOPE,
    "windspeed_summary": WINDSPEED_SUMMARY,
    "hourly_error_report": HOURLY_ERROR_REPORT,
    "location_accuracy": LOCATION_ACCURACY,
    "wind_profile": WIND_PROFILE,
    "unscored_hours": UNSCORED_HOURS,
    "mse_by_lead_day": MSE_BY_LEAD_DAY,
    "readings_by_lead_day": READINGS_BY_LEAD_DAY,
    "forecast_bias": FORECAST_BIAS,
    "direction_error": DIRECTION_ERROR,
    "readings_long": READINGS_LONG,
    "forecast_revisions": FORECAST_REVISIONS,
    "site_changes": SITE_CHANGES,
    "poll_gaps": POLL_GAPS,
    "unit_check": UNIT_CHECK,
    "latest_request": LATEST_REQUEST,
    "request_timeline": REQUEST_TIMELINE,
    "quarantine_undecodable": QUARANTINE_UNDECODABLE,
    "late_feed_records": LATE_FEED_RECORDS,
    "landing_reconciliation": LANDING_RECONCILIATION,
    "feed_status": FEED_STATUS,
    "live_forecast_bounds": LIVE_FORECAST_BOUNDS,
    "energy_forecast_error": ENERGY_FORECAST_ERROR,
    "energy_outlook": ENERGY_OUTLOOK,
    "day_ahead_schedule": DAY_AHEAD_SCHEDULE,
    "request_outages": REQUEST_OUTAGES,
}
