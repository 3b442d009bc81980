"""Plain-Python versions of the scoring rules, for checking the Spark jobs.

They follow the written rules row by row with dicts and loops, so they are
slow and only run on the small tables the tests use.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

MEASURES = [
    "pressure_msl", "temperature_2m", "temperature_80m", "windgusts_10m",
    "windspeed_10m", "windspeed_80m", "winddirection_10m", "winddirection_80m",
]
SCORED = MEASURES[:6]
EPOCH = dt.datetime(1970, 1, 1)
_TOKEN = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$")


def _loads(text):
    if text is None:
        return None
    try:
        return json.loads(text)
    except (ValueError, TypeError):
        return None


def _numbers(text):
    if not isinstance(text, str):
        return None
    arr = _loads(text)
    if not isinstance(arr, list):
        return None
    out = []
    for x in arr:
        if x is None or isinstance(x, bool):
            out.append(None)
        elif isinstance(x, (int, float)):
            out.append(float(x))
        elif isinstance(x, str):
            try:
                out.append(float(x))
            except ValueError:
                out.append(None)
        else:
            out.append(None)
    return out


def tokens(text):
    for ch in ' "[]':
        text = text.replace(ch, "")
    return text.split(",")


def parse_hour(tok):
    if tok is None or not _TOKEN.match(tok):
        return None
    try:
        return dt.datetime.strptime(tok, "%Y-%m-%dT%H:%M")
    except ValueError:
        return None


def header(meta_text, content_text):
    meta = _loads(meta_text)
    content = _loads(content_text)
    meta = meta if isinstance(meta, dict) else {}
    content = content if isinstance(content, dict) else {}
    ms = meta.get("CreateTime")
    ms = ms if isinstance(ms, int) and not isinstance(ms, bool) else None
    loc = content.get("idloc")
    loc = loc if isinstance(loc, str) else None

    def num(k):
        v = content.get(k)
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    tz = content.get("timezone_abbreviation")
    return {
        "location_id": loc,
        "issued_ms": ms,
        "elevation": num("elevation"),
        "latitude": num("latitude"),
        "longitude": num("longitude"),
        "time_zone": tz if isinstance(tz, str) else None,
        "hourly": content.get("hourly") if isinstance(content.get("hourly"), dict) else {},
    }


def hourly_readings(landing_rows):
    out = []
    for meta_text, content_text in landing_rows:
        h = header(meta_text, content_text)
        hourly = h["hourly"]
        pressure = _numbers(hourly.get("pressure_msl"))
        if not pressure:
            continue
        placed = h["location_id"] is not None and h["issued_ms"] is not None
        series = {m: (_numbers(hourly.get(m)) or []) for m in MEASURES}
        time_text = hourly.get("time")
        toks = tokens(time_text) if isinstance(time_text, str) else []
        for i, p in enumerate(pressure):
            row = {k: h[k] for k in ("elevation", "latitude", "longitude", "time_zone", "location_id", "issued_ms")}
            row["issued_at"] = None if h["issued_ms"] is None else EPOCH + dt.timedelta(milliseconds=h["issued_ms"])
            row["hour_index"] = i
            row["valid_at"] = parse_hour(toks[i]) if placed and i < len(toks) else None
            row["pressure_msl"] = p
            for m in MEASURES[1:]:
                s = series[m]
                row[m] = s[i] if placed and i < len(s) else None
            out.append(row)
    return out


def issue_day(ms):
    return None if ms is None else (EPOCH + dt.timedelta(milliseconds=ms)).date() if ms >= 0 else (EPOCH + dt.timedelta(days=ms // 86_400_000)).date()


HOURLY_ORDER = ["elevation", "latitude", "longitude", "time_zone", "location_id", "issued_at",
                "issued_ms", "hour_index", "valid_at", *MEASURES]


def _desc_key(row):
    # Greater is better; None is lowest.
    return tuple((0,) if row[c] is None else (1, row[c]) for c in HOURLY_ORDER)


def daily_readings(hourly):
    groups = defaultdict(list)
    for r in hourly:
        d = issue_day(r["issued_ms"])
        groups[(r["location_id"], d, r["valid_at"])].append(r)
    out = []
    for (loc, d, v), rows in groups.items():
        best = max(rows, key=lambda r: ((0,) if r["issued_at"] is None else (1, r["issued_at"]), -r["hour_index"], _desc_key(r)))
        out.append({**best, "issue_day": d})
    return out


def lead(r):
    return (r["valid_at"].date() - r["issue_day"]).days


def forecast_pairs(daily):
    ok = [r for r in daily if r["location_id"] is not None and r["issue_day"] is not None and r["valid_at"] is not None]
    actual = {(r["location_id"], r["valid_at"]): r for r in ok if lead(r) == -1}
    pairs = []
    for r in ok:
        if lead(r) >= 1:
            a = actual.get((r["location_id"], r["valid_at"]))
            pairs.append((r, a))
    return pairs


def _mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


def forecast_summary(pairs, scope="location"):
    by_hour = defaultdict(list)
    for f, a in pairs:
        by_hour[(f["location_id"], f["valid_at"])].append((f, a))
    last = {}
    for (loc, v), rows in by_hour.items():
        cand = (v, max(f["issued_at"] for f, _ in rows))
        if loc not in last or cand > last[loc]:
            last[loc] = cand
    out = {}
    for (loc, v), rows in by_hour.items():
        site = max((f for f, _ in rows), key=lambda f: tuple((0,) if f[c] is None else (1, f[c]) for c in ("elevation", "latitude", "longitude", "time_zone")))
        rec = {c: site[c] for c in ("elevation", "latitude", "longitude", "time_zone")}
        rec["last_issued_at"] = last[loc][1] if scope == "location" else max(f["issued_at"] for f, _ in rows)
        for m in SCORED:
            rec[f"{m}_mean"] = _mean([f[m] for f, _ in rows])
            rec[f"{m}_mse"] = _mean([
                (f[m] - a[m]) ** 2 if a is not None and f[m] is not None and a[m] is not None else None
                for f, a in rows
            ])
        out[(loc, v)] = rec
    return out
