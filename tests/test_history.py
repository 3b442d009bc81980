"""Repair and compaction of the landing history, and the wind atlas, on made-up rows."""

from __future__ import annotations

import json
import math
import os
import random

import numpy as np
import pytest

from builders import landing_df, landing_row, ms
from gustline.operators import repair, wind_atlas
from gustline.plans import history


def _key(row) -> tuple[str, str]:
    return str(row[0]), str(row[1])


def test_repair_fills_only_what_is_certain(spark):
    at = ms(2024, 1, 5, 6, 30, 1, 250)
    clock = "2024-01-05 06:30:01.250"

    def row(place, created, lat, text=clock, **more):
        meta, content = landing_row(place, created, {"pressure_msl": "[1.50]"}, lat=lat, **more)
        return meta, json.dumps(json.loads(content) | {"api_time_formatted": text})

    a, b = row("a", at, 1.0), row("b", at, 2.0)
    null_place = row("x", at, 1.0)[1].replace('"x"', "null")
    damaged = {
        "no place": (row(None, at, 1.0), ("a", at)),
        "null place": ((a[0], null_place), ("a", at)),
        "two places at the site": (row(None, at, 2.0), (None, at)),
        "unknown site": (row(None, at, 9.0), (None, at)),
        "no site": (row(None, at, 1.0, drop=("elevation",)), (None, at)),
        "no time": (row("a", None, 1.0), ("a", at)),
        "no metadata": ((None, a[1]), ("a", at)),
        "broken metadata": (("{", a[1]), ("a", at)),
        "no such time": (row("a", None, 1.0, "2024-01-05 06:61:01.250"), ("a", None)),
        "neither": (row(None, None, 1.0), ("a", at)),
    }
    intact = [a, b, row("c", at, 2.0), (a[0], None), (a[0], "[1]"), (None, None), (None, "not json"), a]
    raw = landing_df(spark, intact + [r for r, _ in damaged.values()])
    found = repair.repaired_messages(raw).select("location_id", "issued_ms").collect()
    assert sorted(map(_key, found)) == sorted(_key(want) for _, want in damaged.values())

    repaired = [tuple(r) for r in repair.repaired_history(raw).collect()]
    assert len(repaired) == len(intact) + len(damaged)
    for row_ in intact:
        assert row_ in repaired
    others = sorted((json.loads(c)["latitude"], json.loads(c).get("idloc") or "", (json.loads(m) if m and m != "{" else {}).get("CreateTime") or 0, json.loads(c)["hourly"])
                    for m, c in repaired if (m, c) not in intact)
    wanted = sorted((json.loads(r[1])["latitude"], place or "", created or 0, {"pressure_msl": "[1.50]"}) for r, (place, created) in damaged.values())
    # Rows whose metadata alone was missing are now equal to an intact one, but for how they are written.
    assert others == wanted
    again = repair.repaired_history(landing_df(spark, repaired)).collect()
    assert sorted(map(_key, again)) == sorted(map(_key, repaired))


def test_compaction_loses_and_repeats_nothing(spark, scratch, monkeypatch):
    folder, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    rng = random.Random(2)
    rows = [landing_row("a", rng.choice((None, ms(2024, 1, rng.randint(1, 4), 23, 59, 59, 999))), {}, offset=i) for i in range(60)]
    rows += [(None, None), ("{", "x"), rows[0], rows[0]]
    landed: list = []

    def land(some: list, files: int) -> None:
        landed.extend(some)
        landing_df(spark, some).repartition(files).write.mode("append").parquet(os.path.join(folder, "landing_messages.parquet"))

    def check() -> None:
        assert sorted(map(_key, history.read_compacted(spark, folder, root).collect())) == sorted(map(_key, landed))

    land(rows[:40], 12)
    check()
    publish = history.publish

    def fail(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(history, "publish", fail)
    with pytest.raises(OSError, match="made up"):
        history.compact_history(spark, folder, root)
    check()

    def read_meanwhile(*given):
        check()
        publish(*given)

    monkeypatch.setattr(history, "publish", read_meanwhile)
    history.compact_history(spark, folder, root)
    check()
    days = len({m and json.loads(m).get("CreateTime") for m, _ in landed})
    assert len(history.read_compacted(spark, folder, root).inputFiles()) <= 2 * days
    land(rows[40:], 3)
    check()
    history.compact_history(spark, folder, root)
    history.compact_history(spark, folder, root)
    check()
    assert not history._not_merged(spark, folder, history._catalog(spark, root))


def test_weibull_parameters_are_the_most_likely():
    rng = np.random.default_rng(3)
    speeds, hours = np.unique(np.round(rng.weibull(2.1, 20_000) * 7.5, 1), return_counts=True)
    speeds, hours = speeds[1:], hours[1:].astype(float)
    shape, scale = wind_atlas.weibull(speeds, hours)
    assert shape == pytest.approx(2.1, rel=0.05) and scale == pytest.approx(7.5, rel=0.05)

    def likelihood(k: float, c: float) -> float:
        return float((hours * (math.log(k / c) + (k - 1) * np.log(speeds / c) - (speeds / c) ** k)).sum())

    best = likelihood(shape, scale)
    assert all(likelihood(shape * x, scale * y) < best for x, y in ((1.001, 1), (0.999, 1), (1, 1.001), (1, 0.999)))
    close = wind_atlas.weibull(np.array([5.0, 5.1]), np.array([1.0, 1.0]))
    assert close[0] > 50 and 5 < close[1] < 5.1
    wide = wind_atlas.weibull(np.array([1e-6, 30.0]), np.array([9.0, 1.0]))
    assert 0 < wide[0] < 1


def test_atlas_sectors_and_shares(spark):
    rows = [("a", d, v) for d, v in [(359.0, 36.0), (1.0, 18.0), (14.9, 0.0), (15.0, 36.0), (344.9, 36.0), (345.0, 36.0), (360.0, 36.0)]]
    rows += [("a", None, 1.0), ("a", 1.0, None), ("a", 1.0, -1.0), (None, 1.0, 1.0), ("b", 180.0, 7.2)]
    table = spark.createDataFrame(rows, "location_id string, winddirection_80m double, windspeed_80m double")
    got = {(r.location_id, r.sector): r for r in wind_atlas.wind_atlas(table).collect()}
    assert {k: r.hours for k, r in got.items()} == {("a", 0): 5, ("a", 1): 1, ("a", 11): 1, ("b", 6): 1}
    assert got["a", 0].share == pytest.approx(5 / 7) and got["a", 0].mean_speed_ms == pytest.approx(7.0)
    assert got["a", 0].shape > 0 and got["a", 1].shape is None and got["b", 6].scale is None
    assert wind_atlas.wind_atlas(table.limit(0)).collect() == []
