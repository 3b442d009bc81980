"""How a location's wind is spread over directions and speeds, to judge it as a turbine site."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KMH_PER_MS = 3.6
SECTORS = 12


def weibull(speeds: np.ndarray, hours: np.ndarray) -> tuple[float | None, float | None]:
    """Shape and scale that make ``speeds``, each seen for so many hours, most likely.

    The likelihood is greatest where a function that grows with the shape is
    zero. Its root is enclosed by doubling and then narrowed down by halves.
    """
    if len(speeds) < 2:
        return None, None
    top = speeds.max()
    x = speeds / top
    logs, total = np.log(x), hours.sum()
    mean_log = (hours * logs).sum() / total

    def slope(k: float) -> float:
        powers = hours * x**k
        return (powers * logs).sum() / powers.sum() - 1 / k - mean_log

    high = 1.0
    while slope(high) < 0:
        high *= 2
    low = high / 2 if high > 1 else 0.0
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if slope(middle) < 0 else (low, middle)
    return high, top * ((hours * x**high).sum() / total) ** (1 / high)


def fit_sectors(sectors: pd.Series) -> pd.DataFrame:
    """Weibull parameters for each list of distinct speeds and their hours."""
    found = [weibull(np.array([s["v"] for s in held], float), np.array([s["hours"] for s in held], float)) for held in sectors]
    return pd.DataFrame(found, columns=["shape", "scale"], dtype=float)


def wind_atlas(actuals: DataFrame) -> DataFrame:
    """Hours, mean speed and Weibull distribution per location and wind direction.

    ``actuals`` are reported values (``select_actuals``). Twelve sectors of 30 degrees, the
    first centred on north. Hours are counted by distinct speed first, so a
    sector's fit takes a list as long as the speeds are fine, not as the record is long.
    """
    usable = actuals.where("location_id IS NOT NULL AND winddirection_80m IS NOT NULL AND windspeed_80m >= 0")
    sector = F.floor(F.pmod(F.col("winddirection_80m") + 15, F.lit(360.0)) / 30) % SECTORS
    counts = usable.groupBy("location_id", sector.cast("int").alias("sector"), (F.col("windspeed_80m") / KMH_PER_MS).alias("v")).agg(
        F.count(F.lit(1)).alias("hours")
    )
    sectors = counts.groupBy("location_id", "sector").agg(
        F.sum("hours").alias("hours"),
        (F.sum(F.col("v") * F.col("hours")) / F.sum("hours")).alias("mean_speed_ms"),
        F.collect_list(F.when(F.col("v") > 0, F.struct("v", "hours"))).alias("speeds"),
    )
    fit = F.pandas_udf(fit_sectors, "shape double, scale double")
    shares = sectors.withColumn("share", F.col("hours") / F.sum("hours").over(Window.partitionBy("location_id")))
    return shares.withColumn("w", fit("speeds")).select("location_id", "sector", "hours", "share", "mean_speed_ms", "w.shape", "w.scale")
