"""Per-link capacity planning: utilization, growth rate and time to saturation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    greatest,
    percentile,
    regr_slope,
    unix_date,
    when,
)

from linkgauge.config import (
    DEFAULT_COLUMN_ROLES,
    HORIZON_DAYS,
    SATURATION_THRESHOLD,
    ColumnRoles,
)
from linkgauge.functions.missing import finite
from linkgauge.functions.names import col
from linkgauge.operators.columns import require_columns
from linkgauge.schema import SERVICE

LINK_KEY = (SERVICE, "nombre_de_interface")
MIN_TREND_DAYS = 3
PLANNING_DAYS = 365


def daily_peak_loads(
    readings: DataFrame,
    link: Sequence[str] = LINK_KEY,
    roles: ColumnRoles = DEFAULT_COLUMN_ROLES,
) -> DataFrame:
    """Return the maximum finite ``load`` in either direction per link and ``day``. Null link keys are dropped."""
    require_columns(
        readings=(readings, [*link, roles.time, roles.received, roles.transmitted])
    )
    load = greatest(finite(col(roles.received)), finite(col(roles.transmitted)))
    loads_df = readings.select(
        *map(col, link), col(roles.time).cast("date").alias("day"), load.alias("load")
    ).dropna()
    return loads_df.groupBy(*map(col, link), "day").agg(F.max("load").alias("load"))


def forecast_capacity(
    readings: DataFrame,
    threshold: float = SATURATION_THRESHOLD,
    horizon_days: int = HORIZON_DAYS,
    link: Sequence[str] = LINK_KEY,
    roles: ColumnRoles = DEFAULT_COLUMN_ROLES,
) -> DataFrame:
    """Compute the 95th percentile and least-squares linear trend of each link's :func:`daily_peak_loads`.

    ``forecast_load`` is the trend value ``horizon_days`` after ``last_day``. ``days_to_saturation`` is the number of days
    from ``last_day`` until the trend reaches the threshold, or null if it does not within a year. A trend requires at
    least three days of data. Each link has at most one row per day, so the exact percentile is cheap to compute.
    """
    day, load = unix_date("day"), F.col("load")
    slope = when(count("*") >= MIN_TREND_DAYS, regr_slope(load, day))
    # Floating-point error can put the mean of equal loads just below them, hiding a link exactly at the threshold.
    mean = greatest(avg(load), F.min(load))
    fitted_load = mean + slope * (F.max(day) - avg(day))
    days_left = when(fitted_load >= threshold, 0.0).when(
        slope > 0, (threshold - fitted_load) / slope
    )
    return (
        daily_peak_loads(readings, link, roles)
        .groupBy(*map(col, link))
        .agg(
            count("*").alias("n_days"),
            F.max("day").alias("last_day"),
            percentile(load, 0.95).alias("p95_load"),
            slope.alias("growth_per_day"),
            (fitted_load + slope * horizon_days).alias("forecast_load"),
            when(days_left <= PLANNING_DAYS, days_left).alias("days_to_saturation"),
        )
    )
