"""Scalar column expressions.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Rounding uses ``F.round`` (half away from zero) unless a caller
asks for ``F.bround`` (half to even).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltaic.schemas import ONE_HOT_REGIONS, RENEWABLE_FUELS

# Comfort temperature (°C) that heating and cooling degrees are measured from.
COMFORT_TEMP = 18.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so that range tests and null checks treat it as missing."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def calendar_parts(ts: str | Column = "timestamp") -> dict[str, Column]:
    """Hour 0-23, weekday 1 (Sunday) to 7 (Saturday) and month 1-12 of the session clock."""
    ts = col(ts)
    return {
        "hour_of_day": F.hour(ts),
        "day_of_week": F.dayofweek(ts),
        "month_of_year": F.month(ts),
    }


def flag_renewable(fuel: str | Column = "fuel_type") -> Column:
    """1 when the code is exactly one of the renewable fuel codes, else 0."""
    return F.when(col(fuel).isin(RENEWABLE_FUELS), 1).otherwise(0)


def normalize_fuel(fuel: str | Column = "fuel_type") -> Column:
    """Fuel code trimmed of spaces and upper-cased."""
    return F.upper(F.trim(col(fuel)))


def wind_category(wind: str | Column = "wind_speed_10m") -> Column:
    w = col(wind)
    return (
        F.when(w < 5, "calm")
        .when(w < 15, "light")
        .when(w < 30, "moderate")
        .otherwise("strong")
    )


def flag_sunny(radiation: str | Column = "shortwave_radiation") -> Column:
    return F.when(col(radiation) > 200, 1).otherwise(0)


def flag_weekend(dow: str | Column = "day_of_week") -> Column:
    return F.when(col(dow).isin(1, 7), 1).otherwise(0)


def flag_peak_hour(hour: str | Column = "hour_of_day") -> Column:
    """1 for the morning (7-10) and evening (17-21) peaks, both ends included."""
    h = col(hour)
    return F.when(h.between(7, 10) | h.between(17, 21), 1).otherwise(0)


def cyclical_encoding(
    hour: str | Column = "hour_of_day", month: str | Column = "month_of_year"
) -> dict[str, Column]:
    """Sine and cosine of the hour on a 24-step circle and the month on a 12-step one."""
    h = col(hour) * (2 * math.pi / 24)
    m = col(month) * (2 * math.pi / 12)
    return {
        "hour_sin": F.round(F.sin(h), 4),
        "hour_cos": F.round(F.cos(h), 4),
        "month_sin": F.round(F.sin(m), 4),
        "month_cos": F.round(F.cos(m), 4),
    }


def temp_hour_interaction(
    temp: str | Column = "temperature_2m", hour: str | Column = "hour_of_day"
) -> Column:
    return F.round(col(temp) * col(hour), 2)


def comfort_degrees(temp: str | Column = "temperature_2m") -> dict[str, Column]:
    """Degrees below and above the comfort temperature; 0.0 otherwise or when unknown."""
    t = col(temp)
    return {
        "heating_degrees": F.when(t < COMFORT_TEMP, F.round(F.lit(COMFORT_TEMP) - t, 2)).otherwise(
            F.lit(0.0)
        ),
        "cooling_degrees": F.when(t > COMFORT_TEMP, F.round(t - F.lit(COMFORT_TEMP), 2)).otherwise(
            F.lit(0.0)
        ),
    }


def wind_power(wind: str | Column = "wind_speed_10m") -> Column:
    """Wind power potential, proportional to the cube of wind speed."""
    return F.round(F.pow(col(wind), 3), 2)


def effective_solar(
    cloud: str | Column = "cloud_cover", radiation: str | Column = "shortwave_radiation"
) -> Column:
    """Radiation scaled by the clear share of the sky."""
    return F.round((F.lit(100) - col(cloud)) / 100 * col(radiation), 2)


def region_one_hot(
    region: str | Column = "region", regions: list[str] = ONE_HOT_REGIONS
) -> dict[str, Column]:
    r = col(region)
    return {f"region_{code}": F.when(r == code, 1).otherwise(0) for code in regions}


def hours(n: int) -> Column:
    """An interval of ``n`` hours."""
    return F.expr(f"interval {n} hours")
