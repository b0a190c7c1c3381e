"""Column expressions: calendar parts, flags and weather-derived features."""

from voltaic.functions.columns import (
    calendar_parts,
    cyclical_encoding,
    comfort_degrees,
    effective_solar,
    flag_peak_hour,
    flag_renewable,
    flag_sunny,
    flag_weekend,
    nan_to_null,
    normalize_fuel,
    region_one_hot,
    temp_hour_interaction,
    wind_category,
    wind_power,
)

__all__ = [
    "calendar_parts",
    "cyclical_encoding",
    "comfort_degrees",
    "effective_solar",
    "flag_peak_hour",
    "flag_renewable",
    "flag_sunny",
    "flag_weekend",
    "nan_to_null",
    "normalize_fuel",
    "region_one_hot",
    "temp_hour_interaction",
    "wind_category",
    "wind_power",
]
