"""Table names, column lists and fixed codes used across the package."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["timestamp", "region"]

# Fuel codes counted as renewable generation.
RENEWABLE_FUELS = ["SUN", "WND", "WAT", "GEO"]

# Life-cycle emissions of each fuel in gCO2/kWh.
EMISSION_FACTORS = {
    "COL": 820.0, "OIL": 650.0, "NG": 490.0, "BIO": 230.0, "SUN": 48.0, "GEO": 38.0, "WAT": 24.0, "NUC": 12.0, "WND": 11.0,
}

# Named fuels widened into the hourly mix: solar, wind, natural gas, coal.
MIX_FUELS = {"solar": "SUN", "wind": "WND", "gas": "NG", "coal": "COL"}

# Regions that get a one-hot column in the gold table.
ONE_HOT_REGIONS = ["CAL", "TEX", "NY", "NE", "MIDW", "NW"]

# The eight hourly weather measures, in feed order.
WEATHER_MEASURES = [
    "temperature_2m",
    "apparent_temperature",
    "shortwave_radiation",
    "wind_speed_10m",
    "wind_direction_10m",
    "cloud_cover",
    "precipitation",
    "relative_humidity_2m",
]

CALENDAR = ["hour_of_day", "day_of_week", "month_of_year"]

DEMAND_WINDOW_COLUMNS = [
    "timestamp",
    "region",
    "demand_mwh",
    "demand_log",
    "demand_lag_1h",
    "demand_lag_24h",
    "demand_lag_168h",
    "demand_roll_mean_6h",
    "demand_roll_mean_24h",
    "demand_roll_mean_168h",
    "demand_roll_std_6h",
    "demand_roll_std_24h",
    "demand_roll_max_24h",
    "demand_vs_roll_mean",
]

MIX_COLUMNS = [
    "total_gen_mwh",
    "renewable_gen_mwh",
    "renewable_pct",
    "solar_gen_mwh",
    "wind_gen_mwh",
    "gas_gen_mwh",
    "coal_gen_mwh",
]

# The 55 gold columns in table order.
GOLD_COLUMNS = (
    ["timestamp", "region", "demand_mwh", "demand_log"]
    + ["demand_lag_1h", "demand_lag_24h", "demand_lag_168h"]
    + ["renewable_lag_24h", "renewable_lag_168h"]
    + ["demand_roll_mean_6h", "demand_roll_mean_24h", "demand_roll_mean_168h"]
    + ["demand_roll_std_6h", "demand_roll_std_24h", "demand_roll_max_24h"]
    + ["temp_roll_mean_24h", "temp_roll_mean_168h"]
    + CALENDAR
    + ["is_weekend", "is_peak_hour", "hour_sin", "hour_cos", "month_sin", "month_cos"]
    + WEATHER_MEASURES
    + ["wind_category", "is_sunny"]
    + ["temp_x_hour", "heating_degrees", "cooling_degrees", "demand_vs_roll_mean"]
    + ["wind_power_potential", "effective_solar"]
    + MIX_COLUMNS
    + [f"region_{r}" for r in ONE_HOT_REGIONS]
)

GOLD_INT_COLUMNS = set(
    CALENDAR
    + ["is_weekend", "is_peak_hour", "is_sunny"]
    + [f"region_{r}" for r in ONE_HOT_REGIONS]
)

# The model's 30 input features, in the order training and serving share.
MODEL_FEATURES = [
    "demand_lag_1h",
    "demand_lag_24h",
    "demand_lag_168h",
    "renewable_lag_24h",
    "demand_roll_mean_24h",
    "demand_roll_std_24h",
    "demand_roll_mean_168h",
    "demand_roll_max_24h",
    "hour_of_day",
    "day_of_week",
    "month_of_year",
    "is_weekend",
    "is_peak_hour",
    "hour_sin",
    "hour_cos",
    "month_sin",
    "month_cos",
    "temperature_2m",
    "heating_degrees",
    "cooling_degrees",
    "temp_x_hour",
    "wind_speed_10m",
    "shortwave_radiation",
    "cloud_cover",
    "precipitation",
    "relative_humidity_2m",
    "renewable_pct",
    "demand_vs_roll_mean",
    "wind_power_potential",
    "effective_solar",
]

# Features that are whole numbers; scoring truncates them toward zero.
INTEGER_FEATURES = ["hour_of_day", "day_of_week", "month_of_year", "is_weekend", "is_peak_hour"]

# Features that restate the label: the ratio times the 24-row mean is the
# current demand, and the rolling statistics include the current row.
LEAKING_FEATURES = [
    "demand_roll_mean_24h",
    "demand_roll_std_24h",
    "demand_roll_mean_168h",
    "demand_roll_max_24h",
    "demand_vs_roll_mean",
]

LEAK_FREE_FEATURES = [f for f in MODEL_FEATURES if f not in LEAKING_FEATURES]

LABEL = "demand_mwh"

# Source tags stamped on bronze rows.
SOURCE_EIA = "EIA_API"
SOURCE_WEATHER = "OPEN_METEO"
SOURCE_LOAD = "ENTSO_E"

BRONZE_DEMAND = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("region", T.StringType()),
        T.StructField("demand_mwh", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

BRONZE_GENERATION = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("region", T.StringType()),
        T.StructField("fuel_type", T.StringType()),
        T.StructField("generation_mwh", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

BRONZE_WEATHER = T.StructType(
    [T.StructField("timestamp", T.TimestampType()), T.StructField("region", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in WEATHER_MEASURES]
    + [T.StructField("ingested_at", T.TimestampType()), T.StructField("source", T.StringType())]
)

BRONZE_LOAD = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("country", T.StringType()),
        T.StructField("load_mw", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)
