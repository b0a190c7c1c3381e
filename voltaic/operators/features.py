"""Silver -> gold features: hourly fuel mix, trailing windows and the gold table.

Plan shape: silver demand, the fuel mix and silver weather are each keyed
aggregations on (timestamp, region), so their outputs are hash-partitioned on
that key and the two left joins need no further exchange. All window
expressions share one ``Window.partitionBy(region).orderBy(timestamp)`` spec,
so they run in one Window operator after a single shuffle by region. After
dedup a region holds at most one row per hour, so a window partition is
bounded by the length of the time span, not by data volume; scale comes from
more series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions import (
    comfort_degrees,
    cyclical_encoding,
    effective_solar,
    flag_peak_hour,
    flag_weekend,
    region_one_hot,
    temp_hour_interaction,
    wind_power,
)
from voltaic.schemas import (
    DEMAND_WINDOW_COLUMNS,
    GOLD_COLUMNS,
    KEY,
    MIX_FUELS,
    WEATHER_MEASURES,
)

DEMAND_LAGS = [1, 24, 168]
RENEWABLE_LAGS = [24, 168]
MEAN_FRAMES = [6, 24, 168]
STD_FRAMES = [6, 24]
TEMP_FRAMES = [24, 168]
SPIKE_RATIO = 1.30


def series_window(series: str = "region", time_col: str = "timestamp") -> Window:
    return Window.partitionBy(series).orderBy(time_col)


def trailing(rows: int, series: str = "region", time_col: str = "timestamp") -> Window:
    """The current row and the ``rows - 1`` rows before it; shorter at a series start."""
    return series_window(series, time_col).rowsBetween(1 - rows, Window.currentRow)


def fuel_mix(silver_generation: DataFrame) -> DataFrame:
    """One row per (timestamp, region) present: total, renewable and named-fuel sums, 2 places.

    Named fuels use the normalised code; the renewable sum uses the flag set on
    the landed code. A fuel with no rows gives 0.
    """
    g = F.col("generation_mwh")

    def part(cond: Column) -> Column:
        return F.round(F.sum(F.when(cond, g).otherwise(0)), 2)

    aggs = [F.round(F.sum(g), 2).alias("total_gen_mwh"),
            part(F.col("is_renewable") == 1).alias("renewable_gen_mwh")]
    aggs += [part(F.col("fuel_type") == code).alias(f"{name}_gen_mwh") for name, code in MIX_FUELS.items()]
    return silver_generation.groupBy(*KEY).agg(*aggs)


def renewable_pct(mix: DataFrame) -> DataFrame:
    """Renewable share of the rounded sums, 2 places; 0.0 unless the total is positive."""
    pct = F.when(
        F.col("total_gen_mwh") > 0,
        F.round(F.try_divide(F.col("renewable_gen_mwh"), F.col("total_gen_mwh")) * 100, 2),
    ).otherwise(F.lit(0.0))
    return mix.withColumn("renewable_pct", pct)


def hourly_fuel_mix(silver_generation: DataFrame) -> DataFrame:
    mix = renewable_pct(fuel_mix(silver_generation))
    return mix.select(
        *KEY, "total_gen_mwh", "renewable_gen_mwh", "renewable_pct",
        "solar_gen_mwh", "wind_gen_mwh", "gas_gen_mwh", "coal_gen_mwh",
    )


def demand_window_exprs(series: str = "region", time_col: str = "timestamp") -> dict[str, Column]:
    """Lags and trailing statistics of demand, counted in rows (a gap shifts them)."""
    d = F.col("demand_mwh")
    w = series_window(series, time_col)
    out: dict[str, Column] = {}
    for n in DEMAND_LAGS:
        out[f"demand_lag_{n}h"] = F.lag(d, n).over(w)
    for n in MEAN_FRAMES:
        out[f"demand_roll_mean_{n}h"] = F.round(F.avg(d).over(trailing(n, series, time_col)), 1)
    for n in STD_FRAMES:
        out[f"demand_roll_std_{n}h"] = F.round(F.stddev_samp(d).over(trailing(n, series, time_col)), 1)
    out["demand_roll_max_24h"] = F.round(F.max(d).over(trailing(24, series, time_col)), 1)
    return out


def demand_ratio_exprs() -> dict[str, Column]:
    """Ratio to the rounded 24-row mean (1.0 unless that mean is positive) and log demand."""
    mean24 = F.col("demand_roll_mean_24h")
    return {
        "demand_vs_roll_mean": F.when(
            mean24 > 0, F.round(F.try_divide(F.col("demand_mwh"), mean24), 4)
        ).otherwise(F.lit(1.0)),
        "demand_log": F.round(F.log1p(F.col("demand_mwh")), 4),
    }


def demand_window_features(silver_demand: DataFrame) -> DataFrame:
    df = silver_demand.select(*KEY, "demand_mwh").withColumns(demand_window_exprs())
    return df.withColumns(demand_ratio_exprs()).select(*DEMAND_WINDOW_COLUMNS)


def join_generation(demand: DataFrame, mix: DataFrame) -> DataFrame:
    """Left join of demand to the hourly mix; every demand row survives."""
    return demand.join(mix, KEY, "left")


def join_weather(df: DataFrame, silver_weather: DataFrame) -> DataFrame:
    """Left join to the weather measures and categories; calendar stays that of demand."""
    wx = silver_weather.select(*KEY, *WEATHER_MEASURES, "wind_category", "is_sunny")
    return df.join(wx, KEY, "left")


def gold_window_exprs() -> dict[str, Column]:
    w = series_window()
    out = demand_window_exprs()
    for n in RENEWABLE_LAGS:
        out[f"renewable_lag_{n}h"] = F.lag("renewable_pct", n).over(w)
    for n in TEMP_FRAMES:
        out[f"temp_roll_mean_{n}h"] = F.round(F.avg("temperature_2m").over(trailing(n)), 2)
    return out


def drop_warmup(df: DataFrame) -> DataFrame:
    """Drop rows whose demand lags are not all known: the first 168 rows of each series."""
    return df.dropna(subset=[f"demand_lag_{n}h" for n in DEMAND_LAGS])


def build_gold(silver_demand: DataFrame, silver_generation: DataFrame,
               silver_weather: DataFrame) -> DataFrame:
    """The 55-column gold feature table, warm-up rows dropped.

    Windows count over all silver demand rows before the warm-up is dropped.
    """
    mix = hourly_fuel_mix(silver_generation)
    base = silver_demand.select(*KEY, "demand_mwh", "hour_of_day", "day_of_week", "month_of_year")
    df = join_weather(join_generation(base, mix), silver_weather)
    df = df.withColumns(gold_window_exprs())
    t = "temperature_2m"
    df = df.withColumns(
        demand_ratio_exprs()
        | {"is_weekend": flag_weekend("day_of_week"), "is_peak_hour": flag_peak_hour("hour_of_day")}
        | cyclical_encoding()
        | {"temp_x_hour": temp_hour_interaction(t)}
        | comfort_degrees(t)
        | {"wind_power_potential": wind_power(), "effective_solar": effective_solar()}
        | region_one_hot()
    )
    return drop_warmup(df).select(*GOLD_COLUMNS)
