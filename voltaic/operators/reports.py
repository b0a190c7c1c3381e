"""Grid reports over silver and gold tables.

Every report is one grouped aggregation (partial aggregation runs map-side,
so even a group holding a third of all rows costs one small partial row per
task) followed by a sort of the small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.operators.features import SPIKE_RATIO

TOP_SPIKES = 20


def table_coverage(tables: dict[str, DataFrame], time_col: str = "timestamp") -> DataFrame:
    """Row count (repeats and null times included) and time span of each table."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("n"),
            F.min(time_col).alias("min_ts"),
            F.max(time_col).alias("max_ts"),
        ).select(F.lit(name).alias("table_name"), "n", "min_ts", "max_ts")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def avg_generation_by_fuel(bronze_generation: DataFrame) -> DataFrame:
    """Mean generation per landed fuel code (case, spaces and null codes as landed)."""
    g = F.col("generation_mwh")
    clean = F.when(~F.isnan(g), g)
    return (
        bronze_generation.groupBy("fuel_type")
        .agg(F.round(F.avg(clean), 0).alias("avg_mwh"))
        .orderBy(F.desc_nulls_last("avg_mwh"), F.asc_nulls_last("fuel_type"))
    )


def fuel_summary(silver_generation: DataFrame) -> DataFrame:
    return (
        silver_generation.groupBy("fuel_type", "is_renewable")
        .agg(F.round(F.avg("generation_mwh"), 1).alias("avg_mwh"), F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.desc("avg_mwh"), "fuel_type", "is_renewable")
    )


def demand_by_region(silver_demand: DataFrame) -> DataFrame:
    return (
        silver_demand.groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.min("timestamp").alias("earliest"),
            F.max("timestamp").alias("latest"),
            F.round(F.avg("demand_mwh"), 0).alias("avg_demand_mwh"),
            F.round(F.max("demand_mwh"), 0).alias("peak_demand_mwh"),
        )
        .orderBy(F.desc("avg_demand_mwh"), "region")
    )


def renewable_share_by_region(silver_generation: DataFrame) -> DataFrame:
    """Ratio of sums × 100, 1 place; null for a zero total."""
    g = F.col("generation_mwh")
    renewable = F.sum(F.when(F.col("is_renewable") == 1, g).otherwise(0))
    total = F.sum(g)
    pct = F.round(F.try_divide(renewable, F.when(total != 0, total)) * 100, 1)
    return (
        silver_generation.groupBy("region")
        .agg(pct.alias("renewable_pct"))
        .orderBy(F.desc_nulls_last("renewable_pct"), "region")
    )


def weather_by_region(silver_weather: DataFrame) -> DataFrame:
    return (
        silver_weather.groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.round(F.avg("temperature_2m"), 1).alias("avg_temp_c"),
            F.round(F.avg("wind_speed_10m"), 1).alias("avg_wind_ms"),
            F.round(F.avg("shortwave_radiation"), 0).alias("avg_radiation"),
            F.sum("is_sunny").cast("bigint").alias("sunny_hours"),
        )
        .orderBy(F.desc("avg_temp_c"), "region")
    )


def features_by_region(gold: DataFrame) -> DataFrame:
    return (
        gold.groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.min("timestamp").alias("earliest"),
            F.max("timestamp").alias("latest"),
            F.round(F.avg("demand_mwh"), 0).alias("avg_demand_mwh"),
            F.round(F.avg("temperature_2m"), 1).alias("avg_temp_c"),
            F.round(F.avg("renewable_pct"), 1).alias("avg_renewable_pct"),
            F.round(F.avg("demand_vs_roll_mean"), 3).alias("avg_anomaly_ratio"),
        )
        .orderBy(F.desc("avg_demand_mwh"), "region")
    )


def top_demand_spikes(gold: DataFrame, ratio: float = SPIKE_RATIO, k: int = TOP_SPIKES) -> DataFrame:
    """Region-hours most above their trailing 24-row mean, among those above ``ratio``.

    ``orderBy(...).limit(k)`` plans as a top-k (TakeOrderedAndProject): each
    task keeps its best k rows, so only k rows per task reach the final merge.
    """
    spikes = gold.where(F.col("demand_vs_roll_mean") > ratio).select(
        "region",
        "timestamp",
        F.round("demand_mwh", 0).alias("demand_mwh"),
        F.round("demand_roll_mean_24h", 0).alias("roll_mean_24h"),
        F.round("demand_vs_roll_mean", 3).alias("anomaly_ratio"),
    )
    return spikes.orderBy(F.desc("anomaly_ratio"), "region", "timestamp").limit(k)


def renewable_profile(gold: DataFrame) -> DataFrame:
    return (
        gold.groupBy("region", "hour_of_day")
        .agg(
            F.round(F.avg("renewable_pct"), 1).alias("avg_renewable_pct"),
            F.round(F.avg("solar_gen_mwh"), 0).alias("avg_solar_mwh"),
            F.round(F.avg("wind_gen_mwh"), 0).alias("avg_wind_mwh"),
            F.round(F.avg("effective_solar"), 1).alias("avg_effective_solar"),
        )
        .orderBy("region", "hour_of_day")
    )


def day_type_summary(gold: DataFrame) -> DataFrame:
    day_type = F.when(F.col("is_weekend") == 1, "Weekend").otherwise("Weekday")
    return (
        gold.groupBy("region", day_type.alias("day_type"))
        .agg(
            F.round(F.avg("demand_mwh"), 0).alias("avg_demand_mwh"),
            F.round(F.avg("renewable_pct"), 1).alias("avg_renewable_pct"),
            F.count(F.lit(1)).alias("rows"),
        )
        .orderBy("region", "day_type")
    )
