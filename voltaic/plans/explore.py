"""Exploration and data-quality jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltaic.operators import quality, stats
from voltaic.operators.quantiles import approx_quantiles
from voltaic.plans.layers import Layers
from voltaic.schemas import GOLD_COLUMNS

GOLD_NULL_COLUMNS = [
    "demand_lag_1h",
    "demand_lag_24h",
    "demand_lag_168h",
    "demand_roll_mean_24h",
    "temperature_2m",
    "renewable_pct",
    "demand_vs_roll_mean",
]


def summary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of five gold columns."""
    return stats.summary_quartiles(Layers(spark, data_dir).gold_columns(*stats.SUMMARY_COLUMNS))


def missing_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent missing per gold column, only columns with gaps."""
    return stats.missing_pct(Layers(spark, data_dir).gold.select(*GOLD_COLUMNS))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms with medians of demand, log demand, features and the ratio."""
    return stats.feature_histograms(Layers(spark, data_dir).gold_columns(*dict(stats.HISTOGRAMS)))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows whose demand lies outside the interquartile fences."""
    return stats.iqr_outliers(Layers(spark, data_dir).gold_columns("region", "timestamp", "demand_mwh"))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of gold demand."""
    return stats.box_stats(Layers(spark, data_dir).gold_columns("demand_mwh"))


def region_demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median and count of gold demand per region."""
    return stats.region_demand_stats(Layers(spark, data_dir).gold_columns("region", "demand_mwh"))


def time_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean demand by hour, weekday and month, with the mean of hourly means."""
    return stats.time_profiles(Layers(spark, data_dir).gold)


def renewable_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean renewable share and solar, wind and coal output per region."""
    return stats.renewable_mix_by_region(Layers(spark, data_dir).gold)


def renewable_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean renewable share per hour over all regions."""
    return stats.renewable_by_hour(Layers(spark, data_dir).gold)


def weekend_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday and weekend means per region for demand and renewable share."""
    return stats.weekend_pivot(Layers(spark, data_dir).gold)


def anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of spike hours per region with overall figures."""
    return stats.anomaly_rate(Layers(spark, data_dir).gold)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among fifteen gold columns."""
    return stats.correlation_matrix(Layers(spark, data_dir).gold)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen gold columns ranked by correlation with demand."""
    return stats.target_correlations(Layers(spark, data_dir).gold)


def peak_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand histograms of peak and off-peak hours."""
    return stats.peak_histogram(Layers(spark, data_dir).gold)


def peak_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean demand of each hour of day with its peak flag."""
    return stats.peak_hour_profile(Layers(spark, data_dir).gold)


def weather_demand_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable sample of up to 5,000 gold rows pairing demand with weather."""
    return stats.weather_demand_sample(Layers(spark, data_dir).gold)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed basic statistics of five gold columns."""
    return stats.describe_features(Layers(spark, data_dir).gold)


def approx_demand_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate demand quartiles per region on silver demand (GK sketch, rank error ≤ n/1000)."""
    q = approx_quantiles(
        Layers(spark, data_dir).silver_demand, "demand_mwh", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, ["region"]
    )
    return q.select("region", "n", "p25", "p50", "p75")


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and null counts per column of landed, silver and gold tables."""
    layers = Layers(spark, data_dir)
    parts = [
        quality.null_report(layers.landed("demand_readings"), "demand_readings"),
        quality.null_report(layers.landed("generation_readings"), "generation_readings"),
        quality.null_report(layers.landed("weather_readings"), "weather_readings"),
        quality.null_report(layers.silver_demand, "silver_demand"),
        quality.null_report(layers.silver_generation, "silver_generation"),
        quality.null_report(layers.silver_weather, "silver_weather"),
        quality.null_report(layers.gold, "gold_features", GOLD_NULL_COLUMNS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key uniqueness, non-negative demand and zone-aware time, landed and cleaned."""
    layers = Layers(spark, data_dir)
    return quality.check_invariants(layers.landed("demand_readings"), "demand_readings").unionByName(
        quality.check_invariants(layers.silver_demand, "silver_demand")
    )
