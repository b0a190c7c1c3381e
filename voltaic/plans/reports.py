"""Report jobs over the silver and gold layers of a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltaic.operators import reports as ops
from voltaic.plans.layers import Layers


def avg_generation_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean generation per fuel code as landed, on the bronze rows."""
    return ops.avg_generation_by_fuel(Layers(spark, data_dir).landed("generation_readings"))


def fuel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean generation and row count per fuel and renewable flag on silver."""
    return ops.fuel_summary(Layers(spark, data_dir).silver_generation)


def demand_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage and level of silver demand per region."""
    return ops.demand_by_region(Layers(spark, data_dir).silver_demand)


def renewable_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renewable share of generation per region, a ratio of sums."""
    return ops.renewable_share_by_region(Layers(spark, data_dir).silver_generation)


def weather_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature, wind, radiation and sunny hours per region on silver weather."""
    return ops.weather_by_region(Layers(spark, data_dir).silver_weather)


def features_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-region coverage and means of the gold table."""
    return ops.features_by_region(Layers(spark, data_dir).gold)


def top_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty region-hours furthest above their trailing 24-row mean (ratio > 1.3)."""
    return ops.top_demand_spikes(Layers(spark, data_dir).gold)


def renewable_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily shape of renewable output per region."""
    return ops.renewable_profile(Layers(spark, data_dir).gold)


def day_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday versus weekend demand and renewable share per region."""
    return ops.day_type_summary(Layers(spark, data_dir).gold)
