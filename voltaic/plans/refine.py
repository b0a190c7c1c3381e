"""Bronze -> silver -> gold jobs that write their layer table and return it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltaic.plans.layers import Layers
from voltaic.session import lake_dir
from voltaic.sources.tables import overwrite_table


def silver_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean landed demand and replace the silver demand table."""
    layers = Layers(spark, data_dir)
    path = lake_dir(spark, data_dir, "refine") + "/silver/eia_demand"
    return overwrite_table(layers.silver_demand, path)


def silver_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean landed generation and replace the silver generation table."""
    layers = Layers(spark, data_dir)
    path = lake_dir(spark, data_dir, "refine") + "/silver/eia_generation"
    return overwrite_table(layers.silver_generation, path)


def silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean landed weather and replace the silver weather table."""
    layers = Layers(spark, data_dir)
    path = lake_dir(spark, data_dir, "refine") + "/silver/weather"
    return overwrite_table(layers.silver_weather, path)


def hourly_fuel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly fuel mix per region from silver generation."""
    return Layers(spark, data_dir).fuel_mix


def demand_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing demand lags, rolling statistics, ratio and log demand per region."""
    return Layers(spark, data_dir).demand_windows


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold feature table from the landed tables and replace it."""
    layers = Layers(spark, data_dir)
    path = lake_dir(spark, data_dir, "refine") + "/gold/ml_features"
    return overwrite_table(layers.gold, path)
