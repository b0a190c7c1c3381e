"""Access to a folder of landed tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = [
    "grid_regions",
    "demand_readings",
    "generation_readings",
    "weather_readings",
    "demand_payloads",
    "fuel_payloads",
    "weather_payloads",
    "load_documents",
    "forecast_requests",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
