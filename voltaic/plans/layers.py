"""Lazy bronze, silver and gold layers over a folder of landed tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from voltaic.operators.cleaning import clean_demand, clean_generation, clean_weather
from voltaic.operators.features import build_gold, demand_window_features, hourly_fuel_mix
from voltaic.session import configure, materialize
from voltaic.sources.landed import read_landed


class Layers:
    """The refinement chain as lazy DataFrames; nothing runs until an action."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.data_dir = data_dir

    def landed(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.data_dir, name)

    @cached_property
    def silver_demand(self) -> DataFrame:
        return clean_demand(self.landed("demand_readings"))

    @cached_property
    def silver_generation(self) -> DataFrame:
        return clean_generation(self.landed("generation_readings"))

    @cached_property
    def silver_weather(self) -> DataFrame:
        return clean_weather(self.landed("weather_readings"))

    @cached_property
    def fuel_mix(self) -> DataFrame:
        return hourly_fuel_mix(self.silver_generation)

    @cached_property
    def demand_windows(self) -> DataFrame:
        return demand_window_features(self.silver_demand)

    @cached_property
    def gold(self) -> DataFrame:
        return build_gold(self.silver_demand, self.silver_generation, self.silver_weather)

    def gold_columns(self, *columns: str) -> DataFrame:
        """Some gold columns, checkpointed for statistics that pass over them several times.

        Choosing the columns first leaves out the joins and windows that none of them needs.
        """
        return materialize(self.gold.select(*columns))
