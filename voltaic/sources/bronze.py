"""Bronze loads: decode a table of landed payloads and merge it into a bronze table.

A bronze table is the landed readings plus every appended load (see
``tables``). A load inserts only keys the table lacks and never updates, so
provisional values and forecasts stay as first landed; silver cleaning picks
the earliest landing of each key.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.schemas import (
    BRONZE_DEMAND,
    BRONZE_GENERATION,
    BRONZE_LOAD,
    BRONZE_WEATHER,
    SOURCE_EIA,
    SOURCE_LOAD,
    SOURCE_WEATHER,
    WEATHER_MEASURES,
)
from voltaic.sources.decoders import (
    decode_demand,
    decode_generation,
    decode_load_xml,
    decode_weather,
    stamp_ingestion,
    stitch_weather,
)
from voltaic.sources.tables import bronze_view, merge_new_rows


def time_bounded(target: DataFrame, batch: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Restrict the target scan to the batch's time range (two scalars, read eagerly).

    Only target rows inside the range can share a key with the batch, and the
    literal bounds reach the Parquet scan as pushed filters.
    """
    lo, hi = batch.agg(F.min(time_col), F.max(time_col)).first()
    if lo is None:
        return target.limit(0)
    return target.where(F.col(time_col).between(F.lit(lo), F.lit(hi)))


def merge_into_bronze(batch: DataFrame, landed: DataFrame, path: str, keys: list[str],
                      schema: T.StructType, load: str) -> DataFrame:
    target = bronze_view(landed, path, schema, exclude_load=load)
    return merge_new_rows(batch, time_bounded(target, batch), keys, path, load, schema)


def empty_landed(spark, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def load_demand(payloads: DataFrame, landed: DataFrame, path: str, load: str) -> DataFrame:
    batch = stamp_ingestion(decode_demand(payloads).select("timestamp", "region", "demand_mwh"), SOURCE_EIA)
    return merge_into_bronze(batch, landed, path, ["timestamp", "region"], BRONZE_DEMAND, load)


def load_generation(payloads: DataFrame, landed: DataFrame, path: str, load: str) -> DataFrame:
    batch = decode_generation(payloads).select("timestamp", "region", "fuel_type", "generation_mwh")
    batch = stamp_ingestion(batch, SOURCE_EIA)
    return merge_into_bronze(batch, landed, path, ["timestamp", "region", "fuel_type"], BRONZE_GENERATION, load)


def load_weather(payloads: DataFrame, landed: DataFrame, path: str, load: str) -> DataFrame:
    stitched = stitch_weather(decode_weather(payloads)).select("timestamp", "region", *WEATHER_MEASURES)
    batch = stamp_ingestion(stitched, SOURCE_WEATHER)
    return merge_into_bronze(batch, landed, path, ["timestamp", "region"], BRONZE_WEATHER, load)


def load_zone_load(documents: DataFrame, landed: DataFrame, path: str, load: str) -> DataFrame:
    batch = stamp_ingestion(decode_load_xml(documents).select("timestamp", "country", "load_mw"), SOURCE_LOAD)
    return merge_into_bronze(batch, landed, path, ["timestamp", "country"], BRONZE_LOAD, load)


def lookback_window(as_of: datetime, days_back: int) -> tuple[datetime, datetime]:
    """[h − days_back days, h] with h the as-of time truncated to the hour."""
    h = as_of.replace(minute=0, second=0, microsecond=0)
    return h - timedelta(days=days_back), h


def date_window(as_of: datetime, days_back: int, days_forward: int = 0) -> tuple[datetime, datetime]:
    """Whole UTC dates from ``days_back`` before the as-of date to ``days_forward`` after, as [start, end)."""
    d = as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    return d - timedelta(days=days_back), d + timedelta(days=days_forward + 1)


def lookback_filter(df: DataFrame, as_of: datetime, days_back: int, days_forward: int | None = None,
                    time_col: str = "timestamp") -> DataFrame:
    """Rows of the lookback window: hour-aligned [h − days_back, h] for hourly feeds, or whole
    dates up to ``days_forward`` days ahead when ``days_forward`` is given (weather)."""
    t = F.col(time_col)
    if days_forward is None:
        lo, hi = lookback_window(as_of, days_back)
        return df.where(t.between(F.lit(lo), F.lit(hi)))
    lo, hi = date_window(as_of, days_back, days_forward)
    return df.where((t >= F.lit(lo)) & (t < F.lit(hi)))


def recent_demand_batch(payloads: DataFrame, as_of: datetime, days_back: int) -> DataFrame:
    """Decoded demand rows inside the lookback window.

    Payloads whose requested window cannot overlap it are skipped before decoding.
    """
    lo, hi = lookback_window(as_of, days_back)
    relevant = payloads.where((F.col("window_end") > F.lit(lo)) & (F.col("window_start") <= F.lit(hi)))
    rows = lookback_filter(decode_demand(relevant), as_of, days_back)
    return rows.select("timestamp", "region", "demand_mwh")


def load_recent_demand(payloads: DataFrame, landed: DataFrame, path: str, load: str,
                       as_of: datetime, days_back: int) -> DataFrame:
    batch = stamp_ingestion(recent_demand_batch(payloads, as_of, days_back), SOURCE_EIA)
    return merge_into_bronze(batch, landed, path, ["timestamp", "region"], BRONZE_DEMAND, load)
