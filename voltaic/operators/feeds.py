"""Reports on the decoded feeds themselves: zone load by day and weather forecast skill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zone_load_daily(load_points: DataFrame) -> DataFrame:
    """Per zone and UTC date: number of load points and mean (1 place), peak and minimum load."""
    return (
        load_points.groupBy("country", F.to_date("timestamp").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.round(F.avg("load_mw"), 1).alias("mean_load_mw"),
            F.max("load_mw").alias("peak_load_mw"),
            F.min("load_mw").alias("min_load_mw"),
        )
        .orderBy("country", "date")
    )


def forecast_skill(decoded_weather: DataFrame, measure: str = "temperature_2m") -> DataFrame:
    """Error of forecast values against the latest archive value of the same hour, by lead day.

    Lead day d holds forecasts made 24·(d−1) to 24·d hours ahead of their
    hour. Archive values are the most recent archive fetch of each hour.
    """
    arch = (
        decoded_weather.where((F.col("endpoint") == "archive") & F.col(measure).isNotNull())
        .groupBy("region", "timestamp")
        .agg(F.max(F.struct("fetched_at", measure)).alias("_a"))
        .select("region", "timestamp", F.col(f"_a.{measure}").alias("observed"))
    )
    lead_h = (F.unix_timestamp("timestamp") - F.unix_timestamp("fetched_at")) / 3600.0
    fc = decoded_weather.where(
        (F.col("endpoint") == "forecast") & F.col(measure).isNotNull() & (F.col("timestamp") > F.col("fetched_at"))
    ).select("region", "timestamp", F.col(measure).alias("forecast"), F.ceil(lead_h / 24).cast("int").alias("lead_day"))
    err = F.col("forecast") - F.col("observed")
    return (
        fc.join(arch, ["region", "timestamp"])
        .groupBy("region", "lead_day")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.round(F.avg(F.abs(err)), 2).alias("mae"),
            F.round(F.avg(err), 2).alias("bias"),
        )
        .orderBy("region", "lead_day")
    )
