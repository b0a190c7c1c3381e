"""Which requests a load must send to the weather service."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The archive has observed values up to this many days before today; the forecast endpoint covers the days since.
ARCHIVE_DELAY_DAYS = 7


def region_coordinates(regions: DataFrame, given: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Latitude and longitude of every region of the table or of ``given``; null where unknown.

    Given coordinates replace the table's only as a pair.
    """
    clean = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None))
    known = regions.groupBy("region").agg(F.first(F.struct(clean("latitude").alias("latitude"), clean("longitude").alias("longitude"))).alias("known"))
    rows = [(r, *map(lambda x: None if x is None else float(x), pair)) for r, pair in given.items()]
    own = regions.sparkSession.createDataFrame(rows, "region string, own_latitude double, own_longitude double")
    # The given pairs are a parameter of the job, so they are few.
    both = known.join(F.broadcast(own), "region", "left").unionByName(
        own.join(known, "region", "left_anti"), allowMissingColumns=True
    )
    pair = clean("own_latitude").isNotNull() & clean("own_longitude").isNotNull()
    return both.select(
        "region",
        F.when(pair, F.col("own_latitude")).otherwise(F.col("known.latitude")).alias("latitude"),
        F.when(pair, F.col("own_longitude")).otherwise(F.col("known.longitude")).alias("longitude"),
    )


def weather_requests(coordinates: DataFrame, as_of: datetime, days_back: int, days_forward: int) -> DataFrame:
    """One request per region and endpoint, with the dates to ask for, both included.

    The archive is asked for the days that it has observed, the forecast
    endpoint for those since and to come. Regions without coordinates are left out.
    """
    day = F.lit(as_of.date())
    recent = min(days_back, ARCHIVE_DELAY_DAYS)
    spans = [("forecast", -recent, days_forward)]
    if days_back > ARCHIVE_DELAY_DAYS:
        spans.append(("archive", -days_back, -ARCHIVE_DELAY_DAYS))
    requests = [
        F.struct(F.lit(e).alias("endpoint"), F.date_add(day, start).alias("start_date"), F.date_add(day, end).alias("end_date"))
        for e, start, end in spans
    ]
    placed = coordinates.where("latitude is not null and longitude is not null")
    return placed.select("region", "latitude", "longitude", F.inline(F.array(*requests))).select(
        "region", "endpoint", "latitude", "longitude", "start_date", "end_date"
    )
