"""Bronze -> silver cleaning.

Each cleaner is a lazy chain of projections, filters and one keyed
aggregation. Deduplication keeps a stable survivor per key with
``min(struct(...))``: the hash aggregate combines map-side, so repeated
landings of a key shrink before the shuffle, and no sort is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions import (
    calendar_parts,
    flag_renewable,
    flag_sunny,
    nan_to_null,
    normalize_fuel,
    wind_category,
)
from voltaic.operators.quantiles import attach_one_row
from voltaic.schemas import WEATHER_MEASURES

# Accuracy of the approximate median used to fill weather gaps: the returned
# value's rank is within 1/accuracy of the row count of the exact median's.
MEDIAN_ACCURACY = 10_000

# Plausible ranges; rows outside (or with an unknown value) are dropped.
DEMAND_MIN_EXCLUSIVE = 0.0
GENERATION_MIN = -100.0
TEMPERATURE_RANGE = (-50.0, 60.0)
HUMIDITY_RANGE = (0.0, 100.0)


def cast_types(df: DataFrame, time_col: str, measures: list[str]) -> DataFrame:
    """Time column to timestamp and measures to double; NaN and bad values become null."""
    return df.withColumns(
        {time_col: F.col(time_col).try_cast("timestamp")}
        | {m: nan_to_null(F.col(m).try_cast("double")) for m in measures}
    )


def drop_null_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.dropna(subset=cols)


def range_filter(df: DataFrame, rules: dict[str, tuple[float | None, float | None]],
                 exclusive_low: tuple[str, ...] = ()) -> DataFrame:
    """Keep rows whose columns lie in their [low, high] bounds (None: unbounded side).

    Columns named in ``exclusive_low`` need a value strictly above the low
    bound. An unknown value fails its test (a comparison with null is not true).
    """
    cond = None
    for c, (lo, hi) in rules.items():
        x = F.col(c)
        parts = []
        if lo is not None:
            parts.append((x > lo) if c in exclusive_low else (x >= lo))
        if hi is not None:
            parts.append(x <= hi)
        for part in parts:
            cond = part if cond is None else cond & part
    return df.where(cond) if cond is not None else df


def keep_first_landing(df: DataFrame, keys: list[str], order: list[Column], carry: list[str]) -> DataFrame:
    """One row per key: the smallest ``order`` tuple wins, ``carry`` columns ride along.

    ``order`` must make the survivor unique up to exact repeats.
    """
    names = [f"_o{i}" for i in range(len(order))]
    packed = F.struct(*[o.alias(n) for o, n in zip(order, names)], *[F.col(c) for c in carry])
    return df.groupBy(*keys).agg(F.min(packed).alias("_w")).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in carry]
    )


def dedup_by_key(df: DataFrame, keys: list[str], order: list[Column], carry: list[str]) -> DataFrame:
    """One row per key, the earliest by ``order``; see ``keep_first_landing``."""
    return keep_first_landing(df, keys, order, carry)


def nulls_last(c: str) -> list[Column]:
    """Sort parts that order a nullable column ascending with nulls after values."""
    return [F.col(c).isNull(), F.col(c)]


def clean_demand(bronze: DataFrame) -> DataFrame:
    """Silver demand: typed, non-null, positive, one row per (timestamp, region), with calendar parts.

    Region text stays as landed, so differently written codes are separate series.
    The surviving row of a key is the earliest landing, then the lowest value.
    """
    df = cast_types(bronze, "timestamp", ["demand_mwh"])
    df = drop_null_keys(df, ["timestamp", "region", "demand_mwh"])
    df = range_filter(df, {"demand_mwh": (DEMAND_MIN_EXCLUSIVE, None)}, exclusive_low=("demand_mwh",))
    df = dedup_by_key(
        df,
        ["timestamp", "region"],
        [F.col("ingested_at"), F.col("demand_mwh")],
        ["demand_mwh", "ingested_at", "source"],
    )
    return df.withColumns(calendar_parts("timestamp")).select(
        "timestamp", "region", "demand_mwh", "ingested_at", "source",
        "hour_of_day", "day_of_week", "month_of_year",
    )


def clean_generation(bronze: DataFrame) -> DataFrame:
    """Silver generation, one row per landed (timestamp, region, fuel code).

    The renewable flag is read from the code as landed and only then is the
    code normalised, so a landed ``" sun"`` becomes ``SUN`` with flag 0 and can
    sit beside a ``SUN`` row of the same hour. All fuels of an hour and region
    share a partition, so that the hourly mix needs no further shuffle.
    """
    df = cast_types(bronze, "timestamp", ["generation_mwh"])
    df = drop_null_keys(df, ["timestamp", "region", "fuel_type", "generation_mwh"])
    df = range_filter(df, {"generation_mwh": (GENERATION_MIN, None)})
    df = df.repartition("timestamp", "region")
    df = dedup_by_key(
        df,
        ["timestamp", "region", "fuel_type"],
        [F.col("ingested_at"), F.col("generation_mwh")],
        ["generation_mwh", "ingested_at", "source"],
    )
    df = df.withColumn("is_renewable", flag_renewable("fuel_type"))
    df = df.withColumn("fuel_type", normalize_fuel("fuel_type"))
    return df.withColumns(calendar_parts("timestamp")).select(
        "timestamp", "region", "fuel_type", "generation_mwh", "ingested_at", "source",
        "is_renewable", "hour_of_day", "day_of_week", "month_of_year",
    )


def weather_medians(df: DataFrame, measures: list[str] = WEATHER_MEASURES,
                    accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """One row of approximate medians, rounded half-even to 2 places, 0.0 when a column is empty.

    A single mergeable sketch aggregation covers all measures.
    """
    meds = [
        F.coalesce(F.bround(F.percentile_approx(m, 0.5, accuracy), 2), F.lit(0.0)).alias(m)
        for m in measures
    ]
    return df.select(*meds)


def impute_median(df: DataFrame, measures: list[str] = WEATHER_MEASURES,
                  accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Fill nulls with the table-wide medians, attached once as a scalar subquery."""
    med = weather_medians(df, measures, accuracy)
    with_med = attach_one_row(df, med, "_med")
    return with_med.withColumns({m: F.coalesce(F.col(m), F.col(f"_med.{m}")) for m in measures}).drop("_med")


def clean_weather(bronze: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Silver weather: dedup, fill gaps with medians, range-check, add categories and calendar.

    Dedup and fill come before the range filter, so medians include rows the
    filter later removes.
    """
    df = cast_types(bronze, "timestamp", WEATHER_MEASURES)
    df = drop_null_keys(df, ["timestamp", "region"])
    order = [F.col("ingested_at")]
    for m in WEATHER_MEASURES:
        order += nulls_last(m)
    df = dedup_by_key(df, ["timestamp", "region"], order, WEATHER_MEASURES + ["ingested_at", "source"])
    df = impute_median(df, WEATHER_MEASURES, accuracy)
    df = range_filter(
        df,
        {
            "temperature_2m": TEMPERATURE_RANGE,
            "relative_humidity_2m": HUMIDITY_RANGE,
            "shortwave_radiation": (0.0, None),
            "wind_speed_10m": (0.0, None),
        },
    )
    df = df.withColumns(
        {"wind_category": wind_category("wind_speed_10m"), "is_sunny": flag_sunny("shortwave_radiation")}
        | calendar_parts("timestamp")
    )
    return df.select(
        "timestamp", "region", *WEATHER_MEASURES, "ingested_at", "source",
        "wind_category", "is_sunny", "hour_of_day", "day_of_week", "month_of_year",
    )
