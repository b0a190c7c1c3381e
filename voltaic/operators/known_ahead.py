"""Training rows that hold only what was known when the forecast was due.

Every landed value has two times: the hour it is about and the time it landed.
A value for hour h that is used d hours later was known in time if it landed
by h + d less the forecast's lead. So which landing counts is decided for each
landed hour on its own, and a join on equal keys finds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.columns import hours
from voltaic.operators.cleaning import clean_demand

LEAD_HOURS = 24
DEMAND_LAGS = (48, 168)
FORECAST_MEASURES = ("temperature_2m", "shortwave_radiation", "wind_speed_10m", "cloud_cover")


def known_values(landed: DataFrame, measures: dict[str, tuple[str, Column]], ahead: int, lead: int) -> DataFrame:
    """For each hour ``ahead`` hours after a landed one, the latest landing known ``lead`` hours before it.

    ``measures`` gives for each result its column and which values count. The
    result is a struct of landing time and negated value, so that the greatest
    is the latest landing and, of equal times, the lowest value.
    """
    at = F.col("timestamp") + hours(ahead)
    in_time = landed.where((F.col("ingested_at") <= at - hours(lead)) & F.col("region").isNotNull())
    candidate = {
        name: F.when(usable & ~F.isnan(column), F.struct("ingested_at", (-F.col(column)).alias("negated"))).alias(name)
        for name, (column, usable) in measures.items()
    }
    return in_time.select(at.alias("timestamp"), "region", *candidate.values())


def day_ahead_training_set(demand: DataFrame, weather: DataFrame, lead: int = LEAD_HOURS) -> DataFrame:
    """Each clean demand hour as the label of what was known ``lead`` hours before it.

    ``demand`` and ``weather`` are landed readings. Each value is looked up on
    its own and is null when nothing was known. Regions match by exact text.
    """
    past = [known_values(demand, {f"demand_{lag}h": ("demand_mwh", F.col("demand_mwh") > 0)}, lag, lead) for lag in DEMAND_LAGS]
    forecasts = known_values(weather, {m: (m, F.col(m).isNotNull()) for m in FORECAST_MEASURES}, 0, lead)
    candidates = forecasts
    for part in past:
        candidates = candidates.unionByName(part, allowMissingColumns=True)
    names = [*[f"demand_{lag}h" for lag in DEMAND_LAGS], *FORECAST_MEASURES]
    known = candidates.groupBy("timestamp", "region").agg(*[F.max(n).alias(n) for n in names])
    labels = clean_demand(demand).select("timestamp", "region", (F.col("timestamp") - hours(lead)).alias("issued_at"), F.col("demand_mwh").alias("label"))
    return labels.join(known, ["timestamp", "region"], "left").select(
        "timestamp", "region", "issued_at", "label", *[(-F.col(f"{n}.negated")).alias(n) for n in names]
    )
