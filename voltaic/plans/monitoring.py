"""Jobs that watch the landed data and look for unusual hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.ml import anomalies
from voltaic.ml.split import assemble_features, chronological_split
from voltaic.operators.cleaning import clean_demand
from voltaic.operators.monitoring import distribution_drift, hour_gaps, value_revisions
from voltaic.plans.ingest import BronzeLake
from voltaic.plans.layers import Layers
from voltaic.schemas import KEY, MODEL_FEATURES
from voltaic.session import lake_dir, materialize
from voltaic.sources.decoders import decode_demand
from voltaic.sources.tables import overwrite_table

ANOMALY_FEATURES = ["to_last_hour", "to_last_day", "to_last_week", "demand_vs_roll_mean"]


def demand_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of hours that a region still lacks after a load, to be fetched again."""
    lake = BronzeLake(spark, data_dir, "demand_gaps")
    lake.ingest_demand()
    return hour_gaps(clean_demand(lake.demand()), lake.landed("grid_regions"))


def demand_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand hours whose value was changed after it was first published."""
    layers = Layers(spark, data_dir)
    stored = layers.landed("demand_readings").withColumnRenamed("ingested_at", "landed_at")
    answered = decode_demand(layers.landed("demand_payloads")).withColumnRenamed("fetched_at", "landed_at")
    columns = ["timestamp", "region", "demand_mwh", "landed_at"]
    return value_revisions(stored.select(columns).unionByName(answered.select(columns)))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature, and demand itself, has moved between the training and the test period."""
    split = chronological_split(assemble_features(Layers(spark, data_dir).gold)).withColumnRenamed("label", "demand_mwh")
    rows = split.select((F.col("split") == "train").alias("is_train"), "demand_mwh", *MODEL_FEATURES)
    return distribution_drift(materialize(rows), [*MODEL_FEATURES, "demand_mwh"], "is_train")


def grid_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand hours scored by an isolation forest on their ratios to earlier demand; the forest is saved."""
    demand = F.col("demand_mwh")
    ratios = [demand / F.col(f"demand_lag_{lag}") for lag in ("1h", "24h", "168h")]
    windows = Layers(spark, data_dir).demand_windows.dropna(subset=["demand_lag_1h", "demand_lag_24h", "demand_lag_168h"])
    rows = windows.select(*KEY, demand, *[r.alias(n) for r, n in zip(ratios, ANOMALY_FEATURES)], "demand_vs_roll_mean")
    rows = materialize(rows)
    total = rows.count()
    if not total:
        return rows.select(*KEY, demand, F.lit(0.0).alias("score"), F.lit(False).alias("is_anomaly"))
    forest = overwrite_table(anomalies.fit_forest(rows, KEY, ANOMALY_FEATURES, total), f"{lake_dir(spark, data_dir, 'grid_anomalies')}/forest")
    scored = materialize(anomalies.score_anomalies(rows, forest, ANOMALY_FEATURES, total))
    return anomalies.flag_highest(scored, anomalies.ANOMALY_SHARE, total, KEY).select(*KEY, demand, "score", "is_anomaly")
