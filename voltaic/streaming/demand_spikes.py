"""Streaming demand-spike alerts with retraction when late rows change a window.

Each micro-batch:

1. appends its rows that pass the silver rules to a log;
2. for each touched region, takes t0 = its earliest landed hour and recomputes
   the trailing windows from a start that leaves at least 23 rows before t0
   (t0 − 14 days when that holds, else the series start), so every row at or
   after t0 gets an exact 24-row window;
3. writes the alerts at or after t0 to an alert log, and t0 beside it, which
   takes back all earlier alerts of the region from t0 on.

The current alerts are those that no later micro-batch took back. No state is
held in memory between micro-batches.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltaic.functions import nan_to_null
from voltaic.operators.cleaning import DEMAND_MIN_EXCLUSIVE, keep_first_landing
from voltaic.operators.features import SPIKE_RATIO, demand_ratio_exprs, trailing
from voltaic.streaming.changelog import read_log, write_batch

LOOKBACK = timedelta(days=14)
FRAME_ROWS = 24

#: Rows of the log for each task that sorts them.
TASK_ROWS = 500_000

SILVER_SCHEMA = "timestamp timestamp, region string, demand_mwh double, ingested_at timestamp"
ALERT_SCHEMA = (
    "timestamp timestamp, region string, demand_mwh double, demand_roll_mean_24h double, demand_vs_roll_mean double"
)
RECOMPUTED_SCHEMA = "region string, since timestamp"


def valid_landings(readings: DataFrame) -> DataFrame:
    """Landed rows that pass the silver rules."""
    d = nan_to_null(F.col("demand_mwh").try_cast("double"))
    rows = readings.select(
        F.col("timestamp").try_cast("timestamp").alias("timestamp"), "region", d.alias("demand_mwh"), "ingested_at"
    ).dropna(subset=["timestamp", "region", "demand_mwh"])
    return rows.where(F.col("demand_mwh") > DEMAND_MIN_EXCLUSIVE)


def window_starts(log: DataFrame, since: DataFrame) -> DataFrame:
    """From when on a region's rows are needed for exact windows from ``since`` on; null: from its first row."""
    start = F.col("since") - F.expr(f"INTERVAL {LOOKBACK.days} DAYS")
    earlier = log.join(since, "region").where((F.col("timestamp") >= start) & (F.col("timestamp") < F.col("since")))
    hours = earlier.groupBy("region").agg(F.count_distinct("timestamp").alias("_hours"))
    return since.join(hours, "region", "left").select(
        "region", "since", F.when(F.col("_hours") >= FRAME_ROWS - 1, start).alias("_start")
    )


def alerts_since(log: DataFrame, since: DataFrame) -> DataFrame:
    """The alerts of each region at or after its ``since``.

    All rows of a region go to one task, where one sort serves both the choice
    of the first landing and the windows. The number of tasks grows with the log.
    """
    tasks = max(int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(log.count() / TASK_ROWS))
    needed = log.join(window_starts(log, since), "region").where(F.col("_start").isNull() | (F.col("timestamp") >= F.col("_start")))
    rows = keep_first_landing(
        needed.repartition(tasks, "region"), ["region", "timestamp"], [F.col("ingested_at"), F.col("demand_mwh")], ["demand_mwh", "since"]
    )
    feats = rows.withColumn(
        "demand_roll_mean_24h", F.round(F.avg("demand_mwh").over(trailing(FRAME_ROWS)), 1)
    ).withColumns(demand_ratio_exprs())
    found = feats.where((F.col("timestamp") >= F.col("since")) & (F.col("demand_vs_roll_mean") > SPIKE_RATIO))
    return found.select("timestamp", "region", "demand_mwh", "demand_roll_mean_24h", "demand_vs_roll_mean")


def start_spike_stream(readings: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    silver_path = f"{out_dir}/silver_log"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, silver_path, batch_id)
        log = read_log(spark, silver_path, spark.createDataFrame([], SILVER_SCHEMA).schema)
        landed = log.where(F.col("batch_id") == batch_id)
        since = landed.groupBy("region").agg(F.min("timestamp").alias("since"))
        write_batch(since, f"{out_dir}/recomputed_log", batch_id)
        write_batch(alerts_since(log.drop("batch_id"), since), f"{out_dir}/alert_log", batch_id)

    writer = (
        valid_landings(readings).writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_spikes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts that no later micro-batch took back."""
    alerts = read_log(spark, f"{out_dir}/alert_log", spark.createDataFrame([], ALERT_SCHEMA).schema).alias("alert")
    later = read_log(spark, f"{out_dir}/recomputed_log", spark.createDataFrame([], RECOMPUTED_SCHEMA).schema).alias("later")
    taken_back = F.expr(
        "alert.region = later.region and later.batch_id > alert.batch_id and later.since <= alert.timestamp"
    )
    return alerts.join(later, taken_back, "left_anti").drop("batch_id")
