"""Streaming demand ingest that keeps one row per new (timestamp, region), whatever the arrival order.

Landings are decoded as they arrive (stateless) and a streaming ``min``
keeps, per key, the element of the earliest-fetched landing (ties: smaller
response id, then earlier element). Each micro-batch drops the updated keys
already present in the landed readings, scanning only the batch's time
range, and writes the rest to a change log; the bronze appends are its best
entry per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltaic.schemas import SOURCE_EIA
from voltaic.sources.bronze import time_bounded
from voltaic.sources.decoders import decode_demand
from voltaic.streaming.changelog import read_log, write_batch

LOG_SCHEMA = "timestamp timestamp, region string, demand_mwh double, fetched_at timestamp, response_id bigint, element int"


def best_landing(payloads: DataFrame) -> DataFrame:
    """Streaming state: per decoded key, the element of the earliest-fetched landing."""
    decoded = decode_demand(payloads)
    order = F.struct("fetched_at", "response_id", "element", "demand_mwh")
    return decoded.groupBy("timestamp", "region").agg(F.min(order).alias("w")).select(
        "timestamp", "region",
        F.col("w.demand_mwh").alias("demand_mwh"), F.col("w.fetched_at").alias("fetched_at"),
        F.col("w.response_id").alias("response_id"), F.col("w.element").alias("element"),
    )


def start_demand_ingest_stream(payloads: DataFrame, landed_readings: DataFrame, out_dir: str,
                               checkpoint: str, available_now: bool = True) -> StreamingQuery:
    log_path = f"{out_dir}/bronze_log"

    def apply(batch: DataFrame, batch_id: int) -> None:
        keys = ["timestamp", "region"]
        known = time_bounded(landed_readings.select(*keys), batch)
        fresh = batch.join(known, keys, "left_anti")
        write_batch(fresh.withColumn("ingested_at", F.current_timestamp()), log_path, batch_id)

    writer = (
        best_landing(payloads).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_appends(spark: SparkSession, out_dir: str) -> DataFrame:
    """Bronze demand appends: for each key, the row of the best landing seen so far."""
    schema = spark.createDataFrame([], LOG_SCHEMA + ", ingested_at timestamp").schema
    log = read_log(spark, f"{out_dir}/bronze_log", schema)
    order = F.struct("fetched_at", "response_id", "element", "demand_mwh", "ingested_at")
    best = log.groupBy("timestamp", "region").agg(F.min(order).alias("w"))
    return best.select(
        "timestamp", "region", F.col("w.demand_mwh").alias("demand_mwh"),
        F.col("w.ingested_at").alias("ingested_at"), F.lit(SOURCE_EIA).alias("source"),
    )
