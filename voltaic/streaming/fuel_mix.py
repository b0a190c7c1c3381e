"""Streaming hourly fuel mix that stays exact under late and repeated landings.

Every micro-batch appends its valid landed rows to a log (no watermark: a
correction may land days late and must still count). The hours that it touched
are then computed anew from all their rows in the log by the batch operators:
first landing per landed fuel code, renewable flag, normalised code, hourly
sums. The result rows go to a change log, one partition per micro-batch. No
state is held in memory between micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltaic.functions import nan_to_null
from voltaic.operators.cleaning import GENERATION_MIN, clean_generation
from voltaic.operators.features import hourly_fuel_mix
from voltaic.schemas import KEY
from voltaic.sources.bronze import time_bounded
from voltaic.streaming.changelog import latest_per_key, read_log, write_batch

MIX_SCHEMA = (
    "timestamp timestamp, region string, total_gen_mwh double, renewable_gen_mwh double, "
    "renewable_pct double, solar_gen_mwh double, wind_gen_mwh double, gas_gen_mwh double, coal_gen_mwh double"
)


def valid_landings(readings: DataFrame) -> DataFrame:
    """Landed rows that pass the row-level silver rules."""
    g = nan_to_null(F.col("generation_mwh").try_cast("double"))
    rows = readings.select(
        F.col("timestamp").try_cast("timestamp").alias("timestamp"), "region", "fuel_type",
        g.alias("generation_mwh"), "ingested_at", "source",
    ).dropna(subset=["timestamp", "region", "fuel_type", "generation_mwh"])
    return rows.where(F.col("generation_mwh") >= GENERATION_MIN)


def mix_of_touched_hours(log: DataFrame, landed: DataFrame) -> DataFrame:
    """The batch fuel mix of every hour and region that has a row in ``landed``, from all rows of the log.

    Only the log's rows in the time range of ``landed`` are read. The join deals
    them out by hour and region, which serves all later steps.
    """
    touched = landed.select(*KEY).distinct()
    return hourly_fuel_mix(clean_generation(time_bounded(log, landed).join(touched.hint("shuffle_hash"), KEY, "left_semi")))


def start_fuel_mix_stream(readings: DataFrame, out_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``readings`` is a streaming DataFrame of landed generation rows."""
    landed_path, mix_path = f"{out_path}/landed_log", f"{out_path}/mix_log"

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, landed_path, batch_id)
        log = read_log(batch.sparkSession, landed_path, batch.schema)
        landed = log.where(F.col("batch_id") == batch_id)
        write_batch(mix_of_touched_hours(log.drop("batch_id"), landed), mix_path, batch_id)

    writer = (
        valid_landings(readings).writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_fuel_mix(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest mix of every hour emitted so far."""
    schema = spark.createDataFrame([], MIX_SCHEMA).schema
    return latest_per_key(read_log(spark, f"{out_path}/mix_log", schema), ["timestamp", "region"])
