"""Streams restart from their checkpoints and end equal to the batch jobs, late rows included."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from voltaic.operators.cleaning import clean_demand, clean_generation
from voltaic.operators.features import demand_window_features, hourly_fuel_mix
from voltaic.schemas import BRONZE_DEMAND, BRONZE_GENERATION
from voltaic.streaming import demand_spikes, fuel_mix

T0 = datetime(2024, 1, 1)


def landed_generation(spark):
    rows = []
    for h in range(30):
        ts = T0 + timedelta(hours=h)
        rows.append((ts, "CAL", "SUN", float(h), T0 + timedelta(days=1), "EIA_API"))
        rows.append((ts, "CAL", "NG", 100.0, T0 + timedelta(days=1), "EIA_API"))
        rows.append((ts, "CAL", "NG", 100.0, T0 + timedelta(days=1), "EIA_API"))
    late = T0 + timedelta(days=9)
    rows.append((T0 + timedelta(hours=3), "CAL", "WND", 50.0, late, "EIA_API"))
    rows.append((T0 + timedelta(hours=4), "CAL", "NG", 1.0, T0 + timedelta(hours=12), "EIA_API"))
    return spark.createDataFrame(rows, BRONZE_GENERATION)


def two_phase(spark, df, base, start, current):
    early = df.where(F.col("ingested_at") < T0 + timedelta(days=2))
    rest = df.where(F.col("ingested_at") >= T0 + timedelta(days=2))
    early.coalesce(1).write.mode("append").parquet(f"{base}/landing")
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/landing")
    start(stream, f"{base}/out", f"{base}/ckpt").awaitTermination()
    mid = current(spark, f"{base}/out").count()
    rest.coalesce(1).write.mode("append").parquet(f"{base}/landing")
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/landing")
    start(stream, f"{base}/out", f"{base}/ckpt").awaitTermination()
    return mid, current(spark, f"{base}/out")


def test_fuel_mix_stream_restart_matches_batch(spark, scratch):
    df = landed_generation(spark)
    mid, out = two_phase(spark, df, scratch, fuel_mix.start_fuel_mix_stream, fuel_mix.current_fuel_mix)
    expected = hourly_fuel_mix(clean_generation(df))
    assert mid > 0
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
    row = out.where(F.col("timestamp") == T0 + timedelta(hours=3)).first()
    assert row.wind_gen_mwh == 50.0


def run_once(start, df, base):
    """Land all rows and return the stream's query after it has taken them."""
    df.coalesce(1).write.parquet(f"{base}/landing")
    query = start(df.sparkSession.readStream.schema(df.schema).parquet(f"{base}/landing"), f"{base}/out", f"{base}/ckpt")
    query.awaitTermination()
    return query


def test_fuel_mix_stream_holds_no_state(spark, scratch):
    query = run_once(fuel_mix.start_fuel_mix_stream, landed_generation(spark), scratch)
    assert query.lastProgress["numInputRows"] and not query.lastProgress["stateOperators"]


def test_spike_stream_holds_no_state(spark, scratch):
    rows = [(T0 + timedelta(hours=h), "CAL", 100.0, T0 + timedelta(days=1), "EIA_API") for h in range(30)]
    query = run_once(demand_spikes.start_spike_stream, spark.createDataFrame(rows, BRONZE_DEMAND), scratch)
    assert query.lastProgress["numInputRows"] and not query.lastProgress["stateOperators"]


def test_spike_stream_retracts(spark, scratch):
    day1, day3 = T0 + timedelta(days=1), T0 + timedelta(days=3)
    rows = [(T0 + timedelta(hours=h), "CAL", 200.0 if h == 40 else 100.0, day1, "EIA_API")
            for h in range(60) if not 30 <= h < 40]
    rows += [(T0 + timedelta(hours=h), "CAL", 300.0, day3, "EIA_API") for h in range(30, 40)]
    df = spark.createDataFrame(rows, BRONZE_DEMAND)
    mid, out = two_phase(spark, df, scratch, demand_spikes.start_spike_stream, demand_spikes.current_spikes)
    assert mid == 1
    cols = ["timestamp", "region", "demand_mwh", "demand_roll_mean_24h", "demand_vs_roll_mean"]
    batch = demand_window_features(clean_demand(df)).where("demand_vs_roll_mean > 1.3").select(*cols)
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0
    assert out.where(F.col("timestamp") == T0 + timedelta(hours=40)).count() == 0
