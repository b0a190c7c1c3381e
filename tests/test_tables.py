"""Idempotent keyed appends: repeat loads, changed values, duplicates and null keys."""

from datetime import datetime

from voltaic.schemas import BRONZE_DEMAND
from voltaic.sources.tables import bronze_view, merge_new_rows

T = datetime(2024, 1, 1)


def rows(spark, data):
    return spark.createDataFrame([(t, r, v, T, "EIA_API") for t, r, v in data], BRONZE_DEMAND)


def test_merge_semantics(spark, scratch):
    landed = rows(spark, [(datetime(2024, 1, 1, 0), "CAL", 1.0)])
    batch = rows(spark, [
        (datetime(2024, 1, 1, 0), "CAL", 9.0),
        (datetime(2024, 1, 1, 1), "CAL", 2.0),
        (datetime(2024, 1, 1, 1), "CAL", 3.0),
        (None, "CAL", 4.0),
    ])
    path = f"{scratch}/bronze"
    keys = ["timestamp", "region"]
    first = merge_new_rows(batch, bronze_view(landed, path, BRONZE_DEMAND, "L1"), keys, path, "L1", BRONZE_DEMAND)
    got = sorted((r.timestamp, r.demand_mwh) for r in first.collect() if r.timestamp)
    assert got == [(datetime(2024, 1, 1, 1), 2.0), (datetime(2024, 1, 1, 1), 3.0)]
    assert first.count() == 3
    again = merge_new_rows(batch, bronze_view(landed, path, BRONZE_DEMAND, "L1"), keys, path, "L1", BRONZE_DEMAND)
    assert again.count() == 3
    assert bronze_view(landed, path, BRONZE_DEMAND).count() == 4
    other = merge_new_rows(batch, bronze_view(landed, path, BRONZE_DEMAND, "L2"), keys, path, "L2", BRONZE_DEMAND)
    assert other.count() == 1
    kept = [r.demand_mwh for r in bronze_view(landed, path, BRONZE_DEMAND).collect()
            if r.timestamp == datetime(2024, 1, 1, 0)]
    assert kept == [1.0]


def test_lookback_windows(spark, scratch):
    from datetime import timezone

    from voltaic.sources.bronze import lookback_filter
    from voltaic.sources.tables import scan_table

    as_of = datetime(2024, 2, 1, 0, 30, tzinfo=timezone.utc)
    hours = [datetime(2024, 1, 29, 23), datetime(2024, 1, 30, 0), datetime(2024, 2, 1, 0), datetime(2024, 2, 1, 1),
             datetime(2024, 2, 3, 23), datetime(2024, 2, 4, 0)]
    df = spark.createDataFrame([(h,) for h in hours], "timestamp timestamp")
    hourly = [r.timestamp for r in lookback_filter(df, as_of, 2).orderBy("timestamp").collect()]
    assert hourly == [datetime(2024, 1, 30, 0), datetime(2024, 2, 1, 0)]
    dated = [r.timestamp for r in lookback_filter(df, as_of, 2, days_forward=2).orderBy("timestamp").collect()]
    assert dated == hours[1:5]
    df.write.parquet(f"{scratch}/t")
    assert scan_table(spark, f"{scratch}/t", "landed_hours").count() == 6
    assert spark.sql("SELECT count(*) FROM landed_hours").first()[0] == 6


def test_ingest_jobs_are_idempotent(spark, small_dir, scratch):
    from voltaic.plans import ingest

    spark.conf.set("spark.voltaic.lake.dir", f"{scratch}/lake")
    try:
        first = sorted(tuple(r)[:3] for r in ingest.ingest_demand_responses(spark, small_dir).collect())
        second = sorted(tuple(r)[:3] for r in ingest.ingest_demand_responses(spark, small_dir).collect())
        assert first and first == second
        lake = ingest.BronzeLake(spark, small_dir, "ingest_demand_responses")
        landed = lake.landed("demand_readings").count()
        assert lake.demand().count() == landed + len(first)
        keys = {(r.timestamp, r.region) for r in lake.landed("demand_readings").collect()}
        assert not any((t, r) in keys for t, r, _ in first)
        cov = {r.table_name: r for r in ingest.bronze_coverage(spark, small_dir).collect()}
        assert cov["eia_demand"].n == landed + len(first)
        assert cov["entso_load"].n > 0
    finally:
        spark.conf.unset("spark.voltaic.lake.dir")


def test_later_load_keeps_earlier_rows(spark, small_dir, scratch):
    """Landings arrive in two days; the second day's folder holds only its own."""
    from voltaic.plans.ingest import BronzeLake
    from voltaic.sources.landed import read_landed

    payloads = read_landed(spark, small_dir, "demand_payloads")
    last = payloads.agg({"fetched_at": "max"}).first()[0]
    days = {"one": payloads.where(payloads.fetched_at < last), "two": payloads.where(payloads.fetched_at == last)}
    spark.conf.set("spark.voltaic.lake.dir", f"{scratch}/lake")
    try:
        lakes = {}
        for day, landed in days.items():
            landed.write.parquet(f"{scratch}/{day}/demand_payloads.parquet")
            read_landed(spark, small_dir, "demand_readings").limit(0).write.parquet(f"{scratch}/{day}/demand_readings.parquet")
            lakes[day] = BronzeLake(spark, f"{scratch}/{day}", "daily")
            lakes[day].root = f"{scratch}/lake/shared"
        rows = lambda: {tuple(r) for r in lakes["one"].demand().collect()}
        lakes["one"].ingest_demand()
        first = rows()
        lakes["two"].ingest_demand()
        both = rows()
        assert first and first < both
        lakes["one"].ingest_demand()
        lakes["two"].ingest_demand()
        assert rows() == both
    finally:
        spark.conf.unset("spark.voltaic.lake.dir")
