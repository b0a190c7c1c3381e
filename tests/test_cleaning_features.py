"""Cleaning rules, window features and gold columns on small frames built by the tests."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from voltaic.operators.cleaning import clean_demand, clean_generation, clean_weather
from voltaic.operators.features import build_gold, demand_window_features, hourly_fuel_mix
from voltaic.operators.reports import top_demand_spikes
from voltaic.schemas import BRONZE_DEMAND, BRONZE_GENERATION, BRONZE_WEATHER, GOLD_COLUMNS, WEATHER_MEASURES

T0 = datetime(2024, 1, 1, 0, 0)
LANDED = datetime(2024, 1, 3, 6, 0)


def hour(i):
    return T0 + timedelta(hours=i)


def demand(spark, rows):
    return spark.createDataFrame(rows, BRONZE_DEMAND)


def gen(spark, rows):
    return spark.createDataFrame(rows, BRONZE_GENERATION)


def weather(spark, rows):
    return spark.createDataFrame(rows, BRONZE_WEATHER)


def wx(ts, region="CAL", t=10.0, app=9.0, rad=100.0, wind=3.0, wdir=180.0, cloud=50.0, prec=0.0, hum=50.0,
       at=LANDED):
    return (ts, region, t, app, rad, wind, wdir, cloud, prec, hum, at, "OPEN_METEO")


def test_demand_rules(spark):
    rows = [
        (hour(0), "CAL", 0.0, LANDED, "EIA_API"),
        (hour(1), "CAL", float("nan"), LANDED, "EIA_API"),
        (hour(2), "CAL", -5.0, LANDED, "EIA_API"),
        (hour(3), "CAL", 10.0, LANDED + timedelta(days=1), "EIA_API"),
        (hour(3), "CAL", 12.0, LANDED, "EIA_API"),
        (hour(3), "CAL", 11.0, LANDED, "EIA_API"),
        (hour(4), "cal", 7.0, LANDED, "EIA_API"),
        (hour(4), None, 7.0, LANDED, "EIA_API"),
        (None, "CAL", 7.0, LANDED, "EIA_API"),
        (hour(5), "CAL", 9.0, LANDED, "EIA_API"),
        (hour(5), "CAL", 9.0, LANDED, "EIA_API"),
    ]
    out = {(r.timestamp, r.region): r for r in clean_demand(demand(spark, rows)).collect()}
    assert set(out) == {(hour(3), "CAL"), (hour(4), "cal"), (hour(5), "CAL")}
    assert out[(hour(3), "CAL")].demand_mwh == 11.0
    r = out[(hour(5), "CAL")]
    assert (r.hour_of_day, r.day_of_week, r.month_of_year) == (5, 2, 1)


def test_generation_rules(spark):
    rows = [
        (hour(0), "CAL", "NG", -100.0, LANDED, "EIA_API"),
        (hour(0), "CAL", "BAT", -100.5, LANDED, "EIA_API"),
        (hour(0), "CAL", "OIL", None, LANDED, "EIA_API"),
        (hour(0), "CAL", "SUN", 10.0, LANDED, "EIA_API"),
        (hour(0), "CAL", " sun", 5.0, LANDED, "EIA_API"),
        (hour(0), "CAL", None, 5.0, LANDED, "EIA_API"),
    ]
    out = sorted((r.fuel_type, r.is_renewable, r.generation_mwh) for r in clean_generation(gen(spark, rows)).collect())
    assert out == [("NG", 0, -100.0), ("SUN", 0, 5.0), ("SUN", 1, 10.0)]
    mix = hourly_fuel_mix(clean_generation(gen(spark, rows))).first()
    assert mix.solar_gen_mwh == 15.0 and mix.renewable_gen_mwh == 10.0
    assert mix.total_gen_mwh == -85.0 and mix.renewable_pct == 0.0


def test_weather_rules(spark):
    rows = [
        wx(hour(0), t=-50.0), wx(hour(1), t=60.0), wx(hour(2), t=60.25),
        wx(hour(3), wind=5.0, rad=200.0), wx(hour(4), wind=15.0), wx(hour(5), wind=30.0),
        wx(hour(6), hum=100.5), wx(hour(7), rad=-0.4), wx(hour(8), wind=-1.0),
        wx(hour(9), t=None, prec=None),
    ]
    rows = [r[:8] + (None,) + r[9:] for r in rows]
    out = {r.timestamp: r for r in clean_weather(weather(spark, rows)).collect()}
    assert set(out) == {hour(i) for i in (0, 1, 3, 4, 5, 9)}
    assert out[hour(0)].precipitation == 0.0
    assert out[hour(3)].wind_category == "light" and out[hour(3)].is_sunny == 0
    assert out[hour(4)].wind_category == "moderate" and out[hour(5)].wind_category == "strong"
    assert out[hour(9)].temperature_2m == 10.0


def test_weather_dedup_prefers_earliest_then_values(spark):
    rows = [
        wx(hour(0), t=12.0, at=LANDED + timedelta(hours=1)),
        wx(hour(0), t=None, at=LANDED),
        wx(hour(0), t=11.0, at=LANDED),
    ]
    out = clean_weather(weather(spark, rows)).collect()
    assert len(out) == 1 and out[0].temperature_2m == 11.0


def series(spark, n, region="CAL", skip=()):
    rows = [(hour(i), region, 100.0 + i, LANDED, "EIA_API") for i in range(n) if i not in skip]
    return clean_demand(demand(spark, rows))


def test_windows_count_rows_not_hours(spark):
    w = {r.timestamp: r for r in demand_window_features(series(spark, 30, skip=(5,))).collect()}
    assert w[hour(6)].demand_lag_1h == 104.0
    assert w[hour(0)].demand_roll_std_6h is None and w[hour(0)].demand_lag_1h is None
    assert w[hour(1)].demand_roll_mean_6h == 100.5


def test_warmup_and_joins(spark):
    d168, d169 = series(spark, 168, "NE"), series(spark, 169, "NW")
    g = gen(spark, [(hour(168), "NW", "WND", 0.0, LANDED, "EIA_API")])
    w = weather(spark, [])
    gold = build_gold(d168.unionByName(d169), clean_generation(g), clean_weather(w))
    rows = gold.collect()
    assert gold.columns == GOLD_COLUMNS
    assert len(rows) == 1 and rows[0].region == "NW"
    r = rows[0]
    assert r.renewable_pct == 0.0 and r.total_gen_mwh == 0.0
    assert r.heating_degrees == 0.0 and r.cooling_degrees == 0.0 and r.temperature_2m is None
    assert r.region_NW == 1 and r.region_CAL == 0


def test_gold_calendar_flags(spark):
    d = series(spark, 200)
    gold = {r.hour_of_day: r for r in build_gold(d, clean_generation(gen(spark, [])), clean_weather(weather(spark, []))).collect()}
    assert [gold[h].is_peak_hour for h in (6, 7, 10, 11, 16, 17, 21, 22)] == [0, 1, 1, 0, 0, 1, 1, 0]
    assert gold[18].hour_cos == 0.0 and gold[6].hour_sin == 1.0
    assert all(r.renewable_pct is None for r in gold.values())


def test_spike_threshold_is_strict(spark):
    rows = [(hour(i), "CAL", 100.0, LANDED, "EIA_API") for i in range(200)]
    d = clean_demand(demand(spark, rows))
    gold = build_gold(d, clean_generation(gen(spark, [])), clean_weather(weather(spark, [])))
    fake = gold.withColumn("demand_vs_roll_mean", F.when(F.col("hour_of_day") == 3, 1.3).otherwise(1.31))
    got = top_demand_spikes(fake).collect()
    assert len(got) == 20 and all(r.anomaly_ratio == 1.31 for r in got)
    assert [r.timestamp for r in got] == sorted(r.timestamp for r in got)


def test_later_rows_never_change_earlier_windows(spark):
    a = {r.timestamp: r for r in demand_window_features(series(spark, 60)).collect()}
    b = {r.timestamp: r for r in demand_window_features(series(spark, 80)).collect()}
    assert all(a[t] == b[t] for t in a)


def test_all_null_measure_fills_zero(spark):
    rows = [wx(hour(i)) for i in range(3)]
    rows = [r[:8] + (None,) + r[9:] for r in rows]
    out = clean_weather(weather(spark, rows)).collect()
    assert {r.precipitation for r in out} == {0.0}
    assert set(WEATHER_MEASURES) <= set(out[0].asDict())


def test_weather_median_rank_bound(spark, data_dir):
    from voltaic.operators.cleaning import impute_median, keep_first_landing, nulls_last, weather_medians
    from voltaic.sources.landed import read_landed

    raw = read_landed(spark, data_dir, "weather_readings")
    order = [F.col("ingested_at")]
    for m in WEATHER_MEASURES:
        order += nulls_last(m)
    kept = keep_first_landing(
        raw.dropna(subset=["timestamp", "region"]), ["timestamp", "region"], order,
        WEATHER_MEASURES + ["ingested_at", "source"],
    )
    kept = kept.withColumns({m: F.when(~F.isnan(m), F.col(m)) for m in WEATHER_MEASURES}).cache()
    meds = weather_medians(kept).first()
    n_rows = kept.count()
    for m in WEATHER_MEASURES:
        vals = kept.where(F.col(m).isNotNull())
        n = vals.count()
        if n == 0:
            assert meds[m] == 0.0
            continue
        raw_med = vals.agg(F.percentile_approx(m, 0.5, 10_000)).first()[0]
        lt = vals.where(F.col(m) < raw_med).count()
        le = vals.where(F.col(m) <= raw_med).count()
        target = 0.5 * n
        assert lt - 0.01 * n_rows <= target <= le + 0.01 * n_rows, m
        assert meds[m] == round(raw_med, 2) or abs(meds[m] - raw_med) <= 0.005 + 1e-9
    filled = impute_median(kept).where(F.col("temperature_2m").isNull()).count()
    assert filled == 0
