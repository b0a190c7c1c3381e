"""Exact quantiles, histograms, correlations and sampling against NumPy on generated numbers."""

import numpy as np
import pytest

from voltaic.operators.quantiles import exact_quantiles
from voltaic.operators.stats import correlation_pairs, histogram, weather_demand_sample

QS = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def frame(spark, groups, values):
    return spark.createDataFrame([(g, v) for g, v in zip(groups, values)], "g string, x double")


@pytest.mark.parametrize("accuracy", [10_000, 20])
def test_exact_quantiles_match_numpy(spark, accuracy):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.integers(0, 50, 400), rng.normal(0, 1, 300)]).astype(float)
    groups = np.array(["a"] * 350 + ["b"] * 349 + ["c"])
    df = frame(spark, groups.tolist(), vals.tolist())
    got = {r.g: r for r in exact_quantiles(df, "x", QS, ["g"], accuracy=accuracy).collect()}
    for g in "abc":
        v = vals[groups == g]
        for name, q in QS.items():
            assert got[g][name] == pytest.approx(np.quantile(v, q), rel=1e-12, abs=1e-12)
    whole = exact_quantiles(df, "x", QS, accuracy=accuracy).first()
    for name, q in QS.items():
        assert whole[name] == pytest.approx(np.quantile(vals, q), rel=1e-12, abs=1e-12)


def test_exact_quantiles_skip_nulls(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 4.0), ("a", 2.0), ("a", 3.0)], "g string, x double")
    r = exact_quantiles(df, "x", QS, ["g"]).first()
    assert (r.p25, r.p50, r.p75) == (1.75, 2.5, 3.25)


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vals = rng.normal(100, 20, 997).round(1)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    rows = histogram(df, "x", 35).orderBy("bin").collect()
    counts, edges = np.histogram(vals, bins=35)
    assert [r["count"] for r in rows] == counts.tolist()
    assert rows[-1].hi == vals.max() and rows[0].lo == vals.min()
    assert sum(r["count"] for r in rows) == len(vals)


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(5.0,)] * 4, "x double")
    rows = histogram(df, "x", 40).collect()
    assert len(rows) == 40
    full = [r for r in rows if r["count"] > 0]
    assert len(full) == 1 and full[0]["count"] == 4 and full[0].lo <= 5.0 < full[0].hi
    counts, _ = np.histogram(np.array([5.0] * 4), bins=40)
    assert [r["count"] for r in sorted(rows, key=lambda r: r.bin)] == counts.tolist()


def test_correlations(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=50)
    b = 2 * a + rng.normal(size=50)
    rows = [(float(x), float(y), 3.0, None if i % 7 == 0 else float(y)) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = {(r.col_a, r.col_b): r.corr for r in correlation_pairs(df, ["a", "b", "c", "d"]).collect()}
    assert len(got) == 16
    assert got[("a", "b")] == pytest.approx(np.corrcoef(a, b)[0, 1], rel=1e-10)
    assert got[("b", "a")] == got[("a", "b")]
    assert got[("a", "c")] is None and got[("c", "c")] is None and got[("a", "a")] == 1.0
    mask = np.array([i % 7 != 0 for i in range(50)])
    assert got[("a", "d")] == pytest.approx(np.corrcoef(a[mask], b[mask])[0, 1], rel=1e-10)


def test_sample_is_repeatable_and_capped(spark):
    from datetime import datetime, timedelta

    rows = [("R%d" % (i % 3), datetime(2024, 1, 1) + timedelta(hours=i), float(i), 1.0, 1.0, 1.0, 1.0)
            for i in range(30)]
    g = spark.createDataFrame(
        rows, "region string, timestamp timestamp, demand_mwh double, temperature_2m double, "
        "wind_speed_10m double, shortwave_radiation double, heating_degrees double",
    )
    a = weather_demand_sample(g, n=10).collect()
    b = weather_demand_sample(g.repartition(5), n=10).collect()
    assert len(a) == 10 and sorted(a) == sorted(b)
    assert len(weather_demand_sample(g, n=100).collect()) == 30


def test_sample_equals_smallest_hashes(spark):
    from datetime import datetime, timedelta

    from pyspark.sql import functions as F

    rows = [("R%d" % (i % 7), datetime(2024, 1, 1) + timedelta(hours=i), float(i), 1.0, 1.0, 1.0, 1.0)
            for i in range(3000)]
    g = spark.createDataFrame(
        rows, "region string, timestamp timestamp, demand_mwh double, temperature_2m double, "
        "wind_speed_10m double, shortwave_radiation double, heating_degrees double",
    )
    got = {(r.region, r.timestamp) for r in weather_demand_sample(g, n=50).collect()}
    h = F.xxhash64(F.lit(42), F.col("region"), F.col("timestamp"))
    brute = g.withColumn("_u", h.bitwiseAND(F.lit((1 << 62) - 1))).orderBy("_u", "region", "timestamp").limit(50)
    assert got == {(r.region, r.timestamp) for r in brute.collect()}


def test_empty_column_keeps_its_row(spark):
    from voltaic.operators.stats import describe_features, summary_quartiles

    df = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    for report in (summary_quartiles, describe_features):
        rows = {r.column_name: r for r in report(df, ["a", "b"]).collect()}
        assert (rows["a"]["count"], rows["a"].mean) == (2, 2.0)
        assert (rows["b"]["count"], rows["b"].mean) == (0, None)


def test_exact_quantiles_of_mostly_equal_values(spark):
    rng = np.random.default_rng(3)
    values = np.where(rng.random(4000) < 0.9, 7.0, rng.normal(7, 5, 4000).round(1))
    fractions = {"low": 0.04, "q1": 0.25, "median": 0.5, "high": 0.961, "top": 1.0}
    df = spark.createDataFrame([("all", float(v)) for v in values] + [("one", 2.0)], "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, "v", fractions, ["g"]).collect()}
    for name, q in fractions.items():
        assert got["all"][name] == pytest.approx(np.quantile(values, q))
        assert got["one"][name] == 2.0
