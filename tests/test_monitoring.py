"""Gaps, revisions, drift, anomalies, known values and random splits against plain versions.

All readings are made up for the tests.
"""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltaic.ml import anomalies
from voltaic.ml.split import shuffled_split
from voltaic.operators.known_ahead import FORECAST_MEASURES, day_ahead_training_set
from voltaic.operators.monitoring import distribution_drift, hour_gaps, value_revisions
from voltaic.operators.ranks import nth_smallest

START = datetime(2024, 5, 1)
HOUR = timedelta(hours=1)


def at(*hours):
    return [START + timedelta(hours=h) for h in hours]


def test_gaps_fill_the_range(spark):
    present = {"A": [0, 1, 5, 5, 9], "B": [3], "a": [2, 30], "other": [40]}
    rows = [(START + timedelta(hours=h, minutes=7), r) for r, hours in present.items() for h in hours]
    regions = spark.createDataFrame([("A",), ("B",), ("C",)], "region string")
    found = hour_gaps(spark.createDataFrame(rows, "timestamp timestamp, region string"), regions).collect()
    got = sorted((r.region, (r.gap_start - START) // HOUR, (r.gap_end - START) // HOUR, r.missing_hours) for r in found)
    assert got == [("A", 2, 4, 3), ("A", 6, 8, 3), ("B", 0, 2, 3), ("B", 4, 9, 6), ("C", 0, 9, 10)]
    none = spark.createDataFrame([], "timestamp timestamp, region string")
    assert hour_gaps(none, regions).count() == 0


def test_revisions(spark):
    a, b, c = at(1, 2, 3)
    rows = [
        (a, "A", 5.0, a), (a, "A", 7.0, b), (a, "A", 6.0, b), (a, "A", 6.0, b),  # latest has a tie: 6
        (b, "A", 5.0, a), (b, "A", 9.0, b), (b, "A", 5.0, c),  # changed and returned
        (c, "A", 0.0, a), (c, "A", float("nan"), b), (c, "A", 4.0, c), (c, "a", 3.0, c), (None, "A", 1.0, a), (c, None, 1.0, a), (c, "A", None, c),
    ]
    found = value_revisions(spark.createDataFrame(rows, "timestamp timestamp, region string, demand_mwh double, landed_at timestamp")).collect()
    assert [tuple(r) for r in found] == [(a, "A", 5.0, 6.0, 1.0, a, b)]


def test_drift_equals_sorting_everything(spark):
    rng = np.random.default_rng(8)
    rows = [(bool(i % 3), float(rng.integers(0, 6)), float(rng.normal(i % 3, 1)) if i % 5 else None, float("nan"), 1.0 if i % 3 else None) for i in range(400)]
    table = spark.createDataFrame(rows, "first boolean, ties double, b double, none double, one_side double")
    found = {r.feature: r for r in distribution_drift(table.repartition(7), ["ties", "b", "none", "one_side"], "first").collect()}
    for place, name in ((1, "ties"), (2, "b")):
        train, test = (np.sort([r[place] for r in rows if r[0] == side and r[place] is not None]) for side in (True, False))
        every = np.concatenate([train, test])
        apart = np.abs(np.searchsorted(train, every, side="right") / len(train) - np.searchsorted(test, every, side="right") / len(test)).max()
        r = found[name]
        assert (r.n_train, r.n_test) == (len(train), len(test))
        assert (r.ks, r.mean_train, r.mean_test) == pytest.approx((apart, train.mean(), test.mean()))
    assert (found["none"].n_train, found["none"].mean_train, found["none"].ks) == (0, None, None)
    assert found["one_side"].n_test == 0 and found["one_side"].ks is None


@pytest.mark.parametrize("sorted_rows", [10, 1_000_000])
def test_value_at_a_rank(spark, sorted_rows):
    rng = random.Random(1)
    values = [rng.randrange(-(2**62), 2**62) for _ in range(300)] + [2**60 + 7] * 200
    table = spark.createDataFrame([(v,) for v in values], "v long").repartition(6)
    for n in (1, 77, 250, 500):
        assert nth_smallest(table, "v", n, sorted_rows) == sorted(values)[n - 1]


def test_random_split(spark):
    rows = spark.range(1003).select((F.timestamp_seconds(F.col("id") * 3600)).alias("timestamp"), F.lit("A").alias("region"))
    train = lambda df: {r.timestamp for r in df.where("split = 'train'").collect()}
    first = train(shuffled_split(rows))
    assert len(first) == 802 and first == train(shuffled_split(rows.repartition(9).orderBy(F.rand())))
    other = train(shuffled_split(rows, seed=1))
    assert len(other) == 802 and other != first
    assert abs(sum(t < datetime(1970, 1, 22) for t in first) / 504 - 0.8) < 2 / math.sqrt(504)
    assert shuffled_split(rows.limit(1)).collect()[0].split == "test" and shuffled_split(rows.limit(0)).count() == 0


def test_known_values_equal_looking_at_every_landing(spark):
    """Late corrections, ties, missing values and regions in another spelling; nothing that lands later changes a row."""
    rng = random.Random(5)
    odd = [None, float("nan"), 0.0, -1.0]
    demand = [(START + h * HOUR, r, rng.choice(odd) if rng.random() < 0.1 else float(rng.randint(1, 50)), START + (h + rng.choice([1, 20, 24, 40, 150])) * HOUR, "x")
              for h in range(0, 260, 2) for r in ("A", "a") for _ in range(3)]
    weather = [(START + h * HOUR, "A", *[rng.choice([None, 0.0, float("nan"), float(rng.randint(-5, 5))]) for _ in FORECAST_MEASURES], START + (h - rng.choice([0, 23, 24, 30, 30])) * HOUR)
               for h in range(0, 260, 4) for _ in range(4)]
    readings = "timestamp timestamp, region string, demand_mwh double, ingested_at timestamp, source string"
    measures = "timestamp timestamp, region string, " + ", ".join(f"{m} double" for m in FORECAST_MEASURES) + ", ingested_at timestamp"

    def known(rows, place, hour, region, issued, least=-math.inf):
        found = [(-(r[-1 if rows is weather else 3] - START).total_seconds(), r[place]) for r in rows
                 if r[0] == hour and r[1] == region and r[-1 if rows is weather else 3] <= issued and r[place] is not None and r[place] > least]
        return min(found)[1] if found else None

    result = day_ahead_training_set(spark.createDataFrame(demand, readings), spark.createDataFrame(weather, measures)).collect()
    assert len(result) > 200
    for r in result:
        issued = r.timestamp - 24 * HOUR
        want = [known(demand, 2, r.timestamp - lag * HOUR, r.region, issued, 0) for lag in (48, 168)]
        want += [known(weather, 2 + i, r.timestamp, r.region, issued) for i in range(4)]
        assert (r.issued_at, *r[4:]) == (issued, *want)


def plain_path(tree, row):
    node, depth = 0, 0
    while tree[node].feature >= 0:
        node, depth = 2 * node + 1 + (row[tree[node].feature] > tree[node].cut), depth + 1
    return tree[node].path, depth


def test_isolation_forest(spark):
    rng = np.random.default_rng(6)
    values = [(i, float(rng.normal()), float(rng.normal()), 1.0) for i in range(900)] + [(900, 9.0, -9.0, 1.0), (901, 0.5, 0.5, 1.0), (902, 0.5, 0.5, 1.0)]
    rows = spark.createDataFrame(values, "key long, x double, y double, z double")
    features, total = ["x", "y", "z"], len(values)
    drawn = anomalies.draw_rows(rows, ["key"], 256, total)
    per_tree = defaultdict(set)
    for r in drawn.collect():
        per_tree[r.tree].add(r.key)
    assert len(per_tree) == 100 and all(len(keys) == 256 for keys in per_tree.values())

    forest = anomalies.fit_forest(rows, ["key"], features, total).persist()
    scores = {r.key: r.score for r in anomalies.score_anomalies(rows, forest, features, total).collect()}
    trees = defaultdict(dict)
    for r in forest.collect():
        trees[r.tree][r.node] = r
    usual = 2 * sum(1 / i for i in range(1, 256)) - 2 * 255 / 256
    for key, *row in values[::90] + values[900:]:
        paths = [plain_path(t, row) for t in trees.values()]
        assert all(depth <= 8 and path >= depth for path, depth in paths)
        assert scores[key] == pytest.approx(2 ** -(np.mean([p for p, _ in paths]) / usual))
    assert max(scores, key=scores.get) == 900 and scores[901] == scores[902]
    shuffled = rows.repartition(7).orderBy(F.desc("key"))
    again = anomalies.fit_forest(shuffled, ["key"], features, total)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, forest.collect()))


def test_ties_among_the_highest_scores(spark):
    scored = spark.createDataFrame([(i, 0.9 if i == 50 else 0.5) for i in range(250)], "key long, score double")
    flagged = anomalies.flag_highest(scored, 0.01, 250, ["key"]).where("is_anomaly").collect()
    assert sorted(r.key for r in flagged) == [0, 1, 50]
