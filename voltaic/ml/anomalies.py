"""Isolation forest: rows that few random cuts set apart from all others are unusual (Liu et al., 2008).

Each tree grows on a small random draw, so the forest's size doesn't depend on
the data. Draws go by a hash of the row's key: they are the same in whatever
order or parts the rows are read.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.operators.ranks import nth_smallest

# Ship this module's code with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TREES, DRAW, SEED = 100, 256, 42
ANOMALY_SHARE = 0.01
NODES = "tree int, node int, feature int, cut double, path double"


def search_length(keys: int) -> float:
    """Mean path length of an unsuccessful search in a binary search tree."""
    return 2 * sum(1 / i for i in range(1, keys)) - 2 * (keys - 1) / keys if keys > 1 else 0.0


def draw_rows(rows: DataFrame, keys: list[str], size: int, total: int, trees: int = TREES, seed: int = SEED) -> DataFrame:
    """``size`` of the ``total`` rows for each tree, without replacement, with the tree's number as ``tree``."""
    # Few rows are below this share of all hashes in each tree, but hardly ever fewer than asked for.
    margin = size + 8 * math.sqrt(size) + 20
    while True:
        share = min(1.0, margin / total)
        least = F.lit(int(-(2**63) + share * (2**64 - 1)) if share < 1 else 2**63 - 1)
        marks = F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.struct(t.alias("tree"), F.xxhash64(F.lit(seed), t, *keys).alias("mark")))
        drawn = rows.select("*", F.inline(F.filter(marks, lambda m: m["mark"] <= least)))
        if share == 1 or drawn.groupBy("tree").count().where(F.col("count") >= size).count() == trees:
            break
        margin *= 2
    ranked = drawn.groupBy("tree").agg(F.sort_array(F.collect_list(F.struct("mark", *rows.columns))).alias("drawn"))
    return ranked.select("tree", F.inline(F.slice("drawn", 1, size))).drop("mark")


def grow_tree(tree: int, values: np.ndarray, depth: int) -> pd.DataFrame:
    """Cut at random until rows stand alone or ``depth`` is reached; children of node i are 2i + 1 and 2i + 2."""
    random, out, todo = np.random.default_rng([SEED, tree]), [], [(0, values, 0)]
    while todo:
        node, rows, level = todo.pop()
        low, high = rows.min(axis=0), rows.max(axis=0)
        spread = np.flatnonzero(high > low)
        if level == depth or not len(spread):
            out.append((tree, node, -1, 0.0, level + search_length(len(rows))))
            continue
        feature = int(random.choice(spread))
        cut = random.uniform(low[feature], high[feature])
        left = rows[:, feature] <= cut
        if left.all():
            cut, left = low[feature], rows[:, feature] <= low[feature]
        out.append((tree, node, feature, cut, 0.0))
        todo += [(2 * node + 1, rows[left], level + 1), (2 * node + 2, rows[~left], level + 1)]
    return pd.DataFrame(out, columns=["tree", "node", "feature", "cut", "path"])


def fit_forest(rows: DataFrame, keys: list[str], features: list[str], total: int) -> DataFrame:
    """The nodes of all trees; ``total`` is the number of rows, which ``keys`` tell apart."""
    size = min(DRAW, total)
    depth = math.ceil(math.log2(size)) if size > 1 else 0

    def grow(key: tuple, drawn: pd.DataFrame) -> pd.DataFrame:
        return grow_tree(int(key[0]), drawn[features].to_numpy(float), depth)

    return draw_rows(rows.select(*keys, *features), keys, size, total).groupBy("tree").applyInPandas(grow, NODES)


def mean_path(nodes: pd.DataFrame, values: np.ndarray) -> np.ndarray:
    """Mean path length of each row over all trees."""
    total, trees = np.zeros(len(values)), nodes.groupby("tree")
    for _, tree in trees:
        size = int(tree["node"].max()) + 1
        feature, cut, path = np.full(size, -1), np.zeros(size), np.zeros(size)
        feature[tree["node"]], cut[tree["node"]], path[tree["node"]] = tree["feature"], tree["cut"], tree["path"]
        node = np.zeros(len(values), int)
        while (inner := np.flatnonzero(feature[node] >= 0)).size:
            at = node[inner]
            node[inner] = 2 * at + 1 + (values[inner, feature[at]] > cut[at])
        total += path[node]
    return total / len(trees)


def score_anomalies(rows: DataFrame, forest: DataFrame, features: list[str], total: int) -> DataFrame:
    """Add ``score``, above 0 and at most 1: the higher, the more unusual."""
    nodes, usual = forest.toPandas(), search_length(min(DRAW, total))

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        if not len(values):
            return pd.Series([], dtype=float)
        # A forest of single rows tells nothing apart.
        return pd.Series(2.0 ** -(mean_path(nodes, np.stack(values)) / usual if usual else np.zeros(len(values))))

    return rows.withColumn("score", score(F.array(*features)))


def flag_highest(scored: DataFrame, share: float, total: int, ties: list[str]) -> DataFrame:
    """Add ``is_anomaly``: true for the highest scores, a ``share`` of all rows rounded up; ties go by ``ties``."""
    count = math.ceil(share * total)
    least = nth_smallest(scored, "score", total - count + 1)
    equal = scored.where(F.col("score") == least)
    last = equal.orderBy(*ties).limit(count - scored.where(F.col("score") > least).count()).select(*ties, F.lit(True).alias("_last"))
    return scored.join(last, ties, "left").withColumn("is_anomaly", (F.col("score") > least) | F.col("_last").isNotNull()).drop("_last")
