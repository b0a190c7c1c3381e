"""Split sizes, metrics, TreeSHAP against brute-force Shapley values, and request handling."""

import itertools
import json
import math
import threading
from datetime import datetime, timedelta

import numpy as np
import pytest
from voltaic.ml.split import chronological_split


def gold_like(spark, n, regions=("A", "B", "C")):
    rows = []
    i = 0
    t = datetime(2024, 1, 1)
    while len(rows) < n:
        for r in regions:
            if len(rows) < n:
                rows.append((t + timedelta(hours=i), r))
        i += 1
    return spark.createDataFrame(rows, "timestamp timestamp, region string")


@pytest.mark.parametrize("n,train", [(10, 8), (11, 8), (3312, 2649)])
def test_split_sizes_and_folds(spark, n, train):
    rows = chronological_split(gold_like(spark, n)).orderBy("row_index").collect()
    assert [r.row_index for r in rows] == list(range(n))
    assert sum(r.split == "train" for r in rows) == train
    folds = [r.cv_fold for r in rows if r.split == "train"]
    base, extra = divmod(train, 3)
    sizes = [folds.count(k) for k in range(3)]
    assert sizes == [base + (1 if k < extra else 0) for k in range(3)]
    assert folds == sorted(folds)
    assert all(r.cv_fold is None for r in rows if r.split == "test")
    ordered = sorted((r.timestamp, r.region) for r in rows)
    assert [(r.timestamp, r.region) for r in rows] == ordered


def brute_force_shap(tree, x):
    """Shapley values of the path-dependent expectation, by enumerating feature subsets."""
    nf = len(x)

    def expect(node, known):
        if tree.is_leaf(node):
            return tree.value[node]
        f = tree.feature[node]
        lc, rc = tree.left[node], tree.right[node]
        if f in known:
            return expect(lc if x[f] <= tree.threshold[node] else rc, known)
        c = tree.cover[node]
        return tree.cover[lc] / c * expect(lc, known) + tree.cover[rc] / c * expect(rc, known)

    phi = np.zeros(nf)
    for i in range(nf):
        others = [j for j in range(nf) if j != i]
        for k in range(nf):
            for subset in itertools.combinations(others, k):
                s = set(subset)
                w = math.factorial(len(s)) * math.factorial(nf - len(s) - 1) / math.factorial(nf)
                phi[i] += w * (expect(tree.root, s | {i}) - expect(tree.root, s))
    return phi


def request(features, **top):
    return json.dumps(dict({"features": features}, **top))
