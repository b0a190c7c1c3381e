"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from voltaic.llm import ranked_search
from voltaic.llm.ranked_search import Items, Tree, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(items, docs, top):
    counted = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for doc, c in counted:
            length = 75 + 25 * c.total() * n_docs // n_terms if n_terms else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * length))
                for t in terms(text) if c[t]
            )
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block,cells", [(500, 4 << 20), (7, 2000)])
def test_equals_scoring_everything(spark, monkeypatch, block, cells):
    """Made-up texts with ties, copies, odd letters, nulls and one long text; small blocks and shards as well."""
    monkeypatch.setattr(ranked_search, "ITEM_BLOCK", block)
    monkeypatch.setattr(ranked_search, "SHARD_CELLS", cells)
    rng = np.random.default_rng(4)
    words = [f"w{int(i)}" for i in range(60)] + ["Été", "été", "ÉTÉ", "x-y", "A", "a", "　", "7"]
    weights = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(rng.choice(words, n, p=weights / weights.sum()))
    docs = [(int(i), text(int(rng.integers(1, 40)))) for i in rng.permutation(300)]
    docs += [(1000 + i, docs[5][1]) for i in range(9)] + [(5, "w1"), (5, "w1"), (2000, None), (2001, ""), (2002, "?!"), (None, "w1"), (2003, text(5000))]
    items = [(i, text(int(rng.integers(1, 12)))) for i in range(25)] + [(30, docs[5][1]), (30, docs[5][1]), (31, None), (32, "unseen"), (33, "w1 w1 w2")]
    found = rank_documents(
        spark.createDataFrame(items, "item_id long, text string"),
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(4),
        top=6,
    )
    assert sorted(map(tuple, found.collect())) == plain_ranking(items, docs, 6)


def test_empty_tables(spark):
    items, docs = spark.createDataFrame([(1, "a")], "item_id long, text string"), spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert rank_documents(items, docs.limit(0)).count() == 0
    assert rank_documents(items.limit(0), docs).count() == 0


def test_nodes_are_left_out():
    """An item's batch isn't compared with documents that share none of its terms, or too few."""
    counts = np.eye(4)[[0] * 8 + [3] * 8]
    documents = Tree(np.repeat(np.array([[9.0, 0, 0, 0], [0, 5, 0, 0], [1, 0, 0, 1]]), 16, axis=0), 16)
    items, compared = Items(counts, 3), []
    compare = items.compare
    items.compare = lambda rows, scores, ids: (compared.append(scores.max()), compare(rows, scores, ids))
    items.search(documents, np.arange(48))
    assert sorted(compared) == [1, 9]
