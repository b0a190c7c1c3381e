"""Quality classifier: naive Bayes support vectors over text n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.labelled import labelled_sample
from voltaic.llm.texts import TRIGRAMS, split_words, text_slices, trigram_hashes, word_codes

#: A word that stands 2, 3, 5, 9 or 17 times in a row is an n-gram of its own, whatever the word.
REPEATS = np.array([1, 2, 4, 8, 16])
FEATURES = TRIGRAMS + len(REPEATS)


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each whole text: its number and the feature, sorted by both."""
    seen = np.zeros((len(texts), FEATURES), bool)
    grams, owner = trigram_hashes(texts)
    seen[owner, grams] = True
    words, owner = split_words(texts)
    codes, _ = word_codes(words)
    same = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    place = np.arange(len(same)) + 1
    run = place - np.maximum.accumulate(np.where(same, 0, place)) if len(same) else place
    for k, length in enumerate(REPEATS):
        seen[owner[1:][run >= length], TRIGRAMS + k] = True
    return np.nonzero(seen)


@dataclass(frozen=True)
class QualityModel:
    """A weight for each n-gram, and the logistic curve from margins to scores."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, text: np.ndarray, feature: np.ndarray, rows: int) -> np.ndarray:
        return np.bincount(text, self.weights[feature], minlength=rows) + self.bias

    def scores(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -500, 500)))


def hinge_weights(rows: list[np.ndarray], ratios: np.ndarray, signs: np.ndarray, cost: float, epochs: int, seed: int) -> tuple[np.ndarray, float]:
    """Linear hinge-loss weights by dual coordinate descent; each row lists its features, which weigh ``ratios``."""
    weights, bias, duals = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    values = [ratios[r] for r in rows]
    norms = np.array([v @ v + 1 for v in values])
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            dual = min(max(duals[i] - gradient / norms[i], 0.0), cost)
            if dual != duals[i]:
                step = (dual - duals[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                bias += step
                duals[i] = dual
    return weights * ratios, bias


def logistic_curve(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities, by Newton steps on softened labels."""
    high, low = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (high + 1) / (high + 2), 1 / (low + 2))
    x, curve = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-6 * np.eye(2)
        curve = curve + np.linalg.solve(hessian, x.T @ (target - p) - 1e-6 * curve)
    return float(curve[0]), float(curve[1])


def fit_quality(
    docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality", max_rows: int = 10_000, cost: float = 0.01, epochs: int = 10, seed: int = 1
) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents for which ``usable`` holds.

    N-gram indicators are scaled by the log ratio of their counts in the two
    classes; a hinge-loss model on them is fitted by dual coordinate descent. A
    fifth of the sample sets the curve from margins to scores. Without both
    classes the model scores every text as the share of label 1, or as 0.5.
    """
    sample = labelled_sample(docs, labels, label, usable, max_rows).withColumn("label", F.col("label").cast("int"))

    def features(batches):
        for part in text_slices(batches, "text"):
            text, feature = ngram_indicators(part.column("text"))
            ends = np.cumsum(np.bincount(text, minlength=part.num_rows))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(feature, pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), lists], ["doc_id", "label", "features"])

    table = sample.mapInArrow(features, "doc_id bigint, label int, features array<int>").toArrow().sort_by("doc_id")
    truth, rows = table["label"].to_numpy(), [x.values.to_numpy() for x in table["features"]]
    if len(np.unique(truth)) < 2:
        share = float(truth.mean()) if len(truth) else 0.5
        return QualityModel(np.zeros(FEATURES), 0.0, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    held = np.random.default_rng(seed).random(len(rows)) < 0.2
    if min(len(np.unique(truth[held])), len(np.unique(truth[~held]))) < 2:
        held = np.zeros(len(rows), bool)
    fitted, classes = [r for r, h in zip(rows, held) if not h], truth[~held]
    counts = [np.bincount(np.concatenate([r for r, t in zip(fitted, classes) if t == c]), minlength=FEATURES) + 1.0 for c in (0, 1)]
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, bias = hinge_weights(fitted, ratios, np.where(classes == 1, 1.0, -1.0), cost, epochs, seed)
    judged = held if held.any() else ~held
    margins = np.array([weights[r].sum() + bias for r, j in zip(rows, judged) if j])
    return QualityModel(weights, bias, *logistic_curve(margins, truth[judged]))


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Score of each whole text, 0 to 1, higher is better; null and empty texts have no n-grams."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = text_slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text")
        scores = [shared.value.scores(shared.value.margins(*ngram_indicators(p.column("text")), p.num_rows)) for p in parts]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return score(text)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` for each row of ``docs``; its other columns are ignored."""
    return docs.select(F.col(id_col).alias("doc_id"), quality_score(docs.sparkSession, model, F.col(text_col)).alias("score"))
