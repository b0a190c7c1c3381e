"""Toxicity by multiple-instance learning: sentence scores learned from document labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.llm.labelled import labelled_sample
from voltaic.llm.tables import staged
from voltaic.llm.texts import hash_strings, map_slices, split_words, text_slices, word_codes

MARKS = ".,;:!?\"'()[]{}*#$%&|<>-_"
WORDS = 1 << 20


def sentence_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of whole texts by sentence.

    Returns each word's number below ``WORDS`` (of its lower-cased letters),
    its sentence, each sentence's text, and each sentence's place in its text.
    Sentences end after ``.``, ``!`` or ``?`` at a word's end, and with a line.
    """
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    text_of_line = np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy(zero_copy_only=False))
    words, line = split_words(lines.flatten())
    codes, distinct = word_codes(words)
    stops = pc.is_in(pc.utf8_slice_codeunits(distinct, -1), pa.array([".", "!", "?"])).to_numpy(zero_copy_only=False)
    number = (hash_strings(pc.utf8_trim(pc.utf8_lower(distinct), MARKS)) % np.uint64(WORDS)).astype(np.int64)
    starts = np.append(True, (line[1:] != line[:-1]) | stops[codes[:-1]])[: len(codes)]
    sentence = np.cumsum(starts) - 1
    text = text_of_line[line[starts]]
    return number[codes], sentence, text, np.arange(len(text)) - np.searchsorted(text, text)


@dataclass(frozen=True)
class ToxicityModel:
    """Each word's part in the log odds that its sentence is toxic, and the odds without such words."""

    weights: np.ndarray
    bias: float

    def sentences(self, words: np.ndarray, sentence: np.ndarray, count: int) -> np.ndarray:
        odds = np.bincount(sentence, self.weights[words], minlength=count) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def noisy_or(scores: np.ndarray, text: np.ndarray, rows: int) -> np.ndarray:
    """The chance that at least one sentence of each text is toxic; 0 without sentences."""
    return -np.expm1(np.bincount(text, np.log1p(-scores), minlength=rows))


def fit_words(
    words: np.ndarray, sentence: np.ndarray, text: np.ndarray, others: np.ndarray, truth: np.ndarray, start: np.ndarray, steps: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Word weights and bias that fit the noisy-or of sentences to the labels of their texts.

    ``words`` lie in ``sentence``, which lies in ``text``; each text has
    ``others`` more sentences without such words. A leak, fitted too, stands for
    labels that no sentence explains. Steps follow the gradient with Adam's
    scaling; ``penalty`` draws the weights of words without evidence to zero.
    """
    size, rows = len(start), len(truth)
    value, first, second = np.append(start, [-6.0, -2.5]), np.zeros(size + 2), np.zeros(size + 2)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, steps + 1):
        plain, leak = sigmoid(value[size:])
        scores = sigmoid(np.bincount(sentence, value[words], minlength=len(text)) + value[size])
        clean = np.bincount(text, np.log1p(-scores), minlength=rows) + others * np.log1p(-plain) + np.log1p(-leak)
        chance = np.clip(-np.expm1(clean), 1e-9, None)
        pull = np.where(truth == 1, (1 - chance) / chance, -1.0)
        by_sentence = pull[text] * scores
        bias = by_sentence.sum() + plain * (pull @ others)
        gradient = np.append(np.bincount(words, by_sentence[sentence], minlength=size), [bias, pull.sum() * leak])
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        rate = 0.1 / (np.sqrt(second / (1 - 0.99**step)) + 1.0)
        value += rate * first / (1 - 0.9**step)
        value[:size] = np.sign(value[:size]) * np.maximum(np.abs(value[:size]) - rate[:size] * penalty, 0)
    return value[:size], float(value[size])


def telling_words(sample: DataFrame, min_texts: int) -> pd.DataFrame:
    """Words that toxic texts hold more often than chance explains, with what is certain of their log odds."""

    def count(batches):
        for part in text_slices(batches, "text"):
            words, sentence, text, _ = sentence_words(part.column("text"))
            pairs = np.unique(words * part.num_rows + text[sentence])
            found, number = np.unique(pairs // part.num_rows, return_inverse=True)
            toxic = part.column("label").to_numpy()[pairs % part.num_rows]
            columns = [found, np.bincount(number, toxic, minlength=len(found)), np.bincount(number, minlength=len(found))]
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in columns], ["word", "toxic", "texts"])

    totals = sample.agg(F.count("*").alias("rows"), F.sum("label").alias("toxic")).first()
    words = sample.select("text", "label").mapInArrow(count, "word bigint, toxic bigint, texts bigint").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    bad, good = F.col("toxic") + 0.5, F.col("texts") - F.col("toxic") + 0.5
    ratio = F.log(bad / (totals["toxic"] + 1)) - F.log(good / (totals["rows"] - totals["toxic"] + 1))
    return words.where(F.col("texts") >= min_texts).select("word", (ratio - 2 * F.sqrt(1 / bad + 1 / good)).alias("odds")).where("odds > 0").orderBy("word").toPandas()


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic", max_rows: int = 30_000, min_texts: int = 4, steps: int = 200, penalty: float = 1.0
) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents for which ``usable`` holds.

    Only words of ``min_texts`` sampled texts or more that speak for toxicity
    get a weight. Without both classes no sentence is toxic.
    """
    sample = staged(labelled_sample(docs, labels, label, usable, max_rows).withColumn("label", F.col("label").cast("int")))
    weights = np.zeros(WORDS)
    if sample.select("label").distinct().count() < 2:
        return ToxicityModel(weights, -30.0)
    telling = telling_words(sample, min_texts)
    numbers = np.full(WORDS, -1)
    numbers[telling["word"]] = np.arange(len(telling))
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def instances(batches):
        for part in text_slices(batches, "text"):
            words, sentence, text, _ = sentence_words(part.column("text"))
            number = shared.value[words]
            known = number >= 0
            ends = np.append(0, np.cumsum(np.bincount(text[sentence[known]], minlength=part.num_rows)))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x[known], pa.int32())) for x in (number, sentence)]
            count = pa.array(np.bincount(text, minlength=part.num_rows), pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), count, *lists], ["doc_id", "label", "count", "words", "sentences"])

    schema = "doc_id bigint, label int, count bigint, words array<int>, sentences array<int>"
    table = sample.mapInArrow(instances, schema).toArrow().sort_by("doc_id").combine_chunks()
    truth, count = table["label"].to_numpy(), table["count"].to_numpy()
    words, sentence = (pc.list_flatten(table[c]).to_numpy() for c in ("words", "sentences"))
    text = np.repeat(np.arange(len(truth)), pc.list_value_length(table["words"]).to_numpy())
    starts = np.append(True, (np.diff(sentence) != 0) | (np.diff(text) != 0))[: len(words)]
    others = count - np.bincount(text[starts], minlength=len(truth))
    start = 2 * telling["odds"].to_numpy()
    weights[telling["word"]], bias = fit_words(words, np.cumsum(starts) - 1, text[starts], others, truth, start, steps, penalty)
    return ToxicityModel(weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` (0 to 1) of every whole text, and the places of its ``offending`` sentences.

    Places count from 0; offending sentences score ``threshold`` or more
    themselves. Null and empty texts score 0. One row comes back for each row
    of ``docs``; its other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(part: pa.RecordBatch) -> pa.RecordBatch:
        words, sentence, text, place = sentence_words(part.column("text"))
        scores = shared.value.sentences(words, sentence, len(text))
        bad = scores >= threshold
        ends = np.cumsum(np.bincount(text[bad], minlength=part.num_rows))
        offending = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(place[bad], pa.int32()))
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(noisy_or(scores, text, part.num_rows)), offending], ["doc_id", "score", "offending"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(map_slices(score, "text"), "doc_id bigint, score double, offending array<int>")
