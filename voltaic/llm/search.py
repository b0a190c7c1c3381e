"""Exact top-k BM25 search: sharded inverted indexes, merged with global statistics."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.llm.tables import staged
from voltaic.llm.texts import hash_strings, map_slices, split_words, word_codes

K1, B = 1.2, 0.75
SHARD_ROWS = 20_000
#: Terms of queries that are sent to the executors at a time, on average; each query goes with all its terms.
BLOCK_TERMS = 1_000_000
MARKS = ".,;:!?\"'()[]{}"


def _terms(part: pa.RecordBatch) -> pa.RecordBatch:
    words, owner = split_words(part.column("text"))
    codes, distinct = word_codes(words)
    hashes = hash_strings(pc.utf8_trim(pc.utf8_lower(distinct), MARKS)).view(np.int64)[codes]
    found = pd.DataFrame({"text": owner, "term": hashes}).groupby(["text", "term"], sort=True).size().reset_index(name="n")
    ends = pa.array(np.append(0, np.cumsum(np.bincount(found["text"], minlength=part.num_rows))), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(found[c], kind)) for c, kind in (("term", pa.int64()), ("n", pa.int32()))]
    length = pa.array(np.bincount(owner, minlength=part.num_rows), pa.int64())
    return pa.RecordBatch.from_arrays([part.column("doc_id"), length, *lists], ["doc_id", "length", "terms", "counts"])


class Shard:
    """Inverted index of some documents over the terms that queries hold."""

    def __init__(self, rows: pa.Table, vocabulary: np.ndarray, idf: np.ndarray, mean_length: float):
        terms = pc.list_flatten(rows["terms"]).to_numpy()
        doc = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["terms"]).to_numpy())
        number = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
        known = np.flatnonzero(vocabulary[number] == terms)
        known = known[np.argsort(number[known], kind="stable")]
        count, number, self.doc = pc.list_flatten(rows["counts"]).to_numpy()[known], number[known], doc[known]
        length = rows["length"].to_numpy()[self.doc]
        self.impact = idf[number] * count * (K1 + 1) / (count + K1 * (1 - B + B * length / mean_length))
        self.start = np.searchsorted(number, np.arange(len(vocabulary) + 1))
        self.ids = rows["doc_id"].to_numpy()

    def top(self, query: int, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` documents besides ``query`` that hold any of ``terms``, best first, with their scores.

        Every posting is scored. A whole text has so many terms that bounds by
        block of documents would rule out next to nothing.
        """
        spans = [slice(a, b) for a, b in zip(self.start[terms], self.start[terms + 1]) if a < b]
        if not spans:
            return self.ids[:0], np.empty(0)
        scores = np.bincount(np.concatenate([self.doc[s] for s in spans]), np.concatenate([self.impact[s] for s in spans]), minlength=len(self.ids))
        scores[self.ids == query] = 0
        least = np.partition(scores, -k)[-k] if len(scores) > k else 0
        found = np.flatnonzero((scores >= least) & (scores > 0))
        found = found[np.lexsort((self.ids[found], -scores[found]))[:k]]
        return self.ids[found], scores[found]


def related_documents(docs: DataFrame, is_query: Column, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` documents that BM25 ranks highest for each query document, itself left out.

    A query is made of all distinct terms of its whole text; every document is
    searched. Returns ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``.
    Ties go to the smaller id. Rows without an id or text are neither queries
    nor found; rows with the same id count as one document, with the text of one
    of them. Other columns are ignored.
    """
    rows = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"), is_query.alias("is_query"))
    index = staged(rows.select("doc_id", "text").mapInArrow(map_slices(_terms, "text"), "doc_id bigint, length bigint, terms array<bigint>, counts array<int>"))
    index = _one_row_per_id(index)
    total = index.agg(F.count("*").alias("rows"), F.avg("length").alias("length")).first()
    frequency = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("texts"))
    idf = F.log(1 + (total["rows"] - F.col("texts") + 0.5) / (F.col("texts") + 0.5))

    asked = index.join(rows.where("is_query").select("doc_id").distinct(), "doc_id", "left_semi")
    queries = staged(asked.select("doc_id", F.explode("terms").alias("term")).join(frequency, "term").select("doc_id", "term", idf.alias("idf")))

    blocks = -(-queries.count() // BLOCK_TERMS)
    parts = [queries.where(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)) == b) for b in range(blocks)]
    found = [_search(index, part, k, total["length"]) for part in parts if part.take(1)]
    if not found:
        return index.select(F.col("doc_id").alias("query_id"), F.lit(0).alias("rank"), "doc_id", F.lit(0.0).alias("score")).limit(0)
    merged = found[0]
    for more in found[1:]:
        merged = merged.union(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _one_row_per_id(index: DataFrame) -> DataFrame:
    """Only rows with a repeated id, if there are any, are brought together."""
    repeated = staged(index.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if not repeated.take(1):
        return index
    kept = F.min(F.struct("length", "terms", "counts")).alias("kept")
    once = index.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(kept).select("doc_id", "kept.*")
    return staged(index.join(repeated, "doc_id", "left_anti").union(once))


def _search(index: DataFrame, queries: DataFrame, k: int, mean_length: float) -> DataFrame:
    """Documents that hold all of the best ``k`` for one block of queries.

    Each shard finds its own best ``k``. The k-th highest of the shards' best
    scores is one that the result can't fall below, so little besides the
    result is left to merge.
    """
    asked = queries.sort("doc_id", "term").toArrow()
    query, term, idf = (asked[c].to_numpy() for c in ("doc_id", "term", "idf"))
    vocabulary, first, number = np.unique(term, return_index=True, return_inverse=True)
    ids, starts = np.unique(query, return_index=True)
    shared = index.sparkSession.sparkContext.broadcast((vocabulary, idf[first], ids, number.astype(np.int32), np.append(starts, len(number))))

    def answers(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        vocabulary, idf, ids, number, starts = shared.value
        shard, out = Shard(pa.Table.from_batches(rows).combine_chunks(), vocabulary, idf, mean_length), []
        for query, start, end in zip(ids, starts, starts[1:]):
            docs, scores = shard.top(query, number[start:end], k)
            out.append((np.full(len(docs), query), docs, scores, np.arange(len(docs)) == 0))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "doc_id", "score", "best"])

    def search(batches):
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= SHARD_ROWS:
                yield answers(held)
                held, count = [], 0
        if count:
            yield answers(held)

    found = staged(index.mapInArrow(search, "query_id bigint, doc_id bigint, score double, best boolean"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))
    bars = found.where("best").withColumn("place", place).where(F.col("place") == k).select("query_id", F.col("score").alias("bar"))
    return found.join(F.broadcast(bars), "query_id", "left").where("bar is null or score >= bar").select("query_id", "doc_id", "score")
