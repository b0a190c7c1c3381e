"""Exact ranked search of many items over all documents, with a tree on either side.

Items and documents are rows of numbers by term: how often an item holds a
term, and what the term adds to a document's score. Nodes of both trees hold
the maxima of their rows, so the product of two nodes bounds every score
between them. A pair of nodes is left out when its bound is below the weakest
20th-best score among the node's items, which settles whole batches at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.llm.tables import staged
from voltaic.llm.texts import map_slices, split_words, text_bytes

TOP = 20
#: Items whose terms are searched for in one pass over the documents.
ITEM_BLOCK = 500
#: Numbers in the table of documents by term that a task holds at a time.
SHARD_CELLS = 4 << 20
ITEM_LEAF, DOCUMENT_LEAF, FAN_OUT = 8, 16, 4

#: ASCII letters in lower case, digits and all other characters' bytes as they are; the rest of ASCII parts terms.
TERM_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of some texts, and the number of the text that each lies in."""
    data, ends = text_bytes(texts)
    offsets = pa.py_buffer(np.append(0, ends).astype(np.int32))
    plain = pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(data.tobytes().translate(TERM_BYTES)))
    return split_words(plain)


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
    """Number of terms of each text; and text, place in the vocabulary and count of each known term, by text."""
    terms, owner = split_terms(texts)
    number = pc.fill_null(pc.index_in(terms, vocabulary), -1).to_numpy(zero_copy_only=False)
    known = number >= 0
    found, count = np.unique(owner[known] * len(vocabulary) + number[known], return_counts=True)
    return np.bincount(owner, minlength=len(texts)), *np.divmod(found, max(len(vocabulary), 1)), count


class Tree:
    """Rows in an order that puts like ones together, and the maxima of ever larger runs of them."""

    def __init__(self, rows: np.ndarray, leaf: int):
        # Rows are alike if the same two terms weigh most in them.
        first = rows.argmax(axis=1)
        rest = rows.copy()
        rest[np.arange(len(rows)), first] = 0
        self.order = np.lexsort((rest.argmax(axis=1), first))
        self.rows, self.leaf = rows[self.order], leaf
        self.levels = [np.maximum.reduceat(self.rows, np.arange(0, len(rows), leaf))]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), FAN_OUT)))

    def span(self, level: int, node: int) -> slice:
        """The rows below a node."""
        size = self.leaf * FAN_OUT**level
        return slice(node * size, min((node + 1) * size, len(self.rows)))

    def children(self, level: int, node: int) -> range:
        return range(node * FAN_OUT, min((node + 1) * FAN_OUT, len(self.levels[level - 1])))


class Items:
    """A tree over items, with the best documents found so far for each."""

    def __init__(self, counts: np.ndarray, top: int):
        self.tree, self.top = Tree(counts, ITEM_LEAF), top
        self.scores, self.ids = np.zeros((len(counts), top)), np.zeros((len(counts), top), np.int64)
        # The terms below each node; other terms add nothing to its bounds.
        self.terms = [[np.flatnonzero(row) for row in level] for level in self.tree.levels]

    def search(self, documents: Tree, ids: np.ndarray) -> None:
        """Take the documents' scores into account, pair of nodes by pair of nodes."""
        self.visit(documents, ids, len(self.tree.levels) - 1, 0, len(documents.levels) - 1, range(1))

    def visit(self, documents: Tree, ids: np.ndarray, level: int, node: int, below: int, nodes: range) -> None:
        """Compare an item node with sibling document nodes, the most promising first."""
        terms = self.terms[level][node]
        mine, others = self.tree.levels[level][node, terms], documents.levels[below]
        bounds = others[nodes.start : nodes.stop][:, terms] @ mine
        rows = self.tree.span(level, node)
        for place in np.argsort(-bounds, kind="stable"):
            if bounds[place] < max(self.scores[rows, -1].min(), 1):
                return
            other = nodes.start + int(place)
            if below:
                self.visit(documents, ids, level, node, below - 1, documents.children(below, other))
            elif level:
                for child in self.tree.children(level, node):
                    self.visit(documents, ids, level - 1, child, 0, range(other, other + 1))
            else:
                self.compare(rows, documents.rows[documents.span(0, other)][:, terms] @ self.tree.rows[rows][:, terms].T, ids[documents.span(0, other)])

    def compare(self, rows: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Keep the best of the old and new documents; of equal scores, the smaller ids."""
        for item, found in zip(range(rows.start, rows.stop), scores.T):
            better = np.flatnonzero(found >= max(self.scores[item, -1], 1))
            if len(better):
                score = np.append(self.scores[item], found[better])
                number = np.append(self.ids[item], ids[better])
                best = np.lexsort((number, -score))[: self.top]
                self.scores[item], self.ids[item] = score[best], number[best]


def rank_documents(items: DataFrame, docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents that score highest for each item, as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters and digits and of non-ASCII characters, in
    lower case where ASCII. A term's weight falls with the number of documents
    that hold it; its part in a score rises with its count there and falls with
    the document's length. Scores are whole numbers and exact for items of up
    to 300,000 terms.

    Equal scores go by ``doc_id``. Null texts have no terms, and items or
    documents without terms in common give no rows. Repeated rows of items
    count once, repeated documents each for itself; documents without an id are
    left out. Other columns are ignored.
    """
    asked = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    asked = staged(asked)
    blocks = max(1, math.ceil(asked.count() / ITEM_BLOCK))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    source = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = [_search_block(asked.where(part == b).orderBy("item_id", "text").toArrow(), source, top) for b in range(blocks)]
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.unionByName(more)
    return ranked.select(F.col("item_id").cast(asked.schema["item_id"].dataType), "rank", "doc_id", "score")


def _search_block(asked: pa.Table, source: DataFrame, top: int) -> DataFrame:
    """All documents, searched for a bounded number of items."""
    texts = asked["text"].combine_chunks()
    vocabulary = split_terms(texts)[0].unique()
    size = len(vocabulary)
    _, item, term, count = count_terms(texts, vocabulary)
    counts = np.zeros((len(texts), max(size, 1)))
    counts[item, term] = count

    def index(part: pa.RecordBatch) -> pa.RecordBatch:
        length, text, term, count = count_terms(part.column("text"), vocabulary)
        ends = pa.array(np.append(0, np.cumsum(np.bincount(text, minlength=part.num_rows))), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (term, count)]
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(length), *lists], ["doc_id", "length", "terms", "counts"])

    indexed = staged(source.mapInArrow(map_slices(index, "text"), "doc_id bigint, length bigint, terms array<int>, counts array<int>"))
    documents, all_terms = indexed.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    frequency = np.zeros(max(size, 1), np.int64)
    for term, count in indexed.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = count
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(f) + 1))) for f in frequency])
    shard_rows = max(DOCUMENT_LEAF, SHARD_CELLS // max(size, 1))

    def impacts(part: pa.RecordBatch) -> np.ndarray:
        """What each term adds to each document's score."""
        width = pc.list_value_length(part.column("terms")).to_numpy()
        term, count = (pc.list_flatten(part.column(c)).to_numpy().astype(np.int64) for c in ("terms", "counts"))
        # Document lengths times the number of documents may pass 64 bits.
        length = np.array([75 + 25 * n * documents // all_terms for n in part.column("length").to_pylist()])
        rows = np.zeros((part.num_rows, size))
        owner = np.repeat(np.arange(part.num_rows), width)
        rows[owner, term] = weight[term] * (1_000_000_000 * count // (1000 * count + 12 * length[owner]))
        return rows

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Items(counts, top)
        for batch in batches:
            for start in range(0, batch.num_rows, shard_rows):
                part = batch.slice(start, shard_rows)
                tree = Tree(impacts(part), DOCUMENT_LEAF)
                state.search(tree, part.column("doc_id").to_numpy()[tree.order])
        item, place = np.nonzero(state.scores)
        columns = [state.tree.order[item], state.ids[item, place], state.scores[item, place].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "score"])

    best = indexed.where(F.size("terms") > 0).mapInArrow(search, "item bigint, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= top)
    names = asked.select(["item_id"]).append_column("item", pa.array(np.arange(len(asked))))
    return ranked.join(F.broadcast(source.sparkSession.createDataFrame(names)), "item").select("item_id", "rank", "doc_id", "score")
