"""Near-duplicate documents: ProbMinHash signatures, banding and exact verification."""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.llm.tables import staged
from voltaic.llm.texts import hash_strings, map_slices, mix, split_words, windows, word_codes

SHINGLE = 5
SIMILARITY = 0.8
#: A pair at the least similarity shares no band in one of 20,000 cases.
BANDS, ROWS = 25, 5
#: 64-bit words of a text's sketch.
SKETCH = 16
#: Parts that each band is split into where its texts are compared by sketch.
PARTS = 8


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of whole texts: hash, text and count. Texts of fewer words have none."""
    words, owner = split_words(texts)
    codes, distinct = word_codes(words)
    hashes, first = windows(hash_strings(pc.utf8_lower(distinct))[codes], owner, SHINGLE)
    text = owner[first]
    _, chosen, counts = np.unique(hashes ^ mix(text.astype(np.uint64)), return_index=True, return_counts=True)
    return hashes[chosen], text[chosen], counts


def signatures(hashes: np.ndarray, text: np.ndarray, weights: np.ndarray, rows: int, size: int) -> np.ndarray:
    """ProbMinHash: ``size`` values per text that agree with the chance of the texts' probability Jaccard.

    Each shingle arrives again and again, after exponential waits at the rate of
    its weight, each time in a random place; the first arrival holds a place. A
    shingle stops once it comes later than all places of its text were taken.
    """
    taken, holder = np.full(rows * size, np.inf), np.zeros(rows * size, np.uint64)
    arrival, turn = np.zeros(len(hashes)), 0
    while len(hashes):
        turn += 1
        random = mix(hashes + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        arrival = arrival - np.log1p((random >> np.uint64(11)) * -(2.0**-53)) / weights
        place = text * size + (mix(random) % np.uint64(size)).astype(np.int64)
        np.minimum.at(taken, place, arrival)
        first = taken[place] == arrival
        holder[place[first]] = hashes[first]
        going = arrival < taken.reshape(rows, size).max(axis=1)[text]
        hashes, text, weights, arrival = hashes[going], text[going], weights[going], arrival[going]
    return holder.reshape(rows, size)


def odd_sketches(hashes: np.ndarray, text: np.ndarray, rows: int) -> np.ndarray:
    """Bits by text: whether an odd number of its shingles fell on each.

    The sketches of two texts differ in no more bits than the texts differ in shingles.
    """
    bits = SKETCH * 64
    fallen = np.bincount(text * bits + (mix(hashes) % np.uint64(bits)).astype(np.int64), minlength=rows * bits)
    return np.packbits((fallen & 1).astype(np.uint8)).view(np.int64)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each band of a signature; texts share it if they agree in all of the band's places."""
    keys = np.zeros((len(signature), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(31) + signature[:, row::ROWS])
    return keys


def _bands(part: pa.RecordBatch) -> pa.RecordBatch:
    hashes, text, counts = shingles(part.column("text"))
    # The logarithm keeps a line repeated throughout a text from drowning the rest.
    weighted = band_keys(signatures(hashes, text, 1 + np.log(counts), part.num_rows, BANDS * ROWS))
    # Similar texts may repeat different parts. Equal weights find them by the shares that are verified;
    # for texts without repeats, both signatures are the same.
    some, uneven = np.unique(text), np.unique(text[counts > 1])
    again = np.isin(text, uneven)
    plain = signatures(hashes[again], np.searchsorted(uneven, text[again]), np.ones(again.sum()), len(uneven), BANDS * ROWS)
    owner = np.repeat(np.concatenate([some, uneven]), BANDS)
    keys = np.concatenate([weighted[some], band_keys(plain)]).ravel()[np.argsort(owner, kind="stable")]
    ends = np.append(0, np.cumsum(np.bincount(owner, minlength=part.num_rows)))
    bands = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.view(np.int64)))
    sketches = pa.ListArray.from_arrays(
        pa.array(np.arange(part.num_rows + 1) * SKETCH, pa.int32()), pa.array(odd_sketches(hashes, text, part.num_rows))
    )
    size = pa.array(np.bincount(text, minlength=part.num_rows))
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), part.column("node"), bands, size, sketches], ["doc_id", "node", "bands", "size", "sketch"]
    )


def _verify(part: pa.RecordBatch) -> pa.RecordBatch:
    sets = [shingles(part.column(c))[:2] for c in ("text", "other")]
    keys = [h ^ mix(t.astype(np.uint64)) for h, t in sets]
    _, where = np.intersect1d(keys[0], keys[1], assume_unique=True, return_indices=True)[:2]
    shared = np.bincount(sets[0][1][where], minlength=part.num_rows)
    either = sum(np.bincount(t, minlength=part.num_rows) for _, t in sets) - shared
    return part.select(["a", "b"]).filter(pa.array(shared >= SIMILARITY * np.maximum(either, 1)))


def components(links: DataFrame) -> DataFrame:
    """The smallest ``node`` that each linked node reaches, as ``root``; ``links`` has ``a`` and ``b``.

    In each round a node takes the smallest root among its neighbours and then
    that root's own, so long chains shorten by half.
    """
    edges = staged(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = staged(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")))
    while True:
        near = edges.join(roots, edges["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        nearer = roots.join(near, roots["node"] == near["a"]).select("node", "root", F.least("root", "near").alias("near"))
        above = roots.select(F.col("node").alias("near"), F.col("root").alias("above"))
        moved = staged(nearer.join(above, "near").select("node", F.least("near", "above").alias("root"), (F.least("near", "above") < F.col("root")).alias("changed")))
        roots = moved.select("node", "root")
        if not moved.where("changed").take(1):
            return roots


def may_be_similar(size: Column, sketch: Column, other_size: Column, other_sketch: Column) -> Column:
    """False only for texts that can't be near duplicates: their sketches differ in more bits than the shingles of such texts may."""
    differing = reduce(add, [F.bit_count(sketch[i].bitwiseXOR(other_sketch[i])) for i in range(SKETCH)])
    return differing <= (size + other_size) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6


def link_texts(members: DataFrame, texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between similar texts that share a band, enough to join all that such links connect.

    ``members`` has a row for each ``band`` and ``node``; ``texts`` has each
    node's ``text``, ``sketches`` its ``size`` in shingles and its ``sketch``.
    In each band all texts are first compared with its leader: the one whose
    bands are the most crowded, which in a group of altered copies is the text
    closest to their source. Texts outside the largest component that a band
    then holds are compared with all of the band that they aren't connected
    to: by sketch within the join, which loses no similar pair, then by text.
    """

    def verified(pairs: DataFrame) -> DataFrame:
        other = texts.select(F.col("node").alias("b"), F.col("text").alias("other"))
        return pairs.join(texts.withColumnRenamed("node", "a"), "a").join(other, "b").select("a", "b", "text", "other").mapInArrow(map_slices(_verify, "text"), "a bigint, b bigint")

    sizes = members.groupBy("band").agg(F.count("*").alias("n"))
    rank = members.join(sizes, "band").groupBy("node").agg(F.struct(F.sum("n"), "node").alias("rank"))
    leaders = members.join(rank, "node").groupBy("band").agg(F.max("rank").getField("node").alias("leader"))
    pair = members.join(leaders, "band").where("leader != node").select(F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b"))
    tried = staged(pair.distinct())
    links = staged(verified(tried))

    placed = members.join(components(links), "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    held = placed.groupBy("band", "root").count().groupBy("band").agg(F.max(F.struct("count", "root")).getField("root").alias("main"), F.count("*").alias("roots"))
    apart = staged(placed.join(held.where("roots > 1"), "band").join(sketches, "node"))
    outside = apart.where("root != main").select(
        "band", *[F.col(c).alias(f"other_{c}") for c in ("node", "root", "size", "sketch")], F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    )
    close = may_be_similar(F.col("size"), F.col("sketch"), F.col("other_size"), F.col("other_sketch"))
    pairs = (
        apart.withColumn("part", F.pmod("node", F.lit(PARTS)).cast("int"))
        .join(outside, ["band", "part"])
        .where((F.col("root") != F.col("other_root")) & close)
        .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))
    )
    return links.union(staged(verified(pairs.distinct().join(tried, ["a", "b"], "left_anti"))))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``class_id`` and ``class_size`` for each row of ``docs``.

    Two texts are near duplicates if they share at least 0.8 of their distinct
    five-word shingles (lower-cased, between white space). Classes are what such
    links and equal texts connect; the class id is the smallest document id in
    it. Texts of fewer than five words are only like equal ones; null texts
    count as empty. Repeated rows stay. A class without any id has a null one.
    Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("node", F.xxhash64("text"))
    signed = staged(rows.select("doc_id", "node", "text").mapInArrow(map_slices(_bands, "text"), "doc_id bigint, node bigint, bands array<bigint>, size bigint, sketch array<bigint>"))
    members = signed.select("node", F.explode("bands").alias("band")).distinct()
    crowded = members.groupBy("band").count().where("count > 1").select("band")
    members = staged(members.join(crowded, "band"))
    wanted = members.select("node").distinct()
    texts = staged(rows.select("node", "text").join(wanted, "node", "left_semi").dropDuplicates(["node"]))

    sketches = signed.select("node", "size", "sketch").join(wanted, "node", "left_semi").dropDuplicates(["node"])
    roots = components(link_texts(members, texts, sketches))
    placed = signed.select("doc_id", "node").join(roots, "node", "left").select("doc_id", F.coalesce("root", "node").alias("root"))
    classes = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return placed.join(classes, "root").select("doc_id", "class_id", "class_size")
