"""Packing of tokenised documents into fixed-length training sequences by best fit."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.llm.tables import staged
from voltaic.llm.texts import spread, text_slices
from voltaic.llm.word_tokens import load_tokenizer

END = 0
#: Parts into which the documents of one length are dealt for ranking, so that no length lies in one task.
PARTS = 64
#: Rows of one length in a part, on average, where there are more parts.
PART_ROWS = 100_000


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each whole text and an end id, cut into pieces of ``capacity`` ids.

    Only a document's last piece is shorter. ``ids`` holds unsigned 32-bit
    numbers, little-endian. A null or empty text is its end id alone.
    """
    with open(tokenizer_file) as f:
        serialized = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        tokenizer = load_tokenizer(serialized.value)
        for part in text_slices(batches, "text"):
            ids, counts = tokenizer.encode(part.column("text"))
            ids = np.insert(ids, np.cumsum(counts), END).astype("<u4").tobytes()
            counts = counts + 1
            pieces = -(-counts // capacity)
            doc = np.repeat(np.arange(len(counts)), pieces)
            piece = spread(np.zeros(len(counts), np.int64), pieces)
            ends = np.minimum((piece + 1) * capacity, counts[doc]) + (np.cumsum(counts) - counts)[doc]
            offsets = pa.array(np.append(0, 4 * ends), pa.int32())
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id").take(pa.array(doc)),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(piece * capacity, pa.int64()),
                "ids": pa.Array.from_buffers(pa.binary(), len(doc), [None, offsets.buffers()[1], pa.py_buffer(ids)]),
            })

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, piece int, start bigint, ids binary")


def fit_lengths(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Best fit for ``counts`` pieces of each length, longest first.

    Pieces of one length are alike, and so are sequences with the same room,
    so whole groups move in each sweep: the pieces of a length go to the
    smallest room that holds them; if they outnumber its sequences, the first
    by rank get in and the rest sweep on; the rooms are updated, and where none
    fits, new sequences open. The work follows the number of lengths, not that
    of pieces.

    Each row sends the pieces of ``length`` from ``rank`` on to the sequences
    from ``sequence`` on, one each, at ``offset``.
    """
    rooms, open_rooms, sequences, fits = defaultdict(list), 0, 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if above := open_rooms >> length:
                room = length + (above & -above).bit_length() - 1
                first, n = rooms[room].pop()
                if n > left:
                    rooms[room].append((first + left, n - left))
                elif not rooms[room]:
                    open_rooms ^= 1 << room
            else:
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            taken = min(n, left)
            fits.append((length, rank, first, capacity - room))
            rank, left, room = rank + taken, left - taken, room - length
            if room:
                rooms[room].append((first, taken))
                open_rooms |= 1 << room
    return pd.DataFrame(fits, columns=["length", "rank", "sequence", "offset"], dtype=np.int64)


def pack(pieces: DataFrame, capacity: int, keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Give each row a ``sequence_id`` and its ``offset`` there, by its ``length`` of 1 to ``capacity``.

    ``pieces`` must give the same rows each time it is read. Sequences have no
    gaps; rows of equal keys and length may swap places. Only the counts by
    length reach the driver: ``capacity`` numbers at most.
    """
    totals = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    parts = max(PARTS, max(totals.values(), default=0) // PART_ROWS)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(parts)))
    counts = dealt.groupBy("length", "part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    offsets = counts.select("length", "part", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy(*keys))
    ranked = dealt.withColumn("within", within).join(offsets, ["length", "part"])

    fits = pieces.sparkSession.sparkContext.broadcast(fit_lengths(totals, capacity).sort_values(["length", "rank"]))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        f = fits.value
        span = int(max(f["rank"].max(), rank.max())) + 1
        row = np.searchsorted((f["length"] * span + f["rank"]).to_numpy(), length * span + rank, side="right") - 1
        chosen = f.iloc[row]
        return pd.DataFrame({"sequence_id": chosen["sequence"].to_numpy() + rank - chosen["rank"].to_numpy(), "offset": chosen["offset"].to_numpy()})

    placed = ranked.withColumn("place", place(F.col("length"), F.col("before") + F.col("within") - 1))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of each piece of each document, with the ``sequence_id`` and ``offset`` where they go.

    ``ids`` holds ``length`` unsigned 32-bit numbers, little-endian; a sequence
    is its pieces' ids by ``offset``. All documents are packed, null and empty
    ones and repeated rows too. Other columns are ignored; an empty table gives
    no rows.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity, id_col, text_col)
    pieces = staged(pieces.withColumn("length", (F.octet_length("ids") / 4).cast("bigint")).withColumn("row", F.monotonically_increasing_id()))
    # Pieces are ranked without their ids, which are by far the most data.
    places = pack(pieces.select("doc_id", "piece", "length", "row"), capacity, ("doc_id", "piece", "row"))
    placed = pieces.join(places.select("row", "sequence_id", "offset"), "row")
    return placed.select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")
