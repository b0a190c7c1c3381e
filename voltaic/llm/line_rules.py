"""Quality rules on word statistics and on lines that many documents of a host share."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.llm.tables import staged
from voltaic.llm.texts import hash_strings, map_slices, mix, per_text, split_words, text_bytes, windows, word_codes

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

STATISTICS = (
    "doc_id bigint, host string, text_hash bigint, n_words bigint, word_chars bigint, n_symbols bigint,"
    " n_dup_lines bigint, n_repeat_words bigint, lines array<struct<line: bigint, words: int, number: int>>"
)
_LINES = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int32()), ("number", pa.int32())]))


def _statistics(part: pa.RecordBatch) -> pa.RecordBatch:
    texts = pc.fill_null(part.column("text"), "")
    rows = len(texts)
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    line_text = np.repeat(np.arange(rows), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    words, line = split_words(lines)
    owner = line_text[line]
    codes, distinct = word_codes(words)
    counts = np.bincount(owner, minlength=rows)

    line_words = np.bincount(line, minlength=len(lines))
    full = np.flatnonzero(line_words)
    repeated = pd.DataFrame({"text": line_text[full], "line": word_codes(lines)[0][full]}).duplicated().to_numpy()

    hashes, first = windows(hash_strings(distinct)[codes], owner, WINDOW)
    twice = pd.DataFrame({"text": owner[first], "window": hashes}).duplicated(keep=False).to_numpy()
    covered = np.zeros(len(words) + 1, np.int64)
    covered[first[twice]] += 1
    np.subtract.at(covered, first[twice] + WINDOW, 1)
    covered = np.cumsum(covered[:-1]) > 0

    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS.encode())] = True
    data, ends = text_bytes(texts)
    symbols = np.diff(np.concatenate([[0], np.cumsum(is_symbol[data])])[np.concatenate([[0], ends])])

    # A normalised line is the sequence of its lower-cased words.
    lowered = hash_strings(pc.utf8_lower(distinct))[codes]
    starts = np.cumsum(line_words)[full] - line_words[full]
    place = (np.arange(len(words)) - np.repeat(starts, line_words[full])).astype(np.uint64)
    keys = np.add.reduceat(mix(lowered + mix(place)), starts) if len(full) else np.empty(0, np.uint64)
    number = full - np.searchsorted(line_text, line_text[full])
    offsets = np.concatenate([[0], np.cumsum(np.bincount(line_text[full], minlength=rows))])
    values = [pa.array(keys.view(np.int64)), pa.array(line_words[full], pa.int32()), pa.array(number, pa.int32())]

    columns = {
        "doc_id": part.column("doc_id").cast(pa.int64()),
        "host": part.column("host").cast(pa.string()),
        "text_hash": pa.array(hash_strings(texts).view(np.int64)),
        "n_words": counts,
        "word_chars": per_text(pc.utf8_length(distinct).to_numpy(zero_copy_only=False)[codes], owner, rows).astype(np.int64),
        "n_symbols": symbols,
        "n_dup_lines": np.bincount(line_text[full][repeated], minlength=rows),
        "n_repeat_words": np.bincount(owner[covered], minlength=rows),
        "lines": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(values, ["line", "words", "number"])).cast(_LINES),
    }
    return pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v, pa.int64()) for k, v in columns.items()})


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Word, symbol and repetition counts of each whole text, with its normalised lines and their numbers."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    return rows.mapInArrow(map_slices(_statistics, "text"), STATISTICS)


def without_lines(text: Column, numbers: Column) -> Column:
    """``text`` without its lines of these ``numbers``, counted from 0; whole if they are null."""
    left = F.filter(F.split(text, "\n"), lambda line, number: ~F.array_contains(numbers, number))
    return F.when(numbers.isNull(), text).otherwise(F.array_join(left, "\n"))


def judge_lines(
    docs: DataFrame,
    max_documents: int = 20,
    max_removed: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Judge each document by its word statistics and by how much of it is shared lines.

    A line (its lower-cased words) that stands in more than ``max_documents``
    different texts of one host counts as page furniture and is taken out. A
    document is rejected if more than the share ``max_removed`` of its words
    went with such lines and fewer than ``MIN_WORDS`` remain. Exact copies
    count as one text, so copying a page doesn't make its lines furniture.

    ``removed_lines`` has the numbers of the lines taken out, from 0, or null if
    there are none; ``without_lines`` gives the text that is left.

    One row comes back for each row of ``docs``, repeated rows included. A null
    or empty text has no words and so fails the word rules; rows without a host
    share one. Other columns of ``docs`` are ignored.
    """
    stats = staged(text_statistics(docs, id_col, text_col, host_col))
    lines = stats.select("doc_id", "host", "text_hash", F.explode("lines").alias("l")).select(
        "doc_id", F.coalesce("host", F.lit("")).alias("host"), "text_hash", "l.line", "l.words", "l.number"
    )
    furniture = (
        lines.groupBy("host", "line")
        .agg(F.count_distinct("text_hash").alias("texts"))
        .where(F.col("texts") > max_documents)
        .select("host", "line")
    )
    # Repeated rows have the same lines, so each line number of a text is taken once.
    removed = (
        lines.join(furniture, ["host", "line"])
        .groupBy("doc_id", "host", "text_hash", "number")
        .agg(F.max("words").alias("words"))
        .groupBy("doc_id", "host", "text_hash")
        .agg(F.sum("words").alias("removed"), F.sort_array(F.collect_list("number")).alias("removed_lines"))
    )
    s, r = stats.drop("lines").alias("s"), removed.alias("r")
    same = (
        F.col("s.doc_id").eqNullSafe(F.col("r.doc_id"))
        & (F.coalesce("s.host", F.lit("")) == F.col("r.host"))
        & (F.col("s.text_hash") == F.col("r.text_hash"))
    )
    left = F.col("n_words") - F.col("removed_words")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    depleted = (left < MIN_WORDS) & (F.col("removed_words") > max_removed * F.col("n_words"))
    return (
        s.join(r, same, "left")
        .select("s.*", F.coalesce("r.removed", F.lit(0)).alias("removed_words"), "r.removed_lines")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~depleted)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "removed_words", "removed_lines",
        )
    )
