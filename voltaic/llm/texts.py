"""Columnar text helpers used inside tasks: bounded slices, words and n-grams as flat arrays.

Every function works on whole texts. A slice holds a bounded number of text
bytes (one row at least), so a task's memory does not follow the number of
rows that Spark sends it at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SLICE_ROWS = 1024
TRIGRAMS = 1 << 16


def text_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose ``column`` holds about ``limit`` bytes at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, min(start + SLICE_ROWS, int(np.searchsorted(ends, before + limit, side="right"))))
            yield batch.slice(start, stop - start)
            start = stop


def map_slices(function: Callable[[pa.RecordBatch], pa.RecordBatch], column: str):
    """A function for ``DataFrame.mapInArrow`` that applies ``function`` to each bounded slice."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, column):
            yield function(part)

    return run


def lengths(texts: pa.Array) -> np.ndarray:
    """Bytes of each text; a null text has none."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of bytes, with each text's end in it."""
    ends = np.cumsum(lengths(texts))
    joined = "".join(x for x in texts.to_pylist() if x).encode()
    return np.frombuffer(joined, np.uint8), ends


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Maximal runs without ASCII white space, and the number of the text that each lies in."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, owner = lists.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    full = pc.greater(pc.binary_length(words), 0)
    return words.filter(full), owner[full.to_numpy(zero_copy_only=False)]


def word_codes(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The number of each word in the returned array of distinct words."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits depend on all bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def trigram_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number below ``TRIGRAMS`` for every three neighbouring bytes of a text, and the text's number."""
    data, ends = text_bytes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    wide = data.astype(np.uint32)
    grams = (wide[:-2] << np.uint32(16)) | (wide[1:-1] << np.uint32(8)) | wide[2:]
    inside = owner[:-2] == owner[2:]
    return ((grams * np.uint32(2654435761)) >> np.uint32(16))[inside], owner[:-2][inside]


def windows(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` neighbouring items of one text, and each window's first position."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(31) + hashes[k : k + n])
    first = np.flatnonzero(owner[:n] == owner[size - 1 :])
    return out[first], first


def per_text(values: np.ndarray, owner: np.ndarray, rows: int) -> np.ndarray:
    """Sums of ``values`` by text."""
    return np.bincount(owner, values, minlength=rows)


def spread(starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The places ``start .. start + width - 1`` of every entry, one after the other."""
    ends = np.cumsum(widths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + widths, widths)


class WordIds:
    """Token ids by word: ``encode`` runs once for a distinct word while it is remembered.

    ``encode`` takes a list of words and returns their ids, joined, and the
    number of ids of each. Over ``limit`` words all are forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 600_000):
        self.encode, self.limit = encode, limit
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.start, self.width = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def of(self, words: list[str], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words ``words[codes]``, joined, and the number of ids of each; ``words`` are distinct."""
        if fresh := [w for w in words if w not in self.numbers]:
            if len(self.numbers) > self.limit:
                self.forget()
                fresh = words
            ids, width = self.encode(fresh)
            self.numbers.update(zip(fresh, range(len(self.numbers), len(self.numbers) + len(fresh))))
            self.start = np.append(self.start, len(self.ids) + np.cumsum(width) - width)
            self.width = np.append(self.width, width)
            self.ids = np.append(self.ids, ids)
        number = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))[codes]
        return self.ids[spread(self.start[number], self.width[number])], self.width[number]
