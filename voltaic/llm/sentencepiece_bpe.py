"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

Texts are cut where no merge can cross: before runs of spaces. A task encodes
a distinct word once. All new words of a slice lie in one flat array of
symbols; in each round every word merges its best pair, the array is
compacted, and finished words leave it.
"""

from __future__ import annotations

import codecs
import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.bpe_merges import PairMerges
from voltaic.llm.texts import WordIds, lengths, per_text, spread, text_slices, word_codes

SPACE = "▁"

codecs.register_error("replace_each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def spaced_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Cut texts, each with a space put before it, where a run of spaces begins.

    The model's sign for a space counts as one.
    Returns the distinct words with their leading spaces, the number of each
    word in that list, and the number of its text. Empty texts have no words.
    """
    lists = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), SPACE, " "), " ")
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    codes, distinct = word_codes(lists.flatten())
    words, codes = [" " + w for w in distinct.to_pylist()], codes.copy()
    keep = lengths(texts)[owner] > 0
    if " " in words:
        # Further spaces of a run came out as empty words; they belong to the word after them.
        leads = np.append((codes[:-1] == words.index(" ")) & (owner[:-1] == owner[1:]), False)
        edges = np.diff(np.concatenate([[0], leads, [0]]))
        numbers = {w: i for i, w in enumerate(words)}
        for start, end in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)):
            codes[end] = numbers.setdefault(" " * (end - start) + words[codes[end]], len(numbers))
        words, keep = list(numbers), keep & ~leads
    return words, codes[keep], owner[keep]


class PieceModel:
    """The pieces and scores of a SentencePiece BPE model with byte fallback and no normalisation."""

    def __init__(self, serialized: bytes):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        if model.encode("a b", out_type=str) != [SPACE + "a", SPACE + "b"] or model.normalize(" ａ  b ") != f"{SPACE * 2}ａ{SPACE * 2}b{SPACE}":
            raise ValueError("only models without normalisation and with a leading space are supported")
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in ids]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in ids]
        self.byte_ids = np.zeros(256, np.int32)
        self.surface = []
        for i, piece in enumerate(pieces):
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.surface.append(bytes([int(piece[1:-1], 16)]))
            elif special[i]:
                self.surface.append(b"" if model.is_control(i) else " ⁇ ".encode())
            else:
                self.surface.append(piece.replace(SPACE, " ").encode())
        self.piece_bytes = np.frombuffer(b"".join(self.surface), np.uint8)
        self.piece_length = np.array([len(x) for x in self.surface])
        self.piece_start = np.cumsum(self.piece_length) - self.piece_length
        self.leads_with_space = np.array([not s and p.startswith(SPACE) for p, s in zip(pieces, special)])

        known = {p: i for i, (p, s) in enumerate(zip(pieces, special)) if not s}
        ranks = np.unique([-model.get_score(i) for i in ids], return_inverse=True)[1].tolist()
        self.char_ids = np.full(0x110000, -1, np.int32)
        pairs = {}
        for piece, i in known.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
            for cut in range(1, len(piece)):
                if piece[:cut] in known and piece[cut:] in known:
                    pairs[known[piece[:cut]], known[piece[cut:]]] = ranks[i], i
        self.char_ids[ord(" ")] = self.char_ids[ord(SPACE)]
        self.merges = PairMerges(pairs, len(pieces))
        self.words = WordIds(self.encode_words)

    def symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's characters as piece ids, or as ids of their UTF-8 bytes, and the word's number."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ids = self.char_ids[points]
        missing = ids < 0
        if missing.any():
            width = np.where(missing, 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF), 1)
            at = np.cumsum(width) - width
            ids, owner = np.repeat(ids, width), np.repeat(owner, width)
            for point in np.unique(points[missing]):
                where = at[points == point]
                for k, byte in enumerate(chr(point).encode()):
                    ids[where + k] = self.byte_ids[byte]
        return ids, owner

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that no merge can leave, joined, and the number of ids of each."""
        ids, owner = self.merges.merge(*self.symbols(words))
        return ids, np.bincount(owner, minlength=len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts joined, and the number of ids of each; a null or empty text has none."""
        words, codes, owner = spaced_words(texts)
        ids, width = self.words.of(words, codes)
        return ids, per_text(width, owner, len(texts)).astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that aren't UTF-8 become U+FFFD each."""
        if not len(ids):
            return ""
        text = self.piece_bytes[spread(self.piece_start[ids], self.piece_length[ids])].tobytes().decode(errors="replace_each_byte")
        return text[1:] if self.leads_with_space[ids[np.argmax(self.piece_length[ids] > 0)]] else text


@functools.lru_cache(maxsize=2)
def load_model(serialized: bytes) -> PieceModel:
    """The model, built once for each Python worker."""
    return PieceModel(serialized)


def encode_and_decode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the ``ids`` of each whole text and the text ``decoded`` from them.

    One row comes back for each row of ``docs``. A null or empty text has no
    ids and decodes to an empty one. Other columns are ignored. ``model_file``
    is read once, on the driver, and sent to the executors.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        pieces = load_model(model.value)
        for part in text_slices(batches, "text"):
            ids, counts = pieces.encode(part.column("text"))
            offsets = np.cumsum([0, *counts])
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())),
                "decoded": pa.array([*map(pieces.decode, np.split(ids, offsets[1:-1]))], pa.string()),
            })

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, ids array<int>, decoded string")
