"""Token ids of whole texts by a word-wise tokenizer, with each distinct word encoded once."""

from __future__ import annotations

import functools
import json
import re
import unicodedata

import numpy as np
import pyarrow as pa

from voltaic.llm.bpe_merges import PairMerges
from voltaic.llm.texts import WordIds, per_text, split_words, spread, word_codes

#: Characters without combining marks, which every library lower-cases alike, and no apostrophe.
PLAIN = re.compile("[\x21-&(-~\xa1-\u012f\u0131-\u02ff]*")


class WordTokenizer:
    """A byte-level BPE model of ``tokenizers`` that lower-cases, drops white space and marks word ends.

    Such a model encodes each white-space-free word by itself. Words of plain
    letters, digits and signs are merged here, many at once; all others go
    through the library.
    """

    def __init__(self, serialized: str):
        from tokenizers import Tokenizer, pre_tokenizers

        settings = json.loads(serialized)
        model, steps = settings["model"], [n["type"] for n in (settings["normalizer"] or {}).get("normalizers", [])]
        if steps != ["NFC", "Replace", "Lowercase"] or model["end_of_word_suffix"] != "</w>":
            raise ValueError("only lower-casing tokenizers that mark word ends are supported")
        self.library = Tokenizer.from_str(serialized)
        self.library.encode_special_tokens = True
        vocab = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = PairMerges({(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}, 1 + max(vocab.values()))
        # Two-byte characters show which sign stands for which byte.
        signs = {x: chr(x) for x in range(0x21, 0x7F)}
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        for point in range(0xA1, 0x300):
            signs.update(zip(chr(point).encode(), level.pre_tokenize_str(chr(point))[0][0]))
        self.byte_ids = np.full((2, 256), -1, np.int32)
        for byte, sign in signs.items():
            self.byte_ids[:, byte] = vocab[sign], vocab[sign + "</w>"]
        self.kind = np.array([ord(unicodedata.category(chr(x))[0]) for x in range(0x300)], np.uint8)
        self.kind[~np.isin(self.kind, [ord("L"), ord("N")])] = 0
        self.words = WordIds(self.encode_words)

    def encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        points = np.frombuffer("".join(words).lower().encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(words)), [*map(len, words)])
        kind = self.kind[points]
        # Letters and signs stay together, digits stand alone.
        starts = np.append(True, (owner[1:] != owner[:-1]) | (kind[1:] != kind[:-1]) | (kind[1:] == ord("N")))[: len(points)]
        last = np.append(starts[1:], True)[: len(points)].astype(np.int64)
        wide = points > 0x7F
        at = np.arange(len(points)) + np.cumsum(wide)
        ids = np.empty(len(points) + wide.sum(), np.int32)
        ids[at] = self.byte_ids[last, np.where(wide, 0x80 | points & 0x3F, points)]
        ids[at[wide] - 1] = self.byte_ids[0, 0xC0 | points[wide] >> 6]
        part = np.cumsum(starts) - 1
        ids, parts = self.merges.merge(ids, np.repeat(part, 1 + wide))
        return ids, np.bincount(owner[starts][parts], minlength=len(words))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of white-space-free words, joined, and the number of ids of each."""
        is_plain = np.fromiter((PLAIN.fullmatch(w) is not None for w in words), bool, len(words))
        order = np.argsort(~is_plain, kind="stable")
        plain, other = ([words[i] for i in part] for part in np.split(order, [is_plain.sum()]))
        ids, width = self.encode_plain(plain)
        others = [x.ids for x in self.library.encode_batch_fast(other, add_special_tokens=False)]
        ids = np.concatenate([ids, *(np.array(x, np.int32) for x in others)])
        width = np.concatenate([width, np.array([*map(len, others)], np.int64)])
        starts, back = np.cumsum(width) - width, np.argsort(order)
        return ids[spread(starts[back], width[back])], width[back]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts joined, and the number of ids of each; a null or empty text has none."""
        words, owner = split_words(texts)
        codes, distinct = word_codes(words)
        ids, width = self.words.of(distinct.to_pylist(), codes)
        return ids, per_text(width, owner, len(texts)).astype(np.int64)


@functools.lru_cache(maxsize=2)
def load_tokenizer(serialized: str) -> WordTokenizer:
    """The model, built once for each Python worker."""
    return WordTokenizer(serialized)
