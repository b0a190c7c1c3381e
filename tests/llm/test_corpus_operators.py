"""Corpus operators against brute-force versions, round trips and held-out accuracy.

All texts are made up for the tests. ``odd`` adds null, empty, very short and
very long texts, repeated rows and columns whose names clash with results.
"""

import collections
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from voltaic.llm.labelled import fold
from voltaic.llm.language import fit_languages, identify_language
from voltaic.llm.line_rules import judge_lines, without_lines
from voltaic.llm.near_duplicates import near_duplicate_classes
from voltaic.llm.packing import fit_lengths, pack_documents
from voltaic.llm.quality import fit_quality, score_quality
from voltaic.llm import search
from voltaic.llm.search import MARKS, related_documents
from voltaic.llm.sentencepiece_bpe import PieceModel, encode_and_decode
from voltaic.llm.token_rollup import TokenRollup
from voltaic.llm.toxicity import fit_toxicity, score_toxicity
from voltaic.llm.url_filter import address_rule, host_word_rule, judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, score string, row_hash string"
WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "un", "ar")]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, n=60):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    texts = [None, "", " \n\t ", "a", "Ab. c!", "x" * 30_000, "la " * 5_000, "é 😀\x00  中\n\n", prose(1), prose(1), prose(2)]
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "a.b", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[-1], (None, prose(3), "fr", "h", "", ""), (None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 2) for i in range(11)] + [(3, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")


def texts_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_every_operator_returns_each_odd_row_and_takes_empty_tables(spark, odd, labels):
    every = F.lit(True)
    operators = {
        "lines": judge_lines,
        "quality": lambda d: score_quality(d, fit_quality(d, labels, every)),
        "toxicity": lambda d: score_toxicity(d, fit_toxicity(d, labels, every)),
        "language": identify_language,
        "near duplicates": near_duplicate_classes,
        "pieces": lambda d: encode_and_decode(d, tokenizer("piece_bpe_32k.model")),
        "packing": lambda d: pack_documents(d, tokenizer("word_bpe_49k.json"), 10**6),
    }
    ids = collections.Counter(r.doc_id for r in odd.collect())
    for name, operator in operators.items():
        assert collections.Counter(r.doc_id for r in operator(odd).collect()) == ids, name
        assert operator(odd.limit(0)).count() == 0, name
    assert related_documents(odd.limit(0), every).count() == 0
    assert related_documents(odd, every).where("doc_id = query_id").count() == 0


def test_url_rules(spark):
    rules = [address_rule("net/", "block"), address_rule("example.net/en/", "allow"), host_word_rule("ads")]
    urls = ["http://A.Example.NET/en/1?x", "http://example.net/en", "http://myexample.net/en/", "http://x.net?q", "ftp://ads.b.org", "http://loads.org/", "no url", None]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert [got[i].rule for i in range(8)] == ["example.net/en/", "net/", "net/", None, "*ads*", None, None, None]
    assert (got[0].host, got[0].path, got[4].verdict, got[7].host) == ("a.example.net", "/en/1", "block", "")


def test_word_statistics(spark, odd):
    got = collections.Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in judge_lines(odd).collect())
    want = collections.Counter()
    for i, text in texts_of(odd):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        seen = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if seen[tuple(words[k : k + 5])] > 1 for j in range(5)}
        want[i, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)] += 1
    assert got == want


def test_shared_lines_deplete_a_document(spark):
    menu = prose(7, 40)
    rows = [(i, f"{menu}\n{prose(100 + i, 3 if i == 0 else 40)}", "h") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.removed_words, r.kept) for r in judge_lines(docs, max_documents=5).collect()}
    assert got[0] == (40, False) and all(got[i] == (40, True) for i in range(1, 8))
    assert all(r.kept for r in judge_lines(docs, max_documents=8).collect())


def test_shared_lines_can_be_taken_out_of_the_text(spark):
    menu = prose(7, 12)
    own = [f"{prose(100 + i)}\n\n{prose(200 + i)}" for i in range(8)]
    rows = [(i, f"{menu}\n{t}\n{menu.upper()}\n", "h") for i, t in enumerate(own)] + [(8, own[0], "h"), (8, own[0], "h")]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, source string")
    judged = judge_lines(docs, max_documents=5).select("doc_id", "removed_lines", "removed_words").distinct()
    got = {r.doc_id: r for r in docs.distinct().join(judged, "doc_id").withColumn("left", without_lines(F.col("text"), F.col("removed_lines"))).collect()}
    assert all((got[i].removed_lines, got[i].removed_words, got[i].left) == ([0, 4], 24, f"{own[i]}\n") for i in range(8))
    assert (got[8].removed_lines, got[8].left) == (None, own[0])


def test_near_duplicates_match_all_pairs(spark):
    r, texts = random.Random(5), []
    for source in range(6):
        words = prose(source, 120).split()
        for _ in range(30):
            changed = list(words)
            for k in r.sample(range(120), r.choice([0, 1, 2, 3, 6])):
                changed[k] = r.choice(WORDS)
            texts.append(" ".join(changed))
    drifting = prose(99, 120).split()
    for _ in range(60):
        for k in r.sample(range(120), 2):
            drifting[k] = r.choice(WORDS)
        texts.append(" ".join(drifting))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if root[a] != root[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == dict(enumerate(root))


def test_near_duplicates_with_repeated_passages(spark):
    """One text of each pair repeats a long passage; the pairs share about 0.83 of their distinct shingles."""
    texts = []
    for seed in range(80):
        words = prose(1000 + seed, 200).split()
        changed = [f"new{k}" if k in (20, 90, 160) else w for k, w in enumerate(words)]
        texts += [" ".join(words + words[30:110] * 20), " ".join(changed)]
    sets = [{tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    assert all(0.8 < len(sets[a] & sets[a + 1]) / len(sets[a] | sets[a + 1]) < 0.85 for a in range(0, 160, 2))
    found = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {a: a - a % 2 for a in range(160)}


def test_packing_is_gapless_and_keeps_all_ids(spark, odd):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = pack_documents(odd, tokenizer("word_bpe_49k.json"), 64).collect()
    want = collections.Counter()
    for i, text in texts_of(odd):
        ids = model.encode(text, add_special_tokens=False).ids + [0]
        want.update((i, k // 64, len(ids[k : k + 64]), tuple(ids[k : k + 64])) for k in range(0, len(ids), 64))
    assert collections.Counter((r.doc_id, r.piece, r.length, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == want
    end = collections.Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end[r.sequence_id]
        end[r.sequence_id] += r.length
    assert max(end.values()) <= 64


def test_best_fit_needs_no_more_sequences_than_one_at_a_time():
    r = random.Random(3)
    lengths = [r.randint(1, 100) for _ in range(500)]
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [k for k, room in enumerate(rooms) if room >= n]
        best = min(fits, key=rooms.__getitem__, default=None)
        if best is None:
            rooms.append(100 - n)
        else:
            rooms[best] -= n
    plan = fit_lengths(collections.Counter(lengths), 100)
    groups = plan.groupby("length")["rank"].shift(-1).fillna(plan["length"].map(collections.Counter(lengths))) - plan["rank"]
    assert int((plan["sequence"] + groups).max()) <= len(rooms)


def test_pieces_equal_the_library():
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    with open(tokenizer("piece_bpe_32k.model"), "rb") as f:
        model = PieceModel(f.read())
    r = random.Random(1)
    parts = [*"abeth é😀▁10x=-　ß中\x00\n\t", "  ", "   ", "in", "the"]
    texts = [None, "", "a" * 999, " " * 99] + ["".join(r.choices(parts, k=r.randint(1, 50))) for _ in range(3000)]
    ids, counts = model.encode(pa.array(texts, pa.string()))
    for text, got in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert got.tolist() == library.encode(text or "")
        assert model.decode(got) == library.decode(got.tolist())


@pytest.mark.parametrize("block", [1_000_000, 40])
def test_search_equals_scoring_every_document(spark, monkeypatch, block):
    """Rows with the same id count once, and queries may go out in several blocks."""
    monkeypatch.setattr(search, "BLOCK_TERMS", block)
    docs = [(i, prose(i % 37, 30) + " " + prose(i + 500, 20)) for i in range(300)]
    got = collections.defaultdict(list)
    rows = docs + docs[:60] + docs[37:39] * 5
    for r in related_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), F.col("doc_id") % 50 == 0, k=5).orderBy("rank").collect():
        got[r.query_id].append(round(r.score, 6))
    counts = [collections.Counter(w.strip(MARKS) for w in t.lower().split()) for _, t in docs]
    texts, mean = collections.Counter(w for c in counts for w in c), sum(sum(c.values()) for c in counts) / len(docs)
    for q in range(0, 300, 50):
        score = lambda c: sum(math.log(1 + (300 - texts[w] + 0.5) / (texts[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)) for w in counts[q] if w in c)
        assert got[q] == [round(s, 6) for s in sorted((score(c) for i, c in enumerate(counts) if i != q), reverse=True)[:5]]


def test_rollup_follows_signed_changes(spark, scratch):
    rollup, schema = TokenRollup(spark, f"{scratch}/rollup"), "sign int, text string, source string, lang string"
    commit = lambda name, rows: rollup.commit(name, spark.createDataFrame(rows, schema), tokenizer("word_bpe_49k.json"), "v1")
    first = [(1, "a a a", "s", "en"), (1, "a", "s", "en"), (1, None, None, None), (1, "a a", "t", "fr")]
    commit("one", first)
    commit("two", [(-1, "a a a", "s", "en"), (1, "a a", "s", "en"), (-1, "a a", "t", "fr")])
    for _ in range(2):
        assert {(r.source, r.lang, r.documents, r.tokens) for r in rollup.totals().collect()} == {("s", "en", 2, 3), (None, None, 1, 0)}
        commit("one", first)


def test_classifiers_hold_up_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir.replace('sf0.01', 'sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    cases = [
        ("quality", 5, 0, lambda held: score_quality(docs, fit_quality(docs, labels, ~held)), 0.97),
        ("toxic", 4, 2, lambda held: score_toxicity(docs, fit_toxicity(docs, labels, ~held)), 0.93),
    ]
    for label, folds, out, scored, least in cases:
        held = fold(F.col("doc_id"), folds) == out
        right = scored(held).join(labels, "doc_id").where(held & ((F.col("score") >= 0.3).cast("int") == F.col(label))).count()
        assert right >= least * labels.where(held & F.col(label).isNotNull()).count(), label
    found = identify_language(docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang"))))
    agree = found.join(docs, "doc_id").where("doc_id % 2 = 1").agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0]
    assert agree > 0.99


def test_rare_languages_are_learned_from_the_whole_table(spark):
    rows = [(i, prose(i, 5), "xx" if i % 400 == 0 else "yy") for i in range(4000)] + [(4000 + i, prose(i, 5), "zz") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, declared string")
    assert fit_languages(docs, 50).languages == ["xx", "yy"]


def test_texts_in_no_known_language_are_dropped(spark):
    other = prose(999).translate(str.maketrans("aeioubdfgklmnprst", "yöäüåcwhqxzvjčšžł"))
    rows = [(i, prose(i), "xx", "h") for i in range(200)] + [(200, other, None, "h"), (201, "0123 4567 89 " * 20, "xx", "h"), (202, "#$% *** <<>> " * 20, None, "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert sorted(r.doc_id for r in keep_known_languages(spark, docs, "").collect()) == list(range(200))


def test_many_shards_agree_with_few(spark):
    docs = spark.createDataFrame([(i, prose(i % 37, 30) + " " + prose(i + 500, 20)) for i in range(300)], "doc_id long, text string")
    asked = F.col("doc_id") % 50 == 0
    few = {(r.query_id, r.rank): round(r.score, 6) for r in related_documents(docs, asked, k=20).collect() if r.rank <= 2}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        many = {(r.query_id, r.rank): round(r.score, 6) for r in related_documents(docs.repartition(12), asked, k=2).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert many == few
