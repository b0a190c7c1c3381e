"""Columns of the corpus jobs, and each pipeline stage on odd rows. All texts are made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from voltaic.llm import jobs
from voltaic.llm.language import LanguageModel, identify_language
from voltaic.llm.texts import TRIGRAMS

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "un", "ar")]


def prose(seed, n=80):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, prose(i), "en", "feed", 5, f"keep {i}") for i in range(60)]
    docs += [(100 + i, "$$ ## " * 9 + prose(i, 3), "en", "feed", 5, "x") for i in range(60)]
    docs += [(200, prose(1), "en", "feed", 5, "x"), docs[2], docs[2], (201, None, None, None, None, None), (None, prose(300), "en", "feed", 1, "x"), (202, "", "en", "", 0, "")]
    schema = "doc_id long, text string, lang string, source string, n_chars int, row_hash string"
    spark.createDataFrame(docs, schema).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(60)] + [(100 + i, 0, 1) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    pages = [(1, "http://a.net/en/", '<html lang="en"><article><p>x</p></article>'), (2, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def test_stages_keep_columns_and_good_rows(spark, folder):
    docs = start = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, folder))
        assert docs.schema == start.schema
        left[name] = docs.collect()
    ids = {name: [r.doc_id for r in rows] for name, rows in left.items()}
    assert not any(i is not None and 100 <= i < 200 for i in ids["quality classifier"])
    assert set(range(60)) <= set(ids["quality classifier"])
    assert 201 not in ids["language identification"] and None in ids["language identification"]
    last = ids["near-duplicate removal"]
    assert last.count(2) == 1 and len({1, 200} & set(last)) == 1 and set(range(3, 60)) <= set(last)
    assert {r.row_hash for r in left["near-duplicate removal"]} >= {f"keep {i}" for i in range(3, 60)}
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert sorted(str(r.doc_id) for r in packed.where("piece = 0").collect()) == sorted(map(str, last))


def test_stages_take_an_empty_table(spark, folder):
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0


@pytest.mark.parametrize("job,columns,rows", [
    (jobs.judge_page_urls, ["page_id", "host", "path", "rule", "verdict"], 2),
    (jobs.judge_document_lines, ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"], 126),
    (jobs.score_document_quality, ["doc_id", "held_out", "score", "predicted"], 126),
    (jobs.score_document_toxicity, ["doc_id", "held_out", "score", "predicted"], 126),
    (jobs.encode_documents, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"], 126),
    (jobs.identify_page_languages, ["page_id", "language", "confidence"], 2),
    (jobs.extract_page_texts, ["page_id", "url", "text", "n_chars"], 2),
])
def test_job_columns(spark, folder, job, columns, rows):
    found = job(spark, folder)
    assert found.columns[: len(columns)] == columns and found.count() == rows


def test_posterior_equals_counting_by_hand(spark):
    """A model of 300 made-up languages; the prior of each host and suffix, and the belief in each declaration."""
    names = [f"l{k:03d}" for k in range(300)]
    rng = np.random.default_rng(1)
    grams = np.log(rng.dirichlet(np.ones(64), 300)).astype(np.float32)[:, rng.integers(0, 64, TRIGRAMS)]
    model = LanguageModel(names, grams, np.full(300, -4.0), 9.0)
    rows = [(i, prose(i, 6), names[i % 7] if i % 3 else None, f"h{i % 5}.{'a' if i % 2 else 'b'}") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in identify_language(docs, model).collect()}

    from voltaic.llm.language import PRIOR_WEIGHT, text_evidence

    plain = docs.select("doc_id", "text", F.lower("lang").alias("declared"), F.col("source").alias("host"))
    judged = {r.doc_id: r for r in text_evidence(plain, model).collect()}
    share = lambda counts, above: (counts + PRIOR_WEIGHT * above) / (counts.sum() + PRIOR_WEIGHT)
    count = lambda chosen: np.bincount([judged[i].best for i, *_ in rows if chosen(i)], minlength=300).astype(float)
    top = (count(lambda i: True) + 1) / (count(lambda i: True) + 1).sum()
    code = {i: names.index(lang) if lang else 300 for i, _, lang, _ in rows}
    made = np.ones((301, 300))
    for i in code:
        made[code[i], judged[i].best] += 1
    for i, _, _, host in rows:
        suffix = share(count(lambda j: rows[j][3][-1] == host[-1]), top)
        prior = share(count(lambda j: rows[j][3] == host), suffix)
        odds = np.array(judged[i].evidence) + np.log(prior) + np.log(made / made.sum(axis=0))[code[i]]
        posterior = np.exp(odds - odds.max()) / np.exp(odds - odds.max()).sum()
        assert found[i].language == names[posterior.argmax()] and found[i].confidence == pytest.approx(posterior.max())
