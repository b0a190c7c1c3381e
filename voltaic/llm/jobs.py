"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.html_text import extract_text
from voltaic.llm.labelled import fold
from voltaic.llm.language import identify_language
from voltaic.llm.line_rules import judge_lines
from voltaic.llm.near_duplicates import near_duplicate_classes
from voltaic.llm.packing import pack_documents
from voltaic.llm.quality import fit_quality, score_quality
from voltaic.llm.ranked_search import rank_documents
from voltaic.llm.search import related_documents
from voltaic.llm.sentencepiece_bpe import encode_and_decode
from voltaic.llm.tables import read_table
from voltaic.llm.toxicity import fit_toxicity, score_toxicity
from voltaic.llm.url_filter import BLOCKED_HOST_WORDS, address_rule, host_and_path, host_word_rule, judge_urls
from voltaic.llm.whitening import whiten

#: Address rules that go before the host-word patterns.
ADDRESS_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: A document whose score is this or more is taken for a positive one.
THRESHOLD = 0.3


def tokenizer_path(name: str) -> str:
    """A vocabulary file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL.

    ``rule`` is the address rule that decided, ``pattern`` the host-word
    pattern that decided where no address rule fits.
    """
    rules = [address_rule(a, v) for a, v in ADDRESS_RULES.items()] + [host_word_rule(w) for w in BLOCKED_HOST_WORDS]
    judged = judge_urls(read_table(spark, data_dir, "pages"), rules)
    by_address = F.col("rule").isin(*ADDRESS_RULES)
    return judged.select(
        "page_id", "host", "path",
        F.when(by_address, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~by_address, F.col("rule")).alias("pattern"),
    )


def judge_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and line rules for every document; ``source`` is its host."""
    return judge_lines(read_table(spark, data_dir, "documents")).drop("removed_lines")


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens; a checksum stands for each piece's ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ids of every document, and digests of the ids and of the text decoded from them."""
    coded = encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ids."""
    docs, held_out = read_table(spark, data_dir, "documents"), fold(F.col("doc_id"), 5) == 0
    scored = score_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels"), ~held_out))
    return predictions(scored, held_out)


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with its offending sentences, learned from three quarters of the labelled ids."""
    docs, held_out = read_table(spark, data_dir, "documents"), fold(F.col("doc_id"), 4) == 2
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out), THRESHOLD)
    return predictions(scored, held_out)


def predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    """Scores with the class they predict; rows without an id are never learned from, so they count as held out."""
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        *[c for c in scored.columns if c not in ("doc_id", "score")],
    )


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; its feed's language code counts as declared, its source as the host."""
    return identify_language(read_table(spark, data_dir, "documents")).drop("typical")


def identify_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page from its visible text, its ``lang`` attribute, and its host and address suffix."""
    pages = read_table(spark, data_dir, "pages")
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    rows = pages.select(
        "page_id",
        visible.alias("text"),
        F.nullif(F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]+)""", 1), F.lit("")).alias("lang"),
        host_and_path(F.col("url"))[0].alias("source"),
    )
    return identify_language(rows, id_col="page_id").drop("typical").withColumnRenamed("doc_id", "page_id")


def classify_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate texts of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def find_related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to every fiftieth one."""
    return related_documents(read_table(spark, data_dir, "documents"), F.col("doc_id") % 50 == 0)


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's whitened coordinates on the sixteen leading principal components."""
    return whiten(read_table(spark, data_dir, "embeddings"))


def rank_documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents closest to every benchmark item."""
    return rank_documents(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents"))
