"""From raw documents to packed training sequences, in stages that each write a table.

Rows need no unique id: a row is known by the hash of all its columns, so
repeated ids and rows without one are treated like any other. Null texts count
as empty: they are judged by their score, have no language and so go in the
second stage. An empty table passes through all stages. All columns are kept,
whatever their names, up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.jobs import THRESHOLD, tokenizer_path
from voltaic.llm.labelled import fold
from voltaic.llm.language import identify_language
from voltaic.llm.near_duplicates import near_duplicate_classes
from voltaic.llm.packing import pack_documents
from voltaic.llm.quality import fit_quality, quality_score
from voltaic.llm.tables import read_table, staged

MIN_CONFIDENCE = 0.5


def with_row_hash(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a hash of each row, under a name that no column has yet."""
    name = "row_hash"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.xxhash64(*docs.columns)), name


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below its threshold."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"), fold(F.col("doc_id"), 5) != 0)
    return docs.where(quality_score(spark, model, F.col("text")) >= THRESHOLD)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, and those that are unlike other texts in it."""
    rows, key = with_row_hash(docs)
    found = identify_language(rows, id_col=key)
    unclear = found.where(F.col("language").isNull() | (F.col("confidence") < MIN_CONFIDENCE) | ~F.col("typical"))
    return rows.join(unclear.select(F.col("doc_id").alias(key)), key, "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    rows, key = with_row_hash(docs)
    classes = staged(near_duplicate_classes(rows, id_col=key).withColumnRenamed("doc_id", key))
    dropped = classes.where(F.col(key) != F.col("class_id")).select(key)
    # Repeated rows share a hash and survive together.
    repeated = classes.where(F.col(key) == F.col("class_id")).groupBy(key).count().where("count > 1").select(key)
    once = rows.join(dropped.union(repeated), key, "left_anti")
    return once.unionByName(rows.join(repeated, key, "left_semi").dropDuplicates([key])).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's table is written and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir))
    return docs
