"""Bounded samples of labelled documents for fitting text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: Column, folds: int) -> Column:
    """A fixed fold of each id, from 0: the CRC-32 of its decimal digits, modulo ``folds``."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, max_rows: int) -> DataFrame:
    """Texts with their labels: a fixed random choice of at most ``max_rows`` labelled ids for which ``usable`` holds.

    Ids without a label, or with labels that disagree, are left out. Repeated
    ids count once. The chosen ids are few enough to be broadcast, so the texts
    are filtered where they are read.
    """
    chosen = (
        labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("most"))
        .where("label = most")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .select("doc_id", "label")
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    return texts.groupBy("doc_id").agg(F.min_by("label", F.xxhash64("text")).alias("label"), F.min_by("text", F.xxhash64("text")).alias("text"))
