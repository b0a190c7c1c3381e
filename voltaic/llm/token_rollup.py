"""Token totals by source, language and tokenizer version, kept up to date by signed changes."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.texts import text_slices
from voltaic.llm.word_tokens import load_tokenizer
from voltaic.sources.tables import path_exists

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


class TokenRollup:
    """Totals under ``path`` on shared storage: one small table of signed sums for each committed batch.

    A batch counts once its name is written among the commits, after its sums.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def commit(self, batch: str, changes: DataFrame, tokenizer_file: str, version: str) -> None:
        """Add a batch of changes. A batch that was committed before stays as it is; one that stopped is written anew.

        ``changes`` has ``sign``, ``text``, ``source`` and ``lang``. The sign is 1
        for a document that came and -1 for one that went; a revised document is
        its old text with -1 and its new one with 1, and so is one that a new
        tokenizer version counts anew. Null texts have no tokens; null sources
        and languages are keys of their own. Other columns are ignored.
        """
        if not re.fullmatch(r"[\w-]+", batch):
            raise ValueError("a batch name holds only letters, digits, _ and -")
        if path_exists(self.spark, f"{self.path}/commits/batch={batch}/_SUCCESS"):
            return
        with open(tokenizer_file) as f:
            serialized = self.spark.sparkContext.broadcast(f.read())

        def count(batches):
            tokenizer = load_tokenizer(serialized.value)
            for part in text_slices(batches, "text"):
                tokens = pa.array(tokenizer.encode(part.column("text"))[1])
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("source", "lang", "sign")), tokens], ["source", "lang", "sign", "tokens"])

        rows = changes.select("text", "source", "lang", F.col("sign").cast("bigint").alias("sign"))
        counted = rows.mapInArrow(count, "source string, lang string, sign bigint, tokens bigint").withColumn("tokenizer", F.lit(version))
        sums = counted.groupBy(*KEYS).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
        sums.write.mode("overwrite").parquet(f"{self.path}/sums/batch={batch}")
        self.spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/commits/batch={batch}")

    def totals(self) -> DataFrame:
        """``documents`` and ``tokens`` by source, language and tokenizer version; keys with neither are left out."""
        commits = self.spark.read.schema("id bigint, batch string").parquet(f"{self.path}/commits").select("batch")
        deltas = self.spark.read.schema(TOTALS + ", batch string").parquet(f"{self.path}/sums")
        sums = deltas.join(commits, "batch", "left_semi").groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents != 0 or tokens != 0")
