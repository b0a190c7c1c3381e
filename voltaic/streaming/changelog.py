"""Per-micro-batch change logs with idempotent writes and latest-per-key reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.sources.tables import path_exists

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write (or, on replay, rewrite) the partition of one micro-batch."""
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The entry of the highest batch id for each key (a keyed aggregation, no sort)."""
    rest = [c for c in log.columns if c not in keys and c != BATCH_COL]
    packed = F.struct(F.col(BATCH_COL), *[F.col(c) for c in rest])
    return log.groupBy(*keys).agg(F.max(packed).alias("_l")).select(
        *keys, *[F.col(f"_l.{c}").alias(c) for c in rest]
    )
