"""Reading corpus tables and staging intermediate results on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from voltaic.session import checkpoint_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a folder that holds each as ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps that use it more than once don't repeat the work before it,
    read only the columns that they need, and survive the loss of executors.
    """
    path = f"{checkpoint_root(df.sparkSession)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
