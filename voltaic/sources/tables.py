"""Table sinks: overwrite a layer table, and idempotent keyed appends.

Tables are Parquet folders. An append writes one partition per load,
``load_id=<id>``, with dynamic partition overwrite: re-running a load, or
resuming it after a stop, rewrites exactly its own partition, so the table
ends up as one complete run would leave it. The anti join that finds unseen
keys excludes the load's own partition, which keeps a re-run's output equal
to the first run's.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_COL = "load_id"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (a file or folder) exists on the cluster's file system."""
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException:
        return False


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` and return a reader of the new contents."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.parquet(path)


def load_id(landings: DataFrame, id_col: str, *parts: object) -> str:
    """Deterministic id of a load from the landings that it decodes and its parameters.

    Other landings give another id, so a later load never replaces an earlier
    one; the same landings in any order give the same id.
    """
    mark = F.xxhash64(id_col, "fetched_at")
    found = landings.agg(F.count("*"), F.bit_xor(mark), F.sum(mark.cast("decimal(38,0)"))).first()
    return hashlib.sha1("|".join(map(str, [*found, *parts])).encode()).hexdigest()[:16]


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty load-partitioned table with ``schema`` if none exists."""
    if path_exists(spark, path):
        return
    empty = spark.createDataFrame([], schema).withColumn(LOAD_COL, F.lit("").cast("string"))
    empty.limit(0).write.mode("append").format("parquet").partitionBy(LOAD_COL).save(path)


def read_appends(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All appended rows, with their load id."""
    full = T.StructType(list(schema.fields) + [T.StructField(LOAD_COL, T.StringType())])
    return spark.read.schema(full).parquet(path)


def write_load(rows: DataFrame, path: str, load: str) -> None:
    """Write the rows as partition ``load``, in place of what an unfinished attempt left there."""
    (
        rows.withColumn(LOAD_COL, F.lit(load))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format("parquet")
        .partitionBy(LOAD_COL)
        .save(path)
    )


def merge_new_rows(
    batch: DataFrame,
    target: DataFrame,
    keys: list[str],
    path: str,
    load: str,
    schema: T.StructType,
) -> DataFrame:
    """Append the batch rows whose key is absent from ``target`` as load ``load``.

    ``target`` is the table before this load (landed rows plus other loads).
    Keys compare with ``=``, so null keys never match and such rows are
    inserted; rows sharing a new key inside the batch are all inserted;
    nothing is updated. A load that already stands in the table stays as it is.
    Returns the rows of this load.
    """
    spark = batch.sparkSession
    ensure_table(spark, path, schema)
    loaded = read_appends(spark, path, schema).where(F.col(LOAD_COL) == load).drop(LOAD_COL)
    if loaded.take(1):
        return loaded
    # Copies are counted map-side before the shuffle and the target's repeated
    # keys collapse the same way, so a key or row repeated many times costs
    # one shuffled row per task; the copies are expanded again afterwards.
    cols = [f.name for f in schema.fields]
    counted = batch.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    known = target.select(*keys).distinct()
    fresh = counted.join(known, keys, "left_anti")
    fresh = fresh.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    out = fresh.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    write_load(out, path, load)
    return read_appends(spark, path, schema).where(F.col(LOAD_COL) == load).drop(LOAD_COL)


def bronze_view(landed: DataFrame, appends_path: str, schema: T.StructType,
                exclude_load: str | None = None) -> DataFrame:
    """The bronze table: the landed rows plus every appended load (optionally minus one)."""
    spark = landed.sparkSession
    base = landed.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if not path_exists(spark, appends_path):
        return base
    extra = read_appends(spark, appends_path, schema)
    if exclude_load is not None:
        extra = extra.where(F.col(LOAD_COL) != exclude_load)
    return base.unionByName(extra.drop(LOAD_COL))


def scan_table(spark: SparkSession, path: str, view: str | None = None) -> DataFrame:
    """Read a layer table and, if ``view`` is given, register it for SQL."""
    df = spark.read.parquet(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name of per-source frames (regions, zones, feeds)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
