"""Data-quality checks: null counts per column and table invariants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_report(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """Row count and null count per column, from one aggregation. NaN counts as a value."""
    cols = columns or df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.inline(pairs),
        F.col("_rows").alias("row_count"),
    ).select("table_name", "column_name", "row_count", F.col("null_count").cast("bigint").alias("null_count"))


def check_invariants(df: DataFrame, table_name: str, keys: list[str] = ["timestamp", "region"],
                     measure: str = "demand_mwh", time_col: str = "timestamp") -> DataFrame:
    """Violations of key uniqueness, non-negative measure and zone-aware time.

    Uniqueness counts rows beyond the first of each key (a null is one key
    value), from a keyed aggregation that combines map-side.
    """
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c")).agg(
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("v")
    )
    neg = df.agg(F.count_if(F.col(measure) < 0).cast("bigint").alias("v"))
    aware = isinstance(df.schema[time_col].dataType, T.TimestampType)
    zone = df.agg((F.lit(0) if aware else F.count(F.lit(1))).cast("bigint").alias("v"))
    parts = [("unique_keys", dup), ("non_negative", neg), ("zone_aware", zone)]
    out = None
    for name, part in parts:
        p = part.select(F.lit(table_name).alias("table_name"), F.lit(name).alias("check_name"),
                        F.col("v").alias("violations"))
        out = p if out is None else out.unionByName(p)
    return out
