"""Watching the data: missing hours, revised values, and features whose distribution has moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.columns import hours
from voltaic.operators.quantiles import attach_one_row
from voltaic.session import materialize


def hour_gaps(present: DataFrame, regions: DataFrame) -> DataFrame:
    """Runs of hours that a region lacks between the first and the last hour of all listed regions together.

    ``present`` has ``timestamp`` and ``region``; regions match by exact text. A
    gap lies between two neighbouring present hours of a region, where the
    hours just outside the range count as present for every region.
    """
    listed = regions.select("region").distinct()
    known = present.select("region", F.date_trunc("hour", "timestamp").alias("hour")).join(listed, "region", "left_semi").distinct()
    span = known.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    ends = attach_one_row(listed, span, "_s").where("_s.first is not null")
    outside = ends.select("region", F.explode(F.array(F.col("_s.first") - hours(1), F.col("_s.last") + hours(1))).alias("hour"))
    following = F.lead("hour").over(Window.partitionBy("region").orderBy("hour"))
    missing = ((F.unix_timestamp("_next") - F.unix_timestamp("hour")) / 3600 - 1).cast("bigint")
    gaps = known.union(outside).withColumn("_next", following).withColumn("missing_hours", missing).where("missing_hours > 0")
    return gaps.select("region", (F.col("hour") + hours(1)).alias("gap_start"), (F.col("_next") - hours(1)).alias("gap_end"), "missing_hours")


def value_revisions(landed: DataFrame) -> DataFrame:
    """Demand hours whose first and latest landed values differ.

    ``landed`` has ``timestamp``, ``region``, ``demand_mwh`` and ``landed_at``.
    Of values landed at the same time the lowest counts.
    """
    usable = landed.where("timestamp is not null and region is not null and demand_mwh > 0 and not isnan(demand_mwh)")
    ends = usable.groupBy("timestamp", "region").agg(
        F.min(F.struct("landed_at", "demand_mwh")).alias("first"),
        F.max(F.struct("landed_at", (-F.col("demand_mwh")).alias("negated"))).alias("latest"),
    )
    first, latest = F.col("first.demand_mwh"), -F.col("latest.negated")
    return ends.where(first != latest).select(
        "timestamp", "region", first.alias("first_mwh"), latest.alias("latest_mwh"), (latest - first).alias("change_mwh"),
        F.col("first.landed_at").alias("first_landed"), F.col("latest.landed_at").alias("latest_landed"),
    )


def distribution_drift(rows: DataFrame, features: list[str], is_train: str) -> DataFrame:
    """Counts, means and the two-sample Kolmogorov-Smirnov distance of each feature, training rows against the others.

    Equal values are counted first, then dealt by range. A running count within
    each range, plus the counts of the ranges before it, gives the exact shares
    below every value, and no task sorts a whole feature.
    """
    train = F.col("_train")
    values = rows.select(F.col(is_train).alias("_train"), F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.nanvl(F.col(f).cast("double"), F.lit(None)).alias("value")) for f in features
    ])))
    stats = values.groupBy("feature").agg(
        F.count(F.when(train, F.col("value"))).alias("n_train"), F.count(F.when(~train, F.col("value"))).alias("n_test"),
        F.avg(F.when(train, F.col("value"))).alias("mean_train"), F.avg(F.when(~train, F.col("value"))).alias("mean_test"),
    )
    counted = values.where("value is not null").groupBy("feature", "value").agg(F.count_if(train).alias("a"), F.count_if(~train).alias("b"))
    # Written once: the numbers of the ranges must be the same wherever they are used.
    dealt = materialize(counted.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("feature", "part").agg(F.sum("a").alias("_a"), F.sum("b").alias("_b")).select(
        "feature", "part", *[F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"{c}_before") for c in "ab"]
    )
    within = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = dealt.select("feature", "part", F.sum("a").over(within).alias("a"), F.sum("b").over(within).alias("b"))
    shares = running.join(offsets, ["feature", "part"]).join(F.broadcast(stats), "feature")
    apart = F.abs((F.col("a") + F.col("a_before")) / F.col("n_train") - (F.col("b") + F.col("b_before")) / F.col("n_test"))
    ks = shares.where("n_train > 0 and n_test > 0").groupBy("feature").agg(F.max(apart).alias("ks"))
    return stats.join(ks, "feature", "left").select("feature", "n_train", "n_test", "mean_train", "mean_test", "ks")
