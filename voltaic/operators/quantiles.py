"""Exact and approximate quantiles that never gather a whole group in one task.

``exact_quantiles`` returns the linearly interpolated quantile at position
q·(n − 1) of the sorted values (the rule of pandas and NumPy). It works in
three passes of mergeable aggregations plus one small window:

1. per group: n, min, max and approximate quantiles just below and above
   each target (a GK sketch, rank error at most n/accuracy);
2. per group: how many values fall below each lower bound and inside each
   band, which certifies that the band holds the target ranks (a band that
   fails the check widens to [min, max], so the result is exact regardless);
3. only the values inside a band are ranked, with a window partitioned by
   (group, quantile). Equal values are counted first, so a value that many
   rows share is one row there; at most about 6·n/accuracy rows, and as many
   as there are distinct values in the band, reach a partition.

One-row statistics reach the data as scalar subqueries; grouped statistics
are joined on the group keys, so no step is a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT_ACCURACY = 10_000
BAND_MARGIN = 3.0


def attach_one_row(rows: DataFrame, one_row: DataFrame, name: str = "_s") -> DataFrame:
    """Add a one-row result as a struct column evaluated once (a scalar subquery).

    The subquery is referenced from a single column, so the plan holds one
    copy of it however many fields the caller reads.
    """
    return rows.withColumn(name, one_row.select(F.struct(*one_row.columns).alias(name)).scalar())


def attach_stats(rows: DataFrame, stats: DataFrame, groups: list[str], small_groups: bool = False) -> DataFrame:
    """Give every row the statistics of its group (one-row statistics when there are no groups).

    ``small_groups`` says the groups are a short fixed list (column names,
    histogram specs), so the statistics are broadcast and the rows are not
    shuffled by a low-cardinality key. Otherwise the join is left to the
    planner: adaptive execution broadcasts a small side at run time and
    splits a skewed group's partition.
    """
    if groups:
        return rows.join(F.broadcast(stats) if small_groups else stats, groups, "inner")
    with_s = attach_one_row(rows, stats, "_s")
    return with_s.withColumns({c: F.col(f"_s.{c}") for c in stats.columns}).drop("_s")


def values_of(df: DataFrame, value: str, groups: list[str]) -> DataFrame:
    """Non-null, non-NaN values of a column with their group keys."""
    x = F.col(value).cast("double")
    return df.select(*groups, x.alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))


def exact_quantiles(
    df: DataFrame,
    value: str,
    fractions: dict[str, float],
    groups: list[str] | None = None,
    accuracy: int = EXACT_ACCURACY,
    small_groups: bool = False,
) -> DataFrame:
    """One row per group with a column per named fraction (null-free groups only)."""
    groups = list(groups or [])
    names = list(fractions)
    qs = [fractions[n] for n in names]
    base = values_of(df, value, groups)
    margin = BAND_MARGIN / accuracy
    lo_p = [max(0.0, q - margin) for q in qs]
    hi_p = [min(1.0, q + margin) for q in qs]
    n = F.col("_n")
    stats = base.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_x").alias("_mn"),
        F.max("_x").alias("_mx"),
        F.percentile_approx("_x", lo_p, accuracy).alias("_lo"),
        F.percentile_approx("_x", hi_p, accuracy).alias("_hi"),
    )
    stats = stats.withColumns(
        {f"_pos{i}": F.lit(q) * (n - 1) for i, q in enumerate(qs)}
    ).withColumns(
        {f"_kf{i}": F.floor(f"_pos{i}") for i in range(len(qs))}
        | {f"_kc{i}": F.ceil(f"_pos{i}") for i in range(len(qs))}
    )

    # Pass 2: certify each band by counting what lies below and inside it.
    x = F.col("_x")
    with_stats = attach_stats(base, stats, groups, small_groups)
    counts = []
    for i in range(len(qs)):
        lo, hi = F.col("_lo")[i], F.col("_hi")[i]
        counts.append(F.sum(F.when(x < lo, 1).otherwise(0)).alias(f"_below{i}"))
        counts.append(F.sum(F.when((x >= lo) & (x <= hi), 1).otherwise(0)).alias(f"_in{i}"))
    keys = groups if groups else []
    counted = with_stats.groupBy(*keys).agg(*counts)
    if groups:
        bands = stats.join(counted, groups, "inner")
    else:
        with_c = attach_one_row(stats, counted, "_c")
        bands = with_c.withColumns({c: F.col(f"_c.{c}") for c in counted.columns}).drop("_c")
    band_structs = []
    for i in range(len(qs)):
        below, inside = F.col(f"_below{i}"), F.col(f"_in{i}")
        ok = (below <= F.col(f"_kf{i}")) & (below + inside >= F.col(f"_kc{i}") + 1)
        band_structs.append(
            F.struct(
                F.lit(i).alias("qi"),
                F.when(ok, F.col("_lo")[i]).otherwise(F.col("_mn")).alias("lo"),
                F.when(ok, F.col("_hi")[i]).otherwise(F.col("_mx")).alias("hi"),
                F.when(ok, below).otherwise(F.lit(0)).cast("long").alias("offset"),
                F.col(f"_pos{i}").alias("pos"),
                F.col(f"_kf{i}").cast("long").alias("kf"),
                F.col(f"_kc{i}").cast("long").alias("kc"),
            )
        )
    bands = bands.select(*groups, F.array(*band_structs).alias("_bands"))

    # Pass 3: rank only the distinct values inside a band, each with the ranks that its rows take.
    in_band = attach_stats(base, bands, groups, small_groups).select(
        *groups,
        "_x",
        F.explode(F.filter("_bands", lambda b: (x >= b["lo"]) & (x <= b["hi"]))).alias("_b"),
    )
    tied = in_band.groupBy(*groups, "_b", "_x").agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy(*groups, F.col("_b.qi")).orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = tied.withColumn("_end", F.col("_b.offset") + F.sum("_rows").over(w))

    def holds(rank: str) -> Column:
        return (F.col(rank) < F.col("_end")) & (F.col(rank) >= F.col("_end") - F.col("_rows"))

    picked = ranked.where(holds("_b.kf") | holds("_b.kc"))
    per_q = picked.groupBy(*groups, F.col("_b.qi").alias("qi")).agg(
        F.max(F.when(holds("_b.kf"), x)).alias("vf"),
        F.max(F.when(holds("_b.kc"), x)).alias("vc"),
        F.first(F.col("_b.pos") - F.col("_b.kf")).alias("frac"),
    )
    per_q = per_q.withColumn("v", F.col("vf") + (F.col("vc") - F.col("vf")) * F.col("frac"))
    return per_q.groupBy(*groups).agg(
        *[F.max(F.when(F.col("qi") == i, F.col("v"))).alias(name) for i, name in enumerate(names)]
    )


def approx_quantiles(
    df: DataFrame,
    value: str,
    fractions: dict[str, float],
    groups: list[str] | None = None,
    accuracy: int = 1_000,
) -> DataFrame:
    """Observed values whose rank is within n/accuracy of each target rank, per group."""
    groups = list(groups or [])
    names = list(fractions)
    arr = F.percentile_approx(value, [fractions[n] for n in names], accuracy)
    out = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), arr.alias("_q"))
    return out.select(*groups, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def long_form(df: DataFrame, columns: list[str], name: str = "column_name",
              value: str = "value") -> DataFrame:
    """Stack columns into (name, value) rows, values as double, nulls kept."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])
    return df.select(F.inline(pairs))
