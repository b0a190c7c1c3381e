"""Exploratory statistics over the gold table, each returning the table behind a chart.

Results follow pandas conventions where the exploration used pandas: sample
standard deviation, linear quantile interpolation, and rounding half to even
(``bround``). Nothing is collected to the driver; every statistic is an
aggregation (see ``quantiles`` for the exact order statistics).
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions import flag_peak_hour
from voltaic.operators.features import SPIKE_RATIO
from voltaic.operators.quantiles import attach_one_row, attach_stats, exact_quantiles, long_form

SUMMARY_COLUMNS = ["demand_mwh", "temperature_2m", "renewable_pct", "demand_lag_24h", "demand_vs_roll_mean"]
DESCRIBE_COLUMNS = ["demand_mwh", "demand_lag_24h", "temperature_2m", "renewable_pct", "demand_vs_roll_mean"]

HISTOGRAM_FEATURES = [
    "demand_mwh",
    "demand_lag_1h",
    "demand_lag_24h",
    "demand_lag_168h",
    "demand_roll_mean_24h",
    "demand_roll_std_24h",
    "temperature_2m",
    "wind_speed_10m",
    "shortwave_radiation",
    "renewable_pct",
    "demand_vs_roll_mean",
]

# (column, bins) of each histogram: demand and log demand at 40 bins, the
# model features at 35, and the demand ratio at 50.
HISTOGRAMS = (
    [("demand_mwh", 40), ("demand_log", 40)]
    + [(c, 35) for c in HISTOGRAM_FEATURES]
    + [("demand_vs_roll_mean", 50)]
)

CORRELATION_COLUMNS = HISTOGRAM_FEATURES + ["heating_degrees", "cooling_degrees", "is_weekend", "is_peak_hour"]

WEEKDAY_LABELS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
SAMPLE_SIZE = 5000
SAMPLE_SEED = 42


def summary_quartiles(gold: DataFrame, columns: list[str] = SUMMARY_COLUMNS, places: int = 2) -> DataFrame:
    """count, mean, std, min, quartiles and max per column over its non-null values; a column without any keeps its row."""
    lf = long_form(gold, columns)
    moments = lf.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    qs = exact_quantiles(lf.where(F.col("value").isNotNull()), "value", QUARTILES, ["column_name"], small_groups=True)
    out = moments.join(qs, "column_name", "left")
    def r(c: str) -> Column:
        return F.bround(c, places).alias(c)

    return out.select(
        "column_name", "count", r("mean"), r("std"), r("min"), r("p25"), r("p50"), r("p75"), r("max")
    )


def describe_features(gold: DataFrame, columns: list[str] = DESCRIBE_COLUMNS) -> DataFrame:
    """Typed count, mean, sample std, min and max per column (``describe()`` returns strings)."""
    return long_form(gold, columns).groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def missing_pct(df: DataFrame) -> DataFrame:
    """Percent of nulls per column, only columns with gaps, largest first."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in cols])
    lf = counts.select("_rows", F.inline(pairs))
    return (
        lf.where(F.col("nulls") > 0)
        .select("column_name", F.bround(F.col("nulls") / F.col("_rows") * 100, 2).alias("missing_pct"))
        .orderBy(F.desc("missing_pct"), "column_name")
    )


def _histogram_rows(lf: DataFrame, keys: list[str], bins_col: Column, small_groups: bool = True) -> DataFrame:
    """Equal-width bins over each key group's [min, max]; the last bin also holds the max.

    Edges are ``lo + i·width``; a value goes to the bin whose edges hold it,
    which is how NumPy assigns values (the first guess ``floor((x-lo)/width)``
    is corrected by one when rounding put it across an edge).
    """
    v = F.col("value")
    bounds = lf.groupBy(*keys).agg(F.min(v).alias("_mn"), F.max(v).alias("_mx"))
    same = F.col("_mn") == F.col("_mx")
    bounds = bounds.withColumns(
        {
            "_bins": bins_col,
            "_lo": F.when(same, F.col("_mn") - 0.5).otherwise(F.col("_mn")),
            "_hi": F.when(same, F.col("_mx") + 0.5).otherwise(F.col("_mx")),
        }
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_bins"))

    def edge(i: Column) -> Column:
        return F.when(i >= F.col("_bins"), F.col("_hi")).otherwise(F.col("_lo") + i * F.col("_w"))

    j = attach_stats(lf, bounds, keys, small_groups)
    guess = F.least(F.greatest(F.floor((v - F.col("_lo")) / F.col("_w")), F.lit(0)), F.col("_bins") - 1)
    j = j.withColumn("_g", guess.cast("int"))
    j = j.withColumn("_g", F.when(v < edge(F.col("_g")), F.col("_g") - 1).otherwise(F.col("_g")))
    j = j.withColumn(
        "_g",
        F.when((v >= edge(F.col("_g") + 1)) & (F.col("_g") < F.col("_bins") - 1), F.col("_g") + 1).otherwise(
            F.col("_g")
        ),
    )
    counts = j.groupBy(*keys, (F.col("_g") + 1).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(
        *keys, "_lo", "_hi", "_w", "_bins", F.explode(F.sequence(F.lit(1), F.col("_bins"))).alias("bin")
    )
    out = grid.join(counts, keys + ["bin"], "left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin") - 1).alias("lo"),
        edge(F.col("bin")).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
    return out


def feature_histograms(gold: DataFrame, specs: list[tuple[str, int]] = HISTOGRAMS) -> DataFrame:
    """Equal-width histograms with the column's exact median on every bin row."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(b).alias("bins"), F.col(c).cast("double").alias("value"))
            for c, b in specs
        ]
    )
    lf = gold.select(F.inline(pairs)).where(F.col("value").isNotNull() & ~F.isnan("value"))
    hist = _histogram_rows(lf, ["column_name", "bins"], F.col("bins"))
    distinct_cols = list(dict.fromkeys(c for c, _ in specs))
    med = exact_quantiles(long_form(gold, distinct_cols), "value", {"median": 0.5}, ["column_name"],
                          small_groups=True)
    return hist.join(med, "column_name", "left").select(
        "column_name", F.col("bins").cast("int").alias("bins"), "bin", "lo", "hi", "count", "median"
    )


def histogram(df: DataFrame, column: str, bins: int, keys: list[str] | None = None,
              small_groups: bool = True) -> DataFrame:
    """Equal-width histogram of one column, optionally one per key group.

    Pass ``small_groups=False`` when the key groups are many.
    """
    keys = list(keys or [])
    lf = df.select(*keys, F.col(column).cast("double").alias("value")).where(
        F.col("value").isNotNull() & ~F.isnan("value")
    )
    return _histogram_rows(lf, keys, F.lit(bins), small_groups)


def peak_histogram(gold: DataFrame, bins: int = 40) -> DataFrame:
    """Demand histograms of peak and off-peak hours, each over its own range."""
    return histogram(gold, "demand_mwh", bins, ["is_peak_hour"]).select(
        F.col("is_peak_hour").cast("int").alias("is_peak_hour"), "bin", "lo", "hi", "count"
    )


def iqr_bounds(gold: DataFrame, column: str = "demand_mwh") -> DataFrame:
    """One row: quartiles and Tukey fences of a column over all rows."""
    q = exact_quantiles(gold, column, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return q.withColumns({"lower_bound": F.col("q1") - 1.5 * iqr, "upper_bound": F.col("q3") + 1.5 * iqr})


def iqr_outliers(gold: DataFrame, column: str = "demand_mwh") -> DataFrame:
    """Rows strictly outside the fences, over all regions together."""
    rows = attach_one_row(gold.select("region", "timestamp", column), iqr_bounds(gold, column), "_b")
    x = F.col(column)
    return rows.where((x < F.col("_b.lower_bound")) | (x > F.col("_b.upper_bound"))).select(
        "region", "timestamp", x.alias(column),
        F.col("_b.lower_bound").alias("lower_bound"), F.col("_b.upper_bound").alias("upper_bound"),
    )


def box_stats(gold: DataFrame, column: str = "demand_mwh") -> DataFrame:
    """Quartiles, whiskers (most extreme values inside the fences) and the flier count."""
    rows = attach_one_row(gold.select(column).where(F.col(column).isNotNull()), iqr_bounds(gold, column), "_b")
    x = F.col(column)
    lo, hi = F.col("_b.lower_bound"), F.col("_b.upper_bound")
    return rows.agg(
        F.first("_b.q1").alias("q1"),
        F.first("_b.median").alias("median"),
        F.first("_b.q3").alias("q3"),
        F.min(F.when(x >= lo, x)).alias("whisker_low"),
        F.max(F.when(x <= hi, x)).alias("whisker_high"),
        F.count_if((x < lo) | (x > hi)).alias("flier_count"),
    )


def region_demand_stats(gold: DataFrame) -> DataFrame:
    """Mean, exact median and row count of demand per region, 0 places half-even."""
    moments = gold.groupBy("region").agg(F.avg("demand_mwh").alias("mean"), F.count(F.lit(1)).alias("count"))
    med = exact_quantiles(gold, "demand_mwh", {"median": 0.5}, ["region"])
    return (
        moments.join(med, "region", "left")
        .select("region", F.bround("mean", 0).alias("mean"), F.bround("median", 0).alias("median"), "count")
        .orderBy(F.desc("mean"), "region")
    )


def time_profiles(gold: DataFrame) -> DataFrame:
    """Mean demand by hour, weekday and month, plus the mean of the hourly means."""
    grains = F.array(
        F.struct(F.lit("hour").alias("grain"), F.col("hour_of_day").alias("bucket")),
        F.struct(F.lit("weekday").alias("grain"), F.col("day_of_week").alias("bucket")),
        F.struct(F.lit("month").alias("grain"), F.col("month_of_year").alias("bucket")),
    )
    per = gold.select("demand_mwh", F.inline(grains)).groupBy("grain", "bucket").agg(
        F.avg("demand_mwh").alias("avg_demand")
    )
    wk = F.array(*[F.lit(s) for s in WEEKDAY_LABELS])
    mo = F.array(*[F.lit(s) for s in MONTH_LABELS])
    label = (
        F.when(F.col("grain") == "hour", F.col("bucket").cast("string"))
        .when(F.col("grain") == "weekday", F.element_at(wk, F.col("bucket")))
        .otherwise(F.element_at(mo, F.col("bucket")))
    )
    per = per.select("grain", F.col("bucket").cast("int").alias("bucket"), label.alias("label"), "avg_demand")
    overall = per.where(F.col("grain") == "hour").agg(F.avg("avg_demand").alias("avg_demand")).select(
        F.lit("overall").alias("grain"),
        F.lit(None).cast("int").alias("bucket"),
        F.lit("mean of hourly means").alias("label"),
        "avg_demand",
    )
    return per.unionByName(overall)


def renewable_mix_by_region(gold: DataFrame) -> DataFrame:
    """Per-region means of renewable share, solar, wind and coal, plus the mean over regions."""
    measures = {
        "avg_renewable_pct": "renewable_pct",
        "avg_solar_mwh": "solar_gen_mwh",
        "avg_wind_mwh": "wind_gen_mwh",
        "avg_coal_mwh": "coal_gen_mwh",
    }
    per = gold.groupBy("region").agg(*[F.avg(c).alias(a) for a, c in measures.items()])
    overall = per.agg(*[F.avg(a).alias(a) for a in measures]).select(
        F.lit(None).cast("string").alias("region"), *measures
    )
    out = per.unionByName(overall)
    return out.select("region", *[F.bround(a, 1).alias(a) for a in measures]).orderBy(
        F.desc_nulls_last("avg_renewable_pct"), F.asc_nulls_last("region")
    )


def renewable_by_hour(gold: DataFrame) -> DataFrame:
    return gold.groupBy("hour_of_day").agg(F.avg("renewable_pct").alias("avg_renewable_pct")).orderBy(
        "hour_of_day"
    )


def weekend_pivot(gold: DataFrame, measures: tuple[str, ...] = ("demand_mwh", "renewable_pct")) -> DataFrame:
    """Weekday and weekend means side by side, one row per region and measure."""
    wkend = F.col("is_weekend") == 1
    wkday = F.col("is_weekend") == 0
    aggs = []
    for m in measures:
        aggs.append(F.avg(F.when(wkday, F.col(m))).alias(f"{m}__weekday"))
        aggs.append(F.avg(F.when(wkend, F.col(m))).alias(f"{m}__weekend"))
    per = gold.groupBy("region").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"{m}__weekday").alias("weekday"),
                F.col(f"{m}__weekend").alias("weekend"),
            )
            for m in measures
        ]
    )
    return per.select("region", F.inline(rows)).orderBy("measure", F.desc_nulls_last("weekday"), "region")


def anomaly_rate(gold: DataFrame, ratio: float = SPIKE_RATIO) -> DataFrame:
    """Share of rows above ``ratio`` per region, plus an overall row (region null).

    The overall figures come from the per-region partial counts, so the gold
    rows are scanned once.
    """
    flag = F.when(F.col("demand_vs_roll_mean") > ratio, 1).otherwise(0)
    per = gold.groupBy("region").agg(F.count(F.lit(1)).alias("_rows"), F.sum(flag).cast("bigint").alias("anomaly_count"))
    per = per.withColumn("anomaly_rate", F.col("anomaly_count") / F.col("_rows"))
    overall = per.agg(
        F.sum("_rows").alias("_rows"),
        F.sum("anomaly_count").cast("bigint").alias("anomaly_count"),
        F.bround(F.avg(F.col("anomaly_rate") * 100), 2).alias("mean_region_pct"),
    ).select(
        F.lit(None).cast("string").alias("region"),
        (F.col("anomaly_count") / F.col("_rows")).alias("anomaly_rate"),
        "anomaly_count",
        "mean_region_pct",
    )
    per = per.select("region", "anomaly_rate", "anomaly_count", F.lit(None).cast("double").alias("mean_region_pct"))
    out = per.unionByName(overall)
    return out.select(
        "region",
        "anomaly_rate",
        "anomaly_count",
        F.bround(F.col("anomaly_rate") * 100, 2).alias("anomaly_pct"),
        "mean_region_pct",
    ).orderBy(F.desc("anomaly_rate"), F.asc_nulls_last("region"))


def _pairs_long(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """One (pair, x, y) row per input row and pair, where both values are present."""
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("pair"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
            for i, (a, b) in enumerate(pairs)
        ]
    )
    return df.select(F.inline(rows)).where(F.col("x").isNotNull() & F.col("y").isNotNull())


def pair_correlations(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Pearson correlation per pair over the rows where both are present.

    Null when fewer than two such rows or when either column is constant on
    them. The pairs are stacked under an integer pair id and aggregated by
    it: each pair's sums are combined map-side next to the scan, so one pass
    serves all pairs and the generated code stays small.
    """
    lf = _pairs_long(df, pairs)
    m = lf.groupBy("pair").agg(
        F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy")
    )
    names = df.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, col_a string, col_b string"
    )
    denom = F.sqrt(F.col("sxx") * F.col("syy"))
    corr = F.when(F.col("col_a") == F.col("col_b"), F.when(denom > 0, F.lit(1.0))).otherwise(
        F.try_divide(F.col("sxy"), F.when(denom > 0, denom))
    )
    return names.join(m, "pair", "left").select("col_a", "col_b", corr.alias("corr"))


def correlation_pairs(gold: DataFrame, columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """All ordered pairs (with the diagonal), from the unordered pairs mirrored."""
    unordered = list(itertools.combinations(columns, 2)) + [(c, c) for c in columns]
    half = pair_correlations(gold, unordered)
    mirrored = half.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "corr"
    )
    return half.unionByName(mirrored)


def correlation_matrix(gold: DataFrame, columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    return correlation_pairs(gold, columns)


def target_correlations(gold: DataFrame, target: str = "demand_mwh",
                        columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Other columns by signed correlation with the target, 3 places half-even."""
    pairs = [(target, c) for c in columns if c != target]
    corr = pair_correlations(gold, pairs)
    return corr.select(F.col("col_b").alias("feature"), F.bround("corr", 3).alias("corr")).orderBy(
        F.desc_nulls_last("corr"), "feature"
    )


def peak_hour_profile(gold: DataFrame) -> DataFrame:
    """All 24 hours with their peak flag and mean demand (0.0 for an hour with no rows)."""
    spark = gold.sparkSession
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour_of_day"))
    means = gold.groupBy("hour_of_day").agg(F.avg("demand_mwh").alias("avg_demand"))
    return (
        hours.join(means, "hour_of_day", "left")
        .select(
            "hour_of_day",
            flag_peak_hour("hour_of_day").alias("is_peak_hour"),
            F.coalesce(F.col("avg_demand"), F.lit(0.0)).alias("avg_demand"),
        )
        .orderBy("hour_of_day")
    )


def weather_demand_sample(gold: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """min(n, rows) gold rows with the smallest seeded hash of their key: repeatable for a seed.

    A hash threshold chosen from the row count first keeps about 1.2·n + 1000
    rows, so the final top-n sort sees a bounded number of rows however large
    the table is; if the threshold ever keeps fewer than needed, it widens to
    all rows, so the result is always exactly the n smallest hashes.
    """
    h = F.xxhash64(F.lit(seed), F.col("region"), F.col("timestamp"))
    u = h.bitwiseAND(F.lit((1 << 62) - 1)).cast("double") / float(1 << 62)
    rows = gold.select(
        "region", "timestamp", "demand_mwh", "temperature_2m", "wind_speed_10m",
        "shortwave_radiation", "heating_degrees", u.alias("_u"),
    )
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    rows = attach_one_row(rows, total, "_t")
    frac = F.least(F.lit(1.0), (F.lit(1.2 * n + 1000.0)) / F.col("_t.total"))
    kept = rows.agg(F.count_if(F.col("_u") < frac).alias("kept"), F.first("_t.total").alias("total"))
    rows = attach_one_row(rows, kept, "_k")
    need = F.least(F.lit(n).cast("long"), F.col("_k.total"))
    cut = F.when(F.col("_k.kept") >= need, frac).otherwise(F.lit(2.0))
    return (
        rows.where(F.col("_u") < cut)
        .orderBy("_u", "region", "timestamp")
        .limit(n)
        .drop("_u", "_t", "_k")
    )
